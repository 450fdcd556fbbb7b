import random
import re

from eventmarts.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        its = words(item_text)
        size = min(window, len(its))
        for start in range(len(its) - size + 1) if size else ():
            for at in range(len(own) - size + 1):
                if own[at : at + size] == its[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return hit, found


def test_hits_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    phrase = lambda n: " ".join(rng.choice("Abc d é1 f".split()) for _ in range(n))
    items = [(i, phrase(rng.randint(0, 9))) for i in range(12)] + [(90, None), (91, "..."), (None, "d f d f d")]
    texts = ODD_TEXTS + [phrase(rng.randint(0, 60)) for _ in range(60)]
    texts += [f"{a} x, {b}" for (_, a), (_, b) in zip(items, items[1:])]
    for block_words in (150_000, 8):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        got = decontamination.find_test_passages(
            documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), window=4).collect()
        assert len(got) == len(texts)
        for r in got:
            hit, found = brute_force(texts[r.doc_id], [("" if i is None else i, t) for i, t in items], 4)
            assert {w for h in r["hits"] for w in range(h["first"], h["last"] + 1)} == hit
            assert r["items"] == sorted(found) and r.n_words == len(words(texts[r.doc_id]))


def test_passages_are_cut_out_and_leaked_documents_dropped(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id int, text string")
    texts = ["Before it, ONE two; three four. After it all goes on.", "one two three four", None, "", "clean"]
    got = {r.doc_id: r.cleaned for r in
           decontamination.remove_test_passages(documents(spark, texts), items, window=3).collect()}
    assert got == {0: "Before it, . After it all goes on.", 2: None, 3: "", 4: "clean"}


def test_passages_of_several_blocks_are_cut_in_one_python_step(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"a{i} b{i} c{i}") for i in range(9)], "item_id int, text string")
    text = " ".join(f"a{i} B{i}, c{i}; here {i} stays some more text" for i in range(9))
    for block_words in (150_000, 4):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        cleaned = decontamination.remove_test_passages(documents(spark, [text]), items, window=3)
        assert cleaned.first().cleaned == " ".join(f"; here {i} stays some more text" for i in range(9))
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
        assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS)
    none = spark.createDataFrame([], "item_id int, text string")
    assert all(not r["hits"] for r in decontamination.find_test_passages(docs, none).collect())
    assert decontamination.find_test_passages(docs.limit(0), none).collect() == []
