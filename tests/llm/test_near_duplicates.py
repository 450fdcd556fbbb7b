import random

import numpy as np
import pyarrow as pa

from eventmarts.llm import near_duplicates
from eventmarts.llm.components import connected_components
from eventmarts.llm.decontamination import words_of
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(texts, words=5, similarity=0.8):
    """Groups by comparing every pair, and the pairs too close to the limit to be asked for."""
    sets = []
    for text in texts:
        own = words_of(text)
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randint(0, 400)}" for _ in range(n)]
    texts = list(ODD_TEXTS)
    for n in (3, 12, 80, 300):
        for _ in range(4):
            base = text(n)
            texts.append(" ".join(base))
            for edits in (0, 1, n // 60, n // 3):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(n)] = "edited"
                texts.append(" ".join(copy))
    shared = text(200)  # a passage that many otherwise different texts hold
    texts += [" ".join(shared + text(110)) for _ in range(60)]
    texts += [texts[-1] + " end", texts[-2] + " end"]
    got = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_signatures_estimate_the_likeness_of_weighted_shingles():
    rng = np.random.default_rng(2)
    agreed = []
    for _ in range(150):
        shingles = rng.integers(0, 2**63, 500, np.uint64)
        agreed.append((near_duplicates.signature(shingles[:450]) == near_duplicates.signature(shingles[50:])).mean())
    assert abs(np.mean(agreed) - 0.8) < 0.015


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_no_documents(spark):
    assert near_duplicates.group_near_duplicates(documents(spark, ODD_TEXTS).limit(0)).collect() == []


def test_rows_without_an_id_are_grouped_like_others(spark):
    story = lambda n: " ".join(f"{n}x{i}" for i in range(60))
    rows = [(None, story(1)), (4, story(1)), (3, story(1)), (5, story(1) + " end"), (None, story(2)), (None, story(2)), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0) for r in got) == [(0, 0), (0, 0), (0, 3), (3, 3), (4, 3), (5, 3), (6, 6)]


def test_alike_texts_of_one_template_are_found_among_less_similar_ones(spark):
    words = lambda name, n: [f"{name}x{i}" for i in range(n)]
    template, texts = words("template", 404), []
    for k in range(400):  # 0.79 alike, but for 20 pairs that share more: 0.81
        own = words(k, 53)
        if 200 <= k < 220:
            own[:6] = words(k - 200, 6)
        texts.append(" ".join(template + own))
    got = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(documents(spark, texts)).collect()}
    assert got == {k: k - 200 if 200 <= k < 220 else k for k in range(400)}


def test_rarest_shingles_are_counted_in_all_texts(spark):
    # Two texts each share their first shingle, which lies in a place of its own, as each one's second does.
    pairs = 21_000
    one = lambda i: np.array([i // 2 << 12, (pairs + i) << 12], np.uint32).tobytes()
    rows = pa.table({"content": [b"%d" % i for i in range(2 * pairs)], "group": range(2 * pairs),
                     "shingles": [one(i) for i in range(2 * pairs)]})
    chosen = near_duplicates._rarest_shingles(spark.createDataFrame(rows), 0.8).select("content", "shingle").toArrow()
    assert {int(c): s for c, s in zip(*(chosen[k].to_pylist() for k in ("content", "shingle")))} == {
        i: (pairs + i) << 12 for i in range(2 * pairs)}
