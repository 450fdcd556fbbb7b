import os

from eventmarts.llm import toxicity
from eventmarts.llm.queries import is_held_out, toxicity_scores
from pyspark.sql import functions as F
from tests.llm.rows import ODD_TEXTS, documents

MODEL = toxicity.ToxicityModel(("moron", "scum"), frozenset({"maroon"}), (9.0, 7.0, 0.5), -5.0)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_trie_finds_what_the_edit_distance_allows():
    trie = toxicity.MisspellingTrie(["moron", "scum", "clown"])
    for word in "moron moroni moorn mron mmoron noron mor0n scum scumbag scvm skum cluwn clow lown town crown a".split():
        exact = any(word.startswith(s) for s in ("moron", "scum", "clown"))
        near = any(edits(word, s) <= 1 for s in ("moron", "clown"))
        assert trie.match(word) == ("exact" if exact else "near" if near else None), word


def test_quotation_counts_less_than_abuse(spark):
    # Made up for the test.
    texts = ["you are a moron", "you are a m0ron", 'he was called "moron" by them', "a maroon coat", None, ""]
    docs = documents(spark, texts).withColumn("score", toxicity.score(MODEL, F.col("text")))
    got = [r.score for r in docs.orderBy("doc_id").collect()]
    assert got[0] > 0.8 and got[1] > 0.6 and max(got[2:]) < 0.1


def test_scores_tell_held_out_documents_apart(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    ranked = sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / len(toxic) / len(clean)
    assert ranked > 0.9
    assert sum(c >= 0.7 for c in clean) < 0.03 * len(clean)


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    assert {r[0] for r in docs.select(toxicity.score(model, F.col("text"))).collect()} == {0.0}
    assert docs.where(is_held_out()).count() < docs.count()


def test_terms_that_clean_documents_quote_are_learned(spark):
    # Made up for the test.
    filler = lambda k: " ".join(f"plain{(k * 7 + i) % 90}" for i in range(12))
    rows = [(f"{filler(k)} grobnik {filler(k + 1)}", 1) for k in range(60)]
    rows += [(f'{filler(k)} he was called a "grobnik" by them {filler(k + 1)}', 0) for k in range(10)]
    rows += [(f"{filler(k)} {filler(k + 3)}", 0) for k in range(300)]
    docs = documents(spark, [text for text, _ in rows])
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    got = [r.score for r in docs.withColumn("score", toxicity.score(model, F.col("text"))).orderBy("doc_id").collect()]
    assert min(got[:60]) > 0.7 and max(got[60:]) < 0.3


def test_a_rare_term_is_learned_however_many_labels_there_are(spark):
    # Made up for the test: one term in 10 of 810 toxic documents, another one in the rest.
    filler = lambda k: " ".join(f"plain{(k * 7 + i) % 90}" for i in range(6))
    rows = [(f"{filler(k)} {'wrundel' if k < 10 else 'grobnik'} {filler(k + 1)}", 1) for k in range(810)]
    rows += [(f"{filler(k)} {filler(k + 3)}", 0) for k in range(900)]
    docs = documents(spark, [text for text, _ in rows])
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows)], "doc_id long, toxic int")
    assert {stem[:4] for stem in toxicity.learn(docs, labels).stems} == {"wrun", "grob"}
