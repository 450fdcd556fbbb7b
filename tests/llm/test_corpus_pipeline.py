import os

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(60))
    story = lambda n: " ".join(f"{n}x{i}" for i in range(80))
    item = "the answer to this made up question is surely forty two indeed"
    texts = [*ODD_TEXTS, story(1), story(1) + " end", f"{story(2)} {passage}", f"{story(3)} {passage}", f"{story(4)} {item}"]
    rows = [(i, t, len(t or ""), "x", None) for i, t in enumerate(texts)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, n_chars int, kept string, hits string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
        after.write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    n = len(ODD_TEXTS)
    got = {r.doc_id: r for r in docs.collect()}
    assert n in got and n + 1 not in got and got[0].text is None
    # The passage goes, with the "x79 " before it that the two documents share as well.
    assert got[n + 2].text == story(2)[:-3] and got[n + 3].text == story(3)[:-3]
    assert got[n + 4].text.strip() == story(4) and got[n + 4].n_chars == len(got[n + 4].text)
    tokens = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, folder).collect()}
    assert all(tokens[i].text == (r.text or "") for i, r in got.items()) and len(tokens) == len(got)


def test_whole_run(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept = corpus_pipeline.run(spark, tables).count()
    assert 0 < kept < spark.read.parquet(f"{tables}/documents.parquet").count()


def test_one_of_repeated_rows_stays(spark):
    story = lambda n: " ".join(f"{n}x{i}" for i in range(80))
    rows = [(1, story(1), "b"), (1, story(1), "a"), (2, story(2), "a"), (3, story(2), "a"), (3, story(3), "a"),
            (None, story(4), "a"), (None, story(4), "a"), (4, None, "a"), (4, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    expected = [rows[1], rows[2], rows[4], rows[5], rows[7], rows[8]]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
