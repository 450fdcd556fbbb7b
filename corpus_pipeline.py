"""From a table of raw documents to the tokens of a training corpus.

Each stage takes the documents that the one before it kept, with the folder of the other tables,
and returns documents with the same columns. The last one returns their tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm import byte_pairs, decontamination, near_duplicates, repeated_text, toxicity
from eventmarts.llm.common import stored, table
from eventmarts.llm.queries import TOXIC_SCORE, is_held_out, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that score as toxic. A document without text stays."""
    model = toxicity.learn(docs, table(spark, tables_dir, "labels").where(~is_held_out()))
    return docs.where(toxicity.score(model, F.col("text")) < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by id and text. Of rows that share both, one stays.
    """
    rows = near_duplicates.grouped_rows(docs).where("group is not null")
    rows = stored(rows.groupBy("group", "row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "grouped-rows")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = stored(rows.groupBy("group").agg(first.alias("kept")), "kept-rows")
    rows = rows.join(kept, "group")
    repeated = stored(rows.where("row = kept and n > 1").select("row"), "repeated-rows")
    others = rows.where("row <> kept").select("row").unionByName(repeated)
    keyed = docs.select(near_duplicates.row_key().alias("row"), F.struct(*docs.columns).alias("doc"))
    chosen = keyed.join(others.hint("shuffle_hash"), "row", "left_anti").select("doc")
    if not repeated.isEmpty():
        again = keyed.join(repeated, "row", "left_semi").groupBy("row")
        chosen = chosen.unionByName(again.agg(F.min_by("doc", F.to_json("doc")).alias("doc")).select("doc"))
    return chosen.select("doc.*")


def drop_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that stand elsewhere too."""
    cleaned = repeated_text.remove_repeats(_packed(docs), length=200, carried=("others",))
    # A cut inside a character leaves bytes that are no text.
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    return _unpacked(cleaned.withColumn("text", text), docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark, and without those that mostly consist of them."""
    cleaned = decontamination.remove_test_passages(
        _packed(docs), table(spark, tables_dir, "benchmark"), window=10, carried=("others",))
    return _unpacked(cleaned.withColumn("text", F.col("cleaned")), docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    definition = byte_pairs.read_definition(tokenizer_file("byte_bpe_50k.json"))
    return byte_pairs.recode_documents(docs, definition)


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text in one, whatever their names are."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *_others(docs)).alias("others"))


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text")]


def _unpacked(cleaned: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the length of the new text where they have one."""
    columns = {c: F.col("others")[c] for c in _others(docs)}
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.coalesce(F.char_length("text").cast(kind), columns["n_chars"])
    columns |= {"doc_id": F.col("doc_id"), "text": F.col("text")}
    return cleaned.select(*(columns[c].alias(c) for c in docs.columns))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("benchmark passages", drop_test_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder; each stage's result is stored once."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
