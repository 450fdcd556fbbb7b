"""Jobs over the tables of a folder: each applies one text operator to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm import (
    byte_pairs, decontamination, fill_in_middle, near_duplicates, page_text, personal_data, repeated_text, shards,
    source_divergence, token_counts, toxicity,
)
from eventmarts.llm.common import table

#: Documents with more tokens do not fit into the context of the models that are trained.
CONTEXT_TOKENS = 2048
#: Documents from this score on count as toxic.
TOXIC_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    """A file in the folder of tokenizer definitions that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    definition = byte_pairs.read_definition(tokenizer_file("byte_bpe_50k.json"))
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return byte_pairs.recode_documents(table(spark, tables_dir, "documents"), definition).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of eight with near-equal bytes, and its slot there."""
    rows = shards.shard_rows(table(spark, tables_dir, "documents"), shards=8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context."""
    definition = byte_pairs.read_definition(tokenizer_file("word_bpe_49k.json"))
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), definition)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats ten-word passages of the benchmark, and which items."""
    found = decontamination.find_test_passages(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), window=10)
    n_hit = F.expr("aggregate(hits, 0L, (n, h) -> n + h.last - h.first + 1)")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them.

    The third whose id has remainder 1 is held out, to measure the scores on.
    """
    docs, held_out = table(spark, tables_dir, "documents"), is_held_out()
    model = toxicity.learn(docs, table(spark, tables_dir, "labels").where(~held_out))
    scores = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(model, F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 200 bytes or more found elsewhere, and what remains."""
    cleaned = repeated_text.remove_repeats(table(spark, tables_dir, "documents"), length=200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.group_near_duplicates(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract_text(table(spark, tables_dir, "pages"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every two sources of a language lie apart in their words, and the words that mark each source."""
    return source_divergence.audit_sources(table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, and how often each plain kind occurs."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    plain = F.filter("spans", lambda span: span["kind"].isin(*personal_data.PLAIN_KINDS))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.PLAIN_KINDS)
    return found.select("doc_id", *counts, F.sha2(places(plain), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged to have its middle filled in, with digests of the result and of the text restored."""
    rows = fill_in_middle.fill_in_middle(table(spark, tables_dir, "documents"))
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", F.char_length("text").cast("long").alias("n"), "form",
        F.when(cut, F.col("first")).alias("prefix_chars"), F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def is_held_out() -> Column:
    """Whether a document's labels are kept for measuring instead of learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
