"""Token counts of whole texts, kept in a table so that no content is encoded twice.

A text is looked up by the digest of its normalised content and the digest of the tokenizer
definition. Only distinct contents that the table lacks are encoded; their counts are appended.
"""

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts.llm.byte_pairs import codec
from eventmarts.llm.common import stored
from eventmarts.session import scratch_folder

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def content_digest(text: Column, definition: str) -> Column:
    """Digest of what the tokenizer sees of a text.

    Runs of white space count as one space if the tokenizer itself reduces them; otherwise the
    text is taken as it is. A null text counts as an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    normalizer = json.loads(definition).get("normalizer") or {}
    steps = normalizer.get("normalizers", [normalizer])
    if any(s.get("pattern") == {"Regex": r"\s+"} and s.get("content") == " " for s in steps):
        text = F.trim(F.regexp_replace(text, r"[\t-\r]+ *| {2,}", " "))
        text = F.regexp_replace(text, r" {2,}", " ")
    return F.unhex(F.sha2(text, 256))


def count_tokens(docs: DataFrame, definition: str, cache: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole ``text``.

    ``cache`` is the folder of the table of counts, in a store that all executors share; without
    one, a new table is begun in the checkpoint folder. Null and empty texts have no tokens;
    repeated rows stay repeated; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    cache = cache or scratch_folder(spark, "token-counts")
    version = hashlib.sha256(definition.encode()).hexdigest()
    docs = docs.select("doc_id", "text").withColumn("content", content_digest(F.col("text"), definition))
    contents = stored(
        docs.select("doc_id", "content", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")),
        "contents",
    )
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    misses = (
        contents.groupBy("content").agg(F.min("doc_id").alias("first_id"))
        .join(_known(spark, cache, version), "content", "left_anti")
        .withColumnRenamed("content", "missing")
    )
    wanted = docs.join(
        misses.hint("shuffle_hash"),
        docs["doc_id"].eqNullSafe(misses["first_id"]) & (docs["content"] == misses["missing"]),
        "left_semi",
    )
    counted = _encode(wanted.select("content", "text"), definition)
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    return contents.join(_known(spark, cache, version), "content").select("doc_id", "n_bytes", "n_tokens")


def _known(spark, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer; a content that two runs added at once counts once."""
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _encode(texts: DataFrame, definition: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition)
        for batch in batches:
            counts = [len(own.encode(text.as_py())) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return texts.mapInArrow(count, "content binary, n_tokens long")
