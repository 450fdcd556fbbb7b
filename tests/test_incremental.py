"""Streams and batch upserts end equal to a full rebuild, whatever the batching."""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.operators import clean, funnel
from eventmarts.sources import tables
from eventmarts.streaming import ingest
from tests.helpers import spark_rows
from tests.rows import bronze

NO_DETECTED = [f.name for f in schemas.ALERT_SCHEMA.fields if f.name != "detected_at"]


def _split_topic(src: str, parts: int, seed: int = 3) -> list:
    """Topic records dealt at random into ``parts`` files, so later files carry
    events older than earlier ones (late arrivals)."""
    import random

    table = pq.read_table(os.path.join(src, "topic_records.parquet"))
    rng = random.Random(seed)
    picks = [rng.randrange(parts) for _ in range(table.num_rows)]
    out = []
    for p in range(parts):
        idx = [i for i, k in enumerate(picks) if k == p]
        out.append(table.take(idx))
    return out


def _batch_expectations(spark, records):
    bronze = ingest.to_bronze(records, "s1")
    silver = clean.clean_events(bronze)
    return bronze, silver


def test_bronze_sink_resumes_without_loss_or_repeats(spark, sf0001):
    work = tempfile.mkdtemp(prefix="bronze-test-")
    landing, sink, checkpoint = (os.path.join(work, n) for n in ("landing", "sink", "checkpoint"))
    os.makedirs(landing)
    for i, chunk in enumerate(_split_topic(sf0001, 3)):
        pq.write_table(chunk, os.path.join(landing, f"part-{i}.parquet"))
        stream = ingest.to_bronze(ingest.read_record_files(spark, landing), "s1")
        ingest.write_bronze_stream(stream, sink, checkpoint).awaitTermination()
    # A restart with nothing new must not repeat anything either.
    stream = ingest.to_bronze(ingest.read_record_files(spark, landing), "s1")
    ingest.write_bronze_stream(stream, sink, checkpoint).awaitTermination()
    landed = spark.read.schema(schemas.BRONZE_SCHEMA).parquet(sink)
    expected = ingest.to_bronze(tables.read_topic_records(spark, sf0001), "s1")
    assert spark_rows(landed) == spark_rows(expected)
    assert landed.select("topic", "partition", "offset").distinct().count() == landed.count()


def test_encoded_events_parse_back_unchanged(spark, odd):
    silver = clean.clean_events(tables.read_raw_events(spark, odd))
    records = ingest.encode_events(silver).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id()
    ).withColumn("timestamp", F.current_timestamp())
    back = clean.clean_events(ingest.to_bronze(records, "x"))
    fields = [f.name for f in schemas.PAYLOAD_SCHEMA.fields]
    assert spark_rows(back, fields) == spark_rows(silver, fields)
