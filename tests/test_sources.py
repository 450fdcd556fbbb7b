"""Layer storage, Kafka options and record decoding."""

import os
import tempfile

from eventmarts import schemas
from eventmarts.operators import clean, fraud
from eventmarts.sources import layers
from eventmarts.streaming import ingest
from tests.rows import bronze, event


def test_layers_round_trip_with_empty_mart_and_text_run_ids(spark):
    root = tempfile.mkdtemp(prefix="layers-test-")
    payloads = [event("a1", "u1", "2024-03-01T10:00:00+00:00", "view")]
    silver = clean.clean_events(bronze(spark, payloads, run_id="007"))
    alerts = fraud.fraud_alerts(silver)
    layers.write_layer(silver, root, "clean_events", run_ids=["007"])
    layers.write_layer(alerts, root, "mart_fraud_alerts", run_ids=["007"])
    back = layers.read_layer(spark, root, "clean_events", schemas.SILVER_SCHEMA)
    assert [r.run_id for r in back.collect()] == ["007"]
    assert back.schema == schemas.SILVER_SCHEMA
    empty = layers.read_layer(spark, root, "mart_fraud_alerts", schemas.ALERT_SCHEMA)
    assert empty.count() == 0 and empty.columns == [f.name for f in schemas.ALERT_SCHEMA.fields]
    missing = layers.read_layer(spark, root, "never_written", schemas.FUNNEL_SCHEMA)
    assert missing.count() == 0


def test_rewriting_a_run_drops_its_vanished_dates(spark):
    root = tempfile.mkdtemp(prefix="layers-test-")
    two_days = [event("a", "u1", "2024-03-01T10:00:00+00:00", "view"), event("b", "u1", "2024-03-02T10:00:00+00:00", "view")]
    one_day = [event("b", "u1", "2024-03-02T10:00:00+00:00", "view")]
    layers.write_layer(clean.clean_events(bronze(spark, two_days, run_id="r1")), root, "t", run_ids=["r1"])
    layers.write_layer(clean.clean_events(bronze(spark, two_days, run_id="r2")), root, "t", run_ids=["r2"])
    layers.write_layer(clean.clean_events(bronze(spark, one_day, run_id="r1")), root, "t", run_ids=["r1"])
    back = layers.read_layer(spark, root, "t", schemas.SILVER_SCHEMA)
    got = sorted((r.run_id, r.event_id) for r in back.collect())
    assert got == [("r1", "b"), ("r2", "a"), ("r2", "b")]


def test_kafka_options_default_to_newest_offsets_and_tolerate_loss():
    opts = ingest.kafka_source_options("broker:9092")
    assert opts["subscribe"] == "raw-events"
    assert opts["startingOffsets"] == "latest"
    assert opts["failOnDataLoss"] == "false"
    strict = ingest.kafka_source_options("b:1", "t", "earliest", True)
    assert (strict["startingOffsets"], strict["failOnDataLoss"]) == ("earliest", "true")


def test_records_decode_to_bronze_text(spark):
    rows = [(b"user_1", b'{"event_id": "x"}', "raw-events", 2, 7, None), (None, None, "raw-events", 2, 8, None)]
    records = spark.createDataFrame(rows, schemas.RECORD_SCHEMA)
    got = ingest.to_bronze(records, "run9").collect()
    assert [(r.run_id, r.message_key, r.raw_json, r.offset) for r in got] == [
        ("run9", "user_1", '{"event_id": "x"}', 7), ("run9", None, None, 8)
    ]


def test_single_file_can_be_read_as_a_stream(spark, sf0001):
    path = os.path.join(sf0001, "topic_records.parquet")
    stream = ingest.read_record_files(spark, path)
    assert stream.isStreaming
    assert ingest.exact_file_glob("/a/b/topic_records.parquet") == "/a/b/topic_records.parque[t]"


def test_preview_layer_orders_and_limits(spark):
    from eventmarts.operators import reports

    df = spark.createDataFrame([(i, f"r{i % 3}") for i in range(30)], "n int, run_id string")
    got = [r.n for r in reports.preview_layer(df, order_by=["n"], n=5).collect()]
    assert got == [0, 1, 2, 3, 4]
    assert reports.preview_layer(df, n=7).count() == 7


def test_a_large_day_is_written_as_several_files(spark, tmp_path):
    rows = spark.range(200_000).selectExpr("'r1' run_id", "date'2024-03-01' event_date", "sha2(cast(id as string), 256) text")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        layers.write_layer(rows, str(tmp_path), "events")
    finally:
        spark.conf.set(size, before)
    assert len(list(tmp_path.glob("events/run_id=r1/event_date=2024-03-01/*.parquet"))) > 2


def test_events_are_published_with_all_replicas_and_retries():
    assert ingest.kafka_sink_options("broker:9092", "events") == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "events", "kafka.acks": "all", "kafka.retries": "3"}
