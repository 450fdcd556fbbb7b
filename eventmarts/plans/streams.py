"""Named streaming jobs over the topic table, each run to completion.

The topic table is read as a file stream of broker records and processed
with an available-now trigger. ``root`` is the folder that holds the stream's
tables and checkpoints; a job called again with the same folder and run id
goes on where it stopped. Without it a fresh folder under the shared
checkpoint folder is used. ``ingest_topic`` lands records from a live broker.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from eventmarts import schemas
from eventmarts.plans import maintain
from eventmarts.session import scratch_folder
from eventmarts.sources import tables
from eventmarts.streaming import ingest, pipeline

DEFAULT_STREAM_RUN_ID = "stream"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.read_record_files(spark, tables.table_path(tables_dir, "topic_records"))


def _land(records: DataFrame, run_id: str, root: str, **trigger):
    """Start landing records as bronze rows of a run; returns the stream and the run's folder."""
    sink = os.path.join(root, "raw_events", f"run_id={run_id}")
    checkpoint = os.path.join(root, "checkpoints", "raw_events", run_id)
    return ingest.write_bronze_stream(ingest.to_bronze(records, run_id), sink, checkpoint, **trigger), sink


def ingest_topic(spark: SparkSession, servers: str, run_id: str, root: str, topic: str = schemas.DEFAULT_TOPIC,
                 starting_offsets: str = "latest", fail_on_data_loss: bool = False, every: str = "10 seconds"):
    """Start a stream that lands a live topic under ``root``; the run id names where it resumes."""
    records = ingest.read_event_stream(spark, servers, topic, starting_offsets, fail_on_data_loss)
    return _land(records, run_id, root, processing_time=every)[0]


def bronze_stream_ingest(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_STREAM_RUN_ID,
                         root: str = None) -> DataFrame:
    """Land every topic record as a bronze row of ``run_id``."""
    query, sink = _land(_records(spark, tables_dir), run_id, root or scratch_folder(spark, "bronze-stream"))
    query.awaitTermination()
    return spark.read.schema(schemas.BRONZE_SCHEMA).parquet(sink)


def _maintained(spark, tables_dir, run_id, derived, name, root=None):
    work = root or scratch_folder(spark, name)
    stored = maintain.Tables(os.path.join(work, "tables"))
    query = pipeline.maintain_stream(
        _records(spark, tables_dir), run_id, stored, os.path.join(work, "checkpoints", name, run_id), derived
    )
    query.awaitTermination()
    return stored


def streaming_silver_ingest(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_STREAM_RUN_ID,
                            root: str = None) -> DataFrame:
    """Clean events of the topic kept current by a stream, late and redelivered records included."""
    stored = _maintained(spark, tables_dir, run_id, (), "stream-silver", root)
    return maintain.read_silver(spark, stored)


def streaming_hourly_event_counts(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_STREAM_RUN_ID,
                                  root: str = None) -> DataFrame:
    """Hourly event and user counts per event type, kept current by a stream."""
    stored = _maintained(spark, tables_dir, run_id, ("hourly",), "stream-hourly", root)
    return maintain.read_stored(spark, stored.hourly, maintain.HOURLY_SCHEMA)


def streaming_fraud_alerts(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_STREAM_RUN_ID,
                           root: str = None) -> DataFrame:
    """Fraud alerts kept current by a stream, revised when late purchases arrive."""
    stored = _maintained(spark, tables_dir, run_id, ("alerts",), "stream-alerts", root)
    return maintain.read_stored(spark, stored.alerts, schemas.ALERT_SCHEMA)


def streaming_funnel_counts(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_STREAM_RUN_ID,
                            root: str = None) -> DataFrame:
    """The daily funnel kept current by a stream."""
    stored = _maintained(spark, tables_dir, run_id, ("funnel",), "stream-funnel", root)
    return maintain.read_stored(spark, stored.funnel, schemas.FUNNEL_SCHEMA)


def streaming_session_windows(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_STREAM_RUN_ID,
                              root: str = None) -> DataFrame:
    """Per-session summaries kept current by a stream; late events merge sessions."""
    stored = _maintained(spark, tables_dir, run_id, ("sessions",), "stream-sessions", root)
    return maintain.read_sessions(spark, stored)
