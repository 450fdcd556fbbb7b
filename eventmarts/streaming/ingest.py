"""Broker record streams and the bronze landing sink.

The production source is Kafka (``read_event_stream``). Where no broker is
reachable, a folder of Parquet files with the broker's record schema is read
as a file stream instead (``read_record_files``); everything downstream is
the same streaming DataFrame.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmarts import schemas


def kafka_source_options(servers: str, topic: str = schemas.DEFAULT_TOPIC,
                         starting_offsets: str = "latest", fail_on_data_loss: bool = False) -> dict:
    """Options of the Kafka source; a new run starts at the newest offset by default."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }


def read_event_stream(spark: SparkSession, servers: str, topic: str = schemas.DEFAULT_TOPIC,
                      starting_offsets: str = "latest", fail_on_data_loss: bool = False) -> DataFrame:
    """Subscribe to one topic (needs the spark-sql-kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_source_options(servers, topic, starting_offsets, fail_on_data_loss).items():
        reader = reader.option(k, v)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def exact_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a single file can be a stream source."""
    head, tail = os.path.split(path.rstrip("/"))
    return os.path.join(head, tail[:-1] + "[" + tail[-1] + "]")


def read_record_files(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """A stream of broker records from Parquet files (a folder, a glob or one file)."""
    reader = spark.readStream.schema(schemas.RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        path = exact_file_glob(path)
    return reader.parquet(path)


def to_bronze(records: DataFrame, run_id: str) -> DataFrame:
    """Broker records as bronze rows of one run: decoded, nothing parsed or dropped."""
    return records.select(
        F.lit(run_id).alias("run_id"),
        "topic", "partition", "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("raw_json"),
    )


def write_bronze_stream(bronze: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                        processing_time: str = None) -> StreamingQuery:
    """Append micro-batches to the run's bronze folder; resumes from ``checkpoint``.

    The file sink commits each batch in its own log, so a restart on the same
    checkpoint neither loses nor repeats a record.
    """
    writer = bronze.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def encode_events(events: DataFrame, topic: str = schemas.DEFAULT_TOPIC) -> DataFrame:
    """Clean events as keyed broker records: key is the user id, value the JSON payload.

    NULL fields are written as null and the time as ISO-8601 UTC with six
    fraction digits, so the payload parses back to the same nine fields.
    """
    from eventmarts.functions.time import utc_text

    us = F.pmod(F.unix_micros("event_time"), F.lit(1_000_000))
    iso = F.concat(
        F.regexp_replace(F.substring(utc_text(F.col("event_time")), 1, 19), " ", "T"),
        F.lit("."), F.lpad(us.cast("string"), 6, "0"), F.lit("+00:00"),
    )
    payload = F.struct(
        "event_id", iso.alias("event_time"), "event_type", "user_id", "session_id", "product_id",
        "search_query", "amount", "country",
    )
    return events.select(
        F.encode(F.col("user_id"), "UTF-8").alias("key"),
        F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def kafka_sink_options(servers: str, topic: str = schemas.DEFAULT_TOPIC) -> dict:
    """Options of the Kafka sink: acknowledged by all replicas, up to 3 retries."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all", "kafka.retries": "3"}


def publish_events(records: DataFrame, servers: str, topic: str = schemas.DEFAULT_TOPIC) -> None:
    """Publish keyed records to the topic (needs the spark-sql-kafka connector on the classpath)."""
    records.select("key", "value").write.format("kafka").options(**kafka_sink_options(servers, topic)).save()
