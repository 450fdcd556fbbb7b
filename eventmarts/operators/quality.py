"""Data-health views of landed messages: rejects, duplicates, gaps, lateness, skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.functions.time import seconds_between, utc_date
from eventmarts.operators import clean
from eventmarts.operators.sequence import previous_in_order

# Offsets are split into blocks of this many positions for the gap scan.
OFFSET_BLOCK = 1 << 20


def data_quality_summary(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Landed, distinct, invalid, valid, clean and duplicate rows per run and arrival day."""
    parsed = clean.parse_events(bronze)
    arrival = utc_date(F.col("kafka_timestamp")).alias("arrival_date")
    landed = parsed.groupBy("run_id", arrival).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("topic", "partition", "offset").alias("distinct_messages"),
        F.count(F.when(~clean.is_valid(), 1)).alias("invalid_rows"),
    )
    kept = silver.groupBy(
        "run_id", utc_date(F.col("kafka_timestamp")).alias("arrival_date")
    ).agg(F.count(F.lit(1)).alias("_clean"))
    joined = landed.join(kept, ["run_id", "arrival_date"], "left")
    clean_rows = F.coalesce(F.col("_clean"), F.lit(0)).cast("long")
    valid = F.col("landed_rows") - F.col("invalid_rows")
    return joined.select(
        "run_id", "arrival_date", "landed_rows", "distinct_messages", "invalid_rows",
        valid.alias("valid_rows"), clean_rows.alias("clean_rows"),
        (valid - clean_rows).alias("duplicate_rows"),
    )


def duplicate_delivery_report(bronze: DataFrame) -> DataFrame:
    """Events with more than one valid copy in a run, and the copy that wins."""
    valid = clean.filter_valid_events(clean.parse_events(bronze))
    return (
        valid.groupBy("run_id", "event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("kafka_partition", "kafka_offset").alias("distinct_offsets"),
            # Hashes, so that the shuffle does not carry whole payloads.
            F.count_distinct(F.sha2("raw_json", 256)).alias("distinct_payloads"),
            F.min("kafka_timestamp").alias("first_kafka_timestamp"),
            F.max("kafka_timestamp").alias("last_kafka_timestamp"),
            F.max(F.struct(*clean.winner_order())).alias("_win"),
        )
        .where(F.col("copies") > 1)
        .select(
            "run_id", "event_id", "copies", "distinct_offsets", "distinct_payloads",
            "first_kafka_timestamp", "last_kafka_timestamp",
            F.col("_win.kafka_offset").alias("winning_offset"),
        )
    )


def offset_gap_audit(bronze: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets between present ones, per run and partition.

    Present offsets are reduced to one row each first; the ordered scan is
    then split into offset blocks so one busy partition is not one task.
    """
    keys = ["run_id", "topic", "partition"]
    present = bronze.groupBy(*keys, "offset").agg(F.max("kafka_timestamp").alias("ts"))
    with_prev = previous_in_order(
        present, keys, ["offset"], ["offset", "ts"],
        segment=F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)),
    )
    return with_prev.where(F.col("offset") - F.col("prev_offset") > 1).select(
        *keys,
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing_count"),
        F.col("prev_ts").alias("before_timestamp"),
    )


def late_event_report(silver: DataFrame, grace_hours: float = 0) -> DataFrame:
    """Clean events that arrived after their event day closed (plus a grace period)."""
    close_us = (F.unix_date(F.col("event_date")) + 1).cast("long") * F.lit(86_400_000_000) + F.lit(
        int(grace_hours * 3_600_000_000)
    )
    late = F.unix_micros(F.col("kafka_timestamp")) >= close_us
    return (
        silver.groupBy("run_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(late, 1)).alias("late_events"),
            F.max(seconds_between(F.col("kafka_timestamp"), F.col("event_time"))).alias("max_delay_sec"),
        )
        .withColumn("late_share", F.col("late_events") / F.col("events"))
    )


def partition_skew_report(bronze: DataFrame) -> DataFrame:
    """Rows per topic partition and how much its busiest key dominates it."""
    keys = ["run_id", "partition"]
    per_key = bronze.groupBy(*keys, "message_key").agg(F.count(F.lit(1)).alias("n"))
    per_partition = per_key.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("messages"),
        F.count("message_key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("message_key").isNull(), F.col("n"))), F.lit(0)).cast("long").alias(
            "null_key_messages"
        ),
        # Most rows first, then the smallest key text.
        F.min_by(
            F.struct("message_key", "n"),
            F.when(F.col("message_key").isNotNull(), F.struct((-F.col("n")).alias("neg"), "message_key")),
        ).alias("_top"),
    )
    run_rows = F.sum("messages").over(Window.partitionBy("run_id"))
    top_n = F.coalesce(F.col("_top.n"), F.lit(0)).cast("long")
    return per_partition.select(
        "run_id", "partition", "messages",
        (F.col("messages") / run_rows).alias("partition_share"),
        "distinct_keys", "null_key_messages",
        F.col("_top.message_key").alias("top_key"),
        top_n.alias("top_key_messages"),
        (top_n / F.col("messages")).alias("top_key_share"),
    )


def run_inventory(registry: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Every run in the registry or the landed messages, with what it landed and cleaned."""
    landed = bronze.groupBy("run_id").agg(F.count(F.lit(1)).alias("_landed"))
    cleaned = silver.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_clean"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
    )
    reg = registry.select(
        "run_id", "status", "created_at", "in_report", F.lit(True).alias("_registered")
    )
    joined = reg.join(landed, "run_id", "full").join(cleaned, "run_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "run_id", F.coalesce(F.col("_registered"), F.lit(False)).alias("registered"),
        "status", "created_at", "in_report",
        F.coalesce(F.col("_landed"), zero).alias("landed_rows"),
        F.coalesce(F.col("_clean"), zero).alias("clean_rows"),
        "first_event_date", "last_event_date",
    )
