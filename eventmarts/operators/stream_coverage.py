"""Which records of a topic a stream skipped or read more than once, told from its commit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.operators.sequence import previous_in_order, running_counts
from eventmarts.operators.stream_latency import PLACE, merged_ranges

#: Offsets are worked on in segments of this many, so that a partition is spread over many tasks.
SEGMENT = 1 << 16


def stream_coverage_audit(records: DataFrame, commits: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """Longest stretches of neighbouring records that were not read exactly once.

    Each range of a batch opens at its first offset and closes after its last
    one. Along a partition, the ranges open at a record tell how often it was
    read. ``pending`` stretches lie behind all that was read.
    """
    ranges = merged_ranges(commits)
    edges = ranges.select(*PLACE, F.inline(F.array(
        F.struct(F.col("first_offset").alias("offset"), F.lit(1).alias("opened")),
        F.struct((F.col("last_offset") + 1).alias("offset"), F.lit(-1).alias("opened")))))
    # Edges stand before a record of the same offset.
    edges = edges.groupBy(*PLACE, "offset").agg(F.sum("opened").alias("opened")).withColumn("_record", F.lit(0))
    rows = edges.unionByName(records.select(*PLACE, "offset", F.lit(0).cast("long").alias("opened"), F.lit(1).alias("_record")))
    order, number = ["offset", "_record"], F.floor(F.col("offset") / segment)
    read = running_counts(rows, PLACE, order, {"times_read": "opened"}, segment=number).where("_record = 1")
    read = previous_in_order(read.select(*PLACE, "offset", "times_read"), PLACE, ["offset"], ["times_read"], segment=number)
    turns = read.withColumn("_turn", F.coalesce(F.col("times_read") != F.col("prev_times_read"), F.lit(True)))
    numbered = running_counts(turns, PLACE, ["offset"], {"stretch": "_turn"}, segment=number)
    stretches = numbered.groupBy(*PLACE, "stretch").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("records"),
        F.max("times_read").alias("times_read"))
    last = numbered.groupBy(*PLACE).agg(F.max("stretch").alias("_last"))
    return stretches.where("times_read <> 1").join(last, PLACE).select(
        *PLACE, "first_offset", "last_offset", "records", "times_read",
        ((F.col("times_read") == 0) & (F.col("stretch") == F.col("_last"))).alias("pending"))
