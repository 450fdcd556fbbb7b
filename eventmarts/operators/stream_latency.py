"""How long records waited before a stream's micro-batch had them in its table.

The commit log gives each batch a range of offsets per topic partition, and
ranges of different batches may overlap. Offsets are dealt to bins about as
wide as a usual range. Bins that a range covers whole are summed up once for
all ranges; only the bins at its ends are compared record by record.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["topic", "partition"]
_WIDE = "decimal(30,0)"


def merged_ranges(commits: DataFrame) -> DataFrame:
    """The offsets each batch read, as ranges that do not overlap within a batch."""
    before = Window.partitionBy("batch_id", *PLACE).orderBy("first_offset", "last_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    so_far = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = commits.where("first_offset <= last_offset").withColumn(
        "_new", F.coalesce(F.col("first_offset") > F.max("last_offset").over(before), F.lit(True)).cast("int"))
    return starts.withColumn("_range", F.sum("_new").over(so_far)).groupBy("batch_id", *PLACE, "_range").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("_range")


def bin_width(ranges: DataFrame) -> int:
    """A power of two near the median length of a range."""
    median = ranges.agg(F.percentile_approx(F.col("last_offset") - F.col("first_offset") + 1, 0.5)).first()[0]
    return 1 << max(4, int(median or 1).bit_length())


def stream_latency_report(records: DataFrame, commits: DataFrame, width: int = None) -> DataFrame:
    """Records per micro-batch and their delay from broker to clean table.

    ``records`` are topic records, ``commits`` the stream's commit log. A
    record read again after a restart counts in every batch that read it.
    """
    ranges = merged_ranges(commits)
    width = width or bin_width(ranges)
    # A range may name offsets far beyond the topic's own; only bins with records matter.
    held = records.groupBy(*PLACE).agg(F.min("offset").alias("_least"), F.max("offset").alias("_most"))
    ranges = ranges.join(held, PLACE).where("first_offset <= _most and last_offset >= _least")
    first, last = F.greatest("first_offset", "_least"), F.least("last_offset", "_most")
    binned = ranges.withColumn("bin", F.explode(F.sequence(F.floor(first / width), F.floor(last / width))))
    whole = (F.col("first_offset") <= F.col("bin") * width) & (F.col("last_offset") >= (F.col("bin") + 1) * width - 1)
    times = records.select(*PLACE, F.floor(F.col("offset") / width).alias("bin"), "offset",
                           F.unix_micros("timestamp").alias("time"))
    sums = times.groupBy(*PLACE, "bin").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("time").cast(_WIDE)).alias("time_sum"), F.min("time").alias("earliest"))
    covered = binned.where(whole).join(sums, [*PLACE, "bin"]).select("batch_id", "records", "time_sum", "earliest")
    ends = binned.where(~whole).join(times, [*PLACE, "bin"]).where("offset between first_offset and last_offset")
    ends = ends.select("batch_id", F.lit(1).cast("long").alias("records"), F.col("time").cast(_WIDE).alias("time_sum"),
                       F.col("time").alias("earliest"))
    read = covered.unionByName(ends).groupBy("batch_id").agg(
        F.sum("records").alias("records"), F.sum("time_sum").alias("time_sum"), F.min("earliest").alias("earliest"))
    batches = commits.groupBy("batch_id").agg(F.max("committed_at").alias("committed_at"))
    committed = F.unix_micros("committed_at")
    waited = committed.cast(_WIDE) * F.col("records").cast("decimal(20,0)") - F.col("time_sum")
    return batches.join(read, "batch_id", "left").select(
        "batch_id", "committed_at", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        (waited.cast("double") / F.col("records") / 1e6).alias("avg_delay_sec"),
        ((committed - F.col("earliest")) / 1e6).alias("max_delay_sec"))
