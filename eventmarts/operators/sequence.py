"""Ordered per-key scans that stay parallel when one key is hot.

A window partitioned by user puts all of a user's rows in one task. One bot
account can send a large share of all events, so these helpers split each
key's history into time segments (the UTC hour by default), run the window
per (key, segment) and stitch the segments together through a small table of
per-segment summaries. The result equals the plain window over the key.

Each helper reads its input twice (rows and segment summaries), so pass a
stored or checkpointed DataFrame when the input is expensive to compute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEGMENT_SECONDS = 3600


def time_segment(ts: Column, seconds: int = DEFAULT_SEGMENT_SECONDS) -> Column:
    """Segment number of a timestamp; monotone in time."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def previous_in_order(
    df: DataFrame,
    keys,
    order,
    carry,
    time_col: str = "event_time",
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
    prefix: str = "prev_",
    segment: Column = None,
) -> DataFrame:
    """Add ``<prefix><c>`` for each carry column: its value on the row just before.

    Segments are ``segment`` when given, else time buckets of ``time_col``;
    either way they must not decrease along ``order``. Rows keep their
    columns; the first row of a key gets NULLs.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    cols = df.columns
    seg = "_seg"
    if segment is None:
        segment = time_segment(F.col(time_col), segment_seconds)
    staged = df.withColumn(seg, segment)
    w = Window.partitionBy(*keys, seg).orderBy(*order)
    local = staged.select(
        "*",
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry],
        (F.row_number().over(w) == 1).alias("_seg_first"),
    )
    tails = staged.groupBy(*keys, seg).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_tail")
    )
    before = tails.select(
        *keys, seg, F.lag("_tail").over(Window.partitionBy(*keys).orderBy(seg)).alias("_before")
    )
    joined = local.join(before, [*keys, seg], "left")
    return joined.select(
        *cols,
        *[
            F.when(F.col("_seg_first"), F.col("_before")[c]).otherwise(F.col(f"_lag_{c}")).alias(
                f"{prefix}{c}"
            )
            for c in carry
        ],
    )


def running_counts(
    df: DataFrame,
    keys,
    order,
    flags: dict,
    time_col: str = "event_time",
    segment_seconds: int = DEFAULT_SEGMENT_SECONDS,
    kind: str = "long",
    segment: Column = None,
) -> DataFrame:
    """For each ``out: flag`` pair add ``out``: rows up to and including this
    one (in ``order`` within ``keys``) whose ``flag`` column is true.

    With ``kind`` "double" the columns may hold numbers, which are summed.
    ``segment`` is as in ``previous_in_order``.
    """
    keys, order = list(keys), list(order)
    cols = df.columns
    seg = "_seg"
    if segment is None:
        segment = time_segment(F.col(time_col), segment_seconds)
    staged = df.withColumn(seg, segment)
    w = Window.partitionBy(*keys, seg).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.select(
        "*", *[F.sum(F.col(f).cast(kind)).over(w).alias(f"_within_{o}") for o, f in flags.items()]
    )
    totals = staged.groupBy(*keys, seg).agg(
        *[F.sum(F.col(f).cast(kind)).alias(f"_total_{o}") for o, f in flags.items()]
    )
    w_keys = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, seg,
        *[F.coalesce(F.sum(f"_total_{o}").over(w_keys), F.lit(0)).alias(f"_offset_{o}") for o in flags],
    )
    return local.join(offsets, [*keys, seg], "left").select(
        *cols, *[(F.col(f"_offset_{o}") + F.col(f"_within_{o}")).alias(o) for o in flags]
    )
