"""Bounded-error aggregates for very large event volumes.

Distinct counts use HyperLogLog++ and quantiles use Spark's approximate
percentile sketch; both merge partial states, so a hot group is reduced on
every partition before the shuffle and the state per group stays small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.functions.time import seconds_between

# Relative standard deviation of the distinct-count sketch (1 %: 16 K registers).
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_funnel_step_users(events: DataFrame, steps=schemas.STEPS, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        events.where(F.col("event_type").isin(*steps))
        .groupBy("run_id", "event_date", F.col("event_type").alias("step_name"))
        .agg(
            F.approx_count_distinct("user_id", rsd).alias("approx_user_count"),
            F.count(F.lit(1)).alias("exact_events"),
        )
    )


def _quantiles(value, qs, accuracy):
    sketch = F.percentile_approx(value, list(qs), accuracy)
    return [sketch[i] for i in range(len(qs))]


def approx_ingest_latency_quantiles(events: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    delay = seconds_between(F.col("kafka_timestamp"), F.col("event_time"))
    staged = events.select("run_id", "event_date", delay.alias("delay_sec"))
    p50, p95, p99 = _quantiles(F.col("delay_sec"), (0.5, 0.95, 0.99), accuracy)
    return staged.groupBy("run_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        p50.alias("p50_delay_sec"), p95.alias("p95_delay_sec"), p99.alias("p99_delay_sec"),
        F.max("delay_sec").alias("max_delay_sec"),
    )


def approx_purchase_amount_quantiles(events: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    paid = events.where((F.col("event_type") == "purchase") & F.col("amount").isNotNull())
    p50, p90, p99 = _quantiles(F.col("amount"), (0.5, 0.9, 0.99), accuracy)
    return paid.groupBy("run_id", "event_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min("amount").alias("min_amount"),
        p50.alias("p50_amount"), p90.alias("p90_amount"), p99.alias("p99_amount"),
        F.max("amount").alias("max_amount"),
    )


def approx_heavy_users(events: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Users with at least ``phi`` of their run's clean events.

    Per-user counts are exact: partial aggregation shrinks every partition
    to one row per user before the shuffle, so the cost is one shuffle of
    distinct users, and the estimate error is zero (inside the ``eps`` bound).
    """
    per_user = events.groupBy("run_id", "user_id").agg(F.count(F.lit(1)).alias("est_events"))
    totals = events.groupBy("run_id").agg(F.count(F.lit(1)).alias("run_events"))
    return (
        per_user.join(totals, "run_id")
        .where(F.col("est_events") >= F.lit(phi) * F.col("run_events"))
        .select("run_id", "user_id", "est_events", "run_events")
    )
