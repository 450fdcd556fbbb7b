"""Daily step counts and step-to-step conversion.

Steps are counted independently: a buyer need not have viewed, so a rate can
exceed 100. A step without users has no row, and the step after it then has
no previous count; the previous step is never searched further back.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.functions.rates import pct_divide_first

FUNNEL_COLUMNS = [
    "step_name", "user_count", "prev_step_user_count", "conversion_rate_from_prev",
]


def step_index(step: Column, steps=schemas.STEPS) -> Column:
    """1-based position of a step in the funnel, 0 for an unknown name."""
    return F.array_position(F.array(*[F.lit(s) for s in steps]), step)


def step_order(step: Column, steps=schemas.STEPS) -> Column:
    """Sort key putting known steps in funnel order and unknown names last."""
    idx = step_index(step, steps)
    return F.when(idx > 0, idx).otherwise(F.lit(len(steps) + 1))


def funnel_step_users(events: DataFrame, group=("run_id", "event_date"), steps=schemas.STEPS) -> DataFrame:
    """Exact distinct users per group and step.

    One aggregate for all steps; Spark plans the distinct count in two phases
    keyed by (group, step, user), so a hot group is still spread by user.
    """
    return (
        events.where(F.col("event_type").isin(*steps))
        .groupBy(*group, F.col("event_type").alias("step_name"))
        .agg(F.count_distinct("user_id").alias("user_count"))
    )


def add_previous_step(
    step_counts: DataFrame,
    group=("run_id", "event_date"),
    count_col: str = "user_count",
    prev_col: str = "prev_step_user_count",
    steps=schemas.STEPS,
) -> DataFrame:
    """Add the count of the step just before, NULL when that step has no row."""
    idx = step_index(F.col("step_name"), steps)
    w = Window.partitionBy(*group).orderBy(idx).rangeBetween(-1, -1)
    return step_counts.withColumn(prev_col, F.max(count_col).over(w))


def funnel_conversion(step_users: DataFrame, group=("run_id", "event_date"), steps=schemas.STEPS) -> DataFrame:
    """Funnel mart rows: counts, the previous step's count and the rate."""
    with_prev = add_previous_step(step_users, group, steps=steps)
    return with_prev.select(
        *group, "step_name", F.col("user_count").cast("long").alias("user_count"),
        F.col("prev_step_user_count").cast("long").alias("prev_step_user_count"),
        pct_divide_first(F.col("user_count"), F.col("prev_step_user_count")).alias(
            "conversion_rate_from_prev"
        ),
    )


def funnel_mart(events: DataFrame, group=("run_id", "event_date"), steps=schemas.STEPS) -> DataFrame:
    return funnel_conversion(funnel_step_users(events, group, steps), group, steps)
