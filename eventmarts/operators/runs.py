"""Comparing runs: snapshot labels, stacked marts and run-to-run deltas.

A snapshot date is a label, not an event date: the allowed runs, sorted by
id as text, get consecutive dates from a start date so that a dashboard can
plot them as a trend.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.operators.funnel import step_order
from eventmarts.operators.reports import rank_risky_users, rule_summary, user_risk_scores

DEFAULT_START_DATE = date(2026, 4, 20)


class NoRunsError(ValueError):
    """Raised when a report has no run (or no mart rows) to show."""


def run_snapshots(registry: DataFrame, bronze: DataFrame, start_date=DEFAULT_START_DATE, include=None) -> DataFrame:
    """``run_id, snapshot_date`` for every allowed run that exists.

    Runs exist when the registry or the landed messages name them. The
    allow-list defaults to registered runs marked ``in_report``. The ordering
    window sees one row per run, a few thousand at most.
    """
    known = registry.select("run_id").union(bronze.select("run_id")).distinct()
    if include is None:
        allowed = registry.where(F.col("in_report")).select("run_id").distinct()
    else:
        allowed = known.sparkSession.createDataFrame([(r,) for r in include], "run_id string")
    chosen = known.join(allowed, "run_id", "left_semi")
    pos = F.row_number().over(Window.orderBy("run_id")) - 1
    return chosen.select(
        "run_id", F.date_add(F.lit(start_date).cast("date"), pos.cast("int")).alias("snapshot_date")
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise NoRunsError(f"no {what}")
    return df


def union_runs(mart: DataFrame, mapping: DataFrame) -> DataFrame:
    """Mart rows of mapped runs with their snapshot date (runs without rows add none)."""
    return mart.join(mapping, "run_id")


def funnel_trend(funnel: DataFrame, mapping: DataFrame) -> DataFrame:
    tagged = union_runs(funnel, mapping)
    return tagged.select(
        "run_id", "snapshot_date", "event_date", "step_name", "user_count",
        "prev_step_user_count", "conversion_rate_from_prev",
    ).orderBy("snapshot_date", "run_id", step_order(F.col("step_name")), "event_date")


def rule_trend(alerts: DataFrame, mapping: DataFrame) -> DataFrame:
    summary = rule_summary(union_runs(alerts, mapping), keys=("run_id", "snapshot_date", "event_date"))
    return summary.select(
        "run_id", "snapshot_date", "event_date", "rule_name", "alert_count", "purchase_events",
        "users", "total_amount",
    ).orderBy("snapshot_date", "run_id", F.col("alert_count").desc(), "rule_name", "event_date")


def top_users_by_run(alerts: DataFrame, mapping: DataFrame, k: int = 5) -> DataFrame:
    """Daily user scores ranked within the whole run; a user may appear per date."""
    scores = user_risk_scores(union_runs(alerts, mapping), keys=("run_id", "snapshot_date", "event_date"))
    ranked = rank_risky_users(scores, k, keys=("run_id",))
    return ranked.select(
        "run_id", "snapshot_date", "event_date", "risk_rank", "user_id", "alert_count",
        "rule_diversity", "severity_score", "total_amount",
    ).orderBy("snapshot_date", "run_id", "risk_rank", "user_id", "event_date")


def _with_previous_run(mapping: DataFrame) -> DataFrame:
    w = Window.orderBy("snapshot_date", "run_id")
    return mapping.withColumn("prev_run_id", F.lag("run_id").over(w))


def rule_trend_delta(alerts: DataFrame, mapping: DataFrame, rules=schemas.RULE_NAMES) -> DataFrame:
    counts = alerts.groupBy("run_id", "rule_name").agg(F.count(F.lit(1)).alias("_n"))
    grid = _with_previous_run(mapping).withColumn(
        "rule_name", F.explode(F.array(*[F.lit(r) for r in rules]))
    )
    cur = grid.join(counts, ["run_id", "rule_name"], "left")
    prev = counts.select(
        F.col("run_id").alias("prev_run_id"), "rule_name", F.col("_n").alias("_prev_n")
    )
    joined = cur.join(prev, ["prev_run_id", "rule_name"], "left")
    alert_count = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    prev_count = F.when(
        F.col("prev_run_id").isNotNull(), F.coalesce(F.col("_prev_n"), F.lit(0)).cast("long")
    )
    delta = alert_count - prev_count
    return joined.select(
        "run_id", "snapshot_date", "rule_name", alert_count.alias("alert_count"),
        prev_count.alias("prev_alert_count"), delta.alias("delta"),
        F.round(F.try_divide(delta.cast("double") * 100.0, prev_count.cast("double")), 2).alias("pct_change"),
    )


def funnel_run_delta(funnel: DataFrame, mapping: DataFrame) -> DataFrame:
    per_step = (
        funnel.where(F.col("conversion_rate_from_prev").isNotNull())
        .groupBy("run_id", "step_name")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("conversion_rate_from_prev").alias("avg_conversion"),
        )
    )
    cur = _with_previous_run(mapping).join(per_step, "run_id")
    prev = per_step.select(
        F.col("run_id").alias("prev_run_id"), "step_name",
        F.col("avg_conversion").alias("prev_avg_conversion"),
    )
    joined = cur.join(prev, ["prev_run_id", "step_name"], "left")
    return joined.select(
        "run_id", "snapshot_date", "step_name", "days", "avg_conversion", "prev_avg_conversion",
        (F.col("avg_conversion") - F.col("prev_avg_conversion")).alias("delta"),
    )
