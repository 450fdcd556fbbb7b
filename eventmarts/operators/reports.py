"""Reports on each run's marts: latest-day views, coverage and inspection.

"Latest" is per run and depends on the report: the funnel uses its latest
funnel date, alert reports the latest date with an alert, purchase reports
the latest date with a purchase. Per-run maxima are computed as a small
aggregate (one row per run) and joined back, so a run with most of the data
is never gathered into one task; per-run top-n uses a ranking window whose
limit Spark applies before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.functions.rates import pct_multiply_first
from eventmarts.operators.fraud import purchase_history, purchases
from eventmarts.operators.funnel import step_order


def latest_partition(df: DataFrame, anchor: DataFrame = None, as_of=None, date_col="event_date") -> DataFrame:
    """Rows of ``df`` on each run's chosen date.

    The date is ``as_of`` when given, else the run's latest ``date_col`` in
    ``anchor`` (default ``df``).
    """
    if as_of is not None:
        return df.where(F.col(date_col) == F.lit(as_of).cast("date"))
    anchor = df if anchor is None else anchor
    latest = anchor.groupBy("run_id").agg(F.max(date_col).alias("_latest"))
    return (
        df.join(latest, "run_id")
        .where(F.col(date_col) == F.col("_latest"))
        .drop("_latest")
    )


def top_n_per_run(df: DataFrame, order, n: int, rank_col: str = None, rank_fn=F.row_number, keys=("run_id",)) -> DataFrame:
    """First ``n`` rows of each run in ``order`` (ties broken by the order only)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, rank_fn().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


# Funnel ----------------------------------------------------------------------

def latest_funnel_report(funnel: DataFrame, as_of=None) -> DataFrame:
    rows = latest_partition(funnel, as_of=as_of)
    return rows.orderBy("run_id", step_order(F.col("step_name")), "step_name").select(
        [f.name for f in schemas.FUNNEL_SCHEMA.fields]
    )


def funnel_mart_preview(funnel: DataFrame, n: int = 50) -> DataFrame:
    counts = funnel.groupBy("run_id").agg(F.count(F.lit(1)).alias("mart_rows"))
    first = top_n_per_run(funnel, [F.col("event_date"), F.col("step_name")], n)
    return first.join(counts, "run_id").orderBy("run_id", "event_date", "step_name")


# Alerts ----------------------------------------------------------------------

def rule_measures(with_amount: bool = True) -> list:
    measures = [
        F.count(F.lit(1)).alias("alert_count"),
        F.count_distinct("event_id").alias("purchase_events"),
        F.count_distinct("user_id").alias("users"),
    ]
    if with_amount:
        measures.append(F.round(F.sum(F.coalesce(F.col("amount"), F.lit(0.0))), 2).alias("total_amount"))
    return measures


def rule_summary(alerts: DataFrame, keys=("run_id", "event_date"), with_amount: bool = True) -> DataFrame:
    """Per key and rule: alerts, distinct purchases, distinct users, amount."""
    return alerts.groupBy(*keys, "rule_name").agg(*rule_measures(with_amount))


def latest_rule_summary(alerts: DataFrame, as_of=None, with_amount: bool = True) -> DataFrame:
    latest = latest_partition(alerts, as_of=as_of)
    return rule_summary(latest, with_amount=with_amount).orderBy(
        "run_id", F.col("alert_count").desc(), "rule_name"
    )


def latest_rule_volume(alerts: DataFrame, as_of=None) -> DataFrame:
    return latest_rule_summary(alerts, as_of=as_of, with_amount=False)


def user_risk_scores(alerts: DataFrame, keys=("run_id", "event_date")) -> DataFrame:
    """Per key and user: alerts, distinct rules, severity score, alerted amount.

    The amount sums alert rows, so a purchase firing three rules counts three
    times; it is rounded before any ranking.
    """
    return alerts.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_distinct("rule_name").alias("rule_diversity"),
        F.sum(F.when(F.col("severity") == "high", 2).otherwise(1)).cast("long").alias("severity_score"),
        F.round(F.sum(F.coalesce(F.col("amount"), F.lit(0.0))), 2).alias("total_amount"),
    )


def risk_order() -> list:
    return [F.col("severity_score").desc(), F.col("alert_count").desc(), F.col("total_amount").desc()]


def rank_risky_users(scores: DataFrame, k: int = 5, keys=("run_id", "event_date")) -> DataFrame:
    """Dense rank by score, alerts and amount (user id is not a key); keep rank <= k."""
    ranked = top_n_per_run(scores, risk_order(), k, rank_col="risk_rank", rank_fn=F.dense_rank, keys=keys)
    return ranked.withColumn("risk_rank", F.col("risk_rank").cast("long"))


def latest_top_suspicious_users(alerts: DataFrame, k: int = 5, as_of=None) -> DataFrame:
    scores = user_risk_scores(latest_partition(alerts, as_of=as_of))
    return rank_risky_users(scores, k).select(
        "run_id", "event_date", "risk_rank", "user_id", "alert_count", "rule_diversity",
        "severity_score", "total_amount",
    ).orderBy("run_id", "risk_rank", "user_id")


def alert_mart_preview(alerts: DataFrame, n: int = 50) -> DataFrame:
    counts = alerts.groupBy("run_id").agg(F.count(F.lit(1)).alias("mart_rows"))
    order = [F.col(c) for c in ("event_date", "event_time", "event_id", "rule_name")]
    first = top_n_per_run(alerts.drop("detected_at"), order, n)
    return first.join(counts, "run_id").orderBy("run_id", *order)


# Purchases against alerts ----------------------------------------------------

def alert_coverage(events: DataFrame, alerts: DataFrame, as_of=None) -> DataFrame:
    """Purchases and alerts of each run's latest purchase day, with two rates."""
    bought = purchases(events)
    day = latest_partition(bought, as_of=as_of)
    purchase_side = day.groupBy("run_id", "event_date").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.count_distinct("user_id").alias("purchase_users"),
        F.round(F.sum("amount"), 2).alias("total_purchase_amount"),
    )
    alert_side = alerts.groupBy("run_id", "event_date").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_distinct("event_id").alias("alerted_purchase_count"),
        F.count_distinct("user_id").alias("alerted_users"),
    )
    joined = purchase_side.join(alert_side, ["run_id", "event_date"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "run_id", "event_date", "purchase_count", "purchase_users", "total_purchase_amount",
        F.coalesce("alert_count", zero).alias("alert_count"),
        F.coalesce("alerted_purchase_count", zero).alias("alerted_purchase_count"),
        F.coalesce("alerted_users", zero).alias("alerted_users"),
        pct_multiply_first(F.coalesce("alert_count", zero), F.col("purchase_count")).alias(
            "alert_per_purchase_pct"
        ),
        pct_multiply_first(F.coalesce("alerted_purchase_count", zero), F.col("purchase_count")).alias(
            "alerted_purchase_pct"
        ),
    )


def country_change_trace(events: DataFrame, limit: int = 20, as_of=None) -> DataFrame:
    """Latest-day purchases whose country differs from the previous purchase.

    The previous purchase is found over all dates before the date filter.
    """
    history = purchase_history(events)
    bought = purchases(events)
    day = latest_partition(history, anchor=bought, as_of=as_of)
    changed = day.where(
        F.col("prev_country").isNotNull() & F.col("country").isNotNull()
        & (F.col("prev_country") != F.col("country"))
    )
    order = [F.col("user_id"), F.col("event_time"), F.col("event_id")]
    return top_n_per_run(changed, order, limit).select(
        "run_id", "event_date", "event_time", "user_id", "session_id", "prev_country",
        F.col("country").alias("current_country"), "amount",
    ).orderBy("run_id", "user_id", "event_time")


# Inspection --------------------------------------------------------------------

def bronze_tail(bronze: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("kafka_timestamp").desc(), F.col("offset").desc(), F.col("partition").desc()]
    return top_n_per_run(bronze, order, n).select([f.name for f in schemas.BRONZE_SCHEMA.fields])


def silver_preview(events: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` clean events of each run by event time, with the run's row count."""
    counts = events.groupBy("run_id").agg(F.count(F.lit(1)).alias("run_clean_rows"))
    first = top_n_per_run(events, [F.col("event_time"), F.col("event_id")], n)
    return first.join(counts, "run_id").orderBy("run_id", "event_time", "event_id")


def silver_row_counts(events: DataFrame) -> DataFrame:
    """Clean rows per run and date, with the run total beside each."""
    per_day = events.groupBy("run_id", "event_date").agg(F.count(F.lit(1)).alias("clean_rows"))
    totals = per_day.groupBy("run_id").agg(F.sum("clean_rows").cast("long").alias("run_clean_rows"))
    return per_day.join(totals, "run_id").select("run_id", "event_date", "clean_rows", "run_clean_rows")


def preview_layer(df: DataFrame, order_by=(), n: int = 20) -> DataFrame:
    """First ``n`` rows of a layer in the given order (unordered when none)."""
    out = df.orderBy(*order_by) if order_by else df
    return out.limit(n)
