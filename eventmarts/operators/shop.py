"""Shop analytics over clean events: daily figures, products, users, search."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.functions.text import with_terms
from eventmarts.functions.time import seconds_between
from eventmarts.operators.fraud import purchase_history
from eventmarts.operators.reports import top_n_per_run

DAY = ("run_id", "event_date")


def _is(t: str) -> Column:
    return F.col("event_type") == t


def daily_shop_kpis(events: DataFrame) -> DataFrame:
    purchase = _is("purchase")
    agg = events.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.when(purchase, 1)).alias("purchases"),
        F.count_distinct(F.when(purchase, F.col("user_id"))).alias("buyers"),
        F.sum(F.when(purchase, F.col("amount"))).alias("_revenue"),
        F.count(F.when(purchase & F.col("amount").isNull(), 1)).alias("purchases_without_amount"),
    )
    paid = F.col("purchases") - F.col("purchases_without_amount")
    return agg.select(
        *DAY, "events", "active_users", "purchases", "buyers",
        F.round("_revenue", 2).alias("revenue"), "purchases_without_amount",
        F.round(F.try_divide(F.col("_revenue"), paid.cast("double")), 2).alias("avg_order_value"),
    )


def daily_user_activity(events: DataFrame) -> DataFrame:
    """Active, new (first day in the run), returning and buying users per day."""
    first_day = events.groupBy("run_id", "user_id").agg(F.min("event_date").alias("event_date"))
    new_users = first_day.groupBy(*DAY).agg(F.count(F.lit(1)).alias("new_users"))
    active = events.groupBy(*DAY).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(_is("purchase"), F.col("user_id"))).alias("buyers"),
    )
    joined = active.join(new_users, list(DAY), "left")
    new = F.coalesce(F.col("new_users"), F.lit(0)).cast("long")
    return joined.select(
        *DAY, "active_users", new.alias("new_users"),
        (F.col("active_users") - new).alias("returning_users"), "buyers",
    )


def top_products_daily(events: DataFrame, k: int = 10) -> DataFrame:
    purchase, view = _is("purchase"), _is("view")
    per_product = (
        events.where(F.col("product_id").isNotNull())
        .groupBy(*DAY, "product_id")
        .agg(
            F.count_distinct(F.when(purchase, F.col("user_id"))).alias("buyers"),
            F.count(F.when(purchase, 1)).alias("purchases"),
            F.round(F.sum(F.when(purchase, F.col("amount"))), 2).alias("revenue"),
            F.count_distinct(F.when(view, F.col("user_id"))).alias("viewers"),
        )
        .where(F.col("purchases") > 0)
    )
    ranked = top_n_per_run(
        per_product, [F.col("buyers").desc(), F.col("purchases").desc()], k,
        rank_col="product_rank", rank_fn=F.dense_rank, keys=DAY,
    )
    return ranked.select(
        *DAY, F.col("product_rank").cast("long").alias("product_rank"), "product_id", "buyers",
        "purchases", "revenue", "viewers",
    )


def country_mix_daily(events: DataFrame) -> DataFrame:
    per_country = events.where(_is("purchase")).groupBy(*DAY, "country").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.round(F.sum("amount"), 2).alias("revenue"),
    )
    w = Window.partitionBy(*DAY)
    return per_country.withColumn("share", F.col("purchases") / F.sum("purchases").over(w))


def top_active_users(events: DataFrame, k: int = 10) -> DataFrame:
    per_user = events.groupBy("run_id", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(_is("purchase"), 1)).alias("purchases"),
    )
    totals = events.groupBy("run_id").agg(F.count(F.lit(1)).alias("_run_events"))
    ranked = top_n_per_run(
        per_user, [F.col("events").desc(), F.col("user_id")], k, rank_col="activity_rank"
    )
    return ranked.join(totals, "run_id").select(
        "run_id", F.col("activity_rank").cast("long").alias("activity_rank"), "user_id", "events",
        "purchases", (F.col("events") / F.col("_run_events")).alias("share"),
    )


def _pos() -> Column:
    return F.struct(F.col("event_time").alias("t"), F.col("event_id").alias("id"))


def time_to_first_purchase(events: DataFrame) -> DataFrame:
    """Time and events from a buyer's first activity to the first purchase."""
    firsts = events.groupBy("run_id", "user_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.min(F.when(_is("purchase"), _pos())).alias("_fp"),
    ).where(F.col("_fp").isNotNull())
    before = (
        events.select("run_id", "user_id", _pos().alias("_p"))
        .join(firsts.select("run_id", "user_id", "_fp"), ["run_id", "user_id"])
        .groupBy("run_id", "user_id")
        .agg(F.count(F.when(F.col("_p") < F.col("_fp"), 1)).alias("events_before_first_purchase"))
    )
    return firsts.join(before, ["run_id", "user_id"]).select(
        "run_id", "user_id", "first_event_time", F.col("_fp.t").alias("first_purchase_time"),
        seconds_between(F.col("_fp.t"), F.col("first_event_time")).alias("seconds_to_first_purchase"),
        "events_before_first_purchase",
    )


def user_country_history(events: DataFrame) -> DataFrame:
    history = purchase_history(events)
    changed = (
        F.col("country").isNotNull() & F.col("prev_country").isNotNull()
        & (F.col("country") != F.col("prev_country"))
    )
    return history.groupBy("run_id", "user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("country").alias("countries"),
        F.count(F.when(changed, 1)).alias("country_changes"),
        F.min_by("country", _pos()).alias("first_country"),
        F.max_by("country", _pos()).alias("last_country"),
    )


# Gap buckets in seconds: label, lower bound (inclusive); 'none' has no previous.
GAP_BUCKETS = (
    ("0-59", 0), ("60-119", 60), ("120-299", 120), ("300-599", 300),
    ("600-3599", 600), ("3600-86399", 3600), ("86400+", 86400),
)


def purchase_gap_distribution(events: DataFrame) -> DataFrame:
    history = purchase_history(events)
    gap = F.col("gap_sec")
    label = F.when(F.col("prev_event_time").isNull(), F.lit("none"))
    index = F.when(F.col("prev_event_time").isNull(), F.lit(0))
    label_expr, index_expr = F.lit(None), F.lit(None)
    for i, (name, low) in enumerate(GAP_BUCKETS, start=1):
        label_expr = F.when(gap >= low, F.lit(name)).otherwise(label_expr)
        index_expr = F.when(gap >= low, F.lit(i)).otherwise(index_expr)
    label = label.otherwise(label_expr)
    index = index.otherwise(index_expr)
    per_bucket = history.groupBy("run_id", label.alias("bucket"), index.alias("_idx")).agg(
        F.count(F.lit(1)).alias("purchases")
    )
    run_total = F.sum("purchases").over(Window.partitionBy("run_id"))
    running = F.sum(F.when(F.col("_idx") > 0, F.col("purchases")).otherwise(0)).over(
        Window.partitionBy("run_id").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_bucket.select(
        "run_id", "bucket", "purchases",
        (F.col("purchases") / run_total).alias("share"),
        (running / run_total).alias("cumulative_share"),
    )


def search_query_terms(events: DataFrame, k: int = 20) -> DataFrame:
    searches = events.where(_is("search") & F.col("search_query").isNotNull()).select(
        *DAY, "user_id", "search_query"
    )
    terms = with_terms(searches)
    per_term = terms.groupBy(*DAY, "term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("searchers")
    )
    ranked = top_n_per_run(
        per_term, [F.col("searches").desc(), F.col("term")], k, rank_col="term_rank", keys=DAY
    )
    return ranked.select(
        *DAY, F.col("term_rank").cast("long").alias("term_rank"), "term", "searches", "searchers"
    )


def user_risk_rolling_7d(scores: DataFrame) -> DataFrame:
    """Seven-day sums of a user's daily risk rows (the day and six before)."""
    day = F.unix_date(F.col("event_date"))
    w = Window.partitionBy("run_id", "user_id").orderBy(day).rangeBetween(-6, 0)
    return scores.select(
        "run_id", "user_id", "event_date",
        F.sum("alert_count").over(w).cast("long").alias("alerts_7d"),
        F.sum("severity_score").over(w).cast("long").alias("score_7d"),
        F.count(F.lit(1)).over(w).alias("days_with_alerts_7d"),
    )

