"""Whether users come back: products bought after viewing, repeat purchases, weekly retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.functions.rates import pct_multiply_first
from eventmarts.functions.time import utc_date, week_start
from eventmarts.operators.fraud import HISTORY_KEYS, PURCHASE_ORDER, purchases
from eventmarts.operators.sequence import previous_in_order

_WEEK_US = 7 * 86_400 * 1_000_000


def product_view_to_purchase(sessions: DataFrame) -> DataFrame:
    """Viewers of each product per run and day, and those who bought it later in the same session.

    ``sessions`` are sessionized clean events. A view led to a purchase if it
    comes before the session's last purchase of the product, so one position
    per session and product is enough.
    """
    product = ["run_id", "derived_session_id", "product_id"]
    place = F.struct("event_time", "event_id")
    named = sessions.where(F.col("product_id").isNotNull())
    views = named.where(F.col("event_type") == "view").groupBy(*product, "user_id", "event_date").agg(F.min(place).alias("_first"))
    bought = named.where(F.col("event_type") == "purchase").groupBy(*product).agg(F.max(place).alias("_last"))
    converted = F.when(F.col("_first") < F.col("_last"), F.col("user_id"))
    counted = views.join(bought, product, "left").groupBy("run_id", "event_date", "product_id").agg(
        F.count_distinct("user_id").alias("viewers"), F.count_distinct(converted).alias("converted_viewers"))
    return counted.withColumn("conversion_pct", pct_multiply_first(F.col("converted_viewers"), F.col("viewers")))


def repeat_buyer_rate_weekly(events: DataFrame) -> DataFrame:
    """Share of each week's buyers who bought again within 7 times 24 hours of their first purchase in it.

    Every purchase is paired with the one before it. Of a user's purchases in
    a week that another one follows, the first is the week's first purchase,
    or that one was the user's last.
    """
    history = previous_in_order(purchases(events), HISTORY_KEYS, PURCHASE_ORDER, ["event_time", "event_id"])
    week = week_start(utc_date(F.col("prev_event_time")))
    followed = F.struct("prev_event_time", "prev_event_id", "event_time")
    rows = history.select("run_id", "user_id", week_start(F.col("event_date")).alias("week_start"), F.lit(None).alias("_next"))
    rows = rows.union(history.where("prev_event_time is not null").select("run_id", "user_id", week, followed))
    gap = F.unix_micros(F.col("_next.event_time")) - F.unix_micros(F.col("_next.prev_event_time"))
    users = rows.groupBy("run_id", "user_id", "week_start").agg(F.min("_next").alias("_next"))
    counted = users.groupBy("run_id", "week_start").agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(gap <= _WEEK_US, 1)).alias("repeat_buyers"))
    return counted.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def user_retention_weekly(events: DataFrame) -> DataFrame:
    """Users active per week since the week of their first activity in any run."""
    weeks = events.select("user_id", week_start(F.col("event_date")).alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    counted = weeks.select("week", cohort.alias("cohort_week")).groupBy(
        "cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    # Every user of a cohort is active in its first week.
    users = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counted.withColumn("cohort_users", users).select(
        "cohort_week", "weeks_since", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))
