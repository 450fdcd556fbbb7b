"""Unusual traffic: hours far from the week before, and purchases far from a user's home country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.functions.time import hour_start
from eventmarts.operators.fraud import country_change_rule, purchase_history

_HOUR_US = 3_600 * 1_000_000


def traffic_anomalies_hourly(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours whose events of a type lie ``threshold`` or more from the median of the same hour in 7 days.

    The distance is measured in square roots of that median. Events are
    counted per hour first, so all that follows grows with the hours alone.
    """
    hour = F.floor(F.unix_micros(hour_start(F.col("event_time"))) / _HOUR_US).alias("hour")
    counts = events.groupBy("event_type", hour).agg(F.count(F.lit(1)).alias("events"))
    counts = counts.groupBy("hour").pivot("event_type", list(schemas.STEPS)).agg(F.sum("events"))
    hours = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("hour"), "first")
    numbers = F.array(*[F.struct(F.lit(t).alias("event_type"), F.coalesce(t, F.lit(0)).alias("events")) for t in schemas.STEPS])
    filled = hours.join(counts, "hour", "left").select("hour", "first", F.inline(numbers))
    week = Window.partitionBy("event_type", F.pmod("hour", F.lit(24))).orderBy("hour").rowsBetween(-7, -1)
    before = F.sort_array(F.collect_list("events").over(week))
    judged = filled.withColumn("baseline", F.try_element_at(before, F.lit(4))).where(F.col("hour") >= F.col("first") + 7 * 24)
    judged = judged.withColumn("deviation", (F.col("events") - F.col("baseline")) / F.sqrt(F.greatest("baseline", F.lit(1))))
    return judged.where(F.abs("deviation") >= threshold).select(
        "event_type", F.timestamp_micros(F.col("hour") * _HOUR_US).alias("hour_start"), "events", "baseline", "deviation")


def _upper(country: Column) -> Column:
    return F.translate(country, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def home_country_alerts(events: DataFrame) -> DataFrame:
    """Purchases outside the user's home country, the one of most of the user's events in the run.

    Of tied countries the one seen first is home. Events are counted per
    country before users are compared, so a hot user stays cheap.
    """
    user = ["run_id", "user_id"]
    seen = events.where(F.col("country").isNotNull()).groupBy(*user, _upper(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("events"), F.min(F.struct("event_time", "event_id")).alias("first"))
    best = F.min(F.struct((-F.col("events")).alias("fewer"), "first", "country"))
    homes = seen.groupBy(*user).agg(best.alias("home"), F.sum("events").alias("total")).select(
        *user, F.col("home.country").alias("home_country"), (-F.col("home.fewer") / F.col("total")).alias("home_share"))
    changed = F.coalesce(country_change_rule().hit, F.lit(False)).alias("country_changed")
    bought = purchase_history(events).where(F.col("country").isNotNull()).select(
        "run_id", "event_id", "user_id", "event_time", "amount", _upper(F.col("country")).alias("country"), changed)
    return bought.join(homes, user).where(F.col("country") != F.col("home_country")).select(
        "run_id", "event_id", "user_id", "event_time", "amount", "country", "home_country", "home_share", "country_changed")
