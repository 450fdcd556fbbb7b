"""What a reviewer needs to judge an alerted purchase: the rules it fired and the purchases before it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts.operators.fraud import HISTORY_KEYS, PURCHASE_ORDER, purchases
from eventmarts.operators.sequence import running_counts


def earlier_purchases(events: DataFrame) -> DataFrame:
    """Clean purchases with number, mean amount and same-country number of the user's earlier ones.

    The running sums are taken per time segment and stitched together, so a
    hot user's purchases are spread over many tasks.
    """
    staged = purchases(events).select(
        "run_id", "event_id", "user_id", "event_time", "amount", "country", F.lit(1).alias("_one"),
        F.col("amount").isNotNull().cast("int").alias("_priced"), F.coalesce("amount", F.lit(0.0)).alias("_amount"))
    sums = running_counts(staged, HISTORY_KEYS, PURCHASE_ORDER,
                          {"_number": "_one", "_prices": "_priced", "_total": "_amount"}, kind="double")
    sums = running_counts(sums, [*HISTORY_KEYS, "country"], PURCHASE_ORDER, {"_same": "_one"})
    prices = F.col("_prices") - F.col("_priced")
    return sums.select(
        "run_id", "event_id", "user_id", "event_time", "amount", "country",
        (F.col("_number") - 1).cast("long").alias("earlier_purchases"),
        F.when(prices > 0, (F.col("_total") - F.col("_amount")) / prices).alias("earlier_avg_amount"),
        F.when(F.col("country").isNull(), 0).otherwise(F.col("_same") - 1).cast("long").alias("earlier_same_country"))


def alert_explanations(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per alerted purchase, with its rules, severity and a readable explanation."""
    fired = alerts.groupBy("run_id", "event_id").agg(
        F.sort_array(F.collect_list(F.struct("rule_name", "evidence"))).alias("_fired"),
        F.when(F.max(F.col("severity") == "high"), "high").otherwise("medium").alias("severity"))
    joined = earlier_purchases(events).join(fired, ["run_id", "event_id"])
    reasons = F.array_join(F.transform("_fired", lambda f: F.concat(f["rule_name"], F.lit(" ("), f["evidence"], F.lit(")"))), "; ")
    history = F.when(F.col("earlier_purchases") == 0, F.lit("first purchase of the user")).otherwise(F.concat(
        F.lit("after "), F.col("earlier_purchases"), F.lit(" earlier purchases, "), F.col("earlier_same_country"),
        F.lit(" from the same country, average amount "),
        F.coalesce(F.format_string("%.2f", F.col("earlier_avg_amount")), F.lit("unknown"))))
    return joined.select(
        "run_id", "event_id", "user_id", "event_time", "amount", "country", F.col("_fired.rule_name").alias("rules"), "severity",
        "earlier_purchases", "earlier_avg_amount", "earlier_same_country", F.concat_ws("; ", reasons, history).alias("explanation"))
