"""Review verdicts: settle them, attach them to alerts, and score rules against them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.operators.fraud import purchase_history, purchases

DEFAULT_SWEEP_SECONDS = (30, 60, 120, 300, 600, 1800, 3600, 21600)


def is_fraud_outcome(outcome) -> F.Column:
    return outcome.isin(*schemas.FRAUD_OUTCOMES)


def case_outcome_latest(cases: DataFrame) -> DataFrame:
    """One row per reviewed (run, event): the latest verdict, review count, disagreement."""
    fraud = is_fraud_outcome(F.col("outcome"))
    return (
        cases.groupBy("run_id", "event_id")
        .agg(
            F.max(F.struct("reviewed_at", "review_id", "outcome")).alias("_last"),
            F.count(F.lit(1)).alias("reviews"),
            (F.max(fraud.cast("int")) != F.min(fraud.cast("int"))).alias("flipped"),
        )
        .select(
            "run_id", "event_id", F.col("_last.review_id").alias("review_id"),
            F.col("_last.reviewed_at").alias("reviewed_at"), F.col("_last.outcome").alias("outcome"),
            is_fraud_outcome(F.col("_last.outcome")).alias("is_fraud"), "reviews", "flipped",
        )
    )


def alert_outcome_join(alerts: DataFrame, settled: DataFrame) -> DataFrame:
    """Every alert with its purchase's settled verdict, NULL when never reviewed."""
    verdicts = settled.select("run_id", "event_id", "outcome", "is_fraud", "reviewed_at")
    return alerts.join(verdicts, ["run_id", "event_id"], "left").select(
        "run_id", "alert_id", "event_id", "event_date", "user_id", "rule_name", "severity",
        "outcome", "is_fraud", "reviewed_at",
    )


def labeled_purchases(events: DataFrame, settled: DataFrame) -> DataFrame:
    """Clean purchases that have a settled verdict, with ``is_fraud``."""
    return purchases(events).select("run_id", "event_id").join(
        settled.select("run_id", "event_id", "is_fraud"), ["run_id", "event_id"]
    )


def rule_backtest(events: DataFrame, settled: DataFrame, profile_alerts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Precision and recall of each profile's rules (and of any rule) on labeled purchases."""
    labeled = labeled_purchases(events, settled)
    totals = labeled.agg(F.count(F.when(F.col("is_fraud"), 1)).alias("labeled_fraud"))
    hit = profile_alerts.select("profile", "run_id", "event_id", "rule_name").join(
        labeled, ["run_id", "event_id"]
    )
    per_rule = hit.select("profile", "rule_name", "run_id", "event_id", "is_fraud")
    any_rule = hit.select("profile", F.lit("any").alias("rule_name"), "run_id", "event_id", "is_fraud")
    counted = (
        per_rule.unionByName(any_rule)
        .dropDuplicates(["profile", "rule_name", "run_id", "event_id"])
        .groupBy("profile", "rule_name")
        .agg(
            F.count(F.lit(1)).alias("alerted_labeled"),
            F.count(F.when(F.col("is_fraud"), 1)).alias("true_positives"),
        )
    )
    names = F.concat(
        F.array(F.lit(schemas.RULE_RAPID), F.lit(schemas.RULE_AMOUNT), F.lit("any")),
        F.when(F.col("country_rule"), F.array(F.lit(schemas.RULE_COUNTRY))).otherwise(F.array()),
    )
    grid = profiles.select("profile", F.explode(names).alias("rule_name"))
    joined = grid.join(counted, ["profile", "rule_name"], "left").withColumn("labeled_fraud", totals.scalar())
    zero = F.lit(0).cast("long")
    alerted = F.coalesce(F.col("alerted_labeled"), zero)
    tp = F.coalesce(F.col("true_positives"), zero)
    return joined.select(
        "profile", "rule_name", alerted.alias("alerted_labeled"), tp.alias("true_positives"),
        "labeled_fraud",
        F.try_divide(tp.cast("double"), alerted.cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), F.col("labeled_fraud").cast("double")).alias("recall"),
    )


def rapid_gap_threshold_sweep(events: DataFrame, settled: DataFrame, thresholds=DEFAULT_SWEEP_SECONDS) -> DataFrame:
    """Alerts, alerted users and review precision of the rapid rule at each threshold.

    Each purchase and each user is filed under the smallest threshold it
    meets; running sums over the (few) thresholds then give every row, so
    the purchases are aggregated once rather than once per threshold.
    """
    ths = sorted({int(t) for t in thresholds})
    history = purchase_history(events).where(F.col("prev_event_time").isNotNull())
    idx = F.lit(None).cast("int")
    for i, t in reversed(list(enumerate(ths))):
        idx = F.when(F.col("gap_sec") <= t, F.lit(i)).otherwise(idx)
    verdicts = settled.select("run_id", "event_id", "is_fraud")
    filed = history.join(verdicts, ["run_id", "event_id"], "left").withColumn("_i", idx).where(
        F.col("_i").isNotNull()
    )
    per_purchase = filed.groupBy("_i").agg(
        F.count(F.lit(1)).alias("_alerts"),
        F.count("is_fraud").alias("_labeled"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("_fraud"),
    )
    per_user = (
        filed.groupBy("run_id", "user_id").agg(F.min("_i").alias("_i"))
        .groupBy("_i").agg(F.count(F.lit(1)).alias("_users"))
    )
    grid = events.sparkSession.createDataFrame([(i, t) for i, t in enumerate(ths)], "_i int, threshold_sec long")
    w = Window.orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    stats = grid.join(per_purchase, "_i", "left").join(per_user, "_i", "left").fillna(
        0, ["_alerts", "_labeled", "_fraud", "_users"]
    )
    cum = stats.select(
        "threshold_sec",
        F.sum("_alerts").over(w).cast("long").alias("alerts"),
        F.sum("_users").over(w).cast("long").alias("alerted_users"),
        F.sum("_labeled").over(w).cast("long").alias("labeled"),
        F.sum("_fraud").over(w).cast("long").alias("fraud"),
    )
    return cum.withColumn(
        "precision", F.try_divide(F.col("fraud").cast("double"), F.col("labeled").cast("double"))
    )


def alert_precision_by_severity(reviewed: DataFrame) -> DataFrame:
    """Share of fraud among reviewed alerts per run, rule and severity; ``reviewed`` is ``alert_outcome_join``."""
    counted = reviewed.groupBy("run_id", "rule_name", "severity").agg(
        F.count(F.lit(1)).alias("alerts"), F.count("is_fraud").alias("reviewed_alerts"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("fraud_alerts"))
    return counted.withColumn("precision", F.try_divide(F.col("fraud_alerts").cast("double"), F.col("reviewed_alerts")))
