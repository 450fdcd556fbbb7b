"""A learned fraud score for purchases, trained on settled review verdicts.

Features come only from the user's own history in the run up to and
including the purchase: amount, gap to the previous purchase, country
against the previous purchase and against the user's first event, and how
much the user had done before. They are computed with the same skew-safe
ordered scans as the rules; training and scoring use Spark ML.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts.operators.fraud import purchase_history
from eventmarts.operators.sequence import running_counts
from eventmarts.session import checkpoint_root

FEATURES = (
    "log_amount", "amount_missing", "has_prev", "log_gap", "country_changed",
    "country_missing", "away_from_first_country", "log_prior_events", "log_prior_purchases",
    "log_seconds_active",
)
# Purchases whose event id starts with these characters are never trained on.
HELD_OUT_PREFIXES = ("d", "e", "f")


def held_out(event_id: Column, prefixes=HELD_OUT_PREFIXES) -> Column:
    return F.substring(event_id, 1, 1).isin(*prefixes)


def _pos() -> Column:
    return F.struct(F.col("event_time").alias("t"), F.col("event_id").alias("id"))


def purchase_features(events: DataFrame) -> DataFrame:
    """One row per clean purchase with point-in-time features."""
    keys, order = ("run_id", "user_id"), ("event_time", "event_id")
    counted = running_counts(
        events.select(
            *keys, *order, "event_type", F.lit(True).alias("_one"),
            (F.col("event_type") == "purchase").alias("_buy"),
        ),
        keys, order, {"_seen": "_one", "_bought": "_buy"},
    )
    firsts = events.groupBy(*keys).agg(
        F.min_by("country", _pos()).alias("_first_country"),
        F.min("event_time").alias("_first_time"),
    )
    prior = counted.where(F.col("event_type") == "purchase").select(
        "run_id", "event_id", (F.col("_seen") - 1).alias("prior_events"),
        (F.col("_bought") - 1).alias("prior_purchases"),
    )
    history = purchase_history(events).join(prior, ["run_id", "event_id"]).join(firsts, list(keys))
    log1p = F.log1p
    amount = F.col("amount")
    return history.select(
        "run_id", "event_id", "user_id", "event_date",
        log1p(F.coalesce(amount, F.lit(0.0))).alias("log_amount"),
        amount.isNull().cast("double").alias("amount_missing"),
        F.col("prev_event_time").isNotNull().cast("double").alias("has_prev"),
        log1p(F.coalesce(F.col("gap_sec").cast("double"), F.lit(1e7))).alias("log_gap"),
        F.coalesce(
            (F.col("country") != F.col("prev_country")).cast("double"), F.lit(0.0)
        ).alias("country_changed"),
        F.col("country").isNull().cast("double").alias("country_missing"),
        F.coalesce(
            (F.col("country") != F.col("_first_country")).cast("double"), F.lit(0.0)
        ).alias("away_from_first_country"),
        log1p(F.col("prior_events").cast("double")).alias("log_prior_events"),
        log1p(F.col("prior_purchases").cast("double")).alias("log_prior_purchases"),
        log1p(
            ((F.unix_micros("event_time") - F.unix_micros("_first_time")) / 1e6).cast("double")
        ).alias("log_seconds_active"),
    )


def fit_fraud_model(training: DataFrame, features=FEATURES):
    """Standardized logistic regression on labeled purchases (label ``is_fraud``)."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=100,
            probabilityCol="_prob", rawPredictionCol="_rawpred", predictionCol="_pred",
        ),
    ])
    return pipeline.fit(training.withColumn("_label", F.col("is_fraud").cast("double")))


def fraud_model_scores(events: DataFrame, settled: DataFrame) -> DataFrame:
    """``run_id, event_id, fraud_score`` for every clean purchase.

    Trains on purchases with a settled verdict, leaving out the held-out
    ones, then scores all purchases, labeled or not.
    """
    # Training passes over the features several times; materialize them once
    # in the checkpoint folder instead of recomputing the history each pass.
    checkpoint_root(events.sparkSession)
    feats = purchase_features(events).checkpoint(eager=True)
    labels = settled.select("run_id", "event_id", "is_fraud")
    training = feats.join(labels, ["run_id", "event_id"]).where(~held_out(F.col("event_id")))
    model = fit_fraud_model(training)
    scored = model.transform(feats)
    return scored.select(
        "run_id", "event_id", vector_to_array(F.col("_prob"))[1].alias("fraud_score")
    )


def auc_by_group(scored: DataFrame, group: str = "run_id", score: str = "fraud_score",
                 label: str = "is_fraud", bins: int = 100_000) -> DataFrame:
    """ROC AUC per group from score bins.

    Scores in [0, 1] are cut into ``bins`` equal bins and counted per group,
    bin and label, an aggregate reduced map-side; a window over each group's
    non-empty bins then sums, for every positive, the negatives below it plus
    half of those in its own bin. Scores closer than one bin count as ties.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("long")
    counts = scored.groupBy(group, b.alias("_bin")).agg(
        F.count(F.when(F.col(label), 1)).alias("_pos"),
        F.count(F.when(~F.col(label), 1)).alias("_neg"),
    )
    below = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    pairs = counts.select(
        group, "_pos", "_neg",
        (F.col("_pos") * (F.coalesce(F.sum("_neg").over(below), F.lit(0)) + F.col("_neg") / 2.0)).alias("_won"),
    )
    agg = pairs.groupBy(group).agg(
        F.sum("_won").alias("_won"), F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")
    )
    auc = F.col("_won") / (F.col("_pos") * F.col("_neg"))
    return agg.select(group, F.when((F.col("_pos") > 0) & (F.col("_neg") > 0), auc).alias("auc"))


def fraud_model_evaluation(scores: DataFrame, settled: DataFrame, alerts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per run: held-out and overall AUC, the score's precision and recall at a
    cut-off, and the default rules' precision and recall on the same labels."""
    labels = settled.select("run_id", "event_id", "is_fraud")
    labeled = scores.join(labels, ["run_id", "event_id"]).withColumn("_held", held_out(F.col("event_id")))
    alerted = alerts.select("run_id", "event_id").distinct().withColumn("_alerted", F.lit(True))
    labeled = labeled.join(alerted, ["run_id", "event_id"], "left").fillna(False, ["_alerted"])
    flagged = F.col("fraud_score") >= threshold

    def _ratio(num, den):
        return F.try_divide(num.cast("double"), den.cast("double"))

    counts = labeled.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("labeled"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("labeled_fraud"),
        F.count(F.when(F.col("_held"), 1)).alias("held_out_labeled"),
        F.count(F.when(flagged & F.col("is_fraud"), 1)).alias("_m_tp"),
        F.count(F.when(flagged, 1)).alias("_m_flagged"),
        F.count(F.when(F.col("_alerted") & F.col("is_fraud"), 1)).alias("_r_tp"),
        F.count(F.when(F.col("_alerted"), 1)).alias("_r_flagged"),
    )
    held_auc = auc_by_group(labeled.where(F.col("_held"))).withColumnRenamed("auc", "held_out_auc")
    all_auc = auc_by_group(labeled).withColumnRenamed("auc", "auc")
    return counts.join(held_auc, "run_id", "left").join(all_auc, "run_id", "left").select(
        "run_id", "labeled", "labeled_fraud", "held_out_labeled", "held_out_auc", "auc",
        _ratio(F.col("_m_tp"), F.col("_m_flagged")).alias("model_precision"),
        _ratio(F.col("_m_tp"), F.col("labeled_fraud")).alias("model_recall"),
        _ratio(F.col("_r_tp"), F.col("_r_flagged")).alias("rule_precision"),
        _ratio(F.col("_r_tp"), F.col("labeled_fraud")).alias("rule_recall"),
    )
