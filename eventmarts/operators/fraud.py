"""Rule-based fraud alerts on purchases.

"Previous" means the same user's previous purchase within the run, ordered
by event time and then event id, across sessions and days. A rule is a value
(name plus Column expressions), so any list of rules is evaluated in one pass
over the purchase history: each purchase becomes an array of rule hits that is
exploded, instead of one scan and one window per rule.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.functions.time import epoch_seconds, utc_text
from eventmarts.operators.sequence import previous_in_order

ALERT_COLUMNS = [f.name for f in schemas.ALERT_SCHEMA.fields]
HISTORY_KEYS = ("run_id", "user_id")
PURCHASE_ORDER = ("event_time", "event_id")


@dataclass(frozen=True)
class FraudRule:
    """A named rule: when it fires, how severe it is and what it shows."""

    name: str
    hit: Column
    severity: Column
    evidence: Column


@dataclass(frozen=True)
class RuleProfile:
    """Threshold settings of the three rules: numbers, or columns that hold them."""

    name: str = "default"
    max_gap_sec: int | Column = schemas.DEFAULT_MAX_GAP_SEC
    high_gap_sec: int | Column = schemas.DEFAULT_HIGH_GAP_SEC
    amount_threshold: float | Column = schemas.DEFAULT_AMOUNT_THRESHOLD
    high_amount_threshold: float | Column = schemas.DEFAULT_HIGH_AMOUNT_THRESHOLD
    country_rule: bool = True

    def rules(self) -> list:
        out = [
            rapid_purchase_rule(self.max_gap_sec, self.high_gap_sec),
            high_amount_rule(self.amount_threshold, self.high_amount_threshold),
        ]
        if self.country_rule:
            out.append(country_change_rule())
        return out


def purchases(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == "purchase")


def purchase_history(events: DataFrame, keys=HISTORY_KEYS) -> DataFrame:
    """Clean purchases with the previous purchase's time and country and the gap.

    ``gap_sec`` subtracts whole epoch seconds, so 300.9 s can count as 300.
    """
    history = previous_in_order(
        purchases(events), keys, PURCHASE_ORDER, ["event_time", "country"]
    )
    return history.withColumn(
        "gap_sec", epoch_seconds(F.col("event_time")) - epoch_seconds(F.col("prev_event_time"))
    )


def rapid_purchase_rule(max_gap_sec: int = 300, high_gap_sec: int = 120) -> FraudRule:
    gap = F.col("gap_sec")
    return FraudRule(
        schemas.RULE_RAPID,
        F.col("prev_event_time").isNotNull() & (gap <= F.lit(max_gap_sec)),
        F.when(gap <= F.lit(high_gap_sec), "high").otherwise("medium"),
        F.format_string("previous_purchase_gap_sec=%d", gap),
    )


def high_amount_rule(threshold: float = 480.0, high_threshold: float = 480.0) -> FraudRule:
    amount = F.col("amount")
    threshold, high_threshold = (F.lit(t).cast("double") for t in (threshold, high_threshold))
    return FraudRule(
        schemas.RULE_AMOUNT,
        amount >= threshold,
        F.when(amount >= high_threshold, "high").otherwise("medium"),
        F.format_string("amount=%.2f threshold=%.2f", amount, threshold),
    )


def country_change_rule() -> FraudRule:
    cur, prev = F.col("country"), F.col("prev_country")
    return FraudRule(
        schemas.RULE_COUNTRY,
        cur.isNotNull() & prev.isNotNull() & (cur != prev),
        F.lit("high"),
        F.format_string("prev_country=%s current_country=%s", prev, cur),
    )


def default_rules() -> list:
    return RuleProfile().rules()


def alert_id(event_id: Column, rule_name: Column, event_time: Column) -> Column:
    """Hex SHA-256 of event id, rule and UTC event time joined by '||'."""
    return F.sha2(F.concat_ws("||", event_id, rule_name, utc_text(event_time)), 256)


def rule_hits(history: DataFrame, rules, tag: Column = None) -> DataFrame:
    """One row per purchase and rule it fires, in one pass over the history."""
    hits = []
    for rule in rules:
        fields = [
            F.lit(rule.name).alias("rule_name"),
            rule.severity.alias("severity"),
            rule.evidence.alias("evidence"),
        ]
        if tag is not None:
            fields.insert(0, tag.alias("profile"))
        hits.append(F.when(F.coalesce(rule.hit, F.lit(False)), F.struct(*fields)))
    fired = F.filter(F.array(*hits), lambda h: h.isNotNull())
    return history.select("*", F.inline(fired))


def alerts_from_hits(hits: DataFrame, detected_at: Column = None, with_profile: bool = False) -> DataFrame:
    detected = detected_at if detected_at is not None else F.current_timestamp()
    cols = [
        "run_id",
        alert_id(F.col("event_id"), F.col("rule_name"), F.col("event_time")).alias("alert_id"),
        "event_date", "event_time", "event_id", "user_id", "session_id", "rule_name",
        "severity", "evidence", "amount", "country",
    ]
    if with_profile:
        return hits.select("profile", *cols)
    return hits.select(*cols, detected.cast("timestamp").alias("detected_at"))


def fraud_alerts(events: DataFrame, rules=None, detected_at: Column = None) -> DataFrame:
    """Alert mart rows of every run in ``events`` (clean events)."""
    rules = default_rules() if rules is None else rules
    return alerts_from_hits(rule_hits(purchase_history(events), rules), detected_at)


def fraud_alerts_for_profiles(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Alerts of every profile, tagged with the profile name, in one pass.

    All rows of the settings table ``profiles`` become one array value, and
    the rules of each element are applied to every purchase, so the events
    are scanned and windowed once however many profiles there are.
    """
    settings = [
        "profile", "max_gap_sec", "high_gap_sec", "amount_threshold", "high_amount_threshold", "country_rule",
    ]
    listed = profiles.agg(F.collect_list(F.struct(*settings))).scalar()

    def hits(p: Column) -> Column:
        rules = RuleProfile(
            max_gap_sec=p["max_gap_sec"], high_gap_sec=p["high_gap_sec"],
            amount_threshold=p["amount_threshold"], high_amount_threshold=p["high_amount_threshold"],
        ).rules()
        fired = [
            F.when(
                r.hit & (p["country_rule"] if r.name == schemas.RULE_COUNTRY else F.lit(True)),
                F.struct(
                    p["profile"].alias("profile"), F.lit(r.name).alias("rule_name"),
                    r.severity.alias("severity"), r.evidence.alias("evidence"),
                ),
            )
            for r in rules
        ]
        return F.filter(F.array(*fired), lambda h: h.isNotNull())

    history = purchase_history(events).withColumn("_profiles", listed)
    fired = F.flatten(F.transform("_profiles", hits))
    return alerts_from_hits(history.select("*", F.inline(fired)), with_profile=True)


def rapid_purchase_alerts(history: DataFrame, max_gap_sec: int = 300, high_gap_sec: int = 120,
                          detected_at: Column = None) -> DataFrame:
    """Alerts of the rapid repeat purchase rule alone."""
    return alerts_from_hits(rule_hits(history, [rapid_purchase_rule(max_gap_sec, high_gap_sec)]), detected_at)


def high_amount_alerts(history: DataFrame, threshold: float = 480.0, high_threshold: float = 480.0,
                       detected_at: Column = None) -> DataFrame:
    """Alerts of the high-amount rule alone."""
    return alerts_from_hits(rule_hits(history, [high_amount_rule(threshold, high_threshold)]), detected_at)


def country_change_alerts(history: DataFrame, detected_at: Column = None) -> DataFrame:
    """Alerts of the country-change rule alone."""
    return alerts_from_hits(rule_hits(history, [country_change_rule()]), detected_at)
