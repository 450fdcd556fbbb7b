"""Reports on one run and across runs, worked out by hand on small made-up events."""

import datetime as dt

import pytest

from eventmarts.operators import clean, fraud, funnel, reports, runs
from tests.rows import bronze, bronze_at, event
from tests.test_hand_cases import FRAUD_CASE

RAPID, AMOUNT, COUNTRY = "multiple_purchase_short_time", "high_amount_purchase", "country_changed_purchase"
FIRST, SECOND = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
LABEL = dt.date(2026, 4, 20)


@pytest.fixture(scope="module")
def events(spark):
    views = [event("v1", "u1", "2024-03-02T09:00:00Z", "view"), event("v2", "u2", "2024-03-02T09:00:00Z", "view"),
             event("s1", "u1", "2024-03-02T09:01:00Z", "search")]
    return clean.clean_events(bronze(spark, FRAUD_CASE + views)).cache()


@pytest.fixture(scope="module")
def alerts(events):
    return fraud.fraud_alerts(events).cache()


@pytest.fixture(scope="module")
def mapping(spark):
    return spark.createDataFrame([("r1", LABEL), ("r2", LABEL + dt.timedelta(1))], "run_id string, snapshot_date date")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rules_of_the_latest_or_a_chosen_day(alerts):
    assert rows(reports.latest_rule_summary(alerts)) == [("r1", SECOND, RAPID, 1, 1, 1, 0.0)]
    assert rows(reports.latest_rule_summary(alerts, as_of="2024-03-01")) == [
        ("r1", FIRST, RAPID, 3, 3, 1, 1459.99), ("r1", FIRST, COUNTRY, 2, 2, 1, 520.0), ("r1", FIRST, AMOUNT, 2, 2, 1, 980.0)]
    assert rows(reports.latest_rule_volume(alerts, as_of="2024-03-01")) == [
        ("r1", FIRST, RAPID, 3, 3, 1), ("r1", FIRST, COUNTRY, 2, 2, 1), ("r1", FIRST, AMOUNT, 2, 2, 1)]


def test_funnel_of_the_latest_day_in_step_order(events):
    found = reports.latest_funnel_report(funnel.funnel_mart(events))
    assert [(r.event_date, r.step_name, r.user_count) for r in found.collect() if r.user_count] == [
        (SECOND, "view", 2), (SECOND, "search", 1), (SECOND, "purchase", 1)]


def test_country_changes_of_a_day_look_back_over_all_days(events):
    assert reports.country_change_trace(events).collect() == []
    found = reports.country_change_trace(events, as_of="2024-03-01").collect()
    assert [(r.user_id, r.prev_country, r.current_country, r.amount) for r in found] == [("u1", "KR", "US", 500.0), ("u1", "US", "KR", 20.0)]


def test_trends_tag_mapped_runs_and_keep_report_order(spark, events, alerts, mapping):
    others = alerts.selectExpr("'not mapped' run_id", *[c for c in alerts.columns if c != "run_id"])
    both = alerts.unionByName(others)
    assert {(r.run_id, r.snapshot_date) for r in runs.union_runs(both, mapping).collect()} == {("r1", LABEL)}
    assert rows(runs.rule_trend(both, mapping)) == [
        ("r1", LABEL, FIRST, RAPID, 3, 3, 1, 1459.99), ("r1", LABEL, FIRST, COUNTRY, 2, 2, 1, 520.0),
        ("r1", LABEL, FIRST, AMOUNT, 2, 2, 1, 980.0), ("r1", LABEL, SECOND, RAPID, 1, 1, 1, 0.0)]
    assert rows(runs.top_users_by_run(both, mapping)) == [
        ("r1", LABEL, FIRST, 1, "u1", 7, 3, 12, 2959.99), ("r1", LABEL, SECOND, 2, "u2", 1, 1, 2, 0.0)]
    trend = runs.funnel_trend(funnel.funnel_mart(events), mapping).where("user_count > 0").collect()
    assert [(r.step_name, r.event_date, r.user_count) for r in trend] == [
        ("view", SECOND, 2), ("search", SECOND, 1), ("purchase", FIRST, 2), ("purchase", SECOND, 1)]


def test_newest_messages_first_by_time_then_offset_then_partition(spark):
    early, late = "2024-03-05T00:00:00", "2024-03-05T00:00:01"
    raw = bronze_at(spark, [(0, 9, early, "{}"), (0, 1, late, "{}"), (1, 2, late, "{}"), (0, 2, late, None)])
    assert {(r.partition, r.offset) for r in reports.bronze_tail(raw, 3).collect()} == {(1, 2), (0, 2), (0, 1)}
    assert {(r.partition, r.offset) for r in reports.bronze_tail(raw, 1).collect()} == {(1, 2)}
