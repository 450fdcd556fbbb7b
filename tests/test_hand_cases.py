"""Boundary cases worked out by hand, on small made-up inputs."""

import datetime as dt

from eventmarts.operators import clean, fraud, funnel, reports, runs, sessions
from tests.rows import bronze, bronze_at, event


def _silver(spark, payloads, **kw):
    return clean.clean_events(bronze(spark, payloads, **kw))


FRAUD_CASE = [
    event("p1", "u1", "2024-03-01T10:00:00+00:00", amount=10.00, country="KR"),
    event("p2", "u1", "2024-03-01T10:02:00.9+00:00", amount=479.99, country="KR"),
    event("p3", "u1", "2024-03-01T10:04:01+00:00", amount=480.00, country="KR"),
    event("p4", "u1", "2024-03-01T10:09:01.999+00:00", amount=500.00, country="US"),
    event("p5", "u1", "2024-03-01T10:14:02+00:00", amount=20.00, country="KR"),
    event("p6", "u2", "2024-03-01T23:59:30+00:00", amount=None, country="US"),
    event("p7", "u2", "2024-03-02T00:00:30+00:00", amount=None, country=None),
    event("p8", "u2", "2024-03-02T12:00:00+00:00", amount=30.00, country="JP"),
]


def test_fraud_boundaries_default_profile(spark):
    alerts = fraud.fraud_alerts(_silver(spark, FRAUD_CASE))
    got = sorted((r.event_id, r.rule_name, r.severity, r.evidence) for r in alerts.collect())
    assert got == sorted([
        ("p2", "multiple_purchase_short_time", "high", "previous_purchase_gap_sec=120"),
        ("p3", "multiple_purchase_short_time", "medium", "previous_purchase_gap_sec=121"),
        ("p3", "high_amount_purchase", "high", "amount=480.00 threshold=480.00"),
        ("p4", "multiple_purchase_short_time", "medium", "previous_purchase_gap_sec=300"),
        ("p4", "high_amount_purchase", "high", "amount=500.00 threshold=480.00"),
        ("p4", "country_changed_purchase", "high", "prev_country=KR current_country=US"),
        ("p5", "country_changed_purchase", "high", "prev_country=US current_country=KR"),
        ("p7", "multiple_purchase_short_time", "high", "previous_purchase_gap_sec=60"),
    ])
    p2 = [r for r in alerts.collect() if r.event_id == "p2"][0]
    assert p2.alert_id == "eab47281db92379bcbcb1e5e7cb1d4234d3294d749cc0f2a68600a5f32bc8bf2"
    assert alerts.select("alert_id").distinct().count() == alerts.count()


def test_rules_in_one_pass_equal_rules_one_by_one(spark):
    history = fraud.purchase_history(_silver(spark, FRAUD_CASE))
    together = fraud.rule_hits(history, fraud.default_rules())
    apart = None
    for rule in fraud.default_rules():
        one = fraud.rule_hits(history, [rule])
        apart = one if apart is None else apart.unionByName(one)
    cols = ["event_id", "rule_name", "severity", "evidence"]
    assert sorted(together.select(cols).collect()) == sorted(apart.select(cols).collect())


def test_risk_scores_and_coverage(spark):
    events = _silver(spark, FRAUD_CASE)
    alerts = fraud.fraud_alerts(events)
    scores = {r.user_id: r for r in reports.user_risk_scores(alerts, keys=("run_id",)).collect()}
    assert (scores["u1"].alert_count, scores["u1"].rule_diversity, scores["u1"].severity_score) == (7, 3, 12)
    assert scores["u1"].total_amount == 2959.99
    assert (scores["u2"].alert_count, scores["u2"].severity_score, scores["u2"].total_amount) == (1, 2, 0.0)
    day1 = reports.alert_coverage(events, alerts, as_of="2024-03-01").first()
    assert (day1.purchase_count, day1.purchase_users, day1.total_purchase_amount) == (6, 2, 1489.99)
    assert (day1.alert_count, day1.alerted_purchase_count) == (7, 4)
    assert (day1.alert_per_purchase_pct, day1.alerted_purchase_pct) == (116.67, 66.67)
    day2 = reports.alert_coverage(events, alerts).first()
    assert day2.event_date == dt.date(2024, 3, 2)
    assert (day2.purchase_count, day2.purchase_users, day2.total_purchase_amount, day2.alert_count) == (2, 1, 30.0, 1)
    assert (day2.alert_per_purchase_pct, day2.alerted_purchase_pct) == (50.0, 50.0)


def test_funnel_counts_steps_independently(spark):
    d1, d2 = "2024-03-01T10:00:00+00:00", "2024-03-02T10:00:00+00:00"
    payloads = [
        event("a", "u1", d1, "view"), event("b", "u1", d1, "view"), event("c", "u2", d1, "view"),
        event("d", "u3", d1, "view"), event("e", "u1", d1, "search"), event("f", "u2", d1, "search"),
        event("g", "u4", d1, "add_to_cart"), event("h", "u1", d1, "purchase", 5.0),
        event("i", "u2", d1, "purchase", 5.0), event("j", "u1", d2, "view"),
        event("k", "u1", d2, "add_to_cart"), event("l", "u1", d2, "purchase", 5.0),
    ]
    rows = funnel.funnel_mart(_silver(spark, payloads)).collect()
    got = sorted((str(r.event_date), r.step_name, r.user_count, r.prev_step_user_count, r.conversion_rate_from_prev) for r in rows)
    assert got == sorted([
        ("2024-03-01", "view", 3, None, None), ("2024-03-01", "search", 2, 3, 66.67),
        ("2024-03-01", "add_to_cart", 1, 2, 50.0), ("2024-03-01", "purchase", 2, 1, 200.0),
        ("2024-03-02", "view", 1, None, None), ("2024-03-02", "add_to_cart", 1, None, None),
        ("2024-03-02", "purchase", 1, 1, 100.0),
    ])


def test_validation_drops_bad_rows_quietly(spark):
    t = "2024-03-01T10:00:00+00:00"
    payloads = [
        '{"event_id": "x1", "event_ti',
        '[{"event_id": "x2"}]',
        "",
        None,
        event("x5", "u1", "not-a-time", "view"),
        event("x6", "u1", t, "Purchase"),
        '{"event_id": "x7", "event_time": "%s", "event_type": "purchase", "user_id": "u1", '
        '"session_id": "s", "amount": "abc"}' % t,
        event("x8", "", t, "view"),
        event("x9", "u1", "2024-03-01T00:30:00+09:00", "view"),
        event("x10", "u1", "2024/03/01 10:00:00", "view"),
        event("x11", "u1", "2024-03-01T10:00:00", "view"),
    ]
    got = {r.event_id: r for r in _silver(spark, payloads).collect()}
    assert set(got) == {"x7", "x8", "x9", "x11"}
    assert got["x7"].amount is None
    assert got["x8"].user_id == ""
    assert got["x9"].event_date == dt.date(2024, 2, 29)
    assert got["x11"].event_time == dt.datetime(2024, 3, 1, 10, 0)
    reasons = {r.raw_json: r.reason for r in clean.quarantine(bronze(spark, payloads)).collect()}
    assert reasons[None] == "not_json" and reasons[""] == "not_json"
    assert reasons['[{"event_id": "x2"}]'] == "not_json"
    assert sorted(reasons.values()).count("bad_event_time") == 2
    assert sorted(reasons.values()).count("bad_event_type") == 1


def test_highest_offset_wins_and_invalid_copy_never_hides_valid(spark):
    t = "2024-03-01T10:00:00+00:00"
    items = [
        (0, 5, "2024-03-01T10:00:01", event("e1", "u1", t, "view", country="A")),
        (1, 9, "2024-03-01T10:00:02", event("e1", "u1", t, "view", country="B")),
        (0, 12, "2024-03-01T10:00:03", event("e1", None, t, "view", country="C")),
        (0, 7, "2024-03-01T10:00:05", event("e2", "u1", t, "view", country="late")),
        (2, 7, "2024-03-01T10:00:05", event("e2", "u1", t, "view", country="part2")),
    ]
    got = {r.event_id: r for r in clean.clean_events(bronze_at(spark, items)).collect()}
    assert (got["e1"].country, got["e1"].kafka_offset) == ("B", 9)
    assert got["e2"].country == "part2"


def test_dedup_is_idempotent_and_ignores_partitioning(spark):
    t = "2024-03-01T10:00:00+00:00"
    items = [(i % 3, i, "2024-03-01T10:00:00", event(f"e{i % 4}", "u1", t, "view", country=str(i))) for i in range(12)]
    raw = bronze_at(spark, items)
    once = clean.clean_events(raw)
    again = clean.clean_events(raw.repartition(5))
    assert sorted(once.collect()) == sorted(again.collect())
    twice = clean.dedup_latest(once.withColumn("raw_json", once.event_id))
    assert sorted(twice.collect()) == sorted(once.collect())


def test_sessions_split_at_exactly_the_timeout(spark):
    payloads = [
        event("a", "u1", "2024-03-01T10:00:00+00:00", "view"),
        event("b", "u1", "2024-03-01T10:29:59.999999+00:00", "view"),
        event("c", "u1", "2024-03-01T10:59:59.999999+00:00", "view"),
        event("d", "u2", "2024-03-01T10:00:00+00:00", "view"),
    ]
    got = {r.event_id: (r.session_seq, r.derived_session_id) for r in sessions.sessionize_events(_silver(spark, payloads)).collect()}
    assert got == {"a": (1, "u1-1"), "b": (1, "u1-1"), "c": (2, "u1-2"), "d": (1, "u2-1")}


def test_sessions_across_time_segments_match_a_single_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    payloads = [
        event(f"e{i:03d}", f"u{i % 3}", f"2024-03-01T{(i * 7) % 24:02d}:{(i * 13) % 60:02d}:00+00:00", "view")
        for i in range(120)
    ]
    events = _silver(spark, payloads)
    got = {r.event_id: r.session_seq for r in sessions.sessionize_events(events).collect()}
    w = Window.partitionBy("run_id", "user_id").orderBy("event_time", "event_id")
    gap = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(w))
    new = F.when(F.lag("event_time").over(w).isNull() | (gap >= 1800 * 10**6), 1).otherwise(0)
    plain = events.withColumn("n", new).withColumn("seq", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = {r.event_id: r.seq for r in plain.collect()}
    assert got == want


def test_top_five_keeps_ties_as_dense_ranks(spark):
    rows = [("r1", "2024-03-01", f"u{i}", 1, 1, s, 10.0) for i, s in enumerate([9, 9, 8, 7, 6, 5, 4])]
    scores = spark.createDataFrame(
        rows, "run_id string, event_date string, user_id string, alert_count long, "
        "rule_diversity long, severity_score long, total_amount double",
    )
    ranked = reports.rank_risky_users(scores, 5).orderBy("risk_rank", "user_id").collect()
    assert [r.risk_rank for r in ranked] == [1, 1, 2, 3, 4, 5]


def test_latest_purchase_day_without_alerts(spark):
    payloads = FRAUD_CASE[:5] + [event("q9", "u9", "2024-03-03T10:00:00+00:00", amount=5.0, country="KR")]
    events = _silver(spark, payloads)
    alerts = fraud.fraud_alerts(events)
    cov = reports.alert_coverage(events, alerts).first()
    assert cov.event_date == dt.date(2024, 3, 3)
    assert (cov.alert_count, cov.alerted_purchase_count, cov.alert_per_purchase_pct) == (0, 0, 0.0)
    summary = reports.latest_rule_summary(alerts).collect()
    assert {r.event_date for r in summary} == {dt.date(2024, 3, 1)}


def test_snapshot_dates_skip_nothing_and_keep_text_ids(spark):
    reg = spark.createDataFrame(
        [(r, None, None, "completed", "latest", False, True, None) for r in ("a", "b", "c", "007")],
        "run_id string, created_at timestamp, stopped_at timestamp, status string, "
        "starting_offsets string, fail_on_data_loss boolean, in_report boolean, note string",
    )
    raw = bronze(spark, [event("z", "u1", "2024-03-01T10:00:00+00:00", "view")], run_id="a")
    got = {r.run_id: r.snapshot_date for r in runs.run_snapshots(reg, raw).collect()}
    assert got == {
        "007": dt.date(2026, 4, 20), "a": dt.date(2026, 4, 21), "b": dt.date(2026, 4, 22),
        "c": dt.date(2026, 4, 23),
    }


def test_snapshot_allow_list_and_error_without_runs(spark):
    import pytest

    reg = spark.createDataFrame(
        [("a", None, None, "completed", "latest", False, False, None)],
        "run_id string, created_at timestamp, stopped_at timestamp, status string, "
        "starting_offsets string, fail_on_data_loss boolean, in_report boolean, note string",
    )
    raw = bronze(spark, [event("z", "u1", "2024-03-01T10:00:00+00:00", "view")], run_id="b")
    chosen = runs.run_snapshots(reg, raw, start_date=dt.date(2025, 1, 1), include=["b", "zzz"]).collect()
    assert [(r.run_id, r.snapshot_date) for r in chosen] == [("b", dt.date(2025, 1, 1))]
    with pytest.raises(runs.NoRunsError):
        runs.require_rows(runs.run_snapshots(reg, raw), "allowed run to report")


def test_a_payload_is_one_json_object_and_nothing_else(spark):
    good = '{"event_id":"%s","event_time":"2024-03-01T10:00:00Z","event_type":"view","user_id":"u","session_id":"s"}'
    kept = [good % "a", "\n\t" + good % "b", good % "c" + " \n"]
    rejected = [good % "d" + " xyz", good % "e" + good % "f", (good % "g").replace('"', "'"), good % "h" + "] xyz",
                good % "i" + "," + good % "j", "[" + good % "k" + "]"]
    landed = bronze(spark, kept + rejected)
    assert sorted(r.event_id for r in clean.clean_events(landed).collect()) == ["a", "b", "c"]
    assert [r.reason for r in clean.quarantine(landed).collect()] == ["not_json"] * len(rejected)


def test_any_number_of_rule_profiles(spark):
    profiles = spark.createDataFrame(
        [(f"p{i}", 300, 120, 480.0, 480.0, i % 2 == 0, "") for i in range(1500)],
        "profile string, max_gap_sec int, high_gap_sec int, amount_threshold double,"
        " high_amount_threshold double, country_rule boolean, description string")
    events = _silver(spark, FRAUD_CASE)
    got = fraud.fraud_alerts_for_profiles(events, profiles).groupBy("profile").count().collect()
    n_country = sum(r.rule_name == "country_changed_purchase" for r in fraud.fraud_alerts(events).collect())
    assert {r.profile: r["count"] for r in got} == {f"p{i}": 8 - n_country * (i % 2) for i in range(1500)}


def test_only_single_json_objects_are_read(spark):
    # Payloads deliberately corrupted for the test.
    good = ['{"a":1}', '{"a":1,"a":2,"amount":"x"}', ' {"a":[1,{"b":"]"}]} ', '{"amount":{"q":1,"q":2}}', "{}"]
    bad = [
        '{"a":1} x', '{"a":1},0]', '{"a":1},0],{}', '[{"a":1}]', "{'a':1}", '{"a":"\x01"}', '{"a":NaN}', '{"a":1',
        "", None, '{"a":1}{"b":2}', '{"amount":"x","b":tru}', '{"amount":"5","a\\q":1}', '{"a":1,}', '{"a":01}',
        "null", '{"amount":"a"} null',
    ]
    parsed = clean.parse_events(bronze(spark, good + bad)).orderBy("offset").collect()
    assert [r._is_object for r in parsed] == [True] * len(good) + [False] * len(bad)


def test_message_with_a_repeated_unknown_field_and_a_text_amount_is_kept(spark):
    text = ('{"event_id":"e1","event_time":"2024-03-01T10:00:00Z","event_type":"purchase","user_id":"u1",'
            '"session_id":"s1","extra":1,"extra":2,"amount":"12.50"}')
    kept = clean.clean_events(bronze(spark, [text])).collect()
    assert [(r.event_id, r.amount) for r in kept] == [("e1", None)]


def test_payload_is_parsed_once(spark):
    plan = clean.clean_events(bronze(spark, [FRAUD_CASE[0]]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("event_time,StringType") <= 1
    assert plan.count(",0]") == 1
