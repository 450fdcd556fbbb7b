"""Generated inputs: alerts and sessions against plain-Python evaluations, and plan shape."""

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventmarts.operators import clean, fraud, funnel, sessions
from tests.rows import bronze, event

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

# A made-up purchase: user, offset in seconds (with a sub-second part), amount, country.
purchase = st.tuples(
    st.sampled_from(["u1", "u2", "u3"]),
    st.integers(min_value=0, max_value=4000),
    st.sampled_from([0, 250000, 999999]),
    st.one_of(st.none(), st.sampled_from([10.0, 479.99, 480.0, 999.5])),
    st.one_of(st.none(), st.sampled_from(["KR", "US", "kr"])),
)


def _iso(t: dt.datetime) -> str:
    return t.isoformat()


def _expected_alerts(rows):
    by_user = {}
    for i, (user, sec, us, amount, country) in enumerate(rows):
        t = BASE + dt.timedelta(seconds=sec, microseconds=us)
        by_user.setdefault(user, []).append((t, f"e{i:04d}", amount, country))
    out = set()
    for user, items in by_user.items():
        items.sort(key=lambda x: (x[0], x[1]))
        prev = None
        for t, eid, amount, country in items:
            if prev is not None:
                gap = int(t.timestamp() // 1) - int(prev[0].timestamp() // 1)
                if gap <= 300:
                    out.add((eid, "multiple_purchase_short_time", "high" if gap <= 120 else "medium",
                             f"previous_purchase_gap_sec={gap}"))
                if country is not None and prev[3] is not None and country != prev[3]:
                    out.add((eid, "country_changed_purchase", "high",
                             f"prev_country={prev[3]} current_country={country}"))
            if amount is not None and amount >= 480.0:
                out.add((eid, "high_amount_purchase", "high", f"amount={amount:.2f} threshold=480.00"))
            prev = (t, eid, amount, country)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(purchase, min_size=1, max_size=25))
def test_alerts_match_plain_python(spark, rows):
    payloads = [
        event(f"e{i:04d}", user, _iso(BASE + dt.timedelta(seconds=sec, microseconds=us)),
              amount=amount, country=country)
        for i, (user, sec, us, amount, country) in enumerate(rows)
    ]
    alerts = fraud.fraud_alerts(clean.clean_events(bronze(spark, payloads))).collect()
    got = {(r.event_id, r.rule_name, r.severity, r.evidence) for r in alerts}
    assert got == _expected_alerts(rows)
    for r in alerts:
        t = r.event_time.replace(tzinfo=dt.timezone.utc) if r.event_time.tzinfo is None else r.event_time
        text = t.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        if t.microsecond:
            text += "." + f"{t.microsecond:06d}".rstrip("0")
        assert r.alert_id == hashlib.sha256(f"{r.event_id}||{r.rule_name}||{text}".encode()).hexdigest()


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.integers(0, 20000)), min_size=1, max_size=30))
def test_sessions_match_plain_python(spark, rows):
    payloads = [
        event(f"s{i:04d}", user, _iso(BASE + dt.timedelta(seconds=sec)), "view")
        for i, (user, sec) in enumerate(rows)
    ]
    got = {r.event_id: r.session_seq for r in sessions.sessionize_events(clean.clean_events(bronze(spark, payloads))).collect()}
    want = {}
    for user in {u for u, _ in rows}:
        items = sorted((sec, f"s{i:04d}") for i, (u, sec) in enumerate(rows) if u == user)
        seq, prev = 0, None
        for sec, eid in items:
            if prev is None or sec - prev >= 1800:
                seq += 1
            want[eid] = seq
            prev = sec
    assert got == want


def test_core_plans_parse_once_and_run_no_python(spark, sf0001):
    from eventmarts.sources import tables

    raw = tables.read_raw_events(spark, sf0001)
    for df in (clean.clean_events(raw), funnel.funnel_mart(clean.clean_events(raw))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
        assert plan.count("Generate") == 1
        assert plan.count("Scan parquet") == 1


def test_hot_keys_are_split_or_reduced_before_shuffles(spark, sf0001):
    from eventmarts.sources import tables

    raw = tables.read_raw_events(spark, sf0001)
    silver = clean.clean_events(raw)
    dedup_plan = silver._jdf.queryExecution().executedPlan().toString()
    # Copies of one event are reduced on each input partition first.
    assert "partial_max" in dedup_plan
    alerts_plan = fraud.fraud_alerts(silver)._jdf.queryExecution().executedPlan().toString()
    # The per-user window is partitioned by user and time segment, never by user alone.
    assert "hashpartitioning(run_id" in alerts_plan and "_seg" in alerts_plan
    window_lines = [ln for ln in alerts_plan.splitlines() if "Window [lag(" in ln]
    assert window_lines and all("_seg" in ln for ln in window_lines)


def test_segmented_scan_spreads_one_hot_user(spark):
    # Made-up history: one user sends most events over several hours.
    payloads = [event(f"h{i:04d}", "hot", _iso(BASE + dt.timedelta(minutes=7 * i)), "view") for i in range(200)]
    payloads += [event(f"c{i:04d}", f"u{i}", _iso(BASE + dt.timedelta(minutes=i)), "view") for i in range(20)]
    events = clean.clean_events(bronze(spark, payloads))
    from pyspark.sql import functions as F

    from eventmarts.operators.sequence import time_segment

    segments = events.where(F.col("user_id") == "hot").select(time_segment(F.col("event_time"))).distinct().count()
    assert segments > 20
    got = {r.event_id: r.session_seq for r in sessions.sessionize_events(events).collect()}
    assert all(got[f"h{i:04d}"] == 1 for i in range(200))
