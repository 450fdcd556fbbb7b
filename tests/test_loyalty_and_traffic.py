"""Reports on returning users, alerted purchases and unusual traffic against plain Python."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest

from eventmarts import schemas
from eventmarts.operators import explanations, fraud, loyalty, outcomes, sessions, stream_coverage, traffic

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
FIELDS = "run_id string, event_id string, event_time timestamp, event_type string, user_id string, session_id string, " \
         "product_id string, amount double, country string, event_date date"


def monday(time):
    return (time - dt.timedelta(time.weekday())).date()


@pytest.fixture(scope="module")
def events():
    """Clean events made up for the tests, with a bot, ties in time and missing values."""
    rng, rows = random.Random(11), []
    for n in range(1500):
        user = rng.choice(["bot", "bot", "", *(f"u{i}" for i in range(12))])
        time = START + dt.timedelta(minutes=rng.choice([rng.randrange(24 * 24 * 60), 23 * 60 + rng.randrange(90)]))
        rows.append((rng.choice(["r1", "r2"]), f"e{n:04}", time, rng.choice(schemas.STEPS), user, "s",
                     rng.choice([None, "p1", "p2", "p3"]), rng.choice([None, 20.5, 500.0]), rng.choice([None, "KR", "kr", "US", "JP"]),
                     time.date()))
    return rows


@pytest.fixture(scope="module")
def clean(spark, events):
    return spark.createDataFrame(events, FIELDS)


def per_user(events, kind=None):
    groups = defaultdict(list)
    for e in sorted(events, key=lambda e: (e[2], e[1])):
        if kind is None or e[3] == kind:
            groups[e[0], e[4]].append(e)
    return groups


def test_buyers_after_viewing(clean, events):
    viewers, converted = defaultdict(set), defaultdict(set)
    for (run, user), own in per_user(events).items():
        session, number = {}, 0
        for i, e in enumerate(own):
            number += i == 0 or e[2] - own[i - 1][2] >= dt.timedelta(minutes=30)
            session[e[1]] = number
        for i, e in enumerate(own):
            if e[3] == "view" and e[6]:
                viewers[run, e[9], e[6]].add(user)
                if any(o[3] == "purchase" and o[6] == e[6] and session[o[1]] == session[e[1]] for o in own[i + 1 :]):
                    converted[run, e[9], e[6]].add(user)
    got = {tuple(r)[:3]: tuple(r)[3:5] for r in loyalty.product_view_to_purchase(sessions.sessionize(clean)).collect()}
    assert got == {key: (len(own), len(converted[key])) for key, own in viewers.items()}


def test_repeat_buyers_and_exactly_seven_days(spark, clean, events):
    more = [("r9", name, START + dt.timedelta(days=d, microseconds=us), "purchase", user, "s", "p", 1.0, "KR", (START + dt.timedelta(days=d)).date())
            for name, user, d, us in [("a", "x", 0, 0), ("b", "x", 7, 0), ("c", "y", 0, 0), ("d", "y", 7, 1), ("e", "z", 0, 0), ("f", "z", 0, 0)]]
    buyers, repeated = Counter(), Counter()
    for (run, user), own in per_user(events + more, "purchase").items():
        for week in {monday(e[2]) for e in own}:
            first = next(i for i, e in enumerate(own) if monday(e[2]) == week)
            buyers[run, week] += 1
            repeated[run, week] += any(e[2] - own[first][2] <= dt.timedelta(7) for e in own[first + 1 :])
    got = loyalty.repeat_buyer_rate_weekly(clean.unionByName(spark.createDataFrame(more, FIELDS))).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {k: (n, repeated[k], repeated[k] / n) for k, n in buyers.items()}
    assert repeated["r9", monday(START)] == 2


def test_weekly_retention(clean, events):
    weeks = defaultdict(set)
    for e in events:
        weeks[e[4]].add(monday(e[2]))
    active = Counter((min(own), (week - min(own)).days // 7) for own in weeks.values() for week in own)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in loyalty.user_retention_weekly(clean).collect()}
    assert got == {(c, n): (active[c, 0], users, users / active[c, 0]) for (c, n), users in active.items()}


def test_alerts_are_explained_by_earlier_purchases_only(clean, events):
    alerts = fraud.fraud_alerts(clean)
    fired = defaultdict(list)
    for a in alerts.collect():
        fired[a.run_id, a.event_id].append(a)
    got = {(r.run_id, r.event_id): r for r in explanations.alert_explanations(clean, alerts).collect()}
    assert got.keys() == fired.keys()
    for own in per_user(events, "purchase").values():
        for i, e in enumerate(own):
            if (row := got.get((e[0], e[1]))) is None:
                continue
            prices = [p[7] for p in own[:i] if p[7] is not None]
            assert row.earlier_purchases == i
            assert row.earlier_avg_amount == (pytest.approx(sum(prices) / len(prices)) if prices else None)
            assert row.earlier_same_country == sum(p[8] == e[8] for p in own[:i] if e[8])
            assert row.rules == sorted(a.rule_name for a in fired[e[0], e[1]])
            assert row.severity == min(a.severity for a in fired[e[0], e[1]])
            assert all(a.evidence in row.explanation for a in fired[e[0], e[1]])


def test_precision_by_severity(spark):
    rows = [("r", "rule", "high", True), ("r", "rule", "high", False), ("r", "rule", "high", None), ("r", "rule", "medium", None)]
    found = outcomes.alert_precision_by_severity(
        spark.createDataFrame(rows, "run_id string, rule_name string, severity string, is_fraud boolean"))
    assert sorted(tuple(r) for r in found.collect()) == [("r", "rule", "high", 3, 2, 1, 0.5), ("r", "rule", "medium", 1, 0, 0, None)]


def test_purchases_outside_the_home_country(clean, events):
    expected = set()
    for own in per_user(events).values():
        seen = [e[8].upper() for e in own if e[8]]
        if seen:
            counts = Counter(seen)
            home = max(counts, key=lambda c: (counts[c], -seen.index(c)))
            expected |= {(e[0], e[1], e[8].upper(), home, counts[home] / len(seen)) for e in own
                         if e[3] == "purchase" and e[8] and e[8].upper() != home}
    rows = traffic.home_country_alerts(clean).collect()
    assert {(r.run_id, r.event_id, r.country, r.home_country, r.home_share) for r in rows} == expected
    assert len(rows) == len(expected)
    changed = {(a.run_id, a.event_id) for a in fraud.fraud_alerts(clean).collect() if a.rule_name == schemas.RULE_COUNTRY}
    assert all(r.country_changed == ((r.run_id, r.event_id) in changed) for r in rows)


def test_unusual_hours(clean, events):
    hour = lambda e: int((e[2] - START).total_seconds()) // 3600
    counts, hours = Counter((e[3], hour(e)) for e in events), [hour(e) for e in events]
    expected = {}
    for kind in schemas.STEPS:
        for h in range(min(hours) + 168, max(hours) + 1):
            base = int(statistics.median(counts[kind, h - 24 * d] for d in range(1, 8)))
            off = (counts[kind, h] - base) / max(base, 1) ** 0.5
            if abs(off) >= 1:
                expected[kind, START + dt.timedelta(hours=h)] = (counts[kind, h], base, pytest.approx(off))
    rows = traffic.traffic_anomalies_hourly(clean, 1.0).collect()
    assert {(r.event_type, r.hour_start.astimezone(dt.timezone.utc)): tuple(r)[2:] for r in rows} == expected


@pytest.mark.parametrize("segment", [8, 1 << 16])
def test_skipped_and_repeated_stretches(spark, segment):
    rng = random.Random(segment)
    records = [("t", p, o) for p in range(3) for o in sorted(rng.sample(range(200), 80))]
    commits = []
    for p in range(2):
        at = 5
        for batch in range(12):
            size = rng.randint(1, 20)
            commits.append((batch, "t", p, at, at + size, START))
            at += size + 1 + rng.choice([0, 0, 0, -size, 9])
    got = stream_coverage.stream_coverage_audit(
        spark.createDataFrame(records, "topic string, partition int, offset long"),
        spark.createDataFrame(commits, schemas.STREAM_COMMIT_SCHEMA), segment)
    expected = set()
    for p in range(3):
        read = [(o, sum(c[2] == p and c[3] <= o <= c[4] for c in commits)) for _, q, o in records if q == p]
        begin = 0
        for i in range(1, len(read) + 1):
            if i == len(read) or read[i][1] != read[begin][1]:
                if read[begin][1] != 1:
                    pending = read[begin][1] == 0 and i == len(read)
                    expected.add(("t", p, read[begin][0], read[i - 1][0], i - begin, read[begin][1], pending))
                begin = i
    assert {tuple(r) for r in got.collect()} == expected
