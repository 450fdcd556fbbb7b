"""Jobs without reference SQL, checked against brute force or their stated bounds."""

import math
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventmarts.functions.text import normalize_term
from eventmarts.operators import approx, clean, funnel, model, sessions, shop
from eventmarts.plans import jobs
from eventmarts.sources import tables


def _silver(spark, d):
    return clean.clean_events(tables.read_raw_events(spark, d))


def test_approx_distinct_users_within_bound(spark, sf001):
    events = _silver(spark, sf001)
    exact = {(r.run_id, r.event_date, r.step_name): r.user_count for r in funnel.funnel_step_users(events).collect()}
    got = approx.approx_funnel_step_users(events).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.run_id, r.event_date, r.step_name)]
        assert abs(r.approx_user_count - want) <= max(0.1 * want, 2)


def _rank_ok(values, q, got):
    vals = sorted(values)
    n = len(vals)
    lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
    return got in vals[lo - 1:hi]


def test_approx_quantiles_within_rank_bound(spark, sf001):
    events = _silver(spark, sf001).where((F.col("event_type") == "purchase") & F.col("amount").isNotNull())
    by_day = defaultdict(list)
    for r in events.select("run_id", "event_date", "amount").collect():
        by_day[(r.run_id, r.event_date)].append(r.amount)
    for r in approx.approx_purchase_amount_quantiles(events).collect():
        vals = by_day[(r.run_id, r.event_date)]
        assert r.purchases == len(vals) and r.min_amount == min(vals) and r.max_amount == max(vals)
        for q, got in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            assert _rank_ok(vals, q, got), (q, got)


def test_heavy_users_meet_the_bounds(spark, sf001):
    events = _silver(spark, sf001)
    counts = Counter((r.run_id, r.user_id) for r in events.select("run_id", "user_id").collect())
    totals = Counter()
    for (run, _), n in counts.items():
        totals[run] += n
    got = {(r.run_id, r.user_id): r for r in approx.approx_heavy_users(events).collect()}
    for (run, user), n in counts.items():
        if n >= 0.01 * totals[run]:
            assert (run, user) in got
        if n < 0.009 * totals[run]:
            assert (run, user) not in got
    for (run, user), r in got.items():
        assert abs(r.est_events - counts[(run, user)]) <= 0.001 * totals[run]
        assert r.run_events == totals[run]


def _python_term(q):
    term = " ".join(unicodedata.normalize("NFKC", q).lower().split())
    return term or None


def test_search_terms_match_python_normalization(spark, sf001):
    events = _silver(spark, sf001)
    searches = events.where((F.col("event_type") == "search") & F.col("search_query").isNotNull())
    pairs = searches.select("search_query", normalize_term(F.col("search_query")).alias("t")).collect()
    for r in pairs:
        assert r.t == _python_term(r.search_query)
    # Made-up variants of one query: case, width, composed vs decomposed, spacing.
    variants = ["Café", "CAFÉ", "Café", "  café ", "ｃａｆé", "café　"]
    df = spark.createDataFrame([(v,) for v in variants], "q string")
    assert {r.t for r in df.select(normalize_term(F.col("q")).alias("t")).collect()} == {"café"}


def test_search_term_ranking_matches_brute_force(spark, sf001):
    events = _silver(spark, sf001)
    rows = events.where((F.col("event_type") == "search") & F.col("search_query").isNotNull()).select(
        "run_id", "event_date", "user_id", "search_query").collect()
    per = defaultdict(lambda: defaultdict(list))
    for r in rows:
        t = _python_term(r.search_query)
        if t:
            per[(r.run_id, r.event_date)][t].append(r.user_id)
    want = set()
    for key, terms in per.items():
        ordered = sorted(terms.items(), key=lambda kv: (-len(kv[1]), kv[0]))
        for rank, (t, users) in enumerate(ordered[:20], start=1):
            want.add((key[0], key[1], rank, t, len(users), len(set(users))))
    got = {tuple(r) for r in shop.search_query_terms(events).collect()}
    assert got == want


def test_search_term_conversion_matches_brute_force(spark, sf0001):
    events = _silver(spark, sf0001)
    sess = sessions.sessionize(events)
    rows = sess.select("run_id", "derived_session_id", "event_time", "event_id", "event_type", "search_query").collect()
    by_session = defaultdict(list)
    for r in rows:
        by_session[(r.run_id, r.derived_session_id)].append(r)
    searched, converting = Counter(), Counter()
    for (run, _), evs in by_session.items():
        evs.sort(key=lambda r: (r.event_time, r.event_id))
        first = {}
        for i, r in enumerate(evs):
            if r.event_type == "search" and r.search_query is not None:
                t = _python_term(r.search_query)
                if t and t not in first:
                    first[t] = i
        for t, i in first.items():
            searched[(run, t)] += 1
            if any(r.event_type == "purchase" for r in evs[i + 1:]):
                converting[(run, t)] += 1
    got = {(r.run_id, r.term): (r.search_sessions, r.converting_sessions) for r in sessions.search_term_conversion(sess).collect()}
    assert got == {k: (v, converting[k]) for k, v in searched.items()}


def test_fraud_score_held_out_auc(spark, request):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.fraud_model_scores(spark, d)
    settled = jobs.settled_verdicts(spark, d)
    labeled = scores.join(settled.select("run_id", "event_id", "is_fraud"), ["run_id", "event_id"])
    held = labeled.where(model.held_out(F.col("event_id"))).withColumn("g", F.lit(1))
    counts = {r.is_fraud: r["count"] for r in held.groupBy("is_fraud").count().collect()}
    assert counts.get(True, 0) >= 30 and counts.get(False, 0) >= 30
    auc = model.auc_by_group(held, "g").first().auc
    assert auc >= 0.75
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    purchases = _silver(spark, d).where(F.col("event_type") == "purchase").count()
    assert scores.count() == purchases


def test_binned_auc_matches_pairwise_count(spark):
    import random

    rng = random.Random(5)
    # Made-up scores: frauds drawn higher on average, plus one exact tie.
    rows = [("g", rng.random() * (0.6 if f else 1.0) + (0.4 if f else 0.0), f)
            for f in (rng.random() < 0.3 for _ in range(2000))]
    rows += [("g", 0.5, True), ("g", 0.5, False), ("h", 0.2, True)]
    df = spark.createDataFrame(rows, "run_id string, fraud_score double, is_fraud boolean")
    got = {r.run_id: r.auc for r in model.auc_by_group(df).collect()}
    pos = [s for g, s, f in rows if f and g == "g"]
    neg = [s for g, s, f in rows if not f and g == "g"]
    exact = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(got["g"] - exact) < 1e-4
    assert got["h"] is None
