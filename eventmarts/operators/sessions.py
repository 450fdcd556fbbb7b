"""Inactivity sessions derived from event time, and reports on them.

A session starts at a user's first event in the run and at every event that
follows the previous one by at least the timeout; each event renews the
timeout. Sessions are numbered per user from 1 and named ``<user>-<n>``.
Order-dependent session facts (first view, last cart, ...) are taken with
aggregates and small joins rather than by collecting a session's events, so
a bot's endless session does not have to fit in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.functions.rates import pct_divide_first, pct_multiply_first
from eventmarts.functions.text import with_terms
from eventmarts.functions.time import seconds_between, utc_date
from eventmarts.operators.sequence import DEFAULT_SEGMENT_SECONDS, time_segment

USER_KEYS = ("run_id", "user_id")
EVENT_ORDER = ("event_time", "event_id")
SESSION_KEYS = ("run_id", "derived_session_id")


def _pos(prefix: str = "") -> Column:
    """An event's position in the session order, comparable as a struct."""
    return F.struct(F.col(f"{prefix}event_time").alias("t"), F.col(f"{prefix}event_id").alias("id"))


def sessionize(events: DataFrame, timeout_minutes: int = schemas.SESSION_TIMEOUT_MINUTES,
                segment_seconds: int = DEFAULT_SEGMENT_SECONDS) -> DataFrame:
    """Clean events with ``prev_event_time``, ``prev_event_type``, ``new_session``,
    ``session_seq`` and ``derived_session_id``.

    One ordered pass per (user, time segment) finds gaps and counts session
    starts inside the segment; only a segment's first row depends on the
    segment before it. A small table with one row per (user, segment) --
    first and last time, last type, starts inside -- resolves those first
    rows and the running offsets, and is joined back once. A hot user is
    thus spread over as many tasks as it has segments.
    """
    keys, seg = list(USER_KEYS), "_seg"
    cols = events.columns
    timeout_us = timeout_minutes * 60 * 1_000_000
    us = F.unix_micros("event_time")
    staged = events.withColumn(seg, time_segment(F.col("event_time"), segment_seconds))
    w = Window.partitionBy(*keys, seg).orderBy(*EVENT_ORDER)
    local = staged.select(
        "*",
        F.lag("event_time").over(w).alias("_lt"),
        F.lag("event_type").over(w).alias("_ltype"),
        (F.row_number().over(w) == 1).alias("_first"),
    )
    inner = (~F.col("_first")) & ((us - F.unix_micros("_lt")) >= F.lit(timeout_us))
    local = local.withColumn("_inner", inner).withColumn(
        "_inner_run",
        F.sum(F.col("_inner").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    )
    per_seg = staged.groupBy(*keys, seg).agg(
        F.min("event_time").alias("_first_t"),
        F.max_by(F.struct("event_time", "event_type"), _pos()).alias("_last"),
    )
    starts = local.groupBy(*keys, seg).agg(F.sum(F.col("_inner").cast("long")).alias("_starts"))
    w2 = Window.partitionBy(*keys).orderBy(seg)
    chained = per_seg.join(starts, [*keys, seg]).select(
        *keys, seg, "_starts",
        F.lag("_last").over(w2).alias("_before"),
        "_first_t",
    )
    first_flag = F.col("_before").isNull() | (
        (F.unix_micros("_first_t") - F.unix_micros(F.col("_before.event_time"))) >= F.lit(timeout_us)
    )
    chained = chained.withColumn("_first_flag", first_flag).withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_first_flag").cast("long") + F.col("_starts")).over(
                w2.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    joined = local.join(
        chained.select(*keys, seg, "_before", "_first_flag", "_offset"), [*keys, seg]
    )
    first = F.col("_first")
    out = joined.select(
        *cols,
        F.when(first, F.col("_before.event_time")).otherwise(F.col("_lt")).alias("prev_event_time"),
        F.when(first, F.col("_before.event_type")).otherwise(F.col("_ltype")).alias("prev_event_type"),
        F.when(first, F.col("_first_flag")).otherwise(F.col("_inner")).alias("new_session"),
        (F.col("_offset") + F.col("_first_flag").cast("long") + F.col("_inner_run")).alias("session_seq"),
    )
    return out.withColumn(
        "derived_session_id", F.concat_ws("-", F.col("user_id"), F.col("session_seq").cast("string"))
    )


def sessionize_events(events: DataFrame, timeout_minutes: int = schemas.SESSION_TIMEOUT_MINUTES) -> DataFrame:
    return sessionize(events, timeout_minutes).select(
        "run_id", "event_id", "user_id", "event_time", "event_type", "session_id",
        F.col("session_seq").cast("long").alias("session_seq"), "derived_session_id",
    )


def _count_type(t: str) -> Column:
    return F.count(F.when(F.col("event_type") == t, 1)).alias(
        {"view": "views", "search": "searches", "add_to_cart": "carts", "purchase": "purchases"}[t]
    )


def session_summary(sessions: DataFrame) -> DataFrame:
    """One row per derived session: span, counts by step, amount, conversion.

    ``sessions`` are sessionize clean events (they carry ``amount``).
    """
    agg = sessions.groupBy(*SESSION_KEYS).agg(
        F.first("user_id").alias("user_id"),
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        *[_count_type(t) for t in schemas.STEPS],
        F.round(F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))), 2).alias(
            "purchase_amount"
        ),
    )
    return agg.select(
        "run_id", "derived_session_id", "user_id", "session_start", "session_end",
        seconds_between(F.col("session_end"), F.col("session_start")).alias("duration_sec"),
        "events", "views", "searches", "carts", "purchases", "purchase_amount",
        (F.col("purchases") > 0).alias("converted"),
    )


def session_conversion_daily(summary: DataFrame) -> DataFrame:
    return (
        summary.groupBy("run_id", utc_date(F.col("session_start")).alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("converted"), 1)).alias("converted_sessions"),
            F.avg("events").alias("avg_events"),
            F.avg("duration_sec").alias("avg_duration_sec"),
        )
        .select(
            "run_id", "session_date", "sessions", "converted_sessions",
            pct_multiply_first(F.col("converted_sessions"), F.col("sessions")).alias("conversion_pct"),
            "avg_events", "avg_duration_sec",
        )
    )


def _first_after(events: DataFrame, sessions_at: DataFrame, event_type: str, after: str, out: str) -> DataFrame:
    """Per session, the position of the first ``event_type`` event after ``after``."""
    typed = events.where(F.col("event_type") == event_type).select(*SESSION_KEYS, _pos().alias("_p"))
    joined = typed.join(sessions_at.where(F.col(after).isNotNull()), list(SESSION_KEYS))
    return (
        joined.where(F.col("_p") > F.col(after))
        .groupBy(*SESSION_KEYS)
        .agg(F.min("_p").alias(out))
    )


def session_funnel(sessions: DataFrame) -> DataFrame:
    """Sessions reaching view, then search, then cart, then purchase, in order.

    Each step is the first event of its type after the step before; four
    aggregates joined on the session replace a per-session ordered scan.
    """
    base = sessions.groupBy(*SESSION_KEYS).agg(
        utc_date(F.min("event_time")).alias("session_date"),
        F.min(F.when(F.col("event_type") == "view", _pos())).alias("t_view"),
    )
    reached = base
    prev = "t_view"
    for step, col in (("search", "t_search"), ("add_to_cart", "t_cart"), ("purchase", "t_purchase")):
        nxt = _first_after(sessions, reached.select(*SESSION_KEYS, prev), step, prev, col)
        reached = reached.join(nxt, list(SESSION_KEYS), "left")
        prev = col
    counts = reached.groupBy("run_id", "session_date").agg(
        *[F.count(F.col(c)).alias(s) for s, c in zip(
            schemas.STEPS, ("t_view", "t_search", "t_cart", "t_purchase"))]
    )
    stacked = counts.select(
        "run_id", "session_date",
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("step_name"), F.lit(i).alias("_idx"), F.col(s).cast("long").alias("sessions"))
            for i, s in enumerate(schemas.STEPS)
        ])),
    )
    w = Window.partitionBy("run_id", "session_date").orderBy("_idx")
    with_prev = stacked.withColumn("prev_step_sessions", F.lag("sessions").over(w))
    return with_prev.select(
        "run_id", "session_date", "step_name", "sessions", "prev_step_sessions",
        pct_divide_first(F.col("sessions"), F.col("prev_step_sessions")).alias("conversion_rate_from_prev"),
    )


def step_transition_matrix(sessions: DataFrame) -> DataFrame:
    """Counts of start -> type, type -> next type and type -> end moves."""
    inner = sessions.select(
        "run_id",
        F.when(F.col("new_session"), F.lit("start")).otherwise(F.col("prev_event_type")).alias("from_step"),
        F.col("event_type").alias("to_step"),
    )
    ends = sessions.groupBy(*SESSION_KEYS).agg(
        F.max_by("event_type", _pos()).alias("from_step")
    ).select("run_id", "from_step", F.lit("end").alias("to_step"))
    moves = inner.unionByName(ends).groupBy("run_id", "from_step", "to_step").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    w = Window.partitionBy("run_id", "from_step")
    return moves.withColumn("share", F.col("transitions") / F.sum("transitions").over(w))


def cart_abandonment_daily(sessions: DataFrame) -> DataFrame:
    per_session = sessions.groupBy(*SESSION_KEYS).agg(
        utc_date(F.min("event_time")).alias("session_date"),
        F.max(F.when(F.col("event_type") == "add_to_cart", _pos())).alias("last_cart"),
        F.max(F.when(F.col("event_type") == "purchase", _pos())).alias("last_purchase"),
    ).where(F.col("last_cart").isNotNull())
    abandoned = F.col("last_purchase").isNull() | (F.col("last_purchase") < F.col("last_cart"))
    return (
        per_session.groupBy("run_id", "session_date")
        .agg(
            F.count(F.lit(1)).alias("cart_sessions"),
            F.count(F.when(abandoned, 1)).alias("abandoned_sessions"),
        )
        .withColumn(
            "abandonment_pct", pct_multiply_first(F.col("abandoned_sessions"), F.col("cart_sessions"))
        )
    )


def search_term_conversion(sessions: DataFrame) -> DataFrame:
    """Per normalized term: sessions that searched it and those that bought after."""
    searches = sessions.where(
        (F.col("event_type") == "search") & F.col("search_query").isNotNull()
    ).select(*SESSION_KEYS, "search_query", _pos().alias("_p"))
    searched = (
        with_terms(searches)
        .groupBy(*SESSION_KEYS, "term")
        .agg(F.min("_p").alias("first_search"))
    )
    bought = (
        sessions.where(F.col("event_type") == "purchase")
        .groupBy(*SESSION_KEYS)
        .agg(F.max(_pos()).alias("last_purchase"))
    )
    joined = searched.join(bought, list(SESSION_KEYS), "left")
    converting = F.col("last_purchase").isNotNull() & (F.col("last_purchase") > F.col("first_search"))
    return (
        joined.groupBy("run_id", "term")
        .agg(
            F.count(F.lit(1)).alias("search_sessions"),
            F.count(F.when(converting, 1)).alias("converting_sessions"),
        )
        .withColumn(
            "conversion_pct", pct_multiply_first(F.col("converting_sessions"), F.col("search_sessions"))
        )
    )
