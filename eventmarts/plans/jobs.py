"""Named jobs over a folder of input tables.

Each function takes a session and the folder that holds the Parquet tables
(``raw_events``, ``topic_records``, ``run_registry``, ``rule_profiles``,
``case_outcomes``) and returns a lazy DataFrame. Layers are recomputed from
the landed messages, so every job reads the whole input of every run.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.functions.time import utc_date, week_start
from eventmarts.operators import (
    approx,
    clean,
    clusters,
    explanations,
    fraud,
    funnel,
    loyalty,
    model,
    outcomes,
    payload_schema,
    quality,
    related_products,
    reports,
    runs,
    sessions,
    shop,
    stream_coverage,
    stream_latency,
    traffic,
)
from eventmarts.plans import builds, dashboard, erasure, maintain, stored_reports
from eventmarts.plans.streams import (
    bronze_stream_ingest,
    streaming_fraud_alerts,
    streaming_funnel_counts,
    streaming_hourly_event_counts,
    streaming_session_windows,
    streaming_silver_ingest,
)
from eventmarts.session import scratch_folder
from eventmarts.sources import tables
from eventmarts.sources.layers import (
    publish_files,
    read_layer,
    replace_runs,
    stage_csv,
    store_once,
    table_exists,
    table_root,
    write_layer,
)
from eventmarts.streaming import ingest


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages of every run."""
    return tables.read_raw_events(spark, tables_dir)


def silver(spark: SparkSession, tables_dir: str, shared: bool = True, event_types=None) -> DataFrame:
    """Clean events; with ``shared``, written once to the checkpoint folder.

    Most reports read silver in several branches (purchases, alerts, latest
    dates), and Spark does not share the parse and dedup between them; a
    stored silver layer, as a production pipeline keeps, is computed once and
    read back by column. ``event_types`` limits what is stored to the types
    that a report uses. Jobs that read silver in a single pass keep it lazy.
    """
    events = clean.clean_events(bronze(spark, tables_dir))
    if event_types is not None:
        events = events.where(F.col("event_type").isin(*event_types))
    return store_once(events, "clean-events") if shared else events


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of every run with the default rules, which need only purchases."""
    return fraud.fraud_alerts(silver(spark, tables_dir, event_types=("purchase",)))


def funnel_mart(spark: SparkSession, tables_dir: str, shared: bool = True) -> DataFrame:
    return funnel.funnel_mart(silver(spark, tables_dir, shared))


def mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_snapshots(
        tables.read_run_registry(spark, tables_dir), tables.read_raw_events(spark, tables_dir)
    )


# Layers ---------------------------------------------------------------------

def _layer(spark: SparkSession, rows: DataFrame, root: str, table: str, schema, partitions=None) -> DataFrame:
    """``rows`` stored as a layer under ``root``, or in a fresh folder, and read back.

    In a folder that has the layer already, only the runs of ``rows`` are replaced.
    """
    root = root or scratch_folder(spark, "layers")
    if table_exists(spark, table_root(root, table)):
        rows = store_once(rows, table)
        run_ids = [r.run_id for r in rows.select("run_id").distinct().collect()]
        replace_runs(rows, table_root(root, table), schema, run_ids, partitions)
    else:
        run_ids = None
        write_layer(rows, root, table, schema=schema, partitions=partitions)
    return read_layer(spark, root, table, schema, run_ids)


def silver_build(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Typed, valid, deduplicated events of every run, stored by run and date."""
    events = clean.clean_events(bronze(spark, tables_dir))
    return _layer(spark, events, root, builds.SILVER_TABLE, schemas.SILVER_SCHEMA)


def funnel_mart_build(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Daily distinct users per step and conversion from the step before, stored by run and date."""
    mart = funnel_mart(spark, tables_dir, shared=False)
    return _layer(spark, mart, root, builds.FUNNEL_TABLE, schemas.FUNNEL_SCHEMA)


def fraud_mart_build(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Rapid repeat, high-amount and country-change alerts with default thresholds, stored by run and date."""
    return _layer(spark, alerts(spark, tables_dir), root, builds.ALERT_TABLE, schemas.ALERT_SCHEMA)


# Data health ----------------------------------------------------------------

def validation_quarantine(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Every invalid landed message with the first reason it failed, stored by run and arrival day."""
    rejects = clean.quarantine(bronze(spark, tables_dir)).withColumn("arrival_date", utc_date(F.col("kafka_timestamp")))
    stored = _layer(spark, rejects, root, builds.QUARANTINE_TABLE, builds.QUARANTINE_SCHEMA, ["run_id", "arrival_date"])
    return stored.drop("arrival_date")


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed, distinct, invalid, valid, clean and duplicate messages per run and arrival day."""
    raw = bronze(spark, tables_dir)
    return quality.data_quality_summary(raw, clean.clean_events(raw))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with more than one valid copy in a run: copies, offsets, payload versions, winner."""
    return quality.duplicate_delivery_report(bronze(spark, tables_dir))


def offset_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges between landed messages, per run and topic partition."""
    return quality.offset_gap_audit(tables.read_raw_events(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events that arrived after their event day closed, per run and date, with the worst delay."""
    return quality.late_event_report(silver(spark, tables_dir, shared=False))


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic partition and how much the busiest key dominates it, per run."""
    return quality.partition_skew_report(tables.read_raw_events(spark, tables_dir))


def run_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run in the registry or the landed messages, with what it landed and cleaned."""
    raw = bronze(spark, tables_dir)
    return quality.run_inventory(tables.read_run_registry(spark, tables_dir), raw, clean.clean_events(raw))


def silver_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events per run and date, with the run's total beside each."""
    return reports.silver_row_counts(silver(spark, tables_dir))


def silver_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first clean events of each run in time order, with the run's row count."""
    return reports.silver_preview(silver(spark, tables_dir))


def bronze_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landed messages of each run, to check that ingest is flowing."""
    return reports.bronze_tail(tables.read_raw_events(spark, tables_dir))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names and value types that payloads really carry, per run, with first and last arrival."""
    return payload_schema.payload_schema_drift(clean.parse_events(bronze(spark, tables_dir)))


def stream_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each micro-batch of the cleaning stream and their delay from broker to clean table."""
    return stream_latency.stream_latency_report(
        tables.read_topic_records(spark, tables_dir), tables.read_stream_commits(spark, tables_dir))


def stream_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of the topic that the cleaning stream skipped or read more than once."""
    return stream_coverage.stream_coverage_audit(
        tables.read_topic_records(spark, tables_dir), tables.read_stream_commits(spark, tables_dir))


def traffic_anomalies_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which traffic broke down or surged against the week before, per event type."""
    return traffic.traffic_anomalies_hourly(silver(spark, tables_dir, shared=False))


# Single-run reports -----------------------------------------------------------

def latest_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's funnel rows on its latest funnel date, in step order."""
    return reports.latest_funnel_report(funnel_mart(spark, tables_dir))


def funnel_mart_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first funnel rows of each run by date and step name, with the run's row count."""
    return reports.funnel_mart_preview(funnel_mart(spark, tables_dir))


def alert_mart_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first alerts of each run in time order, with the run's alert count."""
    return reports.alert_mart_preview(alerts(spark, tables_dir))


def latest_rule_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and rule on the latest alert date: alerts, purchases, users and amount."""
    return reports.latest_rule_summary(alerts(spark, tables_dir))


def latest_rule_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and rule on the latest alert date: alerts, purchases and users."""
    return reports.latest_rule_volume(alerts(spark, tables_dir))


def user_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, date and alerted user: alerts, rule variety, severity score and alerted amount."""
    return reports.user_risk_scores(alerts(spark, tables_dir))


def latest_top_suspicious_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerted users of each run's latest alert date, dense-ranked, top five ranks."""
    return reports.latest_top_suspicious_users(alerts(spark, tables_dir))


def alert_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts against purchases on each run's latest purchase date, as two rates."""
    events = silver(spark, tables_dir, event_types=("purchase",))
    return reports.alert_coverage(events, fraud.fraud_alerts(events))


def country_change_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-day purchases whose country differs from the user's previous purchase."""
    return reports.country_change_trace(silver(spark, tables_dir, event_types=("purchase",)))


def user_risk_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling alert and severity sums of each alerted user per run."""
    return shop.user_risk_rolling_7d(reports.user_risk_scores(alerts(spark, tables_dir)))


# Funnel variants ----------------------------------------------------------------

def funnel_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funnel of every run split by the country sent with each event."""
    return funnel.funnel_mart(silver(spark, tables_dir, shared=False), group=("run_id", "event_date", "country"))


def funnel_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per run and Monday-started week, each user counted once per week and step."""
    events = silver(spark, tables_dir, shared=False).withColumn(
        "week_start", week_start(F.col("event_date"))
    )
    return funnel.funnel_mart(events, group=("run_id", "week_start"))


# Fraud variants -------------------------------------------------------------------

def fraud_alerts_all_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud rules run once per stored rule profile, tagged with the profile."""
    profiles = tables.read_rule_profiles(spark, tables_dir)
    return fraud.fraud_alerts_for_profiles(silver(spark, tables_dir, event_types=("purchase",)), profiles)


def alert_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alerted purchase with its rules, set against the user's earlier purchases."""
    events = silver(spark, tables_dir, event_types=("purchase",))
    return explanations.alert_explanations(events, fraud.fraud_alerts(events))


def home_country_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases made outside the country of most of the user's events."""
    return traffic.home_country_alerts(silver(spark, tables_dir))


def purchase_gap_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long users wait between consecutive purchases, bucketed per run."""
    return shop.purchase_gap_distribution(silver(spark, tables_dir, event_types=("purchase",)))


def user_country_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and buying user: purchases, countries bought from and country changes."""
    return shop.user_country_history(silver(spark, tables_dir, event_types=("purchase",)))


# Shop analytics -------------------------------------------------------------------

def daily_shop_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, active users, purchases, buyers, revenue and order value per run and day."""
    return shop.daily_shop_kpis(silver(spark, tables_dir, shared=False))


def daily_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, new, returning and buying users per run and day."""
    return shop.daily_user_activity(silver(spark, tables_dir))


def top_products_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling products per run and day by distinct buyers, with viewers and revenue."""
    return shop.top_products_daily(silver(spark, tables_dir, shared=False))


def country_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, buyers and revenue per run, day and purchase country, with shares."""
    return shop.country_mix_daily(silver(spark, tables_dir, shared=False))


def top_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most active users of each run by clean events, to spot bots and hot keys."""
    return shop.top_active_users(silver(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every product, the other products that most of its buyers bought too."""
    return related_products.products_bought_together(silver(spark, tables_dir, shared=False), k)


def repeat_buyer_rate_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's buyers who bought again within 7 days, per run."""
    return loyalty.repeat_buyer_rate_weekly(silver(spark, tables_dir, event_types=("purchase",)))


def user_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of users by the week of their first activity, across runs."""
    return loyalty.user_retention_weekly(silver(spark, tables_dir, shared=False))


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time and events from each buyer's first activity to the first purchase."""
    return shop.time_to_first_purchase(silver(spark, tables_dir))


def search_query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top normalized search terms per run and day."""
    return shop.search_query_terms(silver(spark, tables_dir))


# Sessions -----------------------------------------------------------------------

def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionized clean events, written once for reports that read them in several branches."""
    return store_once(sessions.sessionize(silver(spark, tables_dir, shared=False)), "sessions")


def sessionize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean event with its derived 30-minute inactivity session."""
    return sessions.sessionize_events(silver(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per derived session: span, counts by step, amount, conversion."""
    return sessions.session_summary(_sessions(spark, tables_dir))


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions reaching view, then search, then cart, then purchase, per start date."""
    return sessions.session_funnel(_sessions(spark, tables_dir))


def product_view_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, day and product: viewers, and those who bought the product later in the same session."""
    return loyalty.product_view_to_purchase(_sessions(spark, tables_dir))


def session_conversion_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of derived sessions that purchase, with their length, per run and day."""
    return sessions.session_conversion_daily(sessions.session_summary(_sessions(spark, tables_dir)))


def step_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between event types inside derived sessions, with starts and ends."""
    return sessions.step_transition_matrix(_sessions(spark, tables_dir))


def cart_abandonment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cart sessions without a purchase after the last cart, per day."""
    return sessions.cart_abandonment_daily(_sessions(spark, tables_dir))


def search_term_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalized term: sessions that searched it and those that bought after."""
    return sessions.search_term_conversion(_sessions(spark, tables_dir))


# Across runs ---------------------------------------------------------------------

def _exported(report: DataFrame, name: str, target: str) -> DataFrame:
    """A report written once, in its order, and as a CSV file called ``name`` in ``target`` or a fresh folder."""
    spark = report.sparkSession
    rows = store_once(report.coalesce(1), name)
    publish_files(spark, {f"{name}.csv": stage_csv(rows, name)}, target or scratch_folder(spark, "dashboard"))
    return rows


def _allowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run mapping; fails when no run qualifies."""
    return runs.require_rows(mapping(spark, tables_dir), "allowed run to report")


def run_snapshot_mapping(spark: SparkSession, tables_dir: str, target: str = None) -> DataFrame:
    """Consecutive snapshot dates of the allowed runs, as a CSV file; fails when none qualifies."""
    return _exported(_allowed(spark, tables_dir), "run_snapshot_mapping", target)


def funnel_runs_export(spark: SparkSession, tables_dir: str, target: str = None) -> DataFrame:
    """Funnel marts of all mapped runs with snapshot dates, in dashboard order, as a CSV file."""
    trend = runs.funnel_trend(funnel_mart(spark, tables_dir), _allowed(spark, tables_dir))
    return _exported(runs.require_rows(trend, "funnel rows in the mapped runs"), "funnel_runs", target)


def rule_summary_runs_export(spark: SparkSession, tables_dir: str, target: str = None) -> DataFrame:
    """Per-rule alert summaries of all mapped runs and dates, in dashboard order, as a CSV file."""
    trend = runs.rule_trend(alerts(spark, tables_dir), _allowed(spark, tables_dir))
    return _exported(trend, "fraud_rule_summary_runs", target)


def top_users_runs_export(spark: SparkSession, tables_dir: str, target: str = None) -> DataFrame:
    """Each mapped run's top suspicious users ranked across the run, as a CSV file."""
    ranked = runs.top_users_by_run(alerts(spark, tables_dir), _allowed(spark, tables_dir))
    return _exported(ranked, "suspicious_users_top5_runs", target)


def rule_trend_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in each rule's alert count from one mapped run to the next."""
    return runs.rule_trend_delta(alerts(spark, tables_dir), _allowed(spark, tables_dir))


def funnel_run_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in each step's average daily conversion from one mapped run to the next."""
    return runs.funnel_run_delta(funnel_mart(spark, tables_dir), _allowed(spark, tables_dir))


# Review verdicts ------------------------------------------------------------------

def settled_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes.case_outcome_latest(tables.read_case_outcomes(spark, tables_dir))


def case_outcome_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewed purchase settled to its latest verdict."""
    return settled_verdicts(spark, tables_dir)


def alert_outcome_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert with its purchase's settled review verdict, if any."""
    return outcomes.alert_outcome_join(alerts(spark, tables_dir), settled_verdicts(spark, tables_dir))


def alert_precision_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review precision of alerts per run, rule and severity."""
    return outcomes.alert_precision_by_severity(alert_outcome_join(spark, tables_dir))


def rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of each rule profile's rules against settled verdicts."""
    events = silver(spark, tables_dir, event_types=("purchase",))
    profiles = tables.read_rule_profiles(spark, tables_dir)
    return outcomes.rule_backtest(
        events, settled_verdicts(spark, tables_dir),
        fraud.fraud_alerts_for_profiles(events, profiles), profiles,
    )


def rapid_gap_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and review precision of the rapid rule at candidate thresholds."""
    return outcomes.rapid_gap_threshold_sweep(silver(spark, tables_dir, event_types=("purchase",)), settled_verdicts(spark, tables_dir))


# Approximate aggregates ---------------------------------------------------------------

def approx_funnel_step_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funnel user counts estimated with HyperLogLog++, with exact event counts."""
    return approx.approx_funnel_step_users(silver(spark, tables_dir, shared=False))


def approx_ingest_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per run and event date."""
    return approx.approx_ingest_latency_quantiles(silver(spark, tables_dir, shared=False))


def approx_purchase_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate purchase amount quantiles per run and day."""
    return approx.approx_purchase_amount_quantiles(silver(spark, tables_dir, shared=False))


def approx_heavy_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users producing at least one percent of their run's clean events."""
    return approx.approx_heavy_users(silver(spark, tables_dir))


# Learned scores and segments --------------------------------------------------------------

def fraud_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned fraud score for every clean purchase, trained on settled verdicts."""
    return model.fraud_model_scores(silver(spark, tables_dir), settled_verdicts(spark, tables_dir))


def fraud_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned score's AUC, precision and recall per run, beside the default rules'."""
    events = silver(spark, tables_dir)
    settled = settled_verdicts(spark, tables_dir)
    scores = model.fraud_model_scores(events, settled)
    return model.fraud_model_evaluation(scores, settled, fraud.fraud_alerts(events))


def user_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour segments of each run's users by k-means over activity features."""
    return clusters.user_behavior_clusters(_sessions(spark, tables_dir))


# Builds and incremental maintenance ----------------------------------------------------

def run_build_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build clean events and both marts of every run into a fresh folder; report counts."""
    root = scratch_folder(spark, "run-build")
    return builds.build_runs(spark, bronze(spark, tables_dir), root)


def user_data_erasure(spark: SparkSession, tables_dir: str, user_ids=("user_7",)) -> DataFrame:
    """Store all layers of every run in a fresh folder and erase the users there; report what went."""
    root = scratch_folder(spark, "erasure-layers")
    erasure.store_layers(spark, bronze(spark, tables_dir), tables.read_case_outcomes(spark, tables_dir), root)
    return erasure.erase_users(spark, root, user_ids)


def run_validation_report(spark: SparkSession, tables_dir: str, root: str = None, **options) -> DataFrame:
    """Funnel, alert, user and coverage reports of each run in long form, from layers stored under ``root``."""
    root = root or scratch_folder(spark, "run-layers")
    return stored_reports.run_validation_report(spark, bronze(spark, tables_dir), root, **options)


def dashboard_export(spark: SparkSession, tables_dir: str, target: str = None, root: str = None, **options) -> DataFrame:
    """Write the four dashboard files into ``target`` from layers stored under ``root``; report their content."""
    root, target = root or scratch_folder(spark, "run-layers"), target or scratch_folder(spark, "dashboard")
    registry = tables.read_run_registry(spark, tables_dir)
    return dashboard.dashboard_export(spark, registry, bronze(spark, tables_dir), root, target, **options)


def _upserted(spark: SparkSession, tables_dir: str, derived, name: str):
    """Landed messages merged in four arrival-time batches into a fresh folder."""
    raw = bronze(spark, tables_dir)
    cuts = builds.even_cut_points(raw)
    return builds.upsert_batches(spark, raw, scratch_folder(spark, name), cuts, derived)


def silver_upsert_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean events maintained by merging arrival-time batches; ends equal to a rebuild."""
    return maintain.read_silver(spark, _upserted(spark, tables_dir, (), "silver-upsert"))


def mart_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert mart refreshed batch by batch (funnel mart likewise); ends equal to a rebuild."""
    stored = _upserted(spark, tables_dir, ("funnel", "alerts"), "mart-refresh")
    return maintain.read_stored(spark, stored.alerts, schemas.ALERT_SCHEMA)


def bronze_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages rewritten as fewer, larger files per run; rows unchanged."""
    out = os.path.join(scratch_folder(spark, "bronze-compact"), "raw_events")
    builds.compact_bronze(tables.read_raw_events(spark, tables_dir), out)
    return spark.read.schema(schemas.BRONZE_SCHEMA).parquet(out).select(
        [f.name for f in schemas.BRONZE_SCHEMA.fields]
    )


def event_publish(spark: SparkSession, tables_dir: str, servers: str = None) -> DataFrame:
    """Clean events encoded as keyed JSON broker records, and published if ``servers`` names a broker."""
    records = ingest.encode_events(silver(spark, tables_dir, shared=False))
    if servers:
        records = store_once(records, "published-events")
        ingest.publish_events(records, servers)
    return records
