"""The four files of the dashboard, written from stored marts in one call."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts import schemas
from eventmarts.operators import runs
from eventmarts.plans import builds
from eventmarts.sources.layers import csv_ready, publish_files, read_layer, stage_csv


def dashboard_export(spark: SparkSession, registry: DataFrame, bronze: DataFrame, root: str, target: str,
                     start_date=runs.DEFAULT_START_DATE, include=None) -> DataFrame:
    """Write the run mapping and three cross-run reports as CSV files into ``target``.

    The marts are read from the layers under ``root``; runs that are missing
    there are built first. All files are written aside before any earlier
    one is replaced. Raises ``NoRunsError``, leaving earlier files as they
    were, when no run qualifies or no mapped run has funnel rows. Returns one
    row per file with its rows, runs and snapshot dates.
    """
    mapping = runs.require_rows(runs.run_snapshots(registry, bronze, start_date, include), "allowed run to report")
    landed = mapping.join(bronze.select("run_id").distinct(), "run_id", "left_semi")
    run_ids = builds.ensure_runs(spark, bronze, root, [r.run_id for r in landed.collect()])
    funnel = read_layer(spark, root, builds.FUNNEL_TABLE, schemas.FUNNEL_SCHEMA, run_ids)
    alerts = read_layer(spark, root, builds.ALERT_TABLE, schemas.ALERT_SCHEMA, run_ids)
    reports = {
        "run_snapshot_mapping.csv": mapping.orderBy("snapshot_date"),
        "funnel_runs.csv": runs.require_rows(runs.funnel_trend(funnel, mapping), "funnel rows in the mapped runs"),
        "fraud_rule_summary_runs.csv": runs.rule_trend(alerts, mapping),
        "suspicious_users_top5_runs.csv": runs.top_users_by_run(alerts, mapping),
    }
    staged = {name: stage_csv(report, name.removesuffix(".csv")) for name, report in reports.items()}
    contents = [_content(spark, name, staged[name], csv_ready(report)) for name, report in reports.items()]
    publish_files(spark, staged, target)
    return reduce(DataFrame.unionByName, contents)


def _content(spark: SparkSession, name: str, path: str, report: DataFrame) -> DataFrame:
    """What a written file holds, read back from it."""
    rows = spark.read.schema(report.schema).option("header", True).csv(path)
    return rows.agg(
        F.lit(name).alias("file_name"), F.count(F.lit(1)).alias("row_count"), F.count_distinct("run_id").alias("run_count"),
        F.min("snapshot_date").alias("first_snapshot_date"), F.max("snapshot_date").alias("last_snapshot_date"))
