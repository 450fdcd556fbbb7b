"""Dashboard inputs: the run mapping and three cross-run reports as CSV files.

Each file is comma-separated with a header, rows in report order. Money is
written with two decimals. The files are report-sized (one row per run,
date and rule or user), so each is written by one task as a single file.
"""

import os

from pyspark.sql import SparkSession

from eventmarts.plans import jobs
from eventmarts.sources.layers import export_csv

EXPORTS = {
    "run_snapshot_mapping": jobs.run_snapshot_mapping,
    "funnel_runs": jobs.funnel_runs_export,
    "fraud_rule_summary_runs": jobs.rule_summary_runs_export,
    "suspicious_users_top5_runs": jobs.top_users_runs_export,
}


def export_dashboard_inputs(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write the four CSV exports under ``out_dir``; returns name -> folder.

    Fails, as the reports do, when no run qualifies or no mapped run has
    funnel rows.
    """
    written = {}
    for name, job in EXPORTS.items():
        path = os.path.join(out_dir, f"{name}.csv")
        export_csv(job(spark, tables_dir), path, single_file=True)
        written[name] = path
    return written
