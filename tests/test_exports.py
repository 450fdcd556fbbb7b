"""CSV exports round-trip with headers, order and two-decimal money."""

import csv
import glob
import os
import tempfile

from eventmarts.plans import exports, jobs


def _read(folder):
    files = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        return list(csv.reader(fh))


def test_dashboard_exports_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="export-test-")
    written = exports.export_dashboard_inputs(spark, sf001, out)
    mapping = _read(written["run_snapshot_mapping"])
    assert mapping[0] == ["run_id", "snapshot_date"]
    want = [[r.run_id, str(r.snapshot_date)] for r in jobs.run_snapshot_mapping(spark, sf001).orderBy("run_id").collect()]
    assert sorted(mapping[1:]) == want
    rules = _read(written["fraud_rule_summary_runs"])
    header, body = rules[0], rules[1:]
    assert header[:4] == ["run_id", "snapshot_date", "event_date", "rule_name"]
    amount = header.index("total_amount")
    assert all("E" not in row[amount] and len(row[amount].split(".")[1]) == 2 for row in body)
    expected = jobs.rule_summary_runs_export(spark, sf001).collect()
    assert [row[0] for row in body] == [r.run_id for r in expected]
    assert [int(row[header.index("alert_count")]) for row in body] == [r.alert_count for r in expected]
    funnel_rows = _read(written["funnel_runs"])
    assert len(funnel_rows) - 1 == jobs.funnel_runs_export(spark, sf001).count()
