"""Erasing users and reporting from layers that are stored once."""

import csv
import os

import pytest

from eventmarts import schemas
from eventmarts.operators import clean, fraud, funnel, reports, runs
from eventmarts.plans import dashboard, stored_reports
from eventmarts.sources import tables
from eventmarts.sources.layers import read_layer
from tests.rows import event

ALERT_COLUMNS = [f.name for f in schemas.ALERT_SCHEMA.fields if f.name != "detected_at"]


def _purchase(event_id, user, minute, **extra):
    return event(event_id, user, f"2024-03-01T10:{minute:02}:00Z", amount=500.0, country="KR", **extra)


@pytest.fixture(scope="module")
def layers(tmp_path_factory):
    return str(tmp_path_factory.mktemp("layers"))


def test_validation_report_equals_single_reports_and_parses_once(spark, sf0001, layers, monkeypatch):
    raw = tables.read_raw_events(spark, sf0001)
    report = stored_reports.run_validation_report(spark, raw, layers).collect()
    found = {(r.run_id, r.report, r.item, r.measure): r.value for r in report}
    assert len(found) == len(report)
    events = clean.clean_events(raw)
    for row in reports.latest_top_suspicious_users(fraud.fraud_alerts(events)).collect():
        assert found[row.run_id, "top_users", row.user_id, "severity_score"] == row.severity_score
    for row in reports.latest_funnel_report(funnel.funnel_mart(events)).collect():
        assert found[row.run_id, "funnel", row.step_name, "prev_step_user_count"] == row.prev_step_user_count
    monkeypatch.setattr(clean, "parse_events", None)  # a second report on built runs parses nothing
    one = report[0].run_id
    again = stored_reports.run_validation_report(spark, raw, layers, [one]).collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in report if r.run_id == one)


def test_dashboard_files_are_replaced_together_or_not_at_all(spark, sf0001, layers, tmp_path):
    registry, raw = tables.read_run_registry(spark, sf0001), tables.read_raw_events(spark, sf0001)
    target = str(tmp_path / "dashboard")
    rows = {r.file_name: r for r in dashboard.dashboard_export(spark, registry, raw, layers, target).collect()}
    contents = {}
    for name in rows:
        with open(os.path.join(target, name), newline="") as file:
            contents[name] = list(csv.DictReader(file))
        assert rows[name].row_count == len(contents[name])
        assert rows[name].run_count == len({r["run_id"] for r in contents[name]})
    assert sorted(n for n in os.listdir(target) if not n.startswith(".")) == sorted(contents)
    dates = [r["snapshot_date"] for r in contents["run_snapshot_mapping.csv"]]
    assert dates[0] == "2026-04-20" and dates == sorted(dates)
    one = contents["run_snapshot_mapping.csv"][0]["run_id"]
    with pytest.raises(runs.NoRunsError):
        dashboard.dashboard_export(spark, registry, raw, layers, target, include=["no such run"])
    with open(os.path.join(target, "run_snapshot_mapping.csv"), newline="") as file:
        assert list(csv.DictReader(file)) == contents["run_snapshot_mapping.csv"]
    dashboard.dashboard_export(spark, registry, raw, layers, target, start_date="2020-01-01", include=[one]).collect()
    with open(os.path.join(target, "run_snapshot_mapping.csv"), newline="") as file:
        assert list(csv.DictReader(file)) == [{"run_id": one, "snapshot_date": "2020-01-01"}]
