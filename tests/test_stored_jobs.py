"""Build, export and stream jobs write what they return, and go on where they stopped."""

import csv
import os
from eventmarts.plans import jobs, streams
from eventmarts.sources.layers import read_layer


def test_an_export_returns_what_its_file_holds(spark, sf0001, tmp_path):
    rows = jobs.funnel_runs_export(spark, sf0001, str(tmp_path)).collect()
    with open(os.path.join(tmp_path, "funnel_runs.csv"), newline="") as file:
        written = list(csv.DictReader(file))
    assert [(r["run_id"], r["step_name"], int(r["user_count"])) for r in written] == [
        (r.run_id, r.step_name, r.user_count) for r in rows]


def test_a_run_lands_each_record_once_however_often_it_is_started(spark, sf0001, tmp_path):
    for _ in range(2):
        landed = streams.bronze_stream_ingest(spark, sf0001, "20240401_0001", str(tmp_path))
        assert landed.select("partition", "offset").distinct().count() == landed.count() > 0
