"""The command-line runner names every job taking a session and a tables folder."""

from eventmarts.__main__ import job_names, main, parameters
from eventmarts.plans import jobs, streams


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    for name in ("silver_build", "fraud_mart_build", "streaming_fraud_alerts", "run_build_manifest"):
        assert name in listed


def test_settings_become_arguments_and_run_ids_stay_text():
    settings = ["run_id=20240301_0000", "root=/data/shop", "starting_offsets=earliest", "fail_on_data_loss=True"]
    assert parameters(streams.ingest_topic, settings) == {
        "run_id": "20240301_0000", "root": "/data/shop", "starting_offsets": "earliest", "fail_on_data_loss": True}
    assert parameters(jobs.products_bought_together, ["k=3"]) == {"k": 3}
