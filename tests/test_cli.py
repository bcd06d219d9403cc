"""The command line runs reports and streaming jobs."""

from __future__ import annotations

from rechargeflow.__main__ import STREAM_JOBS, _registry, main
from rechargeflow.plans import stream_jobs


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "province_failure_rate" in out and "decode_messages" in out
    assert len(_registry()) >= 60


def test_every_stream_job_resolves():
    for job in STREAM_JOBS:
        name = "message_quarantine_job" if job == "message_quarantine" else f"{job}_stream_job"
        assert callable(getattr(stream_jobs, name))


def test_run_writes_a_report(spark, small_dir, scratch):
    assert main(["run", "province_top10", small_dir, "--out", f"{scratch}/top"]) == 0
    assert spark.read.parquet(f"{scratch}/top").count() == 10


def test_stream_job_from_the_command_line(spark, small_dir, scratch):
    args = ["stream", "message_quarantine", "--work", f"{scratch}/w",
            "--messages", f"{small_dir}/notify_messages.parquet", "--trigger", "available_now"]
    assert main(args) == 0
    assert spark.read.parquet(f"{scratch}/w/quarantine/message_quarantine").count() > 0
