"""Runs that fill several report tables at once, and the sink of single micro-batches."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from rechargeflow.plans import queries as Q
from rechargeflow.plans import stream_jobs as SJ
from rechargeflow.sinks import tables
from rechargeflow.sinks.tables import read_batches, write_batch
from tests import golden


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_live_targets_end_at_the_batch_reports(spark, folder):
    rows = Q.live_report_targets_stream_job(spark, folder).collect()
    assert len(rows) == len({(r.batch_id, r.target, r.key) for r in rows})
    last = {}
    for r in sorted(rows, key=lambda r: r.batch_id):
        last[r.target, r.key] = r.value
    want = {}
    for target, report in {
        "SuccNum": Q.hourly_success_count,
        "SuccMoney": Q.hourly_success_amount,
        "FairProvince": Q.hourly_province_failures_stream_job,
        "totalMoney": Q.daily_amount,
        "ProTop10": Q.province_success_count,
    }.items():
        want |= {(target, key): float(value) for key, value in report(spark, folder).collect()}
    assert last == want


def test_live_targets_survive_a_repeated_batch(spark, scratch):
    cfg = SJ.MessageStreamConfig(
        work_dir=f"{scratch}/work",
        messages=golden.write_message_batches(spark, scratch, [[10, 7, 2], [1, 9], [3, 4, 5, 6, 8]]),
        province_lines=golden.write_dictionary(scratch),
        lines_format="text",
        max_files_per_trigger=1,
    )

    def twice(writer):
        def write(batch, batch_id):
            writer(batch, batch_id)
            writer(batch, batch_id)
        return write

    job = SJ.live_report_targets_stream_job(spark, cfg, deliver=twice)
    job.await_completion()
    handed = SJ.read_handed_over(spark, job)
    assert handed.select("batch_id").distinct().count() == 3
    assert handed.groupBy("batch_id", "target", "key").count().where("count > 1").isEmpty()
    provinces = handed.where("target = 'ProTop10'").groupBy("batch_id").agg(F.collect_set("key").alias("keys"))
    sets = [set(r["keys"]) for r in provinces.orderBy("batch_id").collect()]
    assert sets[0] <= sets[1] <= sets[2] == {"999", "Guangdong", "Tianjin", "北京"}


def test_finished_batches_are_gathered(spark, scratch, tmp_path):
    schema = "batch_id long, v string"
    for n in range(11):
        for _ in range(2):  # each one delivered twice
            write_batch(spark.createDataFrame([(n, "a"), (n, "b")], schema), scratch, n, gathered=3)
    got = read_batches(spark, scratch, spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, got.collect())) == [(n, v) for n in range(11) for v in "ab"]
    assert len(list(tmp_path.glob("batches=*"))) < 11


def test_live_targets_in_a_database(spark, scratch, monkeypatch):
    # Stands in for the database: keeps what each table is given.
    given: dict[str, list[tuple]] = {}
    monkeypatch.setattr(
        tables, "_merge_jdbc", lambda df, target: given.setdefault(target.table, []).extend(map(tuple, df.collect()))
    )
    cfg = SJ.MessageStreamConfig(
        work_dir=f"{scratch}/work",
        messages=golden.write_message_batches(spark, scratch, [[1, 2, 3, 4, 5], [6, 7, 8, 9, 10]]),
        province_lines=golden.write_dictionary(scratch),
        lines_format="text",
        max_files_per_trigger=1,
        database=tables.JdbcTarget(url="jdbc:none://nowhere", table="", merge_sql="unused"),
    )
    SJ.live_report_targets_stream_job(spark, cfg).await_completion()
    assert set(given) == {"SuccNum", "SuccMoney", "FairProvince", "ProTop10"}
    assert sorted(given["ProTop10"]) == [(0, "Guangdong", 1), (0, "北京", 2),
                                         (1, "999", 0), (1, "Guangdong", 2), (1, "Tianjin", 1), (1, "北京", 3)]
