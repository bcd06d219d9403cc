"""Alerts, final hours and history with live messages against plain Python, however the stream is cut."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rechargeflow.operators.decode import decode_messages
from rechargeflow.operators.facts import stream_fact_rows
from rechargeflow.plans import live_jobs as LJ
from rechargeflow.plans import log_files_job as LF
from rechargeflow.plans import queries as Q
from rechargeflow.plans.stream_jobs import MessageStreamConfig
from rechargeflow.schema import REPORT_FIELDS

HOUR = dt.timedelta(hours=1)


def alerts(facts):
    seen, runs, out = set(), defaultdict(int), set()
    for r in sorted(facts, key=lambda r: (r.broker_ts, r.msg_id)):
        if r.start_ts is None or r.start_ts < r.broker_ts - HOUR or r.value in seen:
            continue
        seen.add(r.value)
        if r.failure:
            runs[r.province] += 1
            if runs[r.province] == 3:
                out.add((r.msg_id, r.province, "outage", r.broker_ts, 3))
        else:
            if runs[r.province] >= 3:
                out.add((r.msg_id, r.province, "recovery", r.broker_ts, runs[r.province]))
            runs[r.province] = 0
    return out


def final_hours(facts, latest):
    hours = defaultdict(lambda: [set(), 0, 0, 0, 0])
    for r in facts:
        if r.start_ts is not None:
            closes = r.start_ts.replace(minute=0, second=0, microsecond=0) + 25 * HOUR
            if closes <= latest:
                h = hours[r.hour]
                if r.broker_ts >= closes:
                    h[4] += 1
                elif r.value not in h[0]:
                    h[0].add(r.value)
                    h[1], h[2], h[3] = h[1] + 1, h[2] + r.success, h[3] + r.paid
    return {(k, n, s, float(a), late) for k, (_, n, s, a, late) in hours.items()}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_stored_messages(spark, data_root, table):
    folder = f"{data_root}/{table}"
    facts = Q._message_facts(spark, folder).collect()
    latest = spark.read.parquet(f"{folder}/notify_messages.parquet").agg(F.max("broker_ts")).first()[0]
    got = Q.province_outage_alerts_stream_job(spark, folder).collect()
    assert set(map(tuple, got)) == alerts(facts) and len(got) == len(alerts(facts))
    got = Q.final_hourly_report_stream_job(spark, folder).collect()
    assert set(map(tuple, got)) == final_hours(facts, latest) and len(got) == len({r.hour for r in got}) > 0


def test_cut_and_restarted_stream(spark, data_root, scratch):
    """Four parts in the order of arrival, the last one only after a restart, and each written twice to the sinks."""
    folder = f"{data_root}/sf0.01"
    messages = spark.read.parquet(f"{folder}/notify_messages.parquet")
    cuts = [dt.datetime(2026, 1, 1), *(dt.datetime(2026, 6, d) for d in (9, 16, 24)), dt.datetime(2027, 1, 1)]

    def twice(writer):
        return lambda batch, batch_id: [writer(batch, batch_id) for _ in range(2)]

    def part(n):
        some = messages.where((F.col("broker_ts") >= F.lit(cuts[n])) & (F.col("broker_ts") < F.lit(cuts[n + 1])))
        some.coalesce(1).write.parquet(f"{scratch}/topic/part{n}")

    cfg = MessageStreamConfig(f"{scratch}/work", f"{scratch}/topic/part*", f"{folder}/province_lines.parquet", max_files_per_trigger=1)
    for last, parts in enumerate([(0, 1, 2), (3,)]):
        for n in parts:
            part(n)
        alerting = LJ.outage_alerts_job(spark, cfg, deliver=twice)
        alerting.await_completion()
        LJ.final_hourly_report_job(spark, cfg, deliver=twice).await_completion()
    facts = Q._message_facts(spark, folder).collect()
    latest = messages.agg(F.max("broker_ts")).first()[0]
    got = LJ.read_alerts(spark, alerting).collect()
    assert set(map(tuple, got)) == alerts(facts) and len(got) == len(alerts(facts)) > 0
    got = LJ.read_final_hours(spark, cfg).collect()
    assert set(map(tuple, got)) == final_hours(facts, latest) and len(got) == len({r.hour for r in got})


def province_hours(logs, facts):
    once = {}
    for r in [*logs, *facts]:
        if (r.serviceName or "").lower() == "rechargenotifyreq":
            once[tuple(r[c] for c in LJ.SAME_RECHARGE)] = r
    out = defaultdict(lambda: [0, 0, 0])
    for r in once.values():
        for n, v in enumerate((1, r.success, r.paid)):
            out[r.province, r.hour][n] += v
    return {(*k, n, s, float(a)) for k, (n, s, a) in out.items()}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_history_and_live(spark, data_root, scratch, table):
    folder = f"{data_root}/{table}"
    messages = spark.read.parquet(f"{folder}/notify_messages.parquet")
    names = (*REPORT_FIELDS, "orderId")
    facts = stream_fact_rows(decode_messages(messages, names), Q._dictionary(spark, folder)).collect()
    logs = Q._batch_facts(spark, folder)
    # Some recharges of the stream stand in the logs too.
    both = spark.read.parquet(f"{folder}/recharge_log.parquet")
    also = decode_messages(messages.where("msg_id % 3 = 0"), tuple(both.columns[:-1])).where("is_json").select(*both.columns[:-1])
    both.unionByName(also, allowMissingColumns=True).write.parquet(f"{scratch}/logs")
    cfg = MessageStreamConfig(f"{scratch}/work", f"{folder}/notify_messages.parquet", f"{folder}/province_lines.parquet")
    for _ in range(2):
        job = LJ.history_and_live_job(spark, cfg, f"{scratch}/logs", deliver=lambda w: lambda b, n: [w(b, n), w(b, n)])
        job.await_completion()
    got = LJ.read_province_hours(spark, job).collect()
    assert set(map(tuple, got)) == province_hours(logs.collect(), facts) and len(got) == len({r[:2] for r in got}) > 0


def test_new_log_files(spark, scratch):
    def line(day, fee, result="0000"):
        return f'{{"requestId":"{day}120000","chargefee":"{fee}","bussinessRst":"{result}"}}\n'

    logs, work = f"{scratch}/logs", f"{scratch}/work"
    spark.createDataFrame([(line("20260601", 5) + line("20260601", 2, "1") + "broken",)], "t string").write.text(f"{logs}/a.log")
    assert LF.add_new_log_files(spark, logs, work) == ["a.log"] and LF.add_new_log_files(spark, logs, work) == []
    spark.createDataFrame([("broken",)], "t string").write.text(f"{logs}/b.log")
    spark.createDataFrame([(line("20260601", 1.5) + line("20260602", 4),)], "t string").write.text(f"{logs}/c.log")
    assert LF.add_new_log_files(spark, logs, work) == ["b.log", "c.log"] and LF.add_new_log_files(spark, logs, work) == []
    got = sorted(map(tuple, LF.daily_totals(spark, work).collect()))
    assert got == [("20260601", 3, 2, 6.5, 2, "c.log"), ("20260602", 1, 1, 4.0, 1, "c.log")]
    assert sorted(r.file for r in LF.read_rejects(spark, work).collect()) == ["a.log", "b.log"]
