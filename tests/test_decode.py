"""Which message texts are one JSON object, and what their fields hold. All texts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rechargeflow.operators import stream_reports as S
from rechargeflow.operators.decode import decode_messages
from rechargeflow.plans import stream_jobs as SJ
from tests import golden

NO_OBJECT = [
    '{"serviceName":"x"},"y":2',
    '{"serviceName":"x"},"y":2,"_message_value":{"serviceName":"z"}',
    '{"a":1}]', '{"a":1}]]', '{"a":1},{"b":2}', '{"a":1},{"_message_end":"1"}]', '{"a":1} x', '{"a":1}}',
    '[{"serviceName":"x"}]', "null", "", " ", "5", '"x"', '{"a":', None, '{"a":05}', '{"a":01.5}', '{"a":12abc}',
    "{'a':1}", "{a:1}", '{"a":NaN}', '{"a":1,}', '{"a":-}', '{"a":1.}', '{"a":.5}', '{"a":+5}', '{"a":1 2}',
    '{"a":"x" "b":1}', '{"a":tru}', '{"chargefee":1.50,5:"x"}', '{"retMsg":"a\nb"}', '{"a":1}//x',
]
CHARGES = {
    '{"chargefee":50.00}': "50.00",
    ' {"chargefee" : 5e1 , "ext":{"a":[1,2.50,{"b":null}]}} \n': "5e1",
    '{"chargefee":-0}': "-0",
    '{"chargefee":50}': "50",
    '{"retMsg":"x: 5.00","chargefee":1.10}': "1.10",
    '{"chargefee":123456789012345678901234567890}': "123456789012345678901234567890",
    '{"chargefee":" 20"}': " 20",
    '{"ChargeFee":1.50}': None,
    '{"chargefee":null,"a":1.50}': None,
    "{}": None,
}


def test_only_one_object_is_json(spark):
    rows = spark.createDataFrame(list(enumerate(NO_OBJECT)), "msg_id long, value string")
    found = decode_messages(rows).drop("value", "msg_id").distinct().collect()
    assert [tuple(r) for r in found] == [(False, *[None] * 6)]


def test_numbers_keep_their_text(spark):
    rows = decode_messages(spark.createDataFrame([(v,) for v in CHARGES], "value string")).collect()
    assert {r.value: r.chargefee for r in rows} == CHARGES and all(r.is_json for r in rows)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_arrival_day_is_utc(spark, zone):
    late = dt.datetime(2026, 6, 1, 23, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        facts = spark.createDataFrame([("20260601", late, 1)], "day string, broker_ts timestamp, paid int")
        assert S.daily_figures_as_known(facts).first().arrival_day == "20260601"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_every_batch_with_messages_has_a_snapshot(spark, scratch):
    topic = golden.write_message_batches(spark, scratch, [[1, 2]])
    cfg = SJ.MessageStreamConfig(
        f"{scratch}/work", topic, golden.write_dictionary(scratch), lines_format="text", max_files_per_trigger=1
    )
    SJ.province_success_snapshot_stream_job(spark, cfg).await_completion()
    stored = spark.read.parquet(topic)
    for n, value in enumerate(('{"serviceName":"other"}', "no json"), 1):
        again = stored.limit(1).withColumn("value", F.lit(value))
        again.coalesce(1).write.parquet(f"{scratch}/topic/batch{n:03d}")
        job = SJ.province_success_snapshot_stream_job(spark, cfg)
        job.await_completion()
    job = SJ.province_success_snapshot_stream_job(spark, cfg)  # nothing new
    job.await_completion()
    rows = SJ.read_snapshots(spark, job).collect()
    by_batch = {n: {(r.province, r.successes) for r in rows if r.batch_id == n} for n in {r.batch_id for r in rows}}
    assert len(by_batch) == 3 and len({frozenset(v) for v in by_batch.values()}) == 1
