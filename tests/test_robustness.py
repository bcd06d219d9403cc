"""Interrupted writes, faulty inputs and reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargeflow.functions import columns as C
from rechargeflow.operators.decode import decode_messages
from rechargeflow.operators.forecast import hourly_order_forecast
from rechargeflow.operators.ranking import global_rank
from rechargeflow.plans import stream_jobs as SJ
from rechargeflow.sinks import tables
from rechargeflow.sinks.tables import JdbcTarget, merge_by_key, read_table
from tests import golden
from tests.test_streaming import BATCHES, _config

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_interrupted_merge_loses_no_key(spark, scratch):
    path = f"{scratch}/t"
    merge_by_key(spark.createDataFrame([(str(i), i) for i in range(100)], SCHEMA), path, ["k"])
    fails = F.udf(lambda v: 1 // (v - 7), "long")
    update = spark.createDataFrame([("5", 50), ("7", 7)], SCHEMA)
    with pytest.raises(Exception):
        merge_by_key(update.select("k", fails("v").alias("v")), path, ["k"])
    assert read_table(spark, path, SCHEMA).count() == 100
    merge_by_key(update, path, ["k"])
    got = {r.k: r.v for r in read_table(spark, path, SCHEMA).collect()}
    assert len(got) == 100 and got["5"] == 50 and got["6"] == 6


def test_merges_keep_two_versions(spark, scratch):
    for n in range(5):
        merge_by_key(spark.createDataFrame([("a", n)], SCHEMA), f"{scratch}/t", ["k"])
    assert len(tables._versions(spark, f"{scratch}/t")) == 2


@pytest.mark.parametrize("text,fee", [
    ('{"ext":{"chargefee":50.00},"chargefee":"50.0"}', "50.0"),
    ('{"ext":{"chargefee":50.0},"chargefee":50.00}', "50.00"),
    ('{"chargefee":50.00,"ext":{"chargefee":50.0}}', "50.00"),
    (r'{"retMsg":"a \" 1, \"chargefee\": 9.0","chargefee":-0}', "-0"),
    ('{"chargefee":1.50e2,"orderId":7}', "1.50e2"),
    ('{"chargefee":" 20"}', " 20"),
])
def test_number_text_of_the_top_level_field(spark, text, fee):
    row = decode_messages(spark.createDataFrame([(text,)], "value string")).first()
    assert row.is_json and row.chargefee == fee


@pytest.mark.parametrize("text", [
    '{"chargefee":05}', '{"chargefee":1.2.3}', '{"chargefee":1.}', '{"chargefee":-}', '{1:2}', '{"chargefee":5 6}',
    '{"chargefee":\x015\x01}', '{"chargefee":"a\x01"}', "{'chargefee':'5'}", '{"chargefee":NaN}', '{"chargefee":"5"} x', '{"chargefee":"5"}{"chargefee":"6"}',
    '{"chargefee":"5"},{"chargefee":"6"}', "[]", "12", "", '{"chargefee":"5"', None,
])
def test_not_a_json_object(spark, text):
    row = decode_messages(spark.createDataFrame([(text,)], "value string")).first()
    assert row.is_json is False and row.chargefee is None


def test_values_followed_by_a_line_break_are_invalid(spark):
    row = spark.createDataFrame([("20260601120000123", "50")], "t string, fee string").select(
        C.strict_timestamp("t").isNotNull(), C.strict_timestamp(F.concat("t", F.lit("\n"))).isNull(),
        C.fee_is_valid("fee"), ~C.fee_is_valid(F.concat("fee", F.lit("\n")))).first()
    assert all(row)


def test_ranks_of_a_wide_table_have_no_gaps(spark):
    df = spark.range(1_500_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("a"), F.repeat(F.lit("x"), 40).alias("b"))
    ranked = global_rank(df, [F.col("a")])
    assert ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()[:] == (1, 1_500_000, 1_500_000)


def test_forecast_ignores_a_stray_date(spark):
    rows = [(p, f"202606{d:02d}{h:02d}") for p in ("A", "B") for d in range(1, 11) for h in range(24) for _ in range(3)]
    schema = "province string, hour string"
    plain = hourly_order_forecast(spark.createDataFrame(rows, schema)).collect()
    stray = hourly_order_forecast(spark.createDataFrame([*rows, ("A", "2062060112")], schema)).collect()
    assert sorted(plain) == sorted(stray) and plain[0].day == "20260611"


def _add_file(spark, folder, rows):
    from rechargeflow.schema import MESSAGE_SCHEMA

    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/topic/batch002")


def test_no_snapshot_of_an_empty_batch(spark, scratch):
    cfg = _config(spark, scratch, BATCHES)
    _add_file(spark, scratch, [])
    job = SJ.province_success_snapshot_stream_job(spark, cfg)
    job.await_completion()
    assert {r.batch_id for r in SJ.read_snapshots(spark, job).collect()} == {0, 1}


def test_snapshot_job_stops_at_a_faulty_message(spark, scratch):
    cfg = _config(spark, scratch, BATCHES, on_invalid="fail")
    _add_file(spark, scratch, [(11, "t", 0, 10, dt.datetime(2017, 4, 13), None, "not json")])  # made up
    job = SJ.province_success_snapshot_stream_job(spark, cfg)
    with pytest.raises(Exception):
        job.await_completion()
    job.stop()


def test_streams_write_to_a_database_and_redis(spark, scratch, monkeypatch):
    """Stub writers stand in for the services."""
    cfg = _config(spark, scratch, BATCHES, database=JdbcTarget("jdbc:none", "", merge_sql="-"), redis={"host": "none"})
    cfg.province_lines = None  # these reports need no dictionary
    got: dict = {}

    def merge(df, target, keys):
        got.setdefault(target.table, {}).update({tuple(r[k] for k in keys): r[-1] for r in df.collect()})

    monkeypatch.setattr(SJ, "merge_by_key", merge)
    monkeypatch.setattr(SJ, "write_hash_totals_to_redis", lambda rows, host: got.update({r.field: r.value for r in rows.collect()}))
    SJ.hourly_success_count_stream_job(spark, cfg).await_completion()
    SJ.daily_amount_stream_job(spark, cfg).await_completion()
    assert sum(got["SuccNum"].values()) == 6 and got["20170412"] == 2085
