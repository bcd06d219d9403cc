"""Streams equal batch results, survive restarts and replays."""

from __future__ import annotations

from pathlib import Path

import pytest

from rechargeflow.operators import facts as FX
from rechargeflow.operators import stream_reports as S
from rechargeflow.operators.decode import decode_messages
from rechargeflow.plans import stream_jobs as SJ
from rechargeflow.sinks.tables import merge_by_key
from rechargeflow.sources.dictionary import load_dictionary
from tests import golden

# Record numbers per stored message file; later files carry late records.
BATCHES = [[1, 2, 3, 4, 5], [6, 7, 8, 9, 10]]
OUT_OF_ORDER = [[10, 7, 2], [1, 9], [3, 4, 5, 6, 8]]


def _config(spark, folder, batches, **kw):
    topic = golden.write_message_batches(spark, folder, batches)
    return SJ.MessageStreamConfig(
        work_dir=f"{folder}/work",
        messages=topic,
        province_lines=golden.write_dictionary(folder),
        lines_format="text",
        max_files_per_trigger=1,
        **kw,
    )


def _batch_facts(spark, folder):
    dictionary = load_dictionary(spark, f"{folder}/provinces.txt", "text")
    decoded = decode_messages(golden.messages(spark))
    return FX.stream_fact_rows(decoded, dictionary), FX.counted_messages(decoded, dictionary)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("batches", [BATCHES, OUT_OF_ORDER])
def test_hourly_success_count_stream_equals_batch(spark, scratch, batches):
    cfg = _config(spark, scratch, batches)
    job = SJ.hourly_success_count_stream_job(spark, cfg)
    job.await_completion()
    facts, _ = _batch_facts(spark, scratch)
    assert _sorted(SJ.read_succ_num(spark, job)) == _sorted(S.hourly_success_count_table(facts))


def test_stream_jobs_equal_batch(spark, scratch):
    cfg = _config(spark, scratch, OUT_OF_ORDER)
    facts, counted = _batch_facts(spark, scratch)
    amount = SJ.hourly_success_amount_stream_job(spark, cfg)
    amount.await_completion()
    assert _sorted(SJ.read_succ_money(spark, amount)) == _sorted(S.hourly_success_amount(facts))
    fails = SJ.hourly_province_failures_stream_job(spark, cfg)
    fails.await_completion()
    assert _sorted(SJ.read_fail_province(spark, fails)) == _sorted(S.hourly_failure_label_table(facts))
    daily = SJ.daily_amount_stream_job(spark, cfg)
    daily.await_completion()
    assert _sorted(SJ.read_hashes(spark, daily)) == [("totalMoney", "20170412", 2085), ("totalMoney", "20170413", 0)]
    total = SJ.total_orders_stream_job(spark, cfg)
    total.await_completion()
    assert _sorted(SJ.read_scalars(spark, total)) == [("sumOrders", 9)]
    per_batch = SJ.microbatch_order_count_stream_job(spark, cfg)
    per_batch.await_completion()
    assert _sorted(SJ.read_batch_counts(spark, per_batch)) == [(0, 3), (1, 2), (2, 4)]
    rejects = SJ.read_quarantine(spark, amount)
    assert rejects.count() == 0


def test_running_totals_stay_in_few_partitions(spark, scratch):
    cfg = _config(spark, scratch, BATCHES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        job = SJ.hourly_success_amount_stream_job(spark, cfg)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
        job.await_completion()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in Path(job.checkpoint, "state", "0").iterdir() if p.name.isdigit()]
    assert len(partitions) == cfg.state_partitions == 6
    facts, _ = _batch_facts(spark, scratch)
    assert _sorted(SJ.read_succ_money(spark, job)) == _sorted(S.hourly_success_amount(facts))


def test_micro_batch_counts_follow_files(spark, scratch):
    cfg = _config(spark, scratch, BATCHES)
    job = SJ.microbatch_order_count_stream_job(spark, cfg)
    job.await_completion()
    assert _sorted(SJ.read_batch_counts(spark, job)) == [(0, 4), (1, 5)]


def _twice(batch_to_repeat):
    def wrap(writer):
        def write(df, batch_id):
            writer(df, batch_id)
            if batch_id == batch_to_repeat:
                writer(df, batch_id)
        return write
    return wrap


def test_upsert_replay_and_seeded_rows(spark, scratch):
    cfg = _config(spark, scratch, BATCHES)
    seed = spark.createDataFrame([("2000010100", 1.5), ("2017041203", -1.0)], "hour string, amount double")
    merge_by_key(seed, cfg.path("tables", "SuccMoney"), ["hour"])
    job = SJ.hourly_success_amount_stream_job(spark, cfg, deliver=_twice(1))
    job.await_completion()
    got = dict((r.hour, r.amount) for r in SJ.read_succ_money(spark, job).collect())
    assert got == {"2000010100": 1.5, "2017041203": pytest.approx(2031.8), "2017041204": 50.0,
                   "2017041223": 5.0, "2017041300": 0.0}
    assert SJ.read_succ_money(spark, job).count() == 5


def test_restart_mid_stream(spark, scratch):
    cfg = _config(spark, scratch, OUT_OF_ORDER, trigger="1 second")
    first = SJ.hourly_success_count_stream_job(spark, cfg)
    first.wait_for_batches(1)
    first.stop()
    cfg.trigger = "available_now"
    resumed = SJ.hourly_success_count_stream_job(spark, cfg)
    resumed.await_completion()
    facts, _ = _batch_facts(spark, scratch)
    assert _sorted(SJ.read_succ_num(spark, resumed)) == _sorted(S.hourly_success_count_table(facts))


def test_snapshots_replace_replayed_batch(spark, scratch):
    cfg = _config(spark, scratch, BATCHES)
    job = SJ.province_success_snapshot_stream_job(spark, cfg, deliver=_twice(0))
    job.await_completion()
    snaps = SJ.read_snapshots(spark, job)
    got = sorted(tuple(r) for r in snaps.collect())
    assert got == [(0, "Guangdong", 1), (0, "北京", 2),
                   (1, "999", 0), (1, "Guangdong", 2), (1, "Tianjin", 1), (1, "北京", 3)]


def test_quarantine_stream(spark, scratch):
    cfg = _config(spark, scratch, BATCHES)
    # Made-up faulty messages appended as a third file.
    import datetime as dt
    from rechargeflow.schema import MESSAGE_SCHEMA

    bad = spark.createDataFrame(
        [(11, "t", 0, 10, dt.datetime(2017, 4, 13), None, "not json"),
         (12, "t", 0, 11, dt.datetime(2017, 4, 13), None, '{"serviceName":"reChargeNotifyReq","chargefee":"x"}')],
        MESSAGE_SCHEMA,
    )
    bad.coalesce(1).write.parquet(f"{scratch}/topic/batch002")
    job = SJ.hourly_success_count_stream_job(spark, cfg)
    job.await_completion()
    got = sorted((r.msg_id, r.reason) for r in SJ.read_quarantine(spark, job).collect())
    assert got == [(11, "bad_json"), (12, "bad_request_id")]


def test_fail_mode_stops_the_stream(spark, scratch):
    cfg = _config(spark, scratch, BATCHES, on_invalid="fail")
    import datetime as dt
    from rechargeflow.schema import MESSAGE_SCHEMA

    spark.createDataFrame([(11, "t", 0, 10, dt.datetime(2017, 4, 13), None, "not json")],
                          MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/batch002")
    job = SJ.hourly_success_count_stream_job(spark, cfg)
    with pytest.raises(Exception):
        job.await_completion()
    job.stop()


def test_quarantine_job_and_fail_mode(spark, scratch):
    import datetime as dt
    from rechargeflow.schema import MESSAGE_SCHEMA

    cfg = _config(spark, scratch, BATCHES)
    # A made-up message that is not JSON, stored as a third file.
    spark.createDataFrame([(11, "t", 0, 10, dt.datetime(2017, 4, 13), None, "not json")],
                          MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/batch002")
    job = SJ.message_quarantine_job(spark, cfg)
    job.await_completion()
    assert [(r.msg_id, r.reason, r.value) for r in SJ.read_quarantine(spark, job).collect()] == [
        (11, "bad_json", "not json")
    ]
    failing = SJ.message_quarantine_job(spark, SJ.MessageStreamConfig(**{**cfg.__dict__, "work_dir": f"{scratch}/w2",
                                                                         "on_invalid": "fail"}))
    with pytest.raises(Exception):
        failing.await_completion()
    failing.stop()


def test_jobs_can_share_a_work_folder(spark, scratch):
    cfg = _config(spark, scratch, OUT_OF_ORDER)
    counts = SJ.hourly_success_count_stream_job(spark, cfg)
    amounts = SJ.daily_amount_stream_job(spark, cfg)
    counts.await_completion()
    amounts.await_completion()
    facts, _ = _batch_facts(spark, scratch)
    assert _sorted(SJ.read_succ_num(spark, counts)) == _sorted(S.hourly_success_count_table(facts))
    assert _sorted(SJ.read_hashes(spark, amounts)) == [("totalMoney", "20170412", 2085), ("totalMoney", "20170413", 0)]
    assert counts.quarantine != amounts.quarantine
