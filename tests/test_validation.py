"""Invalid records: each case changes one field of a valid record."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rechargeflow.operators import facts as FX
from rechargeflow.operators.decode import decode_messages
from rechargeflow.sources.dictionary import load_dictionary
from rechargeflow.sources.logs import read_recharge_log
from tests import golden

BASE = dict(golden.RECORDS[0])


def changed(**fields):
    r = dict(BASE)
    for k, v in fields.items():
        if v is _MISSING:
            r.pop(k, None)
        else:
            r[k] = v
    return r


_MISSING = object()

LOG_CASES = [
    ("bad_request_id", changed(requestId=_MISSING)),
    ("bad_request_id", changed(requestId="20170412030")),
    ("bad_fee", changed(chargefee=_MISSING)),
    ("bad_fee", changed(chargefee="abc")),
    ("bad_fee", changed(chargefee="abc", bussinessRst="1001")),
    ("bad_fee", changed(chargefee="NaN")),
    ("bad_fee", changed(chargefee="1,000")),
    ("bad_fee", changed(chargefee="")),
    ("no_result", changed(bussinessRst=_MISSING)),
]

VALID_CASES = [
    changed(requestId="201704120300"),  # 12 characters: counted, no duration
    changed(receiveNotifyTime=_MISSING),
    changed(receiveNotifyTime="2017-04-12 03:00:20"),
    changed(provinceCode=_MISSING),
    changed(serviceName=_MISSING),
    changed(chargefee=" 20"),
    changed(chargefee="-30"),
    changed(chargefee="20.009"),
]


@pytest.fixture()
def dictionary(spark, scratch):
    return load_dictionary(spark, golden.write_dictionary(scratch), "text")


@pytest.mark.parametrize("reason,record", LOG_CASES)
def test_log_rejects(spark, scratch, dictionary, reason, record):
    logs = read_recharge_log(spark, golden.write_logs(scratch, [record]), "json")
    rejects = FX.log_rejects(logs).collect()
    assert [r.reason for r in rejects] == [reason]
    assert FX.batch_fact_rows(logs, dictionary).count() == 0
    with pytest.raises(PySparkException):
        FX.batch_fact_rows(logs, dictionary, on_invalid="fail").collect()


def test_bad_json_line_is_quarantined(spark, scratch, dictionary):
    # A made-up truncated log line.
    logs = read_recharge_log(spark, golden.write_logs(scratch, [BASE], ['{"serviceName": "re']), "json")
    rejects = FX.log_rejects(logs).collect()
    assert [(r.reason, r.raw) for r in rejects] == [("bad_json", '{"serviceName": "re')]
    assert FX.batch_fact_rows(logs, dictionary).count() == 1


@pytest.mark.parametrize("record", VALID_CASES)
def test_log_counted(spark, scratch, dictionary, record):
    logs = read_recharge_log(spark, golden.write_logs(scratch, [record]), "json")
    assert FX.log_rejects(logs).count() == 0
    assert FX.batch_fact_rows(logs, dictionary, on_invalid="fail").count() == 1


def test_fee_rounding_and_province_fallback(spark, scratch, dictionary):
    recs = [changed(chargefee="20.009", provinceCode=" 100"), changed(chargefee="-30.50", provinceCode=_MISSING)]
    logs = read_recharge_log(spark, golden.write_logs(scratch, recs), "json")
    got = sorted((str(r.fee), r.province) for r in FX.batch_fact_rows(logs, dictionary).collect())
    assert got == [("-30.50", None), ("20.01", " 100")]


def _decoded(spark, values):
    from rechargeflow.schema import MESSAGE_SCHEMA
    import datetime as dt

    rows = [(i, "t", 0, i, dt.datetime(2017, 4, 13), None, v) for i, v in enumerate(values)]
    return decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))


def test_message_reasons(spark):
    values = [
        None,
        "not json",
        '{"serviceName": "reChargeNotifyReq", "requestId": "2017',  # cut short
        "[1, 2]",
        json.dumps(changed(serviceName=_MISSING)),
        json.dumps({**changed(serviceName=_MISSING), "ServiceName": "reChargeNotifyReq"}),
        json.dumps(changed(serviceName=None)),
        json.dumps(changed(serviceName="otherReq", chargefee="abc")),
        json.dumps(changed(serviceName=" reChargeNotifyReq", chargefee="abc")),
        json.dumps(changed(requestId="2017041203")),
        json.dumps(changed(chargefee="abc")),
        json.dumps(changed(bussinessRst=None)),
        json.dumps(BASE),
    ]
    got = [(r.msg_id, r.reason) for r in FX.message_rejects(_decoded(spark, values)).orderBy("msg_id").collect()]
    assert got == [
        (0, "bad_json"), (1, "bad_json"), (2, "bad_json"), (3, "bad_json"),
        (4, "no_service"), (5, "no_service"), (6, "no_service"),
        (9, "bad_request_id"), (10, "bad_fee"), (11, "no_result"),
    ]


def test_message_number_text_as_written(spark):
    values = ['{"serviceName":"reChargeNotifyReq","chargefee":50.00,"requestId":"201704120300133930001",'
              '"bussinessRst":"0000","provinceCode":236,"ext":{"chargefee":7}}']
    r = _decoded(spark, values).collect()[0]
    assert r.is_json and r.chargefee == "50.00" and r.provinceCode == "236"


def test_message_law_every_message_once(spark, odd_dir):
    from rechargeflow.sources.messages import read_messages

    decoded = decode_messages(read_messages(spark, f"{odd_dir}/notify_messages.parquet"))
    dictionary = load_dictionary(spark, f"{odd_dir}/province_lines.parquet")
    facts = FX.stream_fact_rows(decoded, dictionary).select("msg_id")
    rejects = FX.message_rejects(decoded).select("msg_id")
    others = decoded.where(F.col("is_json") & F.col("serviceName").isNotNull()
                           & (F.lower("serviceName") != "rechargenotifyreq")).select("msg_id")
    total = decoded.count()
    assert facts.count() + rejects.count() + others.count() == total
    assert facts.unionByName(rejects).unionByName(others).distinct().count() == total


def test_log_law_facts_plus_rejects(spark, odd_dir):
    logs = read_recharge_log(spark, f"{odd_dir}/recharge_log.parquet")
    dictionary = load_dictionary(spark, f"{odd_dir}/province_lines.parquet")
    assert FX.batch_fact_rows(logs, dictionary).count() + FX.log_rejects(logs).count() == logs.count()


def test_message_fail_mode_raises(spark, tmp_path):
    decoded = _decoded(spark, ["not json", json.dumps(BASE)])
    dictionary = load_dictionary(spark, golden.write_dictionary(str(tmp_path)), "text")
    with pytest.raises(PySparkException):
        FX.stream_fact_rows(decoded, dictionary, on_invalid="fail").collect()


def test_recharge_only_batch_facts(spark, scratch, dictionary):
    from rechargeflow.operators import reports as R

    recs = list(golden.RECORDS) + [changed(serviceName=_MISSING)]
    logs = read_recharge_log(spark, golden.write_logs(scratch, recs), "json")
    every = R.province_failure_rate(FX.batch_fact_rows(logs, dictionary)).collect()
    only = R.province_failure_rate(FX.batch_fact_rows(logs, dictionary, recharge_only=True)).collect()
    assert {r.province: r.orders for r in every} == {"北京": 6, "Guangdong": 3, "Tianjin": 1, "999": 1}
    assert {r.province: r.orders for r in only} == {"北京": 5, "Guangdong": 2, "Tianjin": 1, "999": 1}
    assert [r.reason for r in FX.log_rejects(logs, recharge_only=True).collect()] == ["no_service"]
    assert FX.log_rejects(logs).count() == 0
