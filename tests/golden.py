"""Ten hand-written recharge records covering the edge cases, and the
province dictionary they are looked up in. All records are made up for the
tests."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from rechargeflow.schema import MESSAGE_SCHEMA

RECORDS = [
    {"serviceName": "reChargeNotifyReq", "requestId": "201704120300133930001", "receiveNotifyTime": "20170412030020592", "chargefee": "1000", "bussinessRst": "0000", "provinceCode": "100"},
    {"serviceName": "RECHARGENOTIFYREQ", "requestId": "201704120300599990002", "receiveNotifyTime": "20170412030103599", "chargefee": "10.9", "bussinessRst": "0000", "provinceCode": "100"},
    {"serviceName": "reChargeNotifyReq", "requestId": "201704120301000000003", "receiveNotifyTime": "20170412030109000", "chargefee": "500", "bussinessRst": "1001", "provinceCode": "100"},
    {"serviceName": "reChargeNotifyReq", "requestId": "201704120359599990004", "receiveNotifyTime": "20170412040010799", "chargefee": "20.9", "bussinessRst": "0000", "provinceCode": "200"},
    {"serviceName": "otherReq", "requestId": "201704120400000000005", "receiveNotifyTime": "20170412040001000", "chargefee": "300", "bussinessRst": "0000", "provinceCode": "200"},
    {"serviceName": "reChargeNotifyReq", "requestId": "201704120400000000006", "receiveNotifyTime": "20170412035952801", "chargefee": "50", "bussinessRst": "0000", "provinceCode": "201"},
    {"serviceName": "reChargeNotifyReq", "requestId": "201704130000000000007", "receiveNotifyTime": "20170413000001000", "chargefee": "70", "bussinessRst": "9999", "provinceCode": "999"},
    {"serviceName": "reChargeNotifyReq", "requestId": "201704120300300000008", "receiveNotifyTime": "20170412030031000", "chargefee": "40", "bussinessRst": "1001", "provinceCode": "100"},
    {"serviceName": "reChargeNotifyReq", "requestId": "201704120300133930001", "receiveNotifyTime": "20170412030020592", "chargefee": "1000", "bussinessRst": "0000", "provinceCode": "100"},
    {"serviceName": "reChargeNotifyReq", "requestId": "201704122359590000010", "receiveNotifyTime": "20170413000035000", "chargefee": "5", "bussinessRst": "0000", "provinceCode": "220", "extra": 1},
]

DICTIONARY_TEXT = "100 北京\n200 Guangdong\n201 Guangdong\n220 OldName\n220 Tianjin ignored\n"

# Duration of each record in milliseconds and 3.6-second ticks; None where
# the record is not a recharge notification.
DURATIONS = [(7199, 1), (3600, 1), (0, 0), (10800, 3), None, (-7199, -1), (0, 0), (0, 0), (7199, 1), (36000, 10)]


def write_logs(folder: str, records: list[dict] | None = None, extra_lines: list[str] = ()) -> str:
    path = os.path.join(folder, "logs.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        for r in records if records is not None else RECORDS:
            f.write(json.dumps(r, ensure_ascii=False) + "\n")
        for line in extra_lines:
            f.write(line + "\n")
    return path


def write_dictionary(folder: str, text: str = DICTIONARY_TEXT) -> str:
    path = os.path.join(folder, "provinces.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def messages(spark: SparkSession, numbers: list[int] | None = None) -> DataFrame:
    """Records (by 1-based number) as queue messages in partition 0; the
    message id is the record number."""
    import datetime as dt

    base = dt.datetime(2017, 4, 13, 1, 0, 0)
    numbers = numbers if numbers is not None else list(range(1, len(RECORDS) + 1))
    rows = [
        (n, "recharge-notify", 0, n - 1, base, None, json.dumps(RECORDS[n - 1], ensure_ascii=False))
        for n in numbers
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def write_message_batches(spark: SparkSession, folder: str, batches: list[list[int]]) -> str:
    """Store the records as message files, one folder per batch of record
    numbers, written in order; returns a pattern matching the folders."""
    topic = os.path.join(folder, "topic")
    for b, numbers in enumerate(batches):
        messages(spark, numbers).coalesce(1).write.parquet(os.path.join(topic, f"batch{b:03d}"))
    return os.path.join(topic, "batch*")
