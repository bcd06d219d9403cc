"""Readers: JSON-lines logs, text dictionaries, stored fact partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from rechargeflow.operators.reports import duplicate_requests, line_fingerprint
from rechargeflow.schema import CORRUPT_COLUMN, LOG_FIELDS
from rechargeflow.sources.dictionary import load_dictionary, read_province_lines
from rechargeflow.sources.logs import read_recharge_log


def test_json_lines_round_trip(spark, odd_dir, scratch):
    stored = read_recharge_log(spark, f"{odd_dir}/recharge_log.parquet")
    valid_json = stored.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    # Lines that were not JSON go back out as their raw text.
    text = valid_json.select(F.to_json(F.struct(*LOG_FIELDS)).alias("value")).unionByName(
        stored.where(F.col(CORRUPT_COLUMN).isNotNull()).select(F.col(CORRUPT_COLUMN).alias("value"))
    )
    text.write.text(f"{scratch}/logs")
    back = read_recharge_log(spark, f"{scratch}/logs", "json")
    assert back.count() == stored.count()
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_text_dictionary_matches_stored_lines(spark, odd_dir, scratch):
    lines = read_province_lines(spark, f"{odd_dir}/province_lines.parquet").orderBy("line_no")
    with open(f"{scratch}/dict.txt", "w", encoding="utf-8") as f:
        for r in lines.collect():
            f.write(r.line.replace("\r", "") + "\n")
    from_text = load_dictionary(spark, f"{scratch}/dict.txt", "text")
    stored = load_dictionary(spark, f"{odd_dir}/province_lines.parquet")
    assert sorted(from_text.collect()) == sorted(stored.collect())


def test_fingerprint_tells_null_placement_and_free_text(spark):
    schema = ", ".join(f"{c} string" for c in LOG_FIELDS)
    base = {c: "x" for c in LOG_FIELDS}
    a = dict(base, phoneNo=None, clientIp="a")
    b = dict(base, phoneNo="a", clientIp=None)
    rows = [tuple(r[c] for c in LOG_FIELDS) for r in (a, b, a)]
    df = spark.createDataFrame(rows, schema)
    prints = [tuple(r) for r in df.select(*line_fingerprint()).collect()]
    assert prints[0] == prints[2] and prints[0] != prints[1]


def test_duplicate_requests_identical_flag(spark):
    import decimal

    schema = ", ".join(f"{c} string" for c in LOG_FIELDS) + ", paid decimal(18,2)"
    line = {c: "v" for c in LOG_FIELDS}
    rows = [
        tuple({**line, "requestId": "r1"}[c] for c in LOG_FIELDS) + (decimal.Decimal(10),),
        tuple({**line, "requestId": "r1"}[c] for c in LOG_FIELDS) + (decimal.Decimal(10),),
        tuple({**line, "requestId": "r2"}[c] for c in LOG_FIELDS) + (decimal.Decimal(5),),
        tuple({**line, "requestId": "r2", "retMsg": "other"}[c] for c in LOG_FIELDS) + (decimal.Decimal(7),),
        tuple({**line, "requestId": "r3"}[c] for c in LOG_FIELDS) + (decimal.Decimal(1),),
    ]
    got = sorted(tuple(r) for r in duplicate_requests(spark.createDataFrame(rows, schema)).collect())
    assert got == [("r1", 2, True, 10.0), ("r2", 2, False, 5.0)]


def test_unsplittable_input_is_spread(spark, odd_dir, scratch):
    import gzip

    stored = read_recharge_log(spark, f"{odd_dir}/recharge_log.parquet")
    lines = [r.value for r in stored.select(
        F.coalesce(F.col(CORRUPT_COLUMN), F.to_json(F.struct(*LOG_FIELDS))).alias("value")).collect()]
    with gzip.open(f"{scratch}/logs.json.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    one = read_recharge_log(spark, f"{scratch}/logs.json.gz", "json")
    assert one.rdd.getNumPartitions() == 1
    spread = read_recharge_log(spark, f"{scratch}/logs.json.gz", "json", min_partitions=8)
    assert spread.rdd.getNumPartitions() == 8
    assert spread.count() == stored.count()
    assert spread.exceptAll(stored).count() == 0
