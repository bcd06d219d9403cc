"""Table sinks: append, partition replace and keyed merge."""

from __future__ import annotations

from pyspark.sql import types as T
from rechargeflow.sinks.tables import append_rows, merge_by_key, read_table, replace_partitions

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0] is None, str(t)))


def test_merge_upserts_and_is_idempotent(spark, scratch):
    path = f"{scratch}/t"
    merge_by_key(spark.createDataFrame([("a", 1), ("b", 2), (None, 9)], SCHEMA), path, ["k"])
    update = spark.createDataFrame([("b", 20), ("c", 3), (None, 90)], SCHEMA)
    merge_by_key(update, path, ["k"])
    merge_by_key(update, path, ["k"])
    assert _rows(read_table(spark, path, SCHEMA)) == [("a", 1), ("b", 20), ("c", 3), (None, 90)]


def test_merge_with_many_keys_keeps_the_others(spark, scratch):
    path = f"{scratch}/t"
    merge_by_key(spark.createDataFrame([(str(i), i) for i in range(200)], SCHEMA), path, ["k"])
    merge_by_key(spark.createDataFrame([("7", 700)], SCHEMA), path, ["k"])
    got = dict(_rows(read_table(spark, path, SCHEMA)))
    assert len(got) == 200 and got["7"] == 700 and got["8"] == 8


def test_replace_partitions_keeps_other_partitions(spark, scratch):
    path = f"{scratch}/p"
    schema = T.StructType([T.StructField("day", T.StringType()), T.StructField("v", T.LongType())])
    replace_partitions(spark.createDataFrame([("20260601", 1), ("20260602", 2)], schema), path, ["day"])
    replace_partitions(spark.createDataFrame([("20260602", 5)], schema), path, ["day"])
    replace_partitions(spark.createDataFrame([("20260602", 5)], schema), path, ["day"])
    assert _rows(read_table(spark, path, schema)) == [("20260601", 1), ("20260602", 5)]


def test_append_twice_stores_twice(spark, scratch):
    path = f"{scratch}/a"
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    append_rows(df, path)
    append_rows(df, path)
    assert _rows(read_table(spark, path, SCHEMA)) == [("a", 1), ("a", 1)]


def test_jdbc_merge_needs_a_merge_statement(spark):
    import pytest

    from rechargeflow.sinks.tables import JdbcTarget

    target = JdbcTarget(url="jdbc:none://nowhere", table="SuccNum")
    with pytest.raises(ValueError):
        merge_by_key(spark.createDataFrame([("a", 1)], SCHEMA), target, ["k"])
