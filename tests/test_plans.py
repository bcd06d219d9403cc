"""Physical plans: lookups are broadcast, scans are pruned, no Python runs."""

from __future__ import annotations

import pytest

from rechargeflow.plans import queries as Q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_and_scan_pruned(spark, small_dir):
    text = plan(Q.province_failure_rate(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    scan = [line for line in text.splitlines() if "recharge_log" in line and "ReadSchema" in line]
    assert scan, text
    read_schema = scan[0].split("ReadSchema:")[1]
    for unused in ("retMsg", "clientIp", "phoneNo", "channelCode", "shouldfee", "orderId"):
        assert unused not in read_schema


@pytest.mark.parametrize(
    "name",
    [
        "province_failure_rate", "province_hourly", "recharge_facts_stream", "decode_messages",
        "province_failure_rate_rank", "hour_over_hour_change", "approx_duration_quantiles_by_province",
        "duplicate_requests", "hourly_order_forecast", "province_top10",
    ],
)
def test_no_python_in_plans(spark, small_dir, name):
    text = plan(getattr(Q, name)(spark, small_dir))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_aggregations_combine_before_shuffle(spark, small_dir):
    text = plan(Q.province_hourly(spark, small_dir))
    assert "partial_count" in text and "partial_sum" in text


def test_top_k_keeps_k_rows_per_task(spark, small_dir):
    text = plan(Q.province_top10(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_messages_are_parsed_once(spark, small_dir):
    text = plan(Q.recharge_facts_stream(spark, small_dir))
    assert text.count("from_json(") == 1
