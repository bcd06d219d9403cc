"""Approximate, ranking and forecasting reports against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from rechargeflow.operators.forecast import hourly_order_forecast
from rechargeflow.operators.ranking import global_rank
from rechargeflow.plans import queries as Q
from rechargeflow.sources.dictionary import dictionary_tokens, parse_dictionary


def test_approx_distinct_within_five_percent(spark, odd_dir):
    facts = Q._batch_facts(spark, odd_dir)
    exact = dict((r.day, r.n) for r in facts.groupBy("day").agg(F.count_distinct("requestId").alias("n")).collect())
    for r in Q.approx_distinct_requests_daily(spark, odd_dir).collect():
        assert abs(r.distinct_requests - exact[r.day]) <= 0.05 * exact[r.day] + 1e-9
        assert r.distinct_requests <= r.lines * 1.05


def test_quantiles_rank_bound(spark, odd_dir):
    facts = Q._message_facts(spark, odd_dir)
    timed = facts.where((F.col("success") == 1) & F.col("duration_ms").isNotNull())
    groups: dict = {}
    for r in timed.select("province", "duration_ms").collect():
        groups.setdefault(r.province, []).append(r.duration_ms)
    got = {r.province: r for r in Q.approx_duration_quantiles_by_province(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for p, values in groups.items():
        values.sort()
        n = len(values)
        row = got[p]
        assert row.recharges == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack, (p, q, v)


def test_global_rank_matches_sorting(spark):
    random.seed(7)
    rows = [(i, random.randint(0, 50), random.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, a long, b double").repartition(13)
    ranked = global_rank(df, [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()])
    got = sorted((r.rank, r.id) for r in ranked.collect())
    expected = sorted(rows, key=lambda t: (-t[1], t[2], t[0]))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1] for g in got] == [t[0] for t in expected]


def test_dictionary_tokens(spark):
    # Made-up dictionary lines with the usual dirt.
    lines = spark.createDataFrame(
        [(1, "code\tname"), (2, "  169 Eastmere  "), (3, "342  Sundral"), (4, "364 西芷\r"), (5, ""),
         (6, "  "), (7, "410"), (8, "339 Rosk formerly-Roskvale"), (9, "274 Old"), (10, "274 New"),
         (11, "118 Brenvale"), (12, "118 Brenvale")],
        "line_no long, line string",
    )
    assert dictionary_tokens(lines).count() == 9
    got = dict((r.code, r.name) for r in parse_dictionary(lines).collect())
    assert got == {"code": "name", "169": "Eastmere", "342": "Sundral", "364": "西芷", "339": "Rosk",
                   "274": "New", "118": "Brenvale"}


def test_forecast_beats_naive_on_held_out_day(spark, data_root):
    facts = Q._batch_facts(spark, f"{data_root}/sf0.01")
    held_out = dt.date(2026, 6, 30)
    forecast = hourly_order_forecast(facts, last_day=held_out - dt.timedelta(days=1))
    predicted = {(r.province, r.hour): r.forecast_orders for r in forecast.collect()}
    assert all(v >= 0 for v in predicted.values())
    actual_rows = facts.where(F.col("day") == "20260630").groupBy("province", "hour").count().collect()
    actual = {(r.province, r.hour): r["count"] for r in actual_rows}
    yesterday_rows = facts.where(F.col("day") == "20260629").groupBy("province", "hour").count().collect()
    naive = {(r.province, "20260630" + r.hour[8:]): r["count"] for r in yesterday_rows}
    keys = set(actual) | set(predicted)
    model_err = sum(abs(predicted.get(k, 0.0) - actual.get(k, 0)) for k in keys)
    naive_err = sum(abs(naive.get(k, 0) - actual.get(k, 0)) for k in keys | set(naive))
    assert model_err < naive_err
    # Daily totals of the forecast stay close to the held-out day's totals.
    assert sum(predicted.values()) == pytest.approx(sum(actual.values()), rel=0.25)


def test_failure_spike_flags_a_bad_hour(spark):
    rows = []
    for h in range(24):
        for i in range(40):
            failed = (i % 10 == 0) if h != 19 else (i % 2 == 0)
            rows.append(("P", f"20260601{h:02d}", 1 if failed else 0, 0 if failed else 1))
    facts = spark.createDataFrame(rows, "province string, hour string, failure long, success long")
    from rechargeflow.operators.reports import failure_rate_spike_hours

    got = [(r.province, r.hour) for r in failure_rate_spike_hours(facts).collect()]
    assert got == [("P", "2026060119")]


def test_forecast_short_history_is_not_diluted(spark):
    # Made-up facts: two days, 10 orders at 09:00 each day for one province.
    rows = [("P", f"2026060{d}09") for d in (1, 2) for _ in range(10)]
    facts = spark.createDataFrame(rows, "province string, hour string")
    got = {r.hour: r.forecast_orders for r in hourly_order_forecast(facts).collect()}
    assert len(got) == 24
    assert sum(got.values()) == pytest.approx(10.0)
    assert max(got, key=got.get) == "2026060309"
