"""Patterns, shifts, recoveries, bursts, phones and subtotals against plain Python over the fact rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rechargeflow.operators import activity as AC
from rechargeflow.operators import failures as FL
from rechargeflow.plans import queries as Q
from rechargeflow.schema import REPORT_FIELDS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def logs(spark, folder):
    return Q._batch_facts(spark, folder).collect()


def test_failure_patterns(spark, folder, logs):
    orders, failures = Counter(), Counter()
    for r in logs:
        row = (r.province, r.channelCode, r.serviceName, r.fee, r.requestId[8:10])
        for size in range(1, 6):
            for some in combinations(range(5), size):
                key = (some, tuple(row[n] for n in some))
                orders[key] += 1
                failures[key] += r.failure
    total = sum(r.failure for r in logs)
    want = set()
    for (some, values), n in failures.items():
        o = orders[some, values]
        if n and 100 * n >= total and Fraction(n, o) >= Fraction(3 * total, 2 * len(logs)):
            full = [None] * 5
            for at, v in zip(some, values):
                full[at] = v
            want.add((",".join(FL.PATTERN_FIELDS[i] for i in some), *full, o, n, n / o))
    got = Q.failure_patterns(spark, folder)
    assert got.columns == ["fields", *FL.PATTERN_FIELDS, "orders", "failures", "failure_rate"]
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want) > 0


def test_no_failures_have_no_pattern(spark):
    facts = "province string, channelCode string, serviceName string, fee decimal(18,2), requestId string, failure long"
    assert FL.failure_patterns(spark.createDataFrame([], facts)).count() == 0
    rows = [("A", None, "s", None, "2026060112", 0)] * 5
    assert FL.failure_patterns(spark.createDataFrame(rows, facts)).count() == 0


def _shifts(hours):
    """(started, peak, excess, orders, failures) of one province's sorted (hour, orders, failures)."""
    p = Fraction(sum(h[2] for h in hours), sum(h[1] for h in hours))
    out, run, excess = [], [], Fraction(0)
    for hour, orders, failures in [*hours, (None, 0, -(10**9))]:
        excess = max(Fraction(0), excess + failures - Fraction(3, 2) * p * orders)
        if excess > 0:
            run.append((excess, hour, orders, failures))
        elif run:
            top = max(range(len(run)), key=lambda n: (run[n][0], -n))
            if run[top][0] >= 10:
                upto = run[: top + 1]
                out.append((run[0][1], run[top][1], round(float(run[top][0]), 6), sum(r[2] for r in upto), sum(r[3] for r in upto)))
            run = []
    return out


def test_failure_rate_shifts(spark, folder, logs):
    hours = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in logs:
        if r.province is not None:
            hours[r.province][r.hour][0] += 1
            hours[r.province][r.hour][1] += r.failure
    want = {(p, *s) for p, of in hours.items() for s in _shifts([(h, *of[h]) for h in sorted(of)])}
    rows = Q.failure_rate_shifts(spark, folder).collect()
    assert {(r.province, r.started, r.peak, round(r.excess, 6), r.orders, r.failures) for r in rows} == want
    assert len(rows) == len(want) and all(r.failure_rate == r.failures / r.orders for r in rows)


def test_a_planted_shift_is_found_alone(spark):
    rows = []
    for n in range(200):
        bad = 4 if 80 <= n < 90 else 1
        rows += [("A", f"2026{n:06d}", int(k < bad)) for k in range(20)] + [("B", f"2026{n:06d}", int(k < 1)) for k in range(20)]
    found = FL.failure_rate_shifts(spark.createDataFrame(rows, "province string, hour string, failure long")).collect()
    assert [(r.province, r.started, r.peak) for r in found] == [("A", "2026000080", "2026000089")]


def test_recovery_after_failure(spark, folder):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = Q.recovery_after_failure(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    decoded = Q.DC.decode_messages(
        spark.read.parquet(f"{folder}/notify_messages.parquet"), (*REPORT_FIELDS, "channelCode")
    )
    facts = Q.FX.stream_fact_rows(decoded, Q._dictionary(spark, folder)).where("start_ts is not null").collect()
    successes = defaultdict(list)
    for r in facts:
        if r.success:
            successes[r.province, r.channelCode].append(r.start_ts)
    want = {}
    for r in facts:
        if r.failure:
            later = min((t for t in successes[r.province, r.channelCode] if t > r.start_ts), default=None)
            wait = None if later is None else (later - r.start_ts) // dt.timedelta(milliseconds=1)
            want[r.msg_id] = (r.province, r.channelCode, r.start_ts, later, wait)
    assert {r.msg_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(want) > 0


def test_recovery_across_ranges_and_ties(spark):
    start = dt.datetime(2026, 6, 1)
    rows = [(n, "A", None, start + dt.timedelta(seconds=n // 2), n % 2, 1 - n % 2) for n in range(200)]
    rows += [(900 + n, "A", None, start + dt.timedelta(seconds=50), 1, 0) for n in range(100)]
    rows = [r if r[0] >= 900 or r[0] < 100 or r[0] == 198 else (*r[:4], 1, 0) for r in rows]
    types = "msg_id long, province string, channelCode string, start_ts timestamp, failure long, success long"
    got = {r.msg_id: r.recovered_at for r in FL.recovery_after_failure(spark.createDataFrame(rows, types)).collect()}
    oks = sorted(r[3] for r in rows if r[5])
    assert got == {r[0]: next((t for t in oks if t > r[3]), None) for r in rows if r[4]}


def test_bursts(spark, folder):
    facts = {r.value: r for r in Q._message_facts(spark, folder).where("start_ts is not null").collect()}
    by_province = defaultdict(list)
    for r in facts.values():
        by_province[r.province].append(r)
    want = set()
    for province, rows in by_province.items():
        rows.sort(key=lambda r: r.start_ts)
        burst = []
        for r in [*rows, None]:
            if burst and (r is None or r.start_ts - burst[-1].start_ts > dt.timedelta(minutes=5)):
                if len(burst) > 1:
                    want.add((province, burst[0].start_ts, burst[-1].start_ts, len(burst),
                              sum(b.success for b in burst), float(sum(b.paid for b in burst))))
                burst = []
            burst.append(r)
    rows = [tuple(r) for r in Q.recharge_bursts(spark, folder).collect()]
    assert set(rows) == want and len(rows) == len(want) > 0


def test_active_phones(spark, folder, logs):
    orders, phones = Counter(), defaultdict(set)
    for r in logs:
        try:
            day = dt.datetime.strptime(r.day, "%Y%m%d").date()
        except ValueError:
            continue
        if r.phoneNo is not None:
            orders[day] += 1
            phones[day].add(r.phoneNo)
    got = Q.active_phones_by_period(spark, folder).collect()
    assert {(r.day, r.span_days) for r in got} == {(f"{d:%Y%m%d}", n) for d in orders for n in (1, 7, 30)}
    for r in got:
        end = dt.datetime.strptime(r.day, "%Y%m%d").date()
        days = [end - dt.timedelta(days=n) for n in range(r.span_days)]
        exact = len(set().union(*(phones.get(d, set()) for d in days)))
        assert r.orders == sum(orders[d] for d in days) and abs(r.phones - exact) <= max(2, 0.05 * exact)


def test_totals_at_all_levels(spark, folder, logs):
    want = defaultdict(lambda: [0, 0, 0])
    names = ("day", "province", "channelCode")
    for r in logs:
        for size in range(4):
            for some in combinations(names, size):
                key = (",".join(some) or "all", *(r[n] if n in some else None for n in names))
                for at, v in enumerate((1, r.success, r.paid)):
                    want[key][at] += v
    rows = Q.totals_at_all_levels(spark, folder).collect()
    assert {tuple(r)[:4]: [r.orders, r.successes, r.amount] for r in rows} == {
        k: [n, s, float(a)] for k, (n, s, a) in want.items()
    }
    assert len(rows) == len(want)


def test_empty_facts(spark, folder):
    none = Q._batch_facts(spark, folder).where(F.lit(False))
    assert AC.totals_at_all_levels(none).count() == 0
    assert AC.active_phones(AC.daily_phone_summaries(none)).count() == 0
    assert FL.failure_rate_shifts(none).count() == 0
