"""Relations that must hold between reports over the same tables."""

from __future__ import annotations

import collections

import pytest

from rechargeflow.plans import queries as Q


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_batch_totals(spark, data_dir):
    facts = Q.recharge_facts_batch(spark, data_dir).count()
    rates = rows(Q.province_failure_rate(spark, data_dir))
    assert sum(r["orders"] for r in rates) == facts
    overview = rows(Q.province_daily_overview(spark, data_dir))
    assert all(r["successes"] + r["failures"] == r["orders"] for r in overview)
    assert sum(r["orders"] for r in overview) == facts
    mix = collections.Counter()
    for r in rows(Q.service_mix_daily(spark, data_dir)):
        mix[r["day"]] += r["lines"]
    daily = {r["day"]: r["orders"] for r in rows(Q.daily_failure_rate(spark, data_dir))}
    assert dict(mix) == daily


def test_minutes_add_up_to_hours(spark, data_dir):
    hours = {(r["province"], r["hour"]): (r["orders"], r["amount"]) for r in rows(Q.province_hourly(spark, data_dir))}
    summed = collections.defaultdict(lambda: [0, 0.0])
    for r in rows(Q.province_minutely(spark, data_dir)):
        key = (r["province"], r["minute"][:10])
        summed[key][0] += r["orders"]
        summed[key][1] += r["amount"]
    assert set(summed) == set(hours)
    for key, (orders, amount) in hours.items():
        assert summed[key][0] == orders and summed[key][1] == pytest.approx(amount)


def test_lookup_keeps_every_line(spark, data_dir):
    from rechargeflow.sources.logs import read_recharge_log

    assert Q.province_enriched_logs(spark, data_dir).count() == read_recharge_log(
        spark, f"{data_dir}/recharge_log.parquet"
    ).count()


def test_dedup_never_adds_orders(spark, data_dir):
    full = {r["province"]: r["orders"] for r in rows(Q.province_failure_rate(spark, data_dir))}
    for r in rows(Q.deduplicated_province_failure_rate(spark, data_dir)):
        assert r["orders"] <= full[r["province"]]


def test_failure_shares_sum_to_one(spark, data_dir):
    shares = collections.defaultdict(float)
    for r in rows(Q.failure_code_breakdown(spark, data_dir)):
        shares[r["province"]] += r["share"]
    assert all(v == pytest.approx(1.0) for v in shares.values())


def test_message_report_laws(spark, data_dir):
    hourly = {r["hour"]: r["successes"] for r in rows(Q.hourly_success_count(spark, data_dir))}
    daily = {r["day"]: r["successes"] for r in rows(Q.daily_success_count(spark, data_dir))}
    by_day = collections.Counter()
    for h, s in hourly.items():
        by_day[h[:8]] += s
    assert {d: by_day[d] for d in daily} == daily

    overview = {r["day"]: r for r in rows(Q.network_daily_overview(spark, data_dir))}
    amounts = {r["day"]: r["amount"] for r in rows(Q.daily_amount(spark, data_dir))}
    assert {d: r["amount"] for d, r in overview.items()} == amounts
    assert {d: r["successes"] for d, r in overview.items()} == daily
    total = rows(Q.total_order_count(spark, data_dir))[0]["orders"]
    assert total == sum(r["orders"] for r in overview.values())

    facts = collections.Counter(r["hour"] for r in rows(Q.recharge_facts_stream(spark, data_dir)))
    failures = collections.Counter()
    for r in rows(Q.hourly_province_failures(spark, data_dir)):
        failures[r["hour"]] += r["failures"]
    assert all(failures[h] == facts[h] - hourly[h] for h in hourly)

    recon = {r["day"]: r for r in rows(Q.daily_amount_reconciliation(spark, data_dir))}
    exact = collections.defaultdict(float)
    for r in rows(Q.hourly_success_amount(spark, data_dir)):
        exact[r["hour"][:8]] += r["amount"]
    last_running = {}
    for r in sorted(rows(Q.cumulative_daily_amount(spark, data_dir)), key=lambda r: r["hour"]):
        last_running[r["day"]] = r["running_amount"]
    for day, r in recon.items():
        assert r["truncated_amount"] == amounts[day]
        assert r["exact_amount"] == pytest.approx(exact[day])
        assert last_running[day] == pytest.approx(r["exact_amount"])


def test_counted_message_laws(spark, data_dir):
    counts = {r["province"]: r["successes"] for r in rows(Q.province_success_count(spark, data_dir))}
    rates = {r["province"]: r for r in rows(Q.province_success_rate(spark, data_dir))}
    assert {p: r["successes"] for p, r in rates.items()} == counts
    top = rows(Q.province_top10(spark, data_dir))
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert [(r["province"], r["successes"]) for r in top] == ordered[:10]
