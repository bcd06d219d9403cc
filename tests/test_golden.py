"""Golden results over ten hand-written records, worked out by hand."""

from __future__ import annotations

import pytest

from rechargeflow.operators import facts as FX
from rechargeflow.operators import reports as R
from rechargeflow.operators import stream_reports as S
from rechargeflow.operators.decode import decode_messages
from rechargeflow.sources.dictionary import load_dictionary
from rechargeflow.sources.logs import read_recharge_log
from tests import golden


def rows(df, ordered=False):
    out = [tuple(r) for r in df.collect()]
    return out if ordered else sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def same(df, expected, ordered=False):
    got = rows(df, ordered)
    exp = [tuple(e) for e in expected]
    if not ordered:
        exp = sorted(exp, key=lambda t: tuple((x is None, str(x)) for x in t))
    assert len(got) == len(exp), (got, exp)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(b, float):
                assert a == pytest.approx(b), (g, e)
            else:
                assert a == b, (g, e)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    logs = read_recharge_log(spark, golden.write_logs(folder), "json")
    dictionary = load_dictionary(spark, golden.write_dictionary(folder), "text")
    batch = FX.batch_fact_rows(logs, dictionary)
    decoded = decode_messages(golden.messages(spark))
    stream = FX.stream_fact_rows(decoded, dictionary)
    counted = FX.counted_messages(decoded, dictionary)
    return {"batch": batch, "stream": stream, "counted": counted, "dictionary": dictionary}


def test_dictionary_last_definition_wins(inputs):
    same(inputs["dictionary"], [("100", "北京"), ("200", "Guangdong"), ("201", "Guangdong"), ("220", "Tianjin")])


def test_province_failure_rate(inputs):
    same(R.province_failure_rate(inputs["batch"]),
         [("北京", 5, 2, 0.4), ("Guangdong", 3, 0, 0.0), ("Tianjin", 1, 0, 0.0), ("999", 1, 1, 1.0)])


def test_province_hourly(inputs):
    same(R.province_hourly(inputs["batch"]),
         [("北京", "2017041203", 5, 2010.9), ("Guangdong", "2017041203", 1, 20.9),
          ("Guangdong", "2017041204", 2, 350.0), ("Tianjin", "2017041223", 1, 5.0),
          ("999", "2017041300", 1, 0.0)])


def test_province_minutely(inputs):
    same(R.province_minutely(inputs["batch"]),
         [("北京", "201704120300", 4, 2010.9), ("北京", "201704120301", 1, 0.0),
          ("Guangdong", "201704120359", 1, 20.9), ("Guangdong", "201704120400", 2, 350.0),
          ("Tianjin", "201704122359", 1, 5.0), ("999", "201704130000", 1, 0.0)])


def test_daily_amount_truncates_each_fee(inputs):
    same(S.daily_amount(inputs["stream"]), [("20170412", 2085), ("20170413", 0)])


def test_hourly_success_count(inputs):
    same(S.hourly_success_count(inputs["stream"]),
         [("2017041203", 4), ("2017041204", 1), ("2017041223", 1), ("2017041300", 0)])


def test_hourly_success_amount(inputs):
    same(S.hourly_success_amount(inputs["stream"]),
         [("2017041203", 2031.8), ("2017041204", 50.0), ("2017041223", 5.0), ("2017041300", 0.0)])


def test_hourly_province_failures(inputs):
    same(S.hourly_province_failures(inputs["stream"]), [("2017041203", "北京", 2), ("2017041300", "999", 1)])


def test_province_success_count(inputs):
    same(S.province_success_count(inputs["counted"]),
         [("北京", 3), ("Guangdong", 2), ("Tianjin", 1), ("999", 0)])


def test_total_and_daily_success(inputs):
    same(S.total_order_count(inputs["stream"]), [(9,)])
    same(S.daily_success_count(inputs["stream"]), [("20170412", 6), ("20170413", 0)])


def test_province_success_rate(inputs):
    same(S.province_success_rate(inputs["counted"]),
         [("北京", 5, 3, 0.6), ("Guangdong", 2, 2, 1.0), ("Tianjin", 1, 1, 1.0), ("999", 1, 0, 0.0)])


def test_network_daily_overview(inputs):
    same(S.network_daily_overview(inputs["stream"]), [("20170412", 8, 6, 2085), ("20170413", 1, 0, 0)])


def test_sorted_and_top(inputs):
    counts = S.province_success_count(inputs["counted"])
    same(S.province_sorted(counts), [("999", 0), ("Guangdong", 2), ("Tianjin", 1), ("北京", 3)], ordered=True)
    same(S.province_top(counts, 10), [("北京", 3), ("Guangdong", 2), ("Tianjin", 1), ("999", 0)], ordered=True)
    same(S.province_top(counts, 2), [("北京", 3), ("Guangdong", 2)], ordered=True)


def test_durations(inputs):
    got = dict(((r.msg_id, (r.duration_ms, r.duration_ticks)) for r in inputs["stream"].collect()))
    expected = {i + 1: d for i, d in enumerate(golden.DURATIONS) if d is not None}
    assert got == expected


def test_hours_can_exceed_truncated_day(inputs):
    hours = sum(r.amount for r in S.hourly_success_amount(inputs["stream"]).collect()
                if r.hour.startswith("20170412"))
    assert hours == pytest.approx(2086.8)
