"""Channel, restatement and outage reports against plain Python over the fact rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import pytest

from rechargeflow.plans import queries as Q


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_channels_add_up_to_days(spark, folder):
    got, want = defaultdict(lambda: [0, 0, 0.0]), defaultdict(lambda: [0, 0, 0.0])
    for report, into in ((Q.channel_daily_overview, got), (Q.province_daily_overview, want)):
        for r in report(spark, folder).collect():
            into[r.day] = [into[r.day][0] + r.orders, into[r.day][1] + r.successes, round(into[r.day][2] + r.amount, 2)]
    assert got == want and got


def test_figures_as_known(spark, folder):
    facts = Q._message_facts(spark, folder).select("day", "broker_ts", "paid").collect()
    rows = [(r.day, r.broker_ts.strftime("%Y%m%d"), r.paid) for r in facts]
    want = []
    for day, arrival in {(r[0], r[1]) for r in rows}:
        new = [r[2] for r in rows if r[0] == day and r[1] == arrival]
        known = [r[2] for r in rows if r[0] == day and r[1] <= arrival]
        all_day = sum(r[0] == day for r in rows)
        want.append((day, arrival, len(new), float(sum(new)), len(known), float(sum(known)), len(known) / all_day))
    assert sorted(map(tuple, Q.daily_figures_as_known(spark, folder).collect())) == sorted(want)


def test_outages(spark, folder):
    facts = Q._message_facts(spark, folder).where("start_ts is not null").collect()
    first: dict = {}
    for r in sorted(facts, key=lambda r: r.msg_id):
        first.setdefault(r.value, r)
    order = sorted(first.values(), key=lambda r: (r.province is not None, r.province or "", r.start_ts, r.msg_id))
    want = []
    for (province, failed), run in groupby(order, key=lambda r: (r.province, r.success == 0)):
        run = list(run)
        if failed and len(run) >= 3:
            want.append((run[0].msg_id, province, run[0].start_ts, run[-1].start_ts, len(run), float(sum(r.fee for r in run))))
    assert sorted(map(tuple, Q.province_outages(spark, folder).collect())) == sorted(want) and want
