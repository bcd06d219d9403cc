"""Source mixes have the weights that were asked for."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rechargeflow.llm.mixing import find_exponent, mix_sources

SCHEMA = "doc_id long, text string, source string, epoch string"


def test_exponent(spark):
    shares = spark.createDataFrame([(0.8,), (0.15,), (0.05,)], "share double")
    p = [0.8, 0.15, 0.05]

    def entropy(a):
        z = sum(x**a for x in p)
        return -sum(x**a / z * math.log(x**a / z) for x in p)

    assert entropy(find_exponent(shares, entropy=1.0)) == pytest.approx(1.0, abs=1e-5)
    a = find_exponent(shares, most_repeats=3.0)
    assert (0.8 / 0.05) ** (1 - a) == pytest.approx(3.0, abs=1e-4)
    assert find_exponent(shares, entropy=0.1) == 1 and find_exponent(shares, entropy=9.0) == 0
    with pytest.raises(ValueError):
        find_exponent(shares)


def test_sources_are_read_to_their_weights(spark):
    rows = [(n, "w " * (1 + n % 5), "big", "") for n in range(6000)]
    rows += [(n, "w " * (1 + n % 7), "small", "") for n in range(6000, 6600)] + [(9000, "a b", None, ""), (9001, None, None, "")]
    out = mix_sources(spark.createDataFrame(rows, SCHEMA), most_repeats=2.5)
    assert out.columns == ["doc_id", "text", "source", "epoch", "block"]
    read = out.collect()
    words = {r[0]: max(1, -(-len(r[1] or "") // 4)) for r in rows}
    totals = {s: sum(words[r[0]] for r in rows if r[2] == s) for s in ("big", "small", None)}
    got = {s: sum(words[r.doc_id] for r in read if r.source == s) / totals[s] for s in totals}
    assert got["big"] == pytest.approx(1, abs=0.001) and got[None] == pytest.approx(2.5, abs=0.51)
    exponent = 1 - math.log(2.5) / math.log(totals["big"] / totals[None])
    assert got["small"] == pytest.approx((totals["big"] / totals["small"]) ** (1 - exponent), abs=0.01)
    assert {r.doc_id for r in read if r.epoch == 0} == {r[0] for r in rows}
    assert len({(r.doc_id, r.epoch) for r in read}) == len(read)


def test_scripts_without_spaces_weigh_their_text(spark):
    rows = [(n, "word " * 300, "en", "") for n in range(40)] + [(100 + n, "中文" * 250, "zh", "") for n in range(40)]
    docs = spark.createDataFrame([(*r, "kept", 1, 2) for r in rows], f"{SCHEMA}, _source string, _bucket int, _last int")
    read = mix_sources(docs, most_repeats=3).collect()
    assert len(read) == 80 and {r._source for r in read} == {"kept"}  # equal sources are read once
    known = mix_sources(docs, most_repeats=3, tokens=F.when(F.col("source") == "zh", 10).otherwise(1)).collect()
    assert sum(r.source == "en" for r in known) == pytest.approx(120, abs=2)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), most_repeats=2).count() == 0
