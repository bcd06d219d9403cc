"""Nearest neighbours by inner product against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rechargeflow.llm.neighbours import nearest_by_product
from rechargeflow.llm.queries import nearest_embeddings


def plain(ids, vectors, asks, k):
    out = {}
    for q in np.flatnonzero(asks):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [n for n in np.lexsort([ids, -scores]) if ids[n] != ids[q]][:k]
        out[int(ids[q])] = [(int(ids[n]), float(scores[n])) for n in order]
    return out


def _found(df):
    out: dict = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_exact_search_with_ties_and_copies(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (900, 6)) * rng.choice([0.1, 1.0, 7.0], (900, 1))
    vectors[300:600] = vectors[0]  # a third of all rows are copies
    vectors[~vectors.any(axis=1)] = 1
    ids = rng.permutation(900)
    rows = [(int(i), v.tolist(), 1) for i, v in zip(ids, vectors)]
    odd = [(1000, None, 1), (1020, [0.0] * 6, 1), (1040, [float("nan")] + [1.0] * 5, 1), (1060, [None] + [1.0] * 5, 1),
           (1080, [], 1), (1100, [float("inf")] * 6, 1), (1120, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, shard int").repartition(5)
    got = _found(nearest_by_product(df, F.col("vec_id") % 20 == 0, k=20, factor=1, shard_rows=300))
    want = plain(ids, vectors, ids % 20 == 0, 20)
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=1e-12)


def test_few_or_no_rows(spark):
    types = "vec_id long, embedding array<float>"
    one = spark.createDataFrame([(0, [1.0, 2.0])], types)
    assert nearest_by_product(one, F.lit(True)).collect() == []
    assert nearest_by_product(one.limit(0), F.lit(True)).collect() == []
    three = spark.createDataFrame([(0, [1.0, 2.0]), (1, [-1.0, 0.0]), (2, [5.0, 5.0]), (None, [1.0, 1.0])], types)
    assert _found(nearest_by_product(three, F.col("vec_id") == 0)) == {0: [(2, 15.0), (1, -1.0)]}


@pytest.mark.parametrize("table", ["sf0.1", "odd"])
def test_recall(spark, data_root, table):
    rows = spark.read.parquet(f"{data_root}/{table}/embeddings.parquet").where("embedding is not null").collect()
    rows = [r for r in rows if None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    want = plain(ids, vectors, ids % 20 == 0, 20)
    got = _found(nearest_embeddings(spark, f"{data_root}/{table}"))
    assert got.keys() == want.keys() and all(len(v) == min(20, len(set(ids)) - 1) for v in got.values())
    found = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert found >= 0.95 * sum(map(len, want.values()))
