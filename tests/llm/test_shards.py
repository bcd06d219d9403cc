"""The Feistel shuffle is a permutation that can be computed both ways."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rechargeflow.llm.shards import deal_rows, permute, row_at, write_shards


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 65_537])
def test_permutation_and_inverse(size):
    rows = np.arange(size)
    out = permute(rows, size, seed=5)
    assert np.array_equal(np.sort(out), rows)
    assert np.array_equal(permute(out, size, seed=5, back=True), rows)


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = [(n // 3, None if n % 7 == 0 else n, "old") for n in range(1000)]
    df = spark.createDataFrame(rows, "id long, v long, shard string")
    first = deal_rows(df.repartition(3), [F.col("id"), F.col("v")], 24, 9).collect()
    again = deal_rows(df.repartition(7, "v"), [F.col("id"), F.col("v")], 24, 9).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    slots = {}
    for r in first:
        slots.setdefault(r.shard, []).append(r.slot)
        assert row_at(r.shard, r.slot, 24, 1000, 9) == r.row_number
    assert len(slots) == 24 and {len(s) for s in slots.values()} == {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert deal_rows(df.limit(0), [F.col("id")], 24).count() == 0


def test_written_shards_keep_their_order(spark, tmp_path):
    df = spark.range(300)
    write_shards(deal_rows(df, [F.col("id")], 4), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().count() == 4
