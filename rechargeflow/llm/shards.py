"""Reproducible shuffling of a table into shards of equal row counts.

A Feistel network permutes the global row numbers, so a row's shard and slot
can be computed from its number, and its number from shard and slot, without a
stored permutation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargeflow.operators.ranking import number_rows

ROUNDS = 6


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _network(x: np.ndarray, half: int, keys: list[int], back: bool) -> np.ndarray:
    """One pass over numbers of 2 * ``half`` bits; ``back`` undoes it."""
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    left, right = x >> shift, x & mask
    for key in reversed(keys) if back else keys:
        if back:
            left, right = right ^ (_mixed(left, key) & mask), left
        else:
            left, right = right, left ^ (_mixed(right, key) & mask)
    return (left << shift) | right


def permute(numbers: np.ndarray, size: int, seed: int, back: bool = False) -> np.ndarray:
    """A permutation of 0..``size``-1 applied to ``numbers``, or its inverse.

    The network permutes the next even power of two; a result outside the range
    goes through it again until it is inside, which takes under four passes on
    average.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    keys = np.random.default_rng(seed).integers(0, 2**63, ROUNDS).tolist()
    out = _network(np.asarray(numbers).astype(np.uint64), half, keys, back)
    while (outside := np.flatnonzero(out >= size)).size:
        out[outside] = _network(out[outside], half, keys, back)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, size: int, seed: int) -> int:
    """The global row number of a slot."""
    return int(permute(np.array([slot * shards + shard]), size, seed, back=True)[0])


def deal_rows(df: DataFrame, order: list[Column], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Rows are numbered in ``order``, which fixes the result whatever the table's
    files look like; rows that are equal in it may swap places. Shards hold
    equally many rows but for one, and slots count from 0 without gaps.
    Columns of these names are replaced. Keep long text columns out and join
    the result by id, as the rows are sorted.
    """
    kept = df.drop("row_number", "shard", "slot")
    numbered = number_rows(kept, order)
    size = numbered.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            place = permute(b["row_number"].to_numpy(), size, seed)
            added = [pa.array((place % shards).astype(np.int32)), pa.array(place // shards)]
            yield pa.RecordBatch.from_arrays([*b.columns, *added], [*b.schema.names, "shard", "slot"])

    schema = numbered.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")).schema
    return numbered.mapInArrow(run, schema)


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write one folder per shard, its files in the order of slots."""
    (
        dealt.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
