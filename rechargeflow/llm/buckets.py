"""Comparing the rows that share a bucket, however large the bucket is.

Near-duplicate search hashes rows into buckets and compares rows of the same
bucket. A bucket may hold a third of all rows, so large buckets are cut into
blocks, every pair of blocks is one unit of work for some task, and a task
returns links that connect what it found instead of all linked pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
KEYS = ("bucket", "low", "high")


def block_pairs(rows: DataFrame, spread_by: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of buckets with company, dealt out by pairs of blocks.

    ``rows`` has a column ``bucket``. Rows alone in their bucket are left
    out. A bucket of more than ``block_rows`` rows is cut into blocks by the
    hash of ``spread_by``, and each row goes to every pair (``low``, ``high``)
    that its block (``own``) is part of; any other bucket is the pair (0, 0).
    The result is partitioned and sorted by bucket and pair.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = sizes.select("bucket", F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(spread_by), F.col("_blocks")).cast("int")
    return (
        # Spark judges exploded rows by the small files they come from and would broadcast them all.
        rows.join(blocks.hint("merge"), "bucket")
        .withColumn("own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("low", F.least("own", "_other"))
        .withColumn("high", F.greatest("own", "_other"))
        .drop("_blocks", "_other")
        .repartition(*KEYS)
        .sortWithinPartitions(*KEYS)
    )


def runs(
    batches: Iterator[pa.RecordBatch], columns: Callable[[pa.Table], dict[str, np.ndarray]]
) -> Iterator[tuple[dict[str, np.ndarray], dict[str, np.ndarray] | None]]:
    """Yield the rows to compare with each other, one pair of blocks at a time.

    ``batches`` are partitions of ``block_pairs``; ``columns`` turns a table
    into arrays. Yields (block, None) for the pairs within one block and
    (block, other block) for those between two.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        keys = [table[k].to_numpy() for k in KEYS]
        changes = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        if len(changes):
            yield from _split(table.slice(0, changes[-1]), changes, columns)
            table = table.slice(changes[-1])
        held = table
    if held is not None:
        yield from _split(held, np.array([held.num_rows]), columns)


def _split(table, ends, columns):
    arrays = columns(table) | {k: table[k].to_numpy() for k in ("own", "low", "high")}
    start = 0
    for end in ends.tolist():
        if end - start > 1:
            block = {k: v[start:end] for k, v in arrays.items()}
            if block["low"][0] == block["high"][0]:
                yield block, None
            else:
                first = block["own"] == block["low"]
                if first.any() and not first.all():
                    yield {k: v[first] for k, v in block.items()}, {k: v[~first] for k, v in block.items()}
        start = end


def spanning_links(near: np.ndarray, left: np.ndarray, right: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, id) that join the same rows as the matrix ``near`` does.

    ``near[i, j]`` says that ``left[i]`` and ``right[j]`` are linked, or with
    ``right`` None, that ``left[i]`` and ``left[j]`` are. At most one link is
    returned per row.
    """
    rows, cols = near.shape
    ids = left if right is None else np.concatenate([left, right])
    root = np.arange(len(ids))
    to = slice(0, rows) if right is None else slice(rows, rows + cols)
    while True:
        new = root.copy()
        new[to] = np.minimum(new[to], np.where(near, new[:rows, None], len(ids)).min(axis=0))
        new[:rows] = np.minimum(new[:rows], np.where(near, new[to][None, :], len(ids)).min(axis=1))
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return ids[moved], ids[root[moved]]
