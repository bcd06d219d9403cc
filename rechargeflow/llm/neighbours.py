"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors get one more component that gives all vectors of a shard the same
length; the largest inner product is then the smallest distance. A tree splits
its points again and again at the median distance from a vantage point. By the
triangle inequality, a side can be left out when the query lies farther from the
splitting sphere than its k-th neighbour so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.llm.groups import sorted_groups

SHARD_ROWS = 8192
LEAF_ROWS = 256
#: Queries that are searched for together.
QUERY_BLOCK = 512


@dataclass
class VantageTree:
    """Points in leaf order; leaf ``n`` holds ``points[ends[n] : ends[n + 1]]``.

    ``sides[n]`` lists the (vantage point, radius, inside) that lead to it.
    """

    points: np.ndarray
    order: np.ndarray
    ends: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    sides: list[list[tuple[int, bool]]]
    lift: float


def build_tree(points: np.ndarray, leaf_rows: int = LEAF_ROWS, seed: int = 1) -> VantageTree:
    """The tree of one shard. Equal distances may fall on both sides of a median."""
    squares = (points**2).sum(axis=1)
    lift = squares.max(initial=0.0)
    lifted = np.column_stack([points, np.sqrt(np.maximum(lift - squares, 0))])
    rng = np.random.default_rng(seed)
    centres, radii, leaves = [], [], []
    stack = [(np.arange(len(points)), [])]
    while stack:
        rows, sides = stack.pop()
        if len(rows) <= leaf_rows:
            leaves.append((rows, sides))
            continue
        centre = lifted[rng.choice(rows)]
        far = np.sqrt(((lifted[rows] - centre) ** 2).sum(axis=1))
        half = np.argpartition(far, len(rows) // 2)
        inner, outer = half[: len(rows) // 2], half[len(rows) // 2 :]
        here = len(centres)
        centres.append(centre)
        radii.append((far[inner].max(), far[outer].min()))
        stack += [(rows[outer], [*sides, (here, False)]), (rows[inner], [*sides, (here, True)])]
    order = np.concatenate([rows for rows, _ in leaves])
    ends = np.cumsum([0, *(len(rows) for rows, _ in leaves)])
    width = lifted.shape[1]
    return VantageTree(points[order], order, ends, np.array(centres).reshape(-1, width), np.array(radii).reshape(-1, 2),
                       [s for _, s in leaves], lift)


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def search_tree(
    tree: VantageTree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, factor: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the query, id, inner product) of the ``k`` best points found for each query.

    ``ids`` are those of ``tree.points``; a query's own id is no neighbour.
    ``factor`` scales the distance to the k-th neighbour before a side is left out: 1 is
    exact, less is faster. Equal products are ordered by id.
    """
    squares = (queries**2).sum(axis=1)
    lifted = np.column_stack([queries, np.zeros(len(queries))])
    # The least distance that any point of a leaf can have from the query.
    bound = np.zeros((len(queries), len(tree.sides)))
    if len(tree.centres):
        away = squares[:, None] + (tree.centres**2).sum(axis=1) - 2 * lifted @ tree.centres.T
        away = np.sqrt(np.maximum(away, 0))
        for leaf, sides in enumerate(tree.sides):
            for at, inside in sides:
                gap = away[:, at] - tree.radii[at, 0] if inside else tree.radii[at, 1] - away[:, at]
                np.maximum(bound[:, leaf], gap, out=bound[:, leaf])
    scores = np.full((len(queries), len(tree.points)), -np.inf)

    def look(leaf: int, rows: np.ndarray) -> None:
        some = slice(tree.ends[leaf], tree.ends[leaf + 1])
        found = queries[rows] @ tree.points[some].T
        found[query_ids[rows][:, None] == ids[some][None, :]] = -np.inf
        scores[rows, some] = found

    home = bound.argmin(axis=1)
    for leaf in np.unique(home):
        look(leaf, np.flatnonzero(home == leaf))
    # The k-th best so far, from the leaf looked at, as a distance.
    best = np.full(len(queries), -np.inf)
    for leaf in np.unique(home):
        rows = np.flatnonzero(home == leaf)
        best[rows] = _kth_best(scores[rows, tree.ends[leaf] : tree.ends[leaf + 1]], k)
    reach = np.sqrt(np.maximum(squares + tree.lift - 2 * best, 0))
    for leaf in range(len(tree.sides)):
        rows = np.flatnonzero((home != leaf) & (bound[:, leaf] <= factor * reach))
        if len(rows):
            look(leaf, rows)
    # A matrix product may differ in the last bits between equal vectors, so the best are worked out again.
    margin = 1e-9 * np.sqrt(np.maximum(squares * tree.lift, 1e-300))
    row, at = np.nonzero((scores >= (_kth_best(scores, k) - margin)[:, None]) & (scores > -np.inf))
    exact = np.concatenate(
        [np.zeros(0)] + [(queries[row[s : s + 65536]] * tree.points[at[s : s + 65536]]).sum(axis=1) for s in range(0, len(row), 65536)]
    )
    order = np.lexsort([ids[at], -exact, row])
    row, at, exact = row[order], at[order], exact[order]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < k
    return row[kept], ids[at[kept]], exact[kept]


def nearest_by_product(
    df: DataFrame,
    is_query: Column,
    k: int = 20,
    factor: float = 0.2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` rows nearest to each query row.

    Nearness is the inner product in double precision, equal ones ordered by the
    smaller id. Every other row is a candidate. Vectors that are null, empty, all
    zero or hold a null, NaN or infinite component take no part, and only vectors of
    one length are compared. Rows with the same id are never each other's
    neighbours and share one result. With fewer candidates than ``k`` all are returned.

    Rows are dealt evenly into shards of about ``shard_rows``, each with a tree of
    its own. Queries travel in packed blocks, one copy for each shard, so a task holds one
    shard and one block. ``factor`` 1 makes the search exact.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col(id_col).isNotNull() & finite & F.exists(vector, lambda v: v != 0)
    rows = df.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), vector.alias("vector")
    )
    shards = max(1, -(-df.count() // shard_rows))
    # The row's number in the scan, so that very many equal rows are spread as well.
    rows = rows.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["size", "shard", "asks", "ids", "vectors"]
        waiting: dict[int, list[tuple[bytes, bytes]]] = {}

        def block(size: int) -> pa.RecordBatch:
            some = waiting.pop(size)
            return pa.RecordBatch.from_pydict(
                {"size": pa.array([size], pa.int32()), "shard": pa.array([None], pa.int64()), "asks": [True],
                 "ids": [b"".join(i for i, _ in some)], "vectors": [b"".join(v for _, v in some)]})

        for b in batches:
            if not b.num_rows:
                continue
            ids = b["id"].to_numpy()
            ends = b["vector"].offsets.to_numpy()
            values = b["vector"].values.to_numpy(zero_copy_only=False)
            packed = [values[s:e].tobytes() for s, e in zip(ends[:-1], ends[1:])]
            sizes = np.diff(ends).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sizes), b["shard"], pa.array(np.zeros(len(ids), bool)),
                 pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(packed, pa.binary())], names)
            for n in np.flatnonzero(b["asks"].to_numpy(zero_copy_only=False)).tolist():
                some = waiting.setdefault(int(sizes[n]), [])
                some.append((ids[n].tobytes(), packed[n]))
                if len(some) == QUERY_BLOCK:
                    yield block(int(sizes[n]))
        for size in list(waiting):
            yield block(size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = ids = None
        now = None
        for t in sorted_groups(batches, ["shard", "size", "asks", "part"]):
            size, asks, key = t["size"][0].as_py(), t["asks"][0].as_py(), (t["shard"][0].as_py(), t["size"][0].as_py())
            their_ids = np.frombuffer(b"".join(t["ids"].to_pylist()), np.int64)
            vectors = np.frombuffer(b"".join(t["vectors"].to_pylist()), np.float64).reshape(-1, size)
            if not asks:
                tree = build_tree(vectors)
                ids, now = their_ids[tree.order], key
            elif key == now:
                for s in range(0, len(their_ids), QUERY_BLOCK):
                    asked = their_ids[s : s + QUERY_BLOCK]
                    row, found, score = search_tree(tree, ids, vectors[s : s + QUERY_BLOCK], asked, k, factor)
                    yield pa.RecordBatch.from_arrays([pa.array(asked[row]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])

    packed = rows.mapInArrow(pack, "size int, shard long, asks boolean, ids binary, vectors binary")
    everywhere = F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).otherwise(F.array("shard")))
    dealt = packed.select("size", everywhere.alias("shard"), "asks", "ids", "vectors")
    # Blocks of queries are told apart, so that one at a time is held.
    dealt = dealt.withColumn("part", F.when(F.col("asks"), F.xxhash64("ids")).otherwise(F.lit(0)))
    dealt = dealt.repartition(shards, "shard").sortWithinPartitions("shard", "size", "asks", "part")
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
