"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to eight dimensions and rounded to the
nearest point of the E8 lattice, once per table. A vector is stored in its own
cell and looks for partners there and in the neighbouring cells nearest to it.
Vectors that meet in a cell are compared by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import stored_copy
from rechargeflow.llm.buckets import block_pairs, runs, spanning_links
from rechargeflow.llm.components import components

AXES = 8


@dataclass(frozen=True)
class Lattice:
    """How vectors are hashed.

    ``cell`` is the lattice's scale for projections that keep lengths on
    average; smaller cells hold fewer strangers and separate more partners.
    ``tables`` independent projections and ``probes`` neighbouring cells per
    table make up for that. ``seed`` fixes the projections.
    """

    tables: int = 5
    probes: int = 3
    cell: float = 0.55
    seed: int = 7


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, the steps to a cell's neighbours."""
    steps = []
    for i, j in combinations(range(AXES), 2):
        for a, b in product((1, -1), repeat=2):
            v = np.zeros(AXES)
            v[i], v[j] = a, b
            steps.append(v)
    steps += [np.array(s) / 2 for s in product((1, -1), repeat=AXES) if np.prod(s) > 0]
    return np.array(steps)


NEIGHBOURS = _neighbours()


def _even_integers(x: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates add up to an even number."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    odd = near.sum(axis=1) % 2 != 0
    rows = np.flatnonzero(odd)
    near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return near


def decode_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row.

    E8 is the even-sum integer points together with the same points shifted by
    one half in every coordinate, so the nearer of two roundings is the answer.
    """
    whole, half = _even_integers(x), _even_integers(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme components finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cells(unit: np.ndarray, table: int, lattice: Lattice) -> np.ndarray:
    """Cell numbers of each row: its own cell first, then the probed ones."""
    rng = np.random.default_rng([lattice.seed, table, unit.shape[1]])
    plane = rng.normal(size=(unit.shape[1], AXES)) / (np.sqrt(AXES) * lattice.cell)
    x = unit @ plane
    home = decode_e8(x)
    # |x - home - step|^2 grows as |step|^2 - 2 step.(x - home), and all steps have the same length.
    gain = (x - home) @ NEIGHBOURS.T
    nearest = np.argsort(-gain, axis=1, kind="stable")[:, : lattice.probes]
    points = np.concatenate([home[:, None, :], home[:, None, :] + NEIGHBOURS[nearest]], axis=1)
    mixed = np.full(points.shape[:2], 0x9E3779B97F4A7C15 + table, np.uint64)
    for axis in range(AXES):
        mixed = (mixed ^ (2 * points[:, :, axis]).astype(np.int64).view(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def _first_meeting(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The cell in which each pair is counted, although it may meet in several.

    ``left`` and ``right`` are (pairs, tables, 1 + probes) cell numbers. A pair
    meets where one's own cell is the other's own or probed cell; the first
    table with a meeting counts, and in it the smallest such cell.
    """
    none = np.iinfo(np.int64).max
    found = np.full(len(left), none)
    for t in reversed(range(left.shape[1])):
        a, b = left[:, t], right[:, t]
        in_b = np.where((b == a[:, :1]).any(axis=1), a[:, 0], none)
        in_a = np.where((a == b[:, :1]).any(axis=1), b[:, 0], none)
        here = np.minimum(in_a, in_b)
        found = np.where(here != none, here, found)
    return found


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def vector_links(vectors: DataFrame, min_cosine: float, lattice: Lattice) -> DataFrame:
    """Rows (a, b, n): ``n`` partners' copies of ``a``, or a link between a and b.

    ``vectors`` holds distinct vectors: ``id``, ``kind`` (only equal kinds are
    compared, and a kind has one vector length), ``copies`` and ``vector``.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths = np.diff(b["vector"].offsets.to_numpy())
            for size in np.unique(lengths):
                part = pa.Table.from_batches([b.filter(pa.array(lengths == size))])
                unit = unit_rows(_matrix(part["vector"], part.num_rows))
                for table in range(lattice.tables):
                    found = cells(unit, table, lattice)
                    for place in range(found.shape[1]):
                        yield pa.RecordBatch.from_arrays(
                            [*(part[c].combine_chunks() for c in ("id", "kind", "copies", "vector")),
                             pa.array(found[:, place]), pa.array(np.full(len(unit), place == 0))],
                            ["id", "kind", "copies", "vector", "cell", "home"])

    def columns(t: pa.Table) -> dict[str, np.ndarray]:
        lists = t["vector"].combine_chunks()
        ends = lists.offsets.to_numpy()
        vectors = np.empty(t.num_rows, object)
        values = lists.values.to_numpy(zero_copy_only=False)
        vectors[:] = [values[s:e] for s, e in zip(ends[:-1], ends[1:])]
        return {c: t[c].to_numpy() for c in ("id", "copies", "cell", "home")} | {"vector": vectors}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, other in runs(batches, columns):
            two = one if other is None else other
            if not one["home"].any() and not two["home"].any():
                continue
            x = unit_rows(np.stack(one["vector"]))
            y = x if other is None else unit_rows(np.stack(two["vector"]))
            near = x @ y.T >= min_cosine
            near &= one["home"][:, None] | two["home"][None, :]
            near &= one["cell"][:, None] == two["cell"][None, :]  # two cells may share a bucket by chance
            if other is None:
                near &= one["id"][:, None] != one["id"][None, :]
                near = np.triu(near)
            i, j = np.nonzero(near)
            if not len(i):
                continue
            places_x = np.stack([cells(x, t, lattice) for t in range(lattice.tables)], axis=1)
            places_y = places_x if other is None else np.stack(
                [cells(y, t, lattice) for t in range(lattice.tables)], axis=1)
            counted = np.concatenate([
                _first_meeting(places_x[i[s : s + 65536]], places_y[j[s : s + 65536]])
                for s in range(0, len(i), 65536)
            ]) == one["cell"][i]
            i, j = i[counted], j[counted]
            ids = np.concatenate([one["id"][i], two["id"][j]])
            partners = np.concatenate([two["copies"][j], one["copies"][i]])
            who, at = np.unique(ids, return_inverse=True)
            n = np.bincount(at, partners, len(who)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(who), pa.nulls(len(who), pa.int64()), pa.array(n)], ["a", "b", "n"])
            a, b = spanning_links(near | near.T if other is None else near, one["id"], None if other is None else two["id"])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.zeros(len(a), np.int64))], ["a", "b", "n"])

    rows = vectors.select("id", "kind", "copies", "vector")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    dealt = rows.mapInArrow(deal, f"{types}, cell long, home boolean")
    rows = dealt.withColumn("bucket", F.xxhash64("kind", F.size("vector"), "cell")).drop("kind")
    return block_pairs(rows, "id").mapInArrow(compare, "a long, b long, n long")


def near_duplicate_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str = "label",
    min_cosine: float = 0.98,
    lattice: Lattice = Lattice(),
) -> DataFrame:
    """(id, ``n_links``, ``component_id``, ``kept``) for every vector.

    Vectors are linked when their ``within`` values are equal and not null and
    their cosine is at least ``min_cosine``. ``n_links`` counts other vectors
    linked directly, ``component_id`` is the smallest id reachable and ``kept``
    marks the row with that id. A vector that is null, empty, all zero or holds a null,
    NaN or infinite component is linked with nothing, and neither are vectors
    of different lengths. Equal vectors are compared once, with their number.
    Ids are expected to be unique and not null; repeated ids give a row each.
    """
    vector = F.col("_vector")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("_kind").isNotNull() & finite & F.exists(vector, lambda v: v != 0)
    rows = df.select(
        F.col(id_col).alias("_id"), F.col(within).alias("_kind"), F.col(vector_col).alias("_vector")
    ).withColumn("_kind", F.when(usable, F.col("_kind")))
    distinct = stored_copy(
        rows.where("_kind is not null")
        .groupBy(F.col("_kind").alias("kind"), vector.alias("vector"))
        .agg(F.min("_id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    links = stored_copy(vector_links(distinct, min_cosine, lattice), "vector-links")
    counts = links.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("_n"))
    roots = components(links.where("b is not null"))
    classes = (
        distinct.join(counts, "id", "left")
        .join(roots, F.col("id") == F.col("node"), "left")
        .select(
            "kind",
            "vector",
            (F.col("copies") - 1 + F.coalesce("_n", F.lit(0))).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
    )
    return (
        rows.join(classes, (F.col("_kind") == F.col("kind")) & (vector == F.col("vector")), "left")
        .select(
            F.col("_id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "_id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
