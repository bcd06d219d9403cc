"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import stored_copy


def _edges(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct edges pointing from the larger id to the smaller."""
    return (
        df.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where("node > root")
        .distinct()
    )


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every linked id that is not the smallest of its component.

    ``root`` is the smallest id reachable. Alternates two steps until nothing
    changes: every node hands its larger neighbours to the smallest id it
    sees, then its smaller ones. The number of rounds grows with the logarithm
    of the longest chain. Each step is a grouped minimum and a join, so a node
    with very many links is combined before the shuffle and split in the join.
    No link ever leaves the cluster; only a count and a checksum do.
    """
    edges = stored_copy(_edges(links, a, b), "components")
    before = _checksum(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("_least"))
        large = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "_least").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("_least"))
        small = large.join(least, "node").select(F.col("root").alias("_a"), F.col("_least").alias("_b"))
        small = small.unionByName(least.select(F.col("node").alias("_a"), F.col("_least").alias("_b")))
        edges = stored_copy(_edges(small, "_a", "_b"), "components")
        after = _checksum(edges)
        if after == before:
            break
        before = after
    return edges
