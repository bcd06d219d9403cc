"""Numbering rows in a global order without pulling them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.config import stored_copy

#: ``monotonically_increasing_id`` keeps the row's place in its partition in
#: the low 33 bits and the partition's number above them.
PLACE_BITS = 33


def place_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Sort rows over range partitions; add ``_part`` and ``_place``.

    ``_part`` numbers the ranges in order and ``_place`` the rows in a range,
    from 0. The rows are range-partitioned once and written down before
    anything else reads them: a second run of the same range partitioning may
    cut the data elsewhere. Rows that compare equal are split over ranges too,
    however many there are.
    """
    tie = "_tie"
    placed = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(*order, F.col(tie))
        .sortWithinPartitions(*order, F.col(tie))
        .drop(tie)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    return (
        stored_copy(placed, "placed-rows")
        .withColumn("_part", F.shiftright("_place", PLACE_BITS))
        .withColumn("_place", F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)))
    )


def number_rows(df: DataFrame, order: list[Column], column: str = "row_number") -> DataFrame:
    """Number rows 0..n-1 in ``order`` (a ``bigint``).

    A table with one row per range gives each range its starting number. Rows
    that compare equal may swap numbers between runs.
    """
    placed = place_rows(df, order)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return (
        placed.join(F.broadcast(starts), "_part")
        .withColumn(column, F.col("_start") + F.col("_place"))
        .drop("_part", "_place", "_start")
    )


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n in ``order``, which must be a total order."""
    return number_rows(df, order, rank_col).withColumn(rank_col, (F.col(rank_col) + 1).cast("int"))
