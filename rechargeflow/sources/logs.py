"""Batch recharge logs, read with one fixed all-string schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.operators.decode import decode_messages
from rechargeflow.schema import CORRUPT_COLUMN, LOG_FIELDS, RAW_LOG_SCHEMA


def spread(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks when the scan gives
    fewer, as it does for files that cannot be split (gzip-compressed text).
    Only the scan is planned to count its partitions; no job runs."""
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


def read_recharge_log(
    spark: SparkSession, path: str, fmt: str = "parquet", min_partitions: int | None = None
) -> DataFrame:
    """Read recharge log lines with the fixed all-string schema.

    ``fmt="json"`` reads JSON-lines text: every field is taken as text, a
    missing field is NULL and a line that is not JSON keeps its raw text in
    ``_corrupt_record`` with all other fields NULL. No schema inference pass
    runs over the data. ``fmt="parquet"`` reads a table already stored with
    these columns; only the columns a report uses are scanned.
    ``fmt="json_column"`` reads a Parquet table with one JSON text per row in
    its column ``value``, decoded like queue messages; a value that is no JSON
    object goes to ``_corrupt_record``, as empty text if it is NULL.

    ``min_partitions`` guards against inputs that cannot be split: a single
    large compressed file would otherwise leave all parsing and validation
    to one task.
    """
    if fmt == "json":
        df = (
            spark.read.schema(RAW_LOG_SCHEMA)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .option("primitivesAsString", "true")
            .json(path)
        )
    elif fmt == "parquet":
        df = spark.read.schema(RAW_LOG_SCHEMA).parquet(path)
    elif fmt == "json_column":
        decoded = decode_messages(spark.read.schema("value string").parquet(path), LOG_FIELDS)
        raw = F.when(~F.col("is_json"), F.coalesce("value", F.lit("")))
        df = decoded.select(*LOG_FIELDS, raw.alias(CORRUPT_COLUMN))
    else:
        raise ValueError(f"unsupported log format: {fmt}")
    return spread(df, min_partitions)
