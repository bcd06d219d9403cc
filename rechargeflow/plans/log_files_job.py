"""Daily totals from log files as they arrive, each file read once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargeflow.operators.facts import log_rejects, valid_logs
from rechargeflow.sinks.tables import _fs_path, read_batches, write_batch
from rechargeflow.sources.logs import read_recharge_log

#: One row per file and day; a file has a row without a day that says it was read.
FILE_DAYS = "run bigint, file string, day string, orders bigint, successes bigint, paid decimal(38,2)"
REJECTS = "file string, reason string, orderId string, requestId string, chargefee string, raw string"


def _schema(ddl: str) -> T.StructType:
    return T._parse_datatype_string(ddl)


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _fs_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(n for n in names if not n.startswith(("_", ".")))


def add_new_log_files(spark: SparkSession, logs: str, work_dir: str, log_format: str = "json") -> list[str]:
    """Read the log files below ``logs`` that no earlier run has read, and return their names.

    A file is a file or folder right below ``logs``. A run stores the new files' sums
    per day together with their names in one write. If it fails before, nothing
    counts and the next run reads the same files; once it is complete, they are never
    read again. Faulty records are kept with a reason.
    """
    target, quarantine = f"{work_dir}/file_days", f"{work_dir}/quarantine"
    known = read_batches(spark, target, _schema(FILE_DAYS))
    read = {r.file for r in known.where("day is null").select("file").collect()}
    run = (known.agg(F.max("run")).first()[0] or 0) + 1
    new = [n for n in _names(spark, logs) if n not in read]
    if not new:
        return []
    parts = [read_recharge_log(spark, f"{logs}/{n}", log_format).withColumn("file", F.lit(n)) for n in new]
    lines = reduce(DataFrame.unionByName, parts)
    faulty = log_rejects(lines.withColumn("orderId", F.struct("file", "orderId")))
    faulty = faulty.select("orderId.file", "reason", "orderId.orderId", "requestId", "chargefee", "raw")
    write_batch(faulty, quarantine, run)
    sums = valid_logs(lines).groupBy("file", "day").agg(
        F.count("*").alias("orders"), F.sum("success").alias("successes"), F.sum("paid").cast("decimal(38,2)").alias("paid")
    )
    names = spark.createDataFrame([(n,) for n in new], "file string")
    rows = sums.unionByName(names, allowMissingColumns=True).withColumn("run", F.lit(run).cast("long"))
    write_batch(rows.select(*_schema(FILE_DAYS).fieldNames()), target, run)
    return new


def daily_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Totals per day over all files read so far, with the number of files and the latest one."""
    stored = read_batches(spark, f"{work_dir}/file_days", _schema(FILE_DAYS)).where("day is not null")
    return stored.groupBy("day").agg(
        F.sum("orders").alias("orders"),
        F.sum("successes").alias("successes"),
        F.sum("paid").cast("double").alias("amount"),
        F.count("*").alias("files"),
        F.max("file").alias("last_file"),
    )


def read_rejects(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_batches(spark, f"{work_dir}/quarantine", _schema(REJECTS))
