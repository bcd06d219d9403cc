"""Report tables stored as Parquet folders.

Four write patterns cover every report:

* ``append_rows`` adds rows; running a batch job twice stores them twice.
* ``replace_partitions`` rewrites only the partition values present in the
  written rows (for example one folder per day or per micro-batch id), so a
  rerun or a replayed micro-batch replaces its own rows.
* ``merge_by_key`` upserts rows by key: every key of the new rows takes the
  new values and all other keys keep theirs. Each merge writes the whole table
  as a new version next to the old one, and readers take the newest complete
  version, so an interrupted merge loses nothing. Writing the same absolute
  totals twice leaves the table unchanged, which makes streaming sinks safe to
  replay.
* ``write_batch`` stores the rows of one micro-batch under its id. A replayed
  micro-batch replaces its own rows, and finished ones are gathered into larger
  folders, so a long-running stream does not leave one folder for each.

Append and merge also accept a JDBC target (see ``JdbcTarget``): append uses
Spark's JDBC writer and merge writes a staging table and runs one MERGE
statement in the database. Totals with very many keys belong there, as a merge
into Parquet rewrites the table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


VERSION = re.compile(r"version=(\d{10})")
#: One micro-batch, or all from the first to the last of the two ids.
BATCHES = re.compile(r"batches=(\d{10})-(\d{10})")
#: Finished micro-batches that are gathered into one folder.
GATHERED = 100
#: Version folders written by this process, by table; only these are ever removed.
_own_versions: dict[str, list[str]] = {}
#: Folders of single micro-batches written by this process, by table, then id.
_own_batches: dict[str, dict[int, str]] = {}


@dataclass(frozen=True)
class JdbcTarget:
    """A database table reached through JDBC.

    ``merge_sql`` is the database's upsert statement from ``{staging}`` into
    ``{table}`` (for MySQL: ``REPLACE INTO {table} SELECT * FROM {staging}``).
    """

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    merge_sql: str | None = None


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Version numbers of a merged table, each with whether it is complete."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return {}
    found = {}
    for status in fs.listStatus(hpath):
        if match := VERSION.fullmatch(status.getPath().getName()):
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            found[int(match[1])] = bool(fs.exists(done))
    return found


def _version_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/version={number:010d}"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table folder with a fixed schema (partition values stay text).

    Of a merged table, the newest complete version is read.
    """
    complete = [n for n, done in _versions(spark, path).items() if done]
    source = _version_path(path, max(complete)) if complete else path
    return spark.read.schema(schema).parquet(source).select(*schema.fieldNames())


def append_rows(df: DataFrame, target: str | JdbcTarget) -> None:
    """Append rows to a Parquet folder or a JDBC table."""
    if isinstance(target, JdbcTarget):
        df.write.jdbc(target.url, target.table, mode="append", properties=target.properties)
        return
    df.write.mode("append").parquet(target)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrite the partitions present in ``df`` and leave all others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _merge_jdbc(df: DataFrame, target: JdbcTarget) -> None:
    if not target.merge_sql:
        raise ValueError("a JDBC merge needs the database's merge statement")
    spark = df.sparkSession
    staging = f"{target.table}_staging"
    df.write.jdbc(target.url, staging, mode="overwrite", properties=target.properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(target.merge_sql.format(table=target.table, staging=staging))
        stmt.close()
    finally:
        conn.close()


def merge_by_key(df: DataFrame, target: str | JdbcTarget, keys: list[str]) -> None:
    """Upsert ``df`` into the target by ``keys`` (NULL keys match each other).

    ``df`` must hold at most one row per key. The merged rows go to a new
    version folder, which counts only once Spark has marked it complete. Until
    then readers see the version before, and a repeated merge starts from it.
    Of the versions that this process wrote, the newest two are kept.
    """
    if isinstance(target, JdbcTarget):
        _merge_jdbc(df, target)
        return
    spark = df.sparkSession
    versions = _versions(spark, target)
    merged = df
    if any(versions.values()):
        current = read_table(spark, target, df.schema)
        match = reduce(and_, [current[k].eqNullSafe(df[k]) for k in keys])
        merged = current.join(df, match, "left_anti").unionByName(df)
    path = _version_path(target, max(versions, default=0) + 1)
    merged.write.parquet(path)
    own = _own_versions.setdefault(target, [])
    own.append(path)
    while len(own) > 2:
        fs, old = _fs_path(spark, own.pop(0))
        fs.delete(old, True)


def _batch_folders(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """First and last id of the complete folders that make up the table.

    A folder whose micro-batches a wider one holds too is left out.
    """
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        match = BATCHES.fullmatch(status.getPath().getName())
        if match and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(match[1]), int(match[2])))
    kept: list[tuple[int, int]] = []
    for first, last in sorted(found, key=lambda ids: (ids[0], -ids[1])):
        if not kept or last > kept[-1][1]:
            kept.append((first, last))
    return kept


def _batches_path(path: str, first: int, last: int) -> str:
    return f"{path.rstrip('/')}/batches={first:010d}-{last:010d}"


def write_batch(df: DataFrame, path: str, batch_id: int, gathered: int = GATHERED) -> None:
    """Store the rows of one micro-batch; the same id again replaces them.

    Once ``gathered`` earlier micro-batches lie in folders of their own, their
    rows are copied into one. A stream repeats only its latest micro-batch, so
    the earlier ones are final. Single folders are removed one gathering later,
    which leaves readers time to finish, and only by the process that wrote them.
    """
    spark = df.sparkSession
    folder = _batches_path(path, batch_id, batch_id)
    df.write.mode("overwrite").parquet(folder)
    own = _own_batches.setdefault(path, {})
    own[batch_id] = folder
    folders = _batch_folders(spark, path)
    single = [first for first, last in folders if first == last and first < batch_id]
    if len(single) < gathered:
        return
    rows = spark.read.schema(df.schema).parquet(*[_batches_path(path, n, n) for n in single])
    rows.write.mode("overwrite").parquet(_batches_path(path, single[0], single[-1]))
    for n in [n for n in own if n < single[0]]:
        fs, old = _fs_path(spark, own.pop(n))
        fs.delete(old, True)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows stored by ``write_batch``; none if nothing was stored yet."""
    folders = [_batches_path(path, first, last) for first, last in _batch_folders(spark, path)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
