"""Streaming report jobs over recharge notification messages.

Each job reads messages from the earliest record (a Kafka topic or a folder
of stored message files), decodes them, loads the province dictionary once,
and runs two queries with their own checkpoints:

* the report: a running aggregation kept in Spark's state store, written
  after every micro-batch through a replay-safe sink, and
* the quarantine: every faulty message appended with its reason.

With ``on_invalid="fail"`` the report query fails at the first faulty
message instead and no quarantine query runs.

Every job function takes an optional ``deliver`` that wraps the per-batch
sink writer, for example to audit writes or to hand a micro-batch to the sink
twice when checking that replays change nothing. Each returns a
``StreamJob`` holding the running queries and the target path.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargeflow.functions import columns as C
from rechargeflow.operators import stream_reports as S
from rechargeflow.operators.decode import decode_messages
from rechargeflow.operators.facts import (
    counted_messages,
    fail_on_faulty_message,
    is_counted,
    lookup_province,
    message_rejects,
    stream_fact_rows,
    valid_recharge_messages,
)
from rechargeflow.sinks.stores import (
    SCALAR_SCHEMA,
    hash_rows,
    read_hash_store,
    read_scalar_store,
    write_hash_totals,
    write_hash_totals_to_redis,
    write_scalar,
)
from rechargeflow.sinks.tables import (
    JdbcTarget,
    merge_by_key,
    read_batches,
    read_table,
    table_exists,
    write_batch,
)
from rechargeflow.sources.dictionary import load_dictionary
from rechargeflow.sources.messages import read_message_stream
from rechargeflow.streaming.runner import (
    BatchWriter,
    StreamJob,
    start_batch_stream,
    start_file_stream,
    trigger_options,
)

SUCC_NUM_SCHEMA = T.StructType(
    [T.StructField("hour", T.StringType()), T.StructField("successes", T.IntegerType())]
)
SUCC_MONEY_SCHEMA = T.StructType(
    [T.StructField("hour", T.StringType()), T.StructField("amount", T.DoubleType())]
)
FAIL_PROVINCE_SCHEMA = T.StructType(
    [T.StructField("label", T.StringType()), T.StructField("failures", T.IntegerType())]
)
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("successes", T.IntegerType()),
    ]
)
BATCH_COUNT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("orders", T.LongType())]
)
HANDED_OVER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Name of the counter hash holding daily truncated amounts, and of the
# scalar holding the running order total.
DAILY_AMOUNT_HASH = "totalMoney"
TOTAL_ORDERS_NAME = "sumOrders"


@dataclass
class MessageStreamConfig:
    """Where a stream job reads and writes, and how it paces itself.

    ``work_dir`` holds the job's checkpoints, target table and quarantine;
    on a cluster it must be shared storage. ``trigger`` is
    ``"available_now"``, ``"once"`` or an interval such as ``"2 seconds"``.

    With ``database``, upserted tables and province snapshots go there, each
    under its own name in place of ``database.table``. With ``redis`` (host, port, db), the daily
    amounts go to a Redis hash.

    The running totals of a report, a row per hour, day or province, are kept in at most
    ``state_partitions`` partitions. Messages are summed up before they get there.
    """

    work_dir: str
    messages: str | None = None
    province_lines: str | None = None
    lines_format: str = "parquet"
    kafka_options: dict[str, str] | None = None
    trigger: str | None = "available_now"
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    on_invalid: str = "quarantine"
    database: JdbcTarget | None = None
    redis: dict | None = None
    state_partitions: int | None = 6

    def path(self, *parts: str) -> str:
        return "/".join([self.work_dir.rstrip("/"), *parts])


Deliver = Callable[[BatchWriter], BatchWriter]


def _decoded_stream(spark: SparkSession, cfg: MessageStreamConfig) -> DataFrame:
    return decode_messages(
        read_message_stream(
            spark,
            cfg.messages,
            kafka_options=cfg.kafka_options,
            max_files_per_trigger=cfg.max_files_per_trigger,
            max_offsets_per_trigger=cfg.max_offsets_per_trigger,
        )
    )


def _dictionary(spark: SparkSession, cfg: MessageStreamConfig) -> DataFrame:
    if cfg.province_lines is None:
        raise ValueError("this job needs the province dictionary")
    # Loaded and materialised once when the job starts.
    return load_dictionary(spark, cfg.province_lines, cfg.lines_format, materialize=True)


def _quarantine_path(cfg: MessageStreamConfig, name: str) -> str:
    return cfg.path("quarantine", name)


def _start_quarantine(spark: SparkSession, cfg: MessageStreamConfig, decoded: DataFrame, name: str) -> list:
    # Each job has its own quarantine query, checkpoint and output folder,
    # so jobs sharing a work folder never share streaming state.
    if cfg.on_invalid == "fail":
        return []
    q = start_file_stream(
        message_rejects(decoded),
        _quarantine_path(cfg, name),
        checkpoint=cfg.path("checkpoints", f"{name}_quarantine"),
        trigger=cfg.trigger,
    )
    return [q]


def _run(
    spark: SparkSession,
    cfg: MessageStreamConfig,
    report: DataFrame,
    decoded: DataFrame,
    writer: BatchWriter,
    *,
    target: str,
    output_mode: str,
    name: str,
    deliver: Deliver | None,
) -> StreamJob:
    if deliver is not None:
        writer = deliver(writer)
    main = start_batch_stream(
        report,
        writer,
        checkpoint=cfg.path("checkpoints", name),
        output_mode=output_mode,
        trigger=cfg.trigger,
        # Appended rows are messages, not totals, and need all partitions.
        state_partitions=None if output_mode == "append" else cfg.state_partitions,
    )
    queries = [main, *_start_quarantine(spark, cfg, decoded, name)]
    return StreamJob(
        queries=queries,
        target=target,
        checkpoint=cfg.path("checkpoints", name),
        quarantine=None if cfg.on_invalid == "fail" else _quarantine_path(cfg, name),
    )


def _upsert_target(cfg: MessageStreamConfig, table: str) -> str | JdbcTarget:
    return cfg.path("tables", table) if cfg.database is None else replace(cfg.database, table=table)


def _merge_writer(cfg: MessageStreamConfig, table: str, keys: list[str]) -> BatchWriter:
    target = _upsert_target(cfg, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch, target, keys)

    return write


def _write_daily_amounts(cfg: MessageStreamConfig, days: DataFrame) -> None:
    totals = hash_rows(days, DAILY_AMOUNT_HASH, "day", "amount")
    if cfg.redis is None:
        write_hash_totals(totals, cfg.path("tables", "hashes"))
    else:
        write_hash_totals_to_redis(totals, **cfg.redis)


def _write_snapshot(cfg: MessageStreamConfig, counts: DataFrame, batch_id: int) -> None:
    """Add the successes of all provinces, sorted by name, under the batch id."""
    snapshot = S.province_sorted(counts).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), "province", F.col("successes").cast("int").alias("successes")
    )
    if cfg.database is None:
        write_batch(snapshot, cfg.path("tables", "ProTop10"), batch_id)
    else:
        merge_by_key(snapshot, _upsert_target(cfg, "ProTop10"), ["batch_id", "province"])


def daily_amount_stream_job(
    spark: SparkSession, cfg: MessageStreamConfig, deliver: Deliver | None = None
) -> StreamJob:
    """Running truncated successful amount per day, as absolute totals in the
    counter hash ``totalMoney`` (one field per day)."""
    decoded = _decoded_stream(spark, cfg)
    facts = stream_fact_rows(decoded, None, cfg.on_invalid)
    target = cfg.path("tables", "hashes")

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_daily_amounts(cfg, batch)

    return _run(spark, cfg, S.daily_amount(facts), decoded, write, target=target,
                output_mode="update", name="daily_amount", deliver=deliver)


def hourly_success_count_stream_job(
    spark: SparkSession, cfg: MessageStreamConfig, deliver: Deliver | None = None
) -> StreamJob:
    """Running successful recharges per hour, upserted by hour into ``SuccNum``."""
    decoded = _decoded_stream(spark, cfg)
    facts = stream_fact_rows(decoded, None, cfg.on_invalid)
    target = cfg.path("tables", "SuccNum")
    return _run(spark, cfg, S.hourly_success_count_table(facts), decoded,
                _merge_writer(cfg, "SuccNum", ["hour"]), target=target, output_mode="update",
                name="hourly_success_count", deliver=deliver)


def hourly_success_amount_stream_job(
    spark: SparkSession, cfg: MessageStreamConfig, deliver: Deliver | None = None
) -> StreamJob:
    """Running successful amount per hour, upserted by hour into ``SuccMoney``."""
    decoded = _decoded_stream(spark, cfg)
    facts = stream_fact_rows(decoded, None, cfg.on_invalid)
    target = cfg.path("tables", "SuccMoney")
    return _run(spark, cfg, S.hourly_success_amount(facts), decoded,
                _merge_writer(cfg, "SuccMoney", ["hour"]), target=target, output_mode="update",
                name="hourly_success_amount", deliver=deliver)


def hourly_province_failures_stream_job(
    spark: SparkSession, cfg: MessageStreamConfig, deliver: Deliver | None = None
) -> StreamJob:
    """Running failures per hour and province, upserted under an
    ``hour--province`` label into ``FairProvince``."""
    decoded = _decoded_stream(spark, cfg)
    facts = stream_fact_rows(decoded, _dictionary(spark, cfg), cfg.on_invalid)
    target = cfg.path("tables", "FairProvince")
    return _run(spark, cfg, S.hourly_failure_label_table(facts), decoded,
                _merge_writer(cfg, "FairProvince", ["label"]), target=target, output_mode="update",
                name="hourly_province_failures", deliver=deliver)


def province_success_snapshot_stream_job(
    spark: SparkSession, cfg: MessageStreamConfig, deliver: Deliver | None = None
) -> StreamJob:
    """After each micro-batch with messages, the full running success count per
    province, sorted by name, stored under the batch id in ``ProTop10``.

    A replayed batch id replaces its own snapshot. A micro-batch without input
    stores nothing; it is recognised by the number of messages seen so far, of
    any service and valid or not, which is kept next to the snapshots.
    """
    decoded = _decoded_stream(spark, cfg)
    checked = fail_on_faulty_message(decoded) if cfg.on_invalid == "fail" else decoded
    # Messages that the report leaves out form one more group, only to be counted.
    code, success = F.when(F.col("counted"), F.col("provinceCode")), F.when(F.col("counted"), C.success_flag())
    marked = checked.withColumn("counted", is_counted()).select("counted", code.alias("code"), success.alias("success"))
    target, progress = cfg.path("tables", "ProTop10"), cfg.path("tables", "ProTop10_progress")
    counts = lookup_province(marked, _dictionary(spark, cfg), "code").groupBy("counted", "province").agg(
        F.sum("success").cast("bigint").alias("successes"), F.count("*").alias("messages")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # one row per province
        seen = batch.agg(F.coalesce(F.sum("messages"), F.lit(0))).first()[0]
        last = dict(read_scalar_store(spark, progress).collect()) if table_exists(spark, progress) else {}
        if seen != last.get("messages", 0) or batch_id == last.get("batch_id"):
            _write_snapshot(cfg, batch.where("counted"), batch_id)
            now = spark.createDataFrame([("messages", seen), ("batch_id", batch_id)], SCALAR_SCHEMA)
            merge_by_key(now, progress, ["name"])
        batch.unpersist()

    return _run(spark, cfg, counts, decoded, write, target=target,
                output_mode="complete", name="province_success_snapshot", deliver=deliver)


def live_report_targets_stream_job(
    spark: SparkSession, cfg: MessageStreamConfig, deliver: Deliver | None = None
) -> StreamJob:
    """One stream that keeps all live report tables current.

    Each micro-batch hands over every key it touched with its new total:
    ``SuccNum``, ``SuccMoney`` and ``FairProvince`` are upserted, daily amounts
    go to the hash ``totalMoney``, and ``ProTop10`` gets a snapshot of all
    provinces. What was handed over is logged under the batch id in the job's
    target table. Totals are absolute, so a replayed micro-batch changes nothing.
    """
    decoded = _decoded_stream(spark, cfg)
    checked = valid_recharge_messages(decoded, "fail") if cfg.on_invalid == "fail" else decoded
    totals = S.live_totals(counted_messages(checked, _dictionary(spark, cfg)))
    target, provinces = cfg.path("tables", "handed_over"), cfg.path("tables", "ProTop10_totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        def changed(name: str, key: str, value: str, kind: str) -> DataFrame:
            rows = batch.where(F.col("target") == name)
            return rows.select(F.col("key").alias(key), F.col("value").cast(kind).alias(value))

        _merge_writer(cfg, "SuccNum", ["hour"])(changed("SuccNum", "hour", "successes", "int"), batch_id)
        _merge_writer(cfg, "SuccMoney", ["hour"])(changed("SuccMoney", "hour", "amount", "double"), batch_id)
        _merge_writer(cfg, "FairProvince", ["label"])(changed("FairProvince", "label", "failures", "int"), batch_id)
        _write_daily_amounts(cfg, changed("totalMoney", "day", "amount", "bigint"))
        counts = changed("ProTop10", "province", "successes", "bigint")
        merge_by_key(counts, provinces, ["province"])
        counts = read_table(batch.sparkSession, provinces, counts.schema)
        _write_snapshot(cfg, counts, batch_id)
        state = counts.select(F.lit("ProTop10").alias("target"), F.col("province").alias("key"), F.col("successes").alias("value"))
        handed = batch.where("target <> 'ProTop10'").unionByName(state)
        handed = handed.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "target", "key", F.col("value").cast("double"))
        write_batch(handed, target, batch_id)

    return _run(spark, cfg, totals, decoded, write, target=target,
                output_mode="update", name="live_report_targets", deliver=deliver)


def total_orders_stream_job(
    spark: SparkSession, cfg: MessageStreamConfig, deliver: Deliver | None = None
) -> StreamJob:
    """Running total of recharge orders, stored as the scalar ``sumOrders``."""
    decoded = _decoded_stream(spark, cfg)
    facts = stream_fact_rows(decoded, None, cfg.on_invalid)
    target = cfg.path("tables", "scalars")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_scalar(batch, target, TOTAL_ORDERS_NAME, "orders")

    return _run(spark, cfg, S.total_order_count(facts), decoded, write, target=target,
                output_mode="update", name="total_orders", deliver=deliver)


def microbatch_order_count_stream_job(
    spark: SparkSession, cfg: MessageStreamConfig, deliver: Deliver | None = None
) -> StreamJob:
    """Orders in each micro-batch, stored per batch id (replays replace)."""
    decoded = _decoded_stream(spark, cfg)
    facts = stream_fact_rows(decoded, None, cfg.on_invalid)
    target = cfg.path("tables", "batch_orders")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(S.batch_order_count(batch, batch_id), target, batch_id)

    return _run(spark, cfg, facts.select("msg_id"), decoded, write, target=target,
                output_mode="append", name="microbatch_order_count", deliver=deliver)


def message_quarantine_job(spark: SparkSession, cfg: MessageStreamConfig) -> StreamJob:
    """Append every faulty message, with the first reason, to the quarantine.

    With ``on_invalid="fail"`` nothing is written: the query fails at the
    first faulty message instead.
    """
    decoded = _decoded_stream(spark, cfg)
    if cfg.on_invalid == "fail":
        checked = valid_recharge_messages(decoded, "fail").select("msg_id")
        query = (
            checked.writeStream.format("noop")
            .option("checkpointLocation", cfg.path("checkpoints", "quarantine_check"))
            .trigger(**trigger_options(cfg.trigger))
            .start()
        )
        return StreamJob(queries=[query], target=_quarantine_path(cfg, "message_quarantine"),
                         checkpoint=cfg.path("checkpoints", "quarantine_check"))
    queries = _start_quarantine(spark, cfg, decoded, "message_quarantine")
    return StreamJob(queries=queries, target=_quarantine_path(cfg, "message_quarantine"),
                     checkpoint=cfg.path("checkpoints", "message_quarantine_quarantine"),
                     quarantine=_quarantine_path(cfg, "message_quarantine"))


# ------------------------------------------------------------- reading back


def read_succ_num(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_table(spark, job.target, SUCC_NUM_SCHEMA)


def read_succ_money(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_table(spark, job.target, SUCC_MONEY_SCHEMA)


def read_fail_province(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_table(spark, job.target, FAIL_PROVINCE_SCHEMA)


def read_snapshots(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_batches(spark, job.target, SNAPSHOT_SCHEMA)


def read_batch_counts(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_batches(spark, job.target, BATCH_COUNT_SCHEMA)


def read_handed_over(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_batches(spark, job.target, HANDED_OVER_SCHEMA)


def read_hashes(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_hash_store(spark, job.target)


def read_scalars(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_scalar_store(spark, job.target)


def read_quarantine(spark: SparkSession, job: StreamJob) -> DataFrame:
    if job.quarantine is None:
        raise ValueError("the job ran without a quarantine")
    return spark.read.schema(REJECT_SCHEMA).parquet(job.quarantine)
