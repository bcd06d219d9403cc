"""Streaming jobs that alert, publish final figures and carry on from stored logs.

``outage_alerts_job`` keeps the state of every province in Spark's state store. The
other jobs need rows again after the micro-batch that brought them: they keep narrow
rows by day in tables of their own, each micro-batch under its id, so a repeated
micro-batch replaces what it wrote, and only the days it touches are read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rechargeflow.functions import columns as C
from rechargeflow.operators.decode import decode_messages
from rechargeflow.operators.facts import batch_fact_rows, log_rejects, stream_fact_rows
from rechargeflow.plans.stream_jobs import Deliver, MessageStreamConfig, _decoded_stream, _dictionary, _run
from rechargeflow.schema import REPORT_FIELDS
from rechargeflow.sinks.tables import merge_by_key, read_batches, read_table, replace_partitions, table_exists, write_batch
from rechargeflow.sources.logs import read_recharge_log
from rechargeflow.sources.messages import read_message_stream
from rechargeflow.streaming.runner import StreamJob

ALERT_SCHEMA = "msg_id bigint, province string, kind string, alerted_at timestamp, failures bigint"
#: A recharge that began longer before its message is no news.
NEWS_MS = 3_600_000
DIGEST_BYTES = 16


def _typed(ddl: str) -> T.StructType:
    return T._parse_datatype_string(ddl)


# ------------------------------------------------------------- outage alerts


def province_alerts(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, least: int = 3, news_ms: int = NEWS_MS
) -> Iterator[pd.DataFrame]:
    """Alerts of one province for the messages of a micro-batch.

    The state holds the length of the current run of failures and, for one hour, the
    digests of the messages seen, so that a redelivery does not count again.
    """
    run, digests, starts = state.get if state.exists else (0, b"", b"")
    seen = dict(zip((digests[n : n + DIGEST_BYTES] for n in range(0, len(digests), DIGEST_BYTES)), np.frombuffer(starts, np.int64).tolist()))
    rows = pd.concat(frames).sort_values(["broker_ts", "msg_id"])
    alerts = []
    for msg_id, broker, digest, start, failed in zip(rows.msg_id, rows.broker_ts, rows.digest, rows.start_ms, rows.failure):
        digest = bytes(digest)
        if digest in seen:
            continue
        seen[digest] = start
        if failed:
            run += 1
            if run == least:
                alerts.append((msg_id, key[0], "outage", broker, run))
        else:
            if run >= least:
                alerts.append((msg_id, key[0], "recovery", broker, run))
            run = 0
    latest = int(rows.broker_ms.max())
    seen = {d: s for d, s in seen.items() if s + news_ms >= latest}
    state.update((run, b"".join(seen), np.array(list(seen.values()), np.int64).tobytes()))
    yield pd.DataFrame(alerts, columns=["msg_id", "province", "kind", "alerted_at", "failures"])


def outage_alerts_job(spark: SparkSession, cfg: MessageStreamConfig, deliver: Deliver | None = None) -> StreamJob:
    """Alert at a province's third failed recharge in a row, and at the success that ends the outage.

    Messages count in the order of their arrival at the broker, each text once, and only if
    the recharge began at most an hour before. Micro-batches must follow each
    other in that order, as they do from a topic.
    """
    decoded = _decoded_stream(spark, cfg)
    facts = stream_fact_rows(decoded, _dictionary(spark, cfg), cfg.on_invalid)
    start, broker = F.unix_millis("start_ts"), F.unix_micros("broker_ts") / 1000
    news = facts.where(start >= broker - NEWS_MS).select(
        "province", "msg_id", "broker_ts", F.ceil(broker).cast("long").alias("broker_ms"), start.alias("start_ms"), "failure",
        F.substring(F.unhex(F.sha2(F.col("value").cast("binary"), 256)), 1, DIGEST_BYTES).alias("digest"),
    )
    alerts = news.groupBy("province").applyInPandasWithState(
        province_alerts, ALERT_SCHEMA, "run long, digests binary, starts binary", "append", GroupStateTimeout.NoTimeout
    )
    target = cfg.path("tables", "outage_alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return _run(spark, cfg, alerts, decoded, write, target=target, output_mode="append", name="outage_alerts", deliver=deliver)


def read_alerts(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_batches(spark, job.target, _typed(ALERT_SCHEMA))


# ------------------------------------------------------- rows stored by day


def _write_hours(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store rows by day under the micro-batch's id, in order of ``hour``.

    A folder per day keeps files few where a history has many hours. As rows are in order,
    the statistics in the files tell readers which parts can hold an hour.
    """
    dated = rows.withColumns({"day": F.substring("hour", 1, 8), "batch_id": F.lit(batch_id).cast("long")})
    replace_partitions(dated.sortWithinPartitions("day", "batch_id", "hour"), path, ["day", "batch_id"])


def _read_hours(spark: SparkSession, path: str, schema: str, hours: list[str]) -> DataFrame:
    """Stored rows of some hours; the folders of other days are not read."""
    whole = _typed(f"{schema}, hour string, day string, batch_id long")
    if not hours or not table_exists(spark, path):
        return spark.createDataFrame([], whole).drop("day")
    days = sorted({hour[:8] for hour in hours})
    return spark.read.schema(whole).parquet(path).where(F.col("day").isin(days) & F.col("hour").isin(hours)).drop("day")


# ------------------------------------------------------- final hourly report

FINAL_SCHEMA = "hour string, orders bigint, successes bigint, amount double"
LATE_SCHEMA = "msg_id bigint, hour string, broker_ts timestamp"
HOURS_SCHEMA = "hour string, closes timestamp, published_in bigint"
CLOCK_SCHEMA = "batch_id bigint, latest timestamp"
IN_TIME_ROWS = "digest binary, success bigint, paid decimal(18,2)"


def final_hourly_report_job(
    spark: SparkSession, cfg: MessageStreamConfig, deliver: Deliver | None = None, open_hours: int = 24
) -> StreamJob:
    """Publish each hour's figures once, ``open_hours`` after it ended by the broker's clock.

    Redelivered texts count once. What arrives after an hour has closed goes to the
    table ``late_messages``. Each micro-batch adds narrow rows to its hours; when an
    hour closes, only its rows are read.
    """
    decoded = _decoded_stream(spark, cfg)
    target, in_time, late_rows, hours_table, clock = (
        cfg.path("tables", name) for name in ("final_hours", "in_time", "late_messages", "hours", "clock")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(batch.agg(F.lit(batch_id).cast("long").alias("batch_id"), F.max("broker_ts").alias("latest")), clock, batch_id)
        latest = read_batches(session, clock, _typed(CLOCK_SCHEMA)).agg(F.max("latest")).first()[0]
        known = session.createDataFrame([], _typed(HOURS_SCHEMA))
        if table_exists(session, hours_table):
            known = read_table(session, hours_table, _typed(HOURS_SCHEMA))
            # A repeated micro-batch publishes its hours again.
            known = known.withColumn("published_in", F.when(F.col("published_in") < batch_id, F.col("published_in")))
        facts = stream_fact_rows(batch, None, cfg.on_invalid).where("start_ts is not null")
        closes = F.timestamp_seconds(F.floor(F.unix_seconds("start_ts") / 3600) * 3600 + (open_hours + 1) * 3600)
        digest = F.unhex(F.sha2(F.col("value").cast("binary"), 256))
        rows = facts.select("msg_id", "hour", "broker_ts", digest.alias("digest"), "success", "paid", closes.alias("closes")).persist()
        published = known.where("published_in is not null").select("hour", F.lit(True).alias("_published"))
        timed = rows.join(F.broadcast(published), "hour", "left")  # one row per hour of the history
        is_late = (F.col("broker_ts") >= F.col("closes")) | F.col("_published").isNotNull()
        _write_hours(timed.where(~is_late).select("hour", "digest", "success", "paid"), in_time, batch_id)
        write_batch(timed.where(is_late).select("msg_id", "hour", "broker_ts"), late_rows, batch_id)
        new = rows.select("hour", "closes").distinct().join(known, "hour", "left_anti")
        hours = known.unionByName(new.withColumn("published_in", F.lit(None).cast("long")))
        due = [r.hour for r in hours.where(F.col("published_in").isNull() & (F.col("closes") <= F.lit(latest))).select("hour").collect()]
        once = _read_hours(session, in_time, IN_TIME_ROWS, due).dropDuplicates(["hour", "digest"])
        figures = once.groupBy("hour").agg(
            F.count("*").alias("orders"), F.sum("success").alias("successes"), F.sum("paid").cast("double").alias("amount")
        )
        final = session.createDataFrame([(h,) for h in due], "hour string").join(figures, "hour", "left")
        write_batch(final.na.fill(0), target, batch_id)
        published_in = F.when(F.col("hour").isin(due), F.lit(batch_id)).otherwise(F.col("published_in")).cast("long")
        merge_by_key(hours.withColumn("published_in", published_in), hours_table, ["hour"])
        rows.unpersist()

    return _run(spark, cfg, decoded, decoded, write, target=target, output_mode="append", name="final_hourly_report", deliver=deliver)


def read_final_hours(spark: SparkSession, cfg: MessageStreamConfig) -> DataFrame:
    """Published hours with the number of messages that came too late for them."""
    final = read_batches(spark, cfg.path("tables", "final_hours"), _typed(FINAL_SCHEMA))
    late = read_batches(spark, cfg.path("tables", "late_messages"), _typed(LATE_SCHEMA))
    late = late.groupBy("hour").agg(F.count("*").alias("late_messages"))
    return final.join(late, "hour", "left").na.fill(0, ["late_messages"])


# ---------------------------------------------------------- history and live

TOTALS_SCHEMA = "province string, hour string, orders bigint, successes bigint, amount double"
RECHARGE_ROWS = "digest binary, province string, success bigint, paid decimal(18,2)"
#: Recharges equal in these fields, as written, are one.
SAME_RECHARGE = ("orderId", "requestId", "receiveNotifyTime", "chargefee", "bussinessRst", "provinceCode")
HISTORY_ID = -1


def _recharge_digest() -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*SAME_RECHARGE), {"ignoreNullFields": "false"}).cast("binary"), 256))


def _add_recharges(cfg: MessageStreamConfig, facts: DataFrame, batch_id: int) -> None:
    """Store recharges not seen before and bring the totals of their hours up to date."""
    session, stored = facts.sparkSession, cfg.path("tables", "recharges")
    rows = facts.select("hour", _recharge_digest().alias("digest"), "province", "success", "paid").dropDuplicates(["digest"]).persist()
    hours = [r.hour for r in rows.select("hour").distinct().collect()]
    before = _read_hours(session, stored, RECHARGE_ROWS, hours).where(F.col("batch_id") != batch_id)
    _write_hours(rows.join(before, ["hour", "digest"], "left_anti"), stored, batch_id)
    totals = _read_hours(session, stored, RECHARGE_ROWS, hours).groupBy("province", "hour").agg(
        F.count("*").alias("orders"), F.sum("success").alias("successes"), F.sum("paid").cast("double").alias("amount")
    )
    merge_by_key(totals, cfg.path("tables", "province_hours"), ["province", "hour"])
    rows.unpersist()


def history_and_live_job(
    spark: SparkSession, cfg: MessageStreamConfig, logs: str, log_format: str = "parquet", deliver: Deliver | None = None
) -> StreamJob:
    """The hourly province report from stored logs, then kept current from the message stream.

    Only recharge notifications count, and a recharge that both sources hold counts once.
    The logs are read when the job first starts; a restart goes on with the stream.
    """
    dictionary = _dictionary(spark, cfg)
    done = cfg.path("tables", "history_rejects")
    if not table_exists(spark, f"{done}/_SUCCESS"):
        history = read_recharge_log(spark, logs, log_format)
        _add_recharges(cfg, batch_fact_rows(history, dictionary, cfg.on_invalid).where(C.is_recharge()), HISTORY_ID)
        log_rejects(history).write.mode("overwrite").parquet(done)
    messages = read_message_stream(
        spark, cfg.messages, kafka_options=cfg.kafka_options, max_files_per_trigger=cfg.max_files_per_trigger,
        max_offsets_per_trigger=cfg.max_offsets_per_trigger,
    )
    decoded = decode_messages(messages, (*REPORT_FIELDS, "orderId"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _add_recharges(cfg, batch, batch_id)

    facts = stream_fact_rows(decoded, dictionary, cfg.on_invalid)
    return _run(spark, cfg, facts, decoded, write, target=cfg.path("tables", "province_hours"), output_mode="append",
                name="history_and_live", deliver=deliver)


def read_province_hours(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_table(spark, job.target, _typed(TOTALS_SCHEMA))
