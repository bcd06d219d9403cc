"""Validation, fact rows and province lookup for logs and messages.

A batch log line becomes a fact when it is JSON, its request id has at least
12 characters, its fee is a finite decimal and its result code is present.
Batch facts keep every service. A message becomes a fact under the same
rules, but only when it is a recharge notification; other services are
dropped without being faults. Lines and messages that fail a rule are
quarantined with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargeflow.functions import columns as C
from rechargeflow.schema import CORRUPT_COLUMN

# Largest dictionary, in bytes as estimated by the optimizer, that is
# broadcast to every task. The estimate of a dictionary parsed from a file is
# bounded by the file's size. A bigger dictionary is joined by shuffle, and
# adaptive execution may still broadcast it once its real size is known.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's upper estimate of ``df``'s size, without running it.

    None when the estimate cannot be read (for example in a remote session);
    the join is then left to adaptive execution.
    """
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


ON_INVALID_MODES = ("quarantine", "fail")


def lookup_province(
    df: DataFrame,
    dictionary: DataFrame,
    code: str = "provinceCode",
    *,
    with_known: bool = False,
    broadcast_byte_limit: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Add ``province``: the dictionary name of ``code``, else the code itself.

    Codes match exactly (no trimming, case-sensitive); a NULL code gives a
    NULL province. With ``with_known`` a ``known`` column tells whether the
    code is defined (NULL for a NULL code). Every input row is kept once,
    because dictionary codes are distinct. The dictionary is broadcast only
    when its estimated size is within ``broadcast_byte_limit``.
    """
    dim = dictionary.select(F.col("code").alias("_dict_code"), F.col("name").alias("_dict_name"))
    size = estimated_bytes(dim)
    if size is not None and size <= broadcast_byte_limit:
        dim = F.broadcast(dim)
    joined = df.join(dim, df[code] == dim["_dict_code"], "left")
    extra = [F.coalesce(F.col("_dict_name"), F.col(code)).alias("province")]
    if with_known:
        extra.append(
            F.when(F.col(code).isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.col("_dict_code").isNotNull())
            .alias("known")
        )
    return joined.select(*[df[c] for c in df.columns], *extra)


def _fail_on(df: DataFrame, reason: Column, what: str) -> DataFrame:
    """Stop the job at the first row that has a reason."""
    message = F.concat(F.lit(f"invalid {what}: "), reason)
    return df.where(F.when(reason.isNotNull(), F.raise_error(message)).isNull())


def _check_mode(on_invalid: str) -> None:
    if on_invalid not in ON_INVALID_MODES:
        raise ValueError(f"on_invalid must be one of {ON_INVALID_MODES}")


# ---------------------------------------------------------------- batch logs


def log_reject_reason(recharge_only: bool = False) -> Column:
    """First reason a log line cannot become a fact, or NULL when it can.

    With ``recharge_only`` a line without a service name is a fault
    (``no_service``) and lines of other services are left out without being
    faults, as for messages.
    """
    reason = F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.lit("bad_json"))
    if recharge_only:
        reason = reason.when(F.col("serviceName").isNull(), F.lit("no_service")).when(
            ~C.is_recharge(), F.lit(None).cast("string")
        )
    return (
        reason.when(F.col("requestId").isNull() | (F.length("requestId") < 12), F.lit("bad_request_id"))
        .when(C.fee_value("chargefee").isNull(), F.lit("bad_fee"))
        .when(F.col("bussinessRst").isNull(), F.lit("no_result"))
    )


def log_rejects(logs: DataFrame, recharge_only: bool = False) -> DataFrame:
    """Every log line that cannot become a fact, with the first reason."""
    return (
        logs.withColumn("reason", log_reject_reason(recharge_only))
        .where(F.col("reason").isNotNull())
        .select("reason", "orderId", "requestId", "chargefee", F.col(CORRUPT_COLUMN).alias("raw"))
    )


def valid_logs(logs: DataFrame, on_invalid: str = "quarantine", recharge_only: bool = False) -> DataFrame:
    """Log lines that can become facts, with their measures but no province.

    Every service counts unless ``recharge_only`` keeps recharge
    notifications alone. ``on_invalid="fail"`` makes the job fail at the
    first invalid line instead of leaving it out.
    """
    _check_mode(on_invalid)
    reason = log_reject_reason(recharge_only)
    if on_invalid == "fail":
        kept = _fail_on(logs, reason, "recharge log line")
    else:
        kept = logs.where(reason.isNull())
    if recharge_only:
        kept = kept.where(C.is_recharge())
    success = C.success_flag("bussinessRst")
    fee = C.fee_value("chargefee")
    return kept.select(
        *logs.columns,
        C.day_of().alias("day"),
        C.hour_of().alias("hour"),
        C.minute_of().alias("minute"),
        success.alias("success"),
        C.failure_flag("bussinessRst").alias("failure"),
        fee.alias("fee"),
        C.paid_amount(success, fee).alias("paid"),
    )


def batch_fact_rows(
    logs: DataFrame, dictionary: DataFrame, on_invalid: str = "quarantine", recharge_only: bool = False
) -> DataFrame:
    """Valid log lines with measures and province name (all source columns kept)."""
    return lookup_province(valid_logs(logs, on_invalid, recharge_only), dictionary)


BATCH_FACT_COLUMNS = (
    "orderId",
    "day",
    "hour",
    "minute",
    "province",
    "success",
    "failure",
    "fee",
    "paid",
)


def recharge_facts_batch(
    logs: DataFrame, dictionary: DataFrame, on_invalid: str = "quarantine"
) -> DataFrame:
    """One fact row per valid log line, every service, repeats kept."""
    return batch_fact_rows(logs, dictionary, on_invalid).select(*BATCH_FACT_COLUMNS)


def enrich_logs(logs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every log line, valid or not, with its province name and ``known``."""
    return lookup_province(logs.select("orderId", "provinceCode"), dictionary, with_known=True)


# ------------------------------------------------------------------ messages


def message_reject_reason() -> Column:
    """First fault of a decoded message, or NULL.

    Messages of services other than recharge notifications are not faults
    once they are JSON and name a service.
    """
    return (
        F.when(~F.col("is_json"), F.lit("bad_json"))
        .when(F.col("serviceName").isNull(), F.lit("no_service"))
        .when(~C.is_recharge(), F.lit(None).cast("string"))
        .when(F.col("requestId").isNull() | (F.length("requestId") < 12), F.lit("bad_request_id"))
        .when(C.fee_value("chargefee").isNull(), F.lit("bad_fee"))
        .when(F.col("bussinessRst").isNull(), F.lit("no_result"))
    )


def message_rejects(decoded: DataFrame) -> DataFrame:
    """Every faulty message with the first reason and its raw value."""
    return (
        decoded.withColumn("reason", message_reject_reason())
        .where(F.col("reason").isNotNull())
        .select("msg_id", "reason", "value")
    )


def valid_recharge_messages(decoded: DataFrame, on_invalid: str = "quarantine") -> DataFrame:
    """Recharge notifications that can become facts (other services dropped)."""
    _check_mode(on_invalid)
    if on_invalid == "fail":
        checked = fail_on_faulty_message(decoded)
    else:
        checked = decoded.where(message_reject_reason().isNull())
    return checked.where(F.col("is_json") & C.is_recharge())


def fail_on_faulty_message(decoded: DataFrame) -> DataFrame:
    """All messages, other services included; the job fails at the first faulty one."""
    return _fail_on(decoded, message_reject_reason(), "recharge message")


def stream_fact_rows(
    decoded: DataFrame, dictionary: DataFrame | None, on_invalid: str = "quarantine"
) -> DataFrame:
    """Fact rows of recharge messages: buckets, province, measures, times.

    Reports that need no province pass no ``dictionary``; the rows then have
    no ``province`` column and nothing is joined.

    Keeps ``msg_id``, ``broker_ts`` and the decoded fields next to the fact
    columns; reports pick what they need and Spark prunes the rest.
    """
    valid = valid_recharge_messages(decoded, on_invalid)
    success = C.success_flag("bussinessRst")
    fee = C.fee_value("chargefee")
    start_ts = C.strict_timestamp(C.start_text())
    end_ts = C.strict_timestamp(F.col("receiveNotifyTime"))
    ms = C.duration_ms(success, start_ts, end_ts)
    measured = valid.select(
        *decoded.columns,
        C.day_of().alias("day"),
        C.hour_of().alias("hour"),
        C.minute_of().alias("minute"),
        success.alias("success"),
        C.failure_flag("bussinessRst").alias("failure"),
        fee.alias("fee"),
        C.paid_amount(success, fee).alias("paid"),
        start_ts.alias("start_ts"),
        end_ts.alias("end_ts"),
        ms.alias("duration_ms"),
    ).withColumn("duration_ticks", C.duration_ticks("duration_ms"))
    return measured if dictionary is None else lookup_province(measured, dictionary)


STREAM_FACT_COLUMNS = (
    "msg_id",
    "day",
    "hour",
    "minute",
    "province",
    "success",
    "failure",
    "fee",
    "paid",
    "duration_ms",
    "duration_ticks",
)


def recharge_facts_stream(
    decoded: DataFrame, dictionary: DataFrame, on_invalid: str = "quarantine"
) -> DataFrame:
    """One fact row per valid recharge message, identified by ``msg_id``."""
    return stream_fact_rows(decoded, dictionary, on_invalid).select(*STREAM_FACT_COLUMNS)


def recharge_duration(decoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Start and end times and durations of every message fact row."""
    return stream_fact_rows(decoded, dictionary).select(
        "msg_id", "start_ts", "end_ts", "duration_ms", "duration_ticks"
    )


def is_counted() -> Column:
    """True for JSON recharge notifications with a result code.

    Request id, times and fee are not checked.
    """
    return F.coalesce(F.col("is_json") & C.is_recharge() & F.col("bussinessRst").isNotNull(), F.lit(False))


def counted_messages(decoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Messages counted by the per-province success reports, with ``province`` and ``success``."""
    counted = decoded.where(is_counted()).select(*decoded.columns, C.success_flag("bussinessRst").alias("success"))
    return lookup_province(counted, dictionary)
