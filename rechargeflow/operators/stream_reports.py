"""Reports over recharge messages.

Each function takes message fact rows from ``facts.stream_fact_rows`` (or the
counted messages of ``facts.counted_messages``) and works unchanged on a
batch DataFrame and on a streaming one: the streaming versions keep their
running totals in Spark's checkpointed state store. Reports that sort, rank
or compare rows across keys need the whole input and are batch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.functions import columns as C
from rechargeflow.operators.facts import message_reject_reason
from rechargeflow.operators.ranking import place_rows


def _orders() -> F.Column:
    return F.count(F.lit(1))


def daily_amount(facts: DataFrame) -> DataFrame:
    """Per day: successful fees truncated to whole units, then summed."""
    return facts.groupBy("day").agg(
        F.sum(C.truncated_paid("success", "fee")).cast("bigint").alias("amount")
    )


def hourly_success_count(facts: DataFrame) -> DataFrame:
    """Per hour: successful recharges (0 for an hour of only failures)."""
    return facts.groupBy("hour").agg(F.sum("success").cast("bigint").alias("successes"))


def hourly_success_amount(facts: DataFrame) -> DataFrame:
    """Per hour: exact successful amount, reported as a double."""
    return facts.groupBy("hour").agg(F.sum("paid").alias("_amount")).select(
        "hour", F.col("_amount").cast("double").alias("amount")
    )


def hourly_province_failures(facts: DataFrame) -> DataFrame:
    """Per hour and province with at least one failure: failed recharges."""
    return (
        facts.where(F.col("failure") == 1)
        .groupBy("hour", "province")
        .agg(_orders().alias("failures"))
    )


def daily_success_count(facts: DataFrame) -> DataFrame:
    """Per day: successful recharges."""
    return facts.groupBy("day").agg(F.sum("success").cast("bigint").alias("successes"))


def network_daily_overview(facts: DataFrame) -> DataFrame:
    """Per day: orders, successes and truncated successful amount."""
    return facts.groupBy("day").agg(
        _orders().alias("orders"),
        F.sum("success").cast("bigint").alias("successes"),
        F.sum(C.truncated_paid("success", "fee")).cast("bigint").alias("amount"),
    )


def total_order_count(facts: DataFrame) -> DataFrame:
    """One row: every fact row since the start."""
    return facts.agg(_orders().alias("orders"))


def batch_order_count(facts: DataFrame, batch_id: int) -> DataFrame:
    """Orders of one micro-batch, tagged with its id (used per batch)."""
    return facts.agg(_orders().alias("orders")).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), "orders"
    )


def province_success_count(counted: DataFrame) -> DataFrame:
    """Per province among counted messages: successes, zeros kept."""
    return counted.groupBy("province").agg(F.sum("success").cast("bigint").alias("successes"))


def province_success_rate(counted: DataFrame) -> DataFrame:
    """Per province: counted messages, successes and success rate."""
    return (
        counted.groupBy("province")
        .agg(_orders().alias("orders"), F.sum("success").cast("bigint").alias("successes"))
        .withColumn("success_rate", C.ratio("successes", "orders"))
    )


def province_sorted(success_counts: DataFrame) -> DataFrame:
    """Success counts in ascending province order (code points, NULL first)."""
    return success_counts.orderBy(F.col("province").asc_nulls_first())


def province_top(success_counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` provinces with most successes; ties by name, NULL last."""
    return success_counts.orderBy(
        F.col("successes").desc(), F.col("province").asc_nulls_last()
    ).limit(n)


def hour_over_hour_change(facts: DataFrame) -> DataFrame:
    """Orders per hour next to the previous clock hour's orders.

    Each per-hour total is sent both to its own hour and to the next clock
    hour, then summed again: a second aggregation over one row per hour
    replaces a self-join, so the facts are read once. ``prev_orders`` is 0
    for an hour without facts before it and NULL when the hour text is not a
    real date and hour.
    """
    per_hour = facts.groupBy("hour").agg(_orders().alias("orders"))
    h = F.col("hour")

    def part(start: int, length: int) -> F.Column:
        return F.substring(h, start, length).try_cast("int")

    # Read as a zone-less clock time so the result never depends on the
    # session time zone; text that is not 10 digits of a real hour is NULL.
    hour_ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), F.lit(0), F.lit(0))
    strict = F.when(h.rlike(r"^[0-9]{10}$"), hour_ts)
    next_hour = F.date_format(strict + F.expr("INTERVAL 1 HOUR"), "yyyyMMddHH")
    zero = F.lit(0).cast("bigint")
    both = per_hour.select(
        F.explode(
            F.array(
                F.struct(h.alias("k"), F.col("orders").alias("o"), zero.alias("p"), F.lit(True).alias("seen"),
                         strict.isNotNull().alias("real")),
                F.struct(next_hour.alias("k"), zero.alias("o"), F.col("orders").alias("p"), F.lit(False).alias("seen"),
                         F.lit(True).alias("real")),
            )
        ).alias("e")
    ).where(F.col("e.k").isNotNull())
    summed = both.groupBy(F.col("e.k").alias("hour")).agg(
        F.sum("e.o").alias("orders"),
        F.sum("e.p").alias("_prev"),
        F.max(F.col("e.seen").cast("int")).alias("_seen"),
        F.min(F.col("e.real").cast("int")).alias("_real"),
    )
    prev_orders = F.when(F.col("_real") == 1, F.col("_prev"))
    return summed.where(F.col("_seen") == 1).select(
        "hour",
        F.col("orders").cast("bigint").alias("orders"),
        prev_orders.cast("bigint").alias("prev_orders"),
        (F.col("orders") - prev_orders).cast("bigint").alias("change"),
    )


def cumulative_daily_amount(facts: DataFrame) -> DataFrame:
    """Per hour: successful amount and the running total within its day."""
    per_hour = facts.groupBy("hour").agg(F.sum("paid").alias("_amount"))
    day = F.substring("hour", 1, 8)
    running = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_hour.withColumn("day", day)
        .withColumn("_running", F.sum("_amount").over(running))
        .select(
            "hour",
            "day",
            F.col("_amount").cast("double").alias("amount"),
            F.col("_running").cast("double").alias("running_amount"),
        )
    )


def _timed_successes(facts: DataFrame) -> DataFrame:
    return facts.where((F.col("success") == 1) & F.col("duration_ms").isNotNull())


def duration_stats_by_province(facts: DataFrame) -> DataFrame:
    """Per province: count, min, max and mean duration of timed successes."""
    return _timed_successes(facts).groupBy("province").agg(
        _orders().alias("recharges"),
        F.min("duration_ms").alias("min_ms"),
        F.max("duration_ms").alias("max_ms"),
        F.avg("duration_ms").cast("double").alias("avg_ms"),
    )


def longest_recharges(facts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` timed successes that took longest, ranked 1..n.

    Each task keeps only its own top ``n`` before the final merge, so at most
    ``n`` rows per task move.
    """
    top = _timed_successes(facts).orderBy(F.col("duration_ms").desc(), F.col("msg_id").asc()).limit(n)
    order = Window.orderBy(F.col("duration_ms").desc(), F.col("msg_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "msg_id",
        "province",
        "hour",
        "duration_ms",
    )


def negative_duration_records(facts: DataFrame) -> DataFrame:
    """Successful recharges notified before they were requested."""
    return facts.where((F.col("success") == 1) & (F.col("duration_ms") < 0)).select(
        "msg_id", "province", "start_ts", "end_ts", "duration_ms"
    )


def first_last_order_per_province_day(facts: DataFrame) -> DataFrame:
    """Per day and province: first and last request time and order count."""
    return (
        facts.where(F.col("start_ts").isNotNull())
        .groupBy("day", "province")
        .agg(
            F.min("start_ts").alias("first_ts"),
            F.max("start_ts").alias("last_ts"),
            _orders().alias("orders"),
        )
    )


def approx_duration_quantiles_by_province(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per province: exact count, approximate median and 95th percentile.

    Uses mergeable quantile sketches; ``1 / accuracy`` bounds the rank error
    relative to the group size.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.95], accuracy)
    return (
        _timed_successes(facts)
        .groupBy("province")
        .agg(_orders().alias("recharges"), q.alias("_q"))
        .select(
            "province",
            "recharges",
            F.get(F.col("_q"), 0).cast("bigint").alias("p50_ms"),
            F.get(F.col("_q"), 1).cast("bigint").alias("p95_ms"),
        )
    )


def partition_offsets_summary(messages: DataFrame) -> DataFrame:
    """Per queue partition: records, offset range and latest broker time."""
    return messages.groupBy("kafka_partition").agg(
        _orders().alias("messages"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.max("broker_ts").alias("last_broker_ts"),
    )


def message_lateness_by_day(facts: DataFrame) -> DataFrame:
    """Per day: timed messages, those arriving after their hour, worst lateness."""
    timed = facts.where(F.col("start_ts").isNotNull())
    lateness = F.unix_millis("broker_ts") - F.unix_millis("start_ts")
    # End of the start's clock hour (UTC), in epoch milliseconds.
    hour_end = (F.floor(F.unix_millis("start_ts") / 3_600_000) + 1) * 3_600_000
    return timed.groupBy("day").agg(
        _orders().alias("messages"),
        F.sum(F.when(F.unix_millis("broker_ts") >= hour_end, 1).otherwise(0)).cast("bigint").alias("after_hour"),
        F.max(lateness).cast("bigint").alias("max_lateness_ms"),
    )


def daily_amount_reconciliation(facts: DataFrame) -> DataFrame:
    """Per day: truncated amount, exact amount and the gap between them."""
    return (
        facts.groupBy("day")
        .agg(
            F.sum(C.truncated_paid("success", "fee")).cast("bigint").alias("truncated_amount"),
            F.sum("paid").alias("_exact"),
        )
        .select(
            "day",
            "truncated_amount",
            F.col("_exact").cast("double").alias("exact_amount"),
            (F.col("_exact") - F.col("truncated_amount")).cast("double").alias("difference"),
        )
    )


# ------------------------------------------------------- legacy table layouts


def hourly_success_count_table(facts: DataFrame) -> DataFrame:
    """Success count table layout: hour, successes (int)."""
    return hourly_success_count(facts).select("hour", F.col("successes").cast("int").alias("successes"))


def hourly_failure_label_table(facts: DataFrame) -> DataFrame:
    """Failure table layout: ``hour--province`` label, failures (int)."""
    return (
        facts.where(F.col("failure") == 1)
        .groupBy(C.label("hour", "province", sep="--").alias("label"))
        .agg(_orders().cast("int").alias("failures"))
    )


def live_totals(counted: DataFrame) -> DataFrame:
    """Totals of all live reports at once: ``target`` table, ``key``, ``value``.

    Each counted message adds to its province's successes (``ProTop10``), and
    one that is a fact also to its hour (``SuccNum``, ``SuccMoney``), its day
    (``totalMoney``) and, if it failed, its hour and province
    (``FairProvince``). One aggregation holds all of them, so a stream needs a
    single state and decodes each message once.
    """
    fact, failed = message_reject_reason().isNull(), F.col("success") == 0
    fee = C.fee_value("chargefee")

    def total(target: str, key: F.Column, value: F.Column) -> F.Column:
        return F.struct(F.lit(target).alias("target"), key.alias("key"), value.cast("decimal(20,2)").alias("value"))

    totals = F.array(
        total("ProTop10", F.col("province"), F.col("success")),
        F.when(fact, total("SuccNum", C.hour_of(), F.col("success"))),
        F.when(fact, total("SuccMoney", C.hour_of(), C.paid_amount("success", fee))),
        F.when(fact, total("totalMoney", C.day_of(), C.truncated_paid("success", fee))),
        F.when(fact & failed, total("FairProvince", C.label(C.hour_of(), "province", sep="--"), F.lit(1))),
    )
    rows = counted.select(F.explode(F.array_compact(totals)).alias("total")).select("total.*")
    return rows.groupBy("target", "key").agg(F.sum("value").alias("value"))


def daily_figures_as_known(facts: DataFrame) -> DataFrame:
    """How each day's orders and amount grew with the UTC days on which messages arrived.

    The windows run over one row per day and day of arrival.
    """
    new = facts.groupBy("day", C.utc_day("broker_ts").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("new_orders"), F.sum("paid").alias("_paid")
    )
    day = Window.partitionBy("day")
    so_far = day.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, 0)
    return new.select(
        "day",
        "arrival_day",
        "new_orders",
        F.col("_paid").cast("double").alias("new_amount"),
        F.sum("new_orders").over(so_far).alias("known_orders"),
        F.sum("_paid").over(so_far).cast("double").alias("known_amount"),
        C.ratio(F.sum("new_orders").over(so_far), F.sum("new_orders").over(day)).alias("final_share"),
    )


def province_outages(facts: DataFrame, least: int = 3) -> DataFrame:
    """Unbroken runs of at least ``least`` failed recharges per province.

    Redelivered messages count once. The rows are sorted over range partitions
    by province and start time; all failures of a run have the same number of
    successes before them. That number is counted within each range and added
    to the successes of the ranges before it, so a province with very many
    orders is spread over tasks.
    """
    fields = [F.col(c) for c in ("msg_id", "province", "start_ts", "success", "fee")]
    unique = (
        facts.where("start_ts is not null")
        .groupBy(F.xxhash64("value").alias("_a"), F.xxhash64(F.lit(1), F.col("value")).alias("_b"))
        .agg(F.min(F.struct(*fields)).alias("_first"))
        .select("_first.*")
    )
    placed = place_rows(unique, [F.col("province"), F.col("start_ts"), F.col("msg_id")])
    sizes = placed.groupBy("_part").agg(F.sum("success").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    here = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    # One row per range partition is broadcast.
    counted = placed.withColumn("_here", F.sum("success").over(here)).join(F.broadcast(before), "_part")
    return (
        counted.where("success = 0")
        .groupBy("province", (F.col("_here") + F.col("_before")).alias("_run"))
        .agg(
            F.min(F.struct("start_ts", "msg_id"))["msg_id"].alias("first_msg_id"),
            F.min("start_ts").alias("started_at"),
            F.max("start_ts").alias("ended_at"),
            F.count(F.lit(1)).alias("failures"),
            F.sum("fee").cast("double").alias("lost_amount"),
        )
        .where(F.col("failures") >= least)
        .select("first_msg_id", "province", "started_at", "ended_at", "failures", "lost_amount")
    )
