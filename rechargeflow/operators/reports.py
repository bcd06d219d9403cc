"""Reports over the batch recharge log facts.

Every function takes the fact rows from ``facts.batch_fact_rows`` (every
service, repeated lines counted again) and returns one aggregate. Sums of
money are exact decimals until the final conversion to double, so totals do
not depend on the order rows are added in. All aggregations are algebraic,
so Spark combines them map-side before the shuffle and a hot province or
day does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.functions import columns as C
from rechargeflow.operators.ranking import global_rank
from rechargeflow.schema import CORRUPT_COLUMN, LOG_FIELDS


def _amount(col: str = "paid") -> F.Column:
    return F.sum(col).cast("double")


def province_failure_rate(facts: DataFrame) -> DataFrame:
    """Per province: all orders, failures and failures / orders."""
    return (
        facts.groupBy("province")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("failure").alias("failures"))
        .withColumn("failure_rate", C.ratio("failures", "orders"))
    )


def province_hourly(facts: DataFrame) -> DataFrame:
    """Per province and hour: all orders and the successful amount."""
    return facts.groupBy("province", "hour").agg(
        F.count(F.lit(1)).alias("orders"), _amount().alias("amount")
    )


def province_minutely(facts: DataFrame) -> DataFrame:
    """Per province and minute: all orders and the successful amount."""
    return facts.groupBy("province", "minute").agg(
        F.count(F.lit(1)).alias("orders"), _amount().alias("amount")
    )


def daily_failure_rate(facts: DataFrame) -> DataFrame:
    """Network-wide orders, failures and failure rate per day."""
    return (
        facts.groupBy("day")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("failure").alias("failures"))
        .withColumn("failure_rate", C.ratio("failures", "orders"))
    )


def province_daily_overview(facts: DataFrame) -> DataFrame:
    """Per day and province: orders, successes, failures, amount, success rate."""
    return (
        facts.groupBy("day", "province")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("success").alias("successes"),
            F.sum("failure").alias("failures"),
            _amount().alias("amount"),
        )
        .withColumn("success_rate", C.ratio("successes", "orders"))
    )


def channel_daily_overview(facts: DataFrame) -> DataFrame:
    """Per day and sales channel, as written: orders, successes, amount."""
    return facts.groupBy("day", "channelCode").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("success").alias("successes"), _amount().alias("amount")
    )


def failure_code_breakdown(facts: DataFrame) -> DataFrame:
    """Per province and result code: failed orders and share of the province's failures."""
    per_code = (
        facts.where(F.col("failure") == 1)
        .groupBy("province", F.col("bussinessRst").alias("code"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    # The window runs over aggregated rows: a province has one row per code.
    province_total = F.sum("failures").over(Window.partitionBy("province"))
    return per_code.withColumn("share", C.ratio(F.col("failures"), province_total))


def peak_minute_per_day(facts: DataFrame) -> DataFrame:
    """For each day, the minute with most orders; the earliest wins a tie."""
    per_minute = facts.groupBy("minute").agg(F.count(F.lit(1)).alias("orders"))
    best = per_minute.groupBy(F.substring("minute", 1, 8).alias("day")).agg(
        F.min(F.struct((-F.col("orders")).alias("neg"), F.col("minute").alias("minute"))).alias("b")
    )
    return best.select("day", F.col("b.minute").alias("minute"), (-F.col("b.neg")).alias("orders"))


def province_failure_rate_rank(facts: DataFrame) -> DataFrame:
    """All provinces ranked by failure rate, worst first, without ties."""
    rates = province_failure_rate(facts)
    order = [
        F.col("failure_rate").desc(),
        F.col("orders").desc(),
        F.col("province").asc_nulls_last(),
    ]
    return global_rank(rates, order).select("rank", "province", "orders", "failure_rate")


def top_provinces_by_amount_daily(facts: DataFrame, top: int = 3) -> DataFrame:
    """For each day, the ``top`` provinces by successful amount."""
    per_province = facts.groupBy("day", "province").agg(F.sum("paid").alias("amount"))
    order = Window.partitionBy("day").orderBy(
        F.col("amount").desc(), F.col("province").asc_nulls_last()
    )
    return (
        per_province.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("day", F.col("rank").cast("int").alias("rank"), "province",
                F.col("amount").cast("double").alias("amount"))
    )


def hour_of_day_profile(facts: DataFrame) -> DataFrame:
    """Per province and hour of day: orders, successes and days seen."""
    return facts.groupBy("province", F.substring("requestId", 9, 2).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("success").alias("successes"),
        F.count_distinct("day").alias("days"),
    )


def fee_value_counts(facts: DataFrame) -> DataFrame:
    """Per fee value (two decimals) of successful orders: count and total."""
    return (
        facts.where(F.col("success") == 1)
        .groupBy("fee")
        .agg(F.count(F.lit(1)).alias("successes"))
        .withColumn("amount", (F.col("fee") * F.col("successes")).cast("double"))
    )


def approx_distinct_requests_daily(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact fact rows and an estimate of distinct request ids.

    The estimate is a HyperLogLog++ sketch merged across tasks, so no task
    holds a day's request ids; ``rsd`` is its relative standard deviation.
    """
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("requestId", rsd).alias("distinct_requests"),
    )


def service_mix_daily(facts: DataFrame) -> DataFrame:
    """Per day and lower-cased service name: fact rows, and whether it is a recharge."""
    service = F.lower("serviceName")
    return (
        facts.groupBy("day", service.alias("service"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("recharge", F.coalesce(F.col("service") == C.RECHARGE_SERVICE, F.lit(False)))
    )


def unknown_province_codes(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Codes used by fact rows that the dictionary does not define."""
    used = (
        facts.where(F.col("provinceCode").isNotNull())
        .groupBy("provinceCode")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("failure").alias("failures"))
    )
    codes = dictionary.select(F.col("code").alias("provinceCode"))
    return used.join(codes, "provinceCode", "left_anti")


def line_fingerprint(columns: tuple[str, ...] = LOG_FIELDS) -> list[F.Column]:
    """Two independent hashes (64 and 32 bits) of whole log lines.

    A mask of which fields are NULL is hashed too, so moving a NULL to
    another field changes the fingerprint. Lines with equal fingerprints are
    equal except with probability about 2^-96 per pair, which lets grouping
    compare whole lines by shuffling 12 bytes instead of the lines.
    """
    mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    fields = [mask] + [F.col(c) for c in columns]
    return [F.xxhash64(*fields).alias("_h1"), F.hash(*fields).alias("_h2")]


def duplicate_requests(facts: DataFrame) -> DataFrame:
    """Request ids on two or more fact rows, the extra amount they add.

    ``identical`` compares whole log lines through their fingerprints: all
    lines of a request id are equal when the smallest and largest of each
    hash agree. The aggregation stays a hash aggregation over numbers, so
    no line text is shuffled.
    """
    return (
        facts.select("requestId", "paid", *line_fingerprint())
        .groupBy("requestId")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min("_h1").alias("_lo1"),
            F.max("_h1").alias("_hi1"),
            F.min("_h2").alias("_lo2"),
            F.max("_h2").alias("_hi2"),
            F.sum("paid").alias("_total"),
            F.max("paid").alias("_top"),
        )
        .where(F.col("occurrences") >= 2)
        .select(
            "requestId",
            "occurrences",
            ((F.col("_lo1") == F.col("_hi1")) & (F.col("_lo2") == F.col("_hi2"))).alias("identical"),
            (F.col("_total") - F.col("_top")).cast("double").alias("extra_amount"),
        )
    )


# Columns a fact is built from; repeated lines are found by these exactly
# plus the fingerprint of the whole line.
_FACT_INPUTS = ("serviceName", "requestId", "chargefee", "bussinessRst", "provinceCode", CORRUPT_COLUMN)


def distinct_lines(logs: DataFrame) -> DataFrame:
    """Log lines equal in every column kept once.

    Lines are grouped by the fields facts are built from, compared exactly,
    and by the fingerprint of the whole line, so long free-text fields are
    hashed in place and never shuffled. Partial aggregation drops repeats
    before the shuffle.
    """
    keyed = logs.select(*_FACT_INPUTS, *line_fingerprint(LOG_FIELDS + (CORRUPT_COLUMN,)))
    return keyed.dropDuplicates().drop("_h1", "_h2")


def failure_rate_spike_hours(
    facts: DataFrame, min_orders: int = 20, z_threshold: float = 3.0
) -> DataFrame:
    """Province-hours whose failures are far above the province's rate.

    ``p`` is the province's failure rate over all rows; for ``n`` orders and
    ``f`` failures in an hour, ``z = (f - n p) / sqrt(n p (1 - p))``. Rows with
    ``n >= min_orders``, ``0 < p < 1`` and ``z > z_threshold`` are returned.
    """
    hourly = (
        facts.where(F.col("province").isNotNull())
        .groupBy("province", "hour")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("failure").alias("failures"))
    )
    # Province totals come from the aggregated hours, not from another scan.
    by_province = Window.partitionBy("province")
    p = F.sum("failures").over(by_province) / F.sum("orders").over(by_province)
    n = F.col("orders").cast("double")
    z = (F.col("failures") - n * F.col("p")) / F.sqrt(n * F.col("p") * (1 - F.col("p")))
    return (
        hourly.withColumn("p", p)
        .where((F.col("orders") >= min_orders) & (F.col("p") > 0) & (F.col("p") < 1))
        .withColumn("z", z)
        .where(F.col("z") > z_threshold)
        .select(
            "province",
            "hour",
            "orders",
            "failures",
            C.ratio("failures", "orders").alias("failure_rate"),
            F.col("z").cast("double").alias("z"),
        )
    )


# ------------------------------------------------------- legacy table layouts


def province_failure_table(facts: DataFrame) -> DataFrame:
    """Province failure table layout: province, orders (int), failure rate."""
    return province_failure_rate(facts).select(
        "province", F.col("orders").cast("int").alias("orders"), "failure_rate"
    )


def _label_table(facts: DataFrame, bucket: str) -> DataFrame:
    labelled = facts.withColumn("label", C.label("province", bucket, sep="-"))
    return labelled.groupBy("label").agg(
        F.count(F.lit(1)).cast("int").alias("orders"), _amount().alias("amount")
    )


def province_hour_table(facts: DataFrame) -> DataFrame:
    """Hourly table layout: ``province-hour`` label, orders (int), amount."""
    return _label_table(facts, "hour")


def province_minute_table(facts: DataFrame) -> DataFrame:
    """Minute table layout: ``province-minute`` label, orders (int), amount."""
    return _label_table(facts, "minute")
