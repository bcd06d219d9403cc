"""Bursts of recharges, active phones over any range of days, totals at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.functions import columns as C

#: Longest pause within a burst.
BURST_GAP_SECONDS = 300
#: Sketches of 2^14 counters estimate within about 0.8 percent, one standard error.
SKETCH_BITS = 14


def without_redeliveries(facts: DataFrame) -> DataFrame:
    """One row for each distinct message text, added as its SHA-256 ``digest``.

    Works on batch and streaming rows. A stream remembers every digest, 32
    bytes each, as a message may come again at any time.
    """
    return facts.withColumn("digest", F.unhex(F.sha2(F.col("value").cast("binary"), 256))).dropDuplicates(["digest"])


def burst_slots(facts: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Recharges per province and slot of time as long as a burst's longest pause.

    Rows of one slot always belong to the same burst, so this sum loses
    nothing, and a province with very many orders is summed in many tasks. It
    runs on batch and streaming rows alike.
    """
    slot = F.floor(F.unix_millis("start_ts") / (gap_seconds * 1000))
    return facts.where("start_ts is not null").groupBy("province", slot.alias("slot")).agg(
        F.min("start_ts").alias("started_at"),
        F.max("start_ts").alias("ended_at"),
        F.count("*").alias("orders"),
        F.sum("success").alias("successes"),
        F.sum("paid").cast("decimal(38,2)").alias("paid"),
    )


def join_bursts(slots: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Bursts of two or more recharges: slots joined while the pause between them is short enough."""
    in_order = Window.partitionBy("province").orderBy("slot")
    pause = F.unix_millis("started_at") - F.unix_millis(F.lag("ended_at").over(in_order))
    begins = F.coalesce(pause > gap_seconds * 1000, F.lit(True)).cast("long")
    return (
        slots.withColumn("_begins", begins)
        .withColumn("_burst", F.sum("_begins").over(in_order))
        .groupBy("province", "_burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("orders").alias("orders"),
            F.sum("successes").alias("successes"),
            F.sum("paid").cast("double").alias("amount"),
        )
        .where("orders >= 2")
        .drop("_burst")
    )


def daily_phone_summaries(facts: DataFrame) -> DataFrame:
    """One small row per day: its orders and a sketch of its distinct phone numbers.

    Days that are no real date and rows without a phone number are left out.
    """
    rows = facts.where(F.col("phoneNo").isNotNull()).withColumn("date", F.try_to_date("day", "yyyyMMdd"))
    return (
        rows.where("date is not null")
        .groupBy("day", "date")
        .agg(F.count("*").alias("orders"), F.hll_sketch_agg("phoneNo", SKETCH_BITS).alias("phones"))
    )


def active_phones(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Orders and distinct phones of every stored day together with the days before it.

    A phone that is active on several days of a span counts once. Only
    the daily summaries are read.
    """
    ends = summaries.select("day", F.col("date").alias("_end"), F.explode(F.array(*map(F.lit, spans))).alias("span_days"))
    back = F.explode(F.sequence(F.lit(0), F.col("span_days") - 1))
    days = ends.select("day", "span_days", "_end", back.alias("_back")).withColumn("date", F.date_sub("_end", F.col("_back")))
    return (
        days.join(summaries.drop("day"), "date")
        .groupBy("day", "span_days")
        .agg(F.sum("orders").alias("orders"), F.hll_sketch_estimate(F.hll_union_agg("phones")).alias("phones"))
    )


def totals_at_all_levels(facts: DataFrame, fields: tuple[str, ...] = ("day", "province", "channelCode")) -> DataFrame:
    """Orders, successes and amount for every selection of ``fields``, down to the grand total.

    ``level`` names the selected fields, so that a missing value and a subtotal
    can be told apart. The finest groups are summed first and all levels are
    made from them, so the logs are shuffled once.
    """
    finest = facts.groupBy(*fields).agg(
        F.count("*").alias("orders"), F.sum("success").alias("successes"), F.sum("paid").alias("paid")
    )
    name = F.concat_ws(",", *[F.when(F.grouping(f) == 0, F.lit(f)) for f in fields])
    return finest.cube(*fields).agg(
        F.when(name == "", F.lit("all")).otherwise(name).alias("level"),
        F.sum("orders").alias("orders"),
        F.sum("successes").alias("successes"),
        F.sum("paid").cast("double").alias("amount"),
    ).where("orders is not null").select("level", *fields, "orders", "successes", "amount")
