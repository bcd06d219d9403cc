"""Forecasting next day's hourly recharge orders per province.

The model is a seasonal profile: a province's daily level is its mean
number of orders per day over the last ``window_days`` days, and its hourly
profile is the share of its orders that fall in each hour of the day,
shrunk toward the network-wide profile so that a province with few orders
still gets a sensible shape. The forecast for hour ``h`` of the next day is
``level * profile(h)``. Everything is grouped aggregation over the fact
rows; only the last day seen comes back to the driver, as one value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS_PER_DAY = 24


def _hourly_orders(facts: DataFrame) -> DataFrame:
    """Orders per province and real clock hour (text that is not a real
    date and hour is left out)."""
    h = F.col("hour")

    def part(start: int, length: int) -> F.Column:
        return F.substring(h, start, length).try_cast("int")

    hour_ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), F.lit(0), F.lit(0))
    valid = facts.where(h.rlike(r"^[0-9]{10}$")).withColumn("_ts", hour_ts).where(F.col("_ts").isNotNull())
    return valid.groupBy("province", "_ts").agg(F.count(F.lit(1)).alias("orders")).select(
        "province",
        F.to_date("_ts").alias("date"),
        F.hour("_ts").alias("hour_of_day"),
        "orders",
    )


def hourly_order_forecast(
    facts: DataFrame,
    window_days: int = 7,
    shrink: float = 24.0,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Forecast orders per province for each hour of the day after the data.

    ``last_day`` (default: the last real day in the data) is the final day
    the model learns from; the forecast is for the day after it. The level
    averages over the days of the window that the data covers, so a short
    history is not diluted. Returns ``province, day, hour, hour_of_day,
    forecast_orders``.
    """
    from rechargeflow.config import checkpoint_root

    checkpoint_root(facts.sparkSession)
    # The per-province hourly totals are small (provinces times hours) and
    # feed five computations; writing them once to the checkpoint folder
    # reads the facts a single time.
    hourly = _hourly_orders(facts).checkpoint(eager=True)
    if last_day is not None:
        hourly = hourly.where(F.col("date") <= F.lit(last_day))
    else:
        # Single lines with a wrong date may lie far ahead of the data: days
        # with under a tenth of the middle day's orders don't count as its end.
        daily = hourly.groupBy("date").agg(F.sum("orders").alias("n"))
        usual = daily.agg(F.percentile("n", 0.5)).first()[0] or 0
        last_busy = daily.where(F.col("n") >= usual / 10).agg(F.max("date")).first()[0]
        hourly = hourly.where(F.col("date") <= F.lit(last_busy))
    # Two dates come back to the driver: the span of days with data.
    first_seen, last_seen = hourly.agg(F.min("date"), F.max("date")).first()
    if last_seen is None:
        return hourly.sparkSession.createDataFrame(
            [], "province string, day string, hour string, hour_of_day string, forecast_orders double"
        )
    last_day = last_day or last_seen
    first_recent = max(last_day - dt.timedelta(days=window_days - 1), first_seen)
    days_in_window = (last_day - first_recent).days + 1
    next_day = last_day + dt.timedelta(days=1)

    level = (
        hourly.where(F.col("date") >= F.lit(first_recent))
        .groupBy("province")
        .agg((F.sum("orders") / F.lit(float(days_in_window))).alias("level"))
    )
    per_hour = hourly.groupBy("province", "hour_of_day").agg(F.sum("orders").alias("n_ph"))
    per_province = per_hour.groupBy("province").agg(F.sum("n_ph").alias("n_p"))
    # The network profile has one row per hour of day: 24 rows at most.
    network = per_hour.groupBy("hour_of_day").agg(F.sum("n_ph").alias("n_h"))
    everything = Window.partitionBy(F.lit(1))
    network_share = network.select(
        "hour_of_day", (F.col("n_h") / F.sum("n_h").over(everything)).alias("share")
    )
    grid = level.select("province", "level", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias("hour_of_day"))
    profile = (F.coalesce(F.col("n_ph"), F.lit(0)) + F.lit(shrink) * F.coalesce(F.col("share"), F.lit(0.0))) / (
        F.col("n_p") + F.lit(shrink)
    )
    day_text = next_day.strftime("%Y%m%d")
    hod = F.lpad(F.col("hour_of_day").cast("string"), 2, "0")
    # Province keys may be NULL (lines without a code), so joins are null-safe.
    ph = per_hour.withColumnRenamed("province", "_p1").withColumnRenamed("hour_of_day", "_h1")
    pp = per_province.withColumnRenamed("province", "_p2")
    joined = (
        grid.join(ph, grid["province"].eqNullSafe(ph["_p1"]) & (grid["hour_of_day"] == ph["_h1"]), "left")
        .join(pp, grid["province"].eqNullSafe(pp["_p2"]), "left")
        .join(F.broadcast(network_share), "hour_of_day", "left")
    )
    return joined.select(
        "province",
        F.lit(day_text).alias("day"),
        F.concat(F.lit(day_text), hod).alias("hour"),
        hod.alias("hour_of_day"),
        (F.col("level") * profile).cast("double").alias("forecast_orders"),
    )

