"""What failed recharges have in common, when failures pile up, and how long they last."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.config import stored_copy
from rechargeflow.functions import columns as C
from rechargeflow.operators.ranking import place_rows

PATTERN_FIELDS = ("province", "channelCode", "serviceName", "fee", "hour_of_day")
#: Sums of products of two counts pass 64 bits on large logs.
WIDE = "decimal(38,0)"


def _pattern_hash(fields: tuple[str, ...]) -> Column:
    """A number for the row's values of ``fields``, NULL being a value of its own."""
    return F.xxhash64(F.lit(",".join(fields)), *[c for f in fields for c in (F.col(f).isNull(), F.col(f))])


def failure_patterns(
    facts: DataFrame,
    min_share: tuple[int, int] = (1, 100),
    min_lift: tuple[int, int] = (3, 2),
    fields: tuple[str, ...] = PATTERN_FIELDS,
) -> DataFrame:
    """Combinations of field values with many failures and a high failure rate.

    A pattern is reported when at least ``min_share`` (a fraction as numerator
    and denominator) of all failures fit it and its failure rate is at least
    ``min_lift`` times that of all rows.

    The search goes level by level: a combination of n fields is counted only
    where each of its parts with n - 1 fields has enough failures, as another
    field never adds any. Every set of fields has at most 1 / ``min_share``
    such patterns, so few numbers reach the driver, however large the logs are.
    Those are hashes; two patterns with one hash cost some counting and change
    no result.
    """
    cells = stored_copy(
        facts.withColumn("hour_of_day", F.substring("requestId", 9, 2))
        .groupBy(*fields)
        .agg(F.count("*").alias("orders"), F.sum("failure").alias("failures")),
        "pattern-cells",
    )
    all_orders, all_failures = cells.agg(F.sum("orders"), F.sum("failures")).first()
    enough = F.col("failures") * min_share[1] >= F.lit((all_failures or 0) * min_share[0])
    frequent: dict[tuple[str, ...], list[int]] = {}
    levels = []
    for size in range(1, len(fields) + 1):
        tried = []
        for some in combinations(fields, size):
            parts = list(combinations(some, size - 1)) if size > 1 else []
            if all(frequent.get(part) for part in parts):
                values = F.struct(
                    F.lit(",".join(some)).alias("fields"),
                    *[(F.col(f) if f in some else F.lit(None).cast(cells.schema[f].dataType)).alias(f) for f in fields],
                    _pattern_hash(some).alias("_hash"),
                )
                fits = reduce(Column.__and__, [_pattern_hash(p).isin(frequent[p]) for p in parts], F.lit(True))
                tried.append(F.when(fits, values))
        if not tried:
            break
        level = (
            cells.select("orders", "failures", F.explode(F.array_compact(F.array(*tried))).alias("_pattern"))
            .groupBy("_pattern")
            .agg(F.sum("orders").alias("orders"), F.sum("failures").alias("failures"))
            .where(enough & (F.col("failures") > 0))
            .select("_pattern.*", "orders", "failures")
        )
        level = stored_copy(level, "frequent-patterns")
        levels.append(level)
        frequent = {}
        for names, number in level.select("fields", "_hash").collect():
            frequent.setdefault(tuple(names.split(",")), []).append(number)
    left = F.col("failures").cast(WIDE) * F.lit((all_orders or 0) * min_lift[1]).cast(WIDE)
    right = F.col("orders").cast(WIDE) * F.lit((all_failures or 0) * min_lift[0]).cast(WIDE)
    return (
        reduce(DataFrame.unionByName, levels)
        .where(left >= right)
        .select("fields", *fields, "orders", "failures", C.ratio("failures", "orders").alias("failure_rate"))
    )


def failure_rate_shifts(facts: DataFrame, tolerance: tuple[int, int] = (3, 2), least: int = 10) -> DataFrame:
    """Times in which a province failed more than usual, also when no single hour stands out.

    The excess grows by an hour's failures beyond ``tolerance`` (a fraction)
    times the province's usual rate, and never falls below 0. A shift is a run
    of hours with an excess above 0 that reaches ``least``. It is reported up to
    its peak, the hour with the largest excess.

    The excess is a running sum minus the smallest sum so far, so it needs no
    loop over hours. Sums are kept in whole numbers, multiplied by the
    province's orders, so that an excess of 0 is exactly 0. Windows run over
    one row per province and hour.
    """
    up, down = tolerance
    whole = Window.partitionBy("province")
    so_far = whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    hours = facts.where("province is not null").groupBy("province", "hour").agg(
        F.count("*").alias("orders"), F.sum("failure").alias("failures")
    )
    usual = hours.withColumns({"_n": F.sum("orders").over(whole), "_f": F.sum("failures").over(whole)})
    gain = (F.col("failures") * down).cast(WIDE) * F.col("_n") - (F.col("orders") * up).cast(WIDE) * F.col("_f")
    walked = usual.withColumn("_sum", F.sum(gain.cast(WIDE)).over(so_far).cast(WIDE)).withColumn(
        "_excess", F.col("_sum") - F.least(F.min("_sum").over(so_far), F.lit(0).cast(WIDE))
    )
    runs = (
        walked.withColumn("_run", F.sum((F.col("_excess") == 0).cast("long")).over(so_far))
        .where("_excess > 0")
        .withColumns({"excess": F.col("_excess").cast("double") / (F.col("_n") * down)})
    )
    run = Window.partitionBy("province", "_run")
    from_start = run.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    peaks = runs.withColumns(
        {
            "started": F.min("hour").over(run),
            "orders": F.sum("orders").over(from_start),
            "failures": F.sum("failures").over(from_start),
            "_place": F.row_number().over(run.orderBy(F.desc("_excess"), "hour")),
        }
    )
    high = F.col("_excess") >= (F.col("_n") * (down * least)).cast(WIDE)
    return peaks.where((F.col("_place") == 1) & high).select(
        "province",
        "started",
        F.col("hour").alias("peak"),
        "excess",
        "orders",
        "failures",
        C.ratio("failures", "orders").alias("failure_rate"),
    )


def recovery_after_failure(facts: DataFrame) -> DataFrame:
    """For each failed recharge, the next success in the same province and channel.

    The rows are sorted over range partitions by province, channel and start
    time, so a province with very many orders is spread over tasks. Within a
    range each failure takes the nearest success after it; the last ones take
    the first success of the ranges that follow. A success at the very same time
    as a failure stands before it and does not count.
    """
    same = ["province", "channelCode"]
    succeeded = F.when(F.col("success") == 1, F.col("start_ts"))
    rows = facts.where("start_ts is not null").select("msg_id", *same, "start_ts", "failure", succeeded.alias("_succeeded"))
    placed = place_rows(rows, [F.col("province"), F.col("channelCode"), F.col("start_ts"), F.col("failure")])
    after = Window.partitionBy("_part", *same).orderBy(F.desc("_place")).rowsBetween(Window.unboundedPreceding, 0)
    firsts = placed.groupBy("_part", *same).agg(F.min("_succeeded").alias("_first"))
    later = Window.partitionBy(*same).orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    # Only groups that lie in several ranges have such a row, so there are fewer than ranges.
    carried = firsts.select(
        F.col("_part").alias("_p"), *[F.col(c).alias(f"_{c}") for c in same],
        F.last("_first", ignorenulls=True).over(later).alias("_carried"),
    ).where("_carried is not null")
    match = (F.col("_part") == F.col("_p")) & reduce(
        Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    )
    recovered = F.coalesce("_next", "_carried")
    return (
        placed.withColumn("_next", F.last("_succeeded", ignorenulls=True).over(after))
        .where("failure = 1")
        .join(F.broadcast(carried), match, "left")
        .select(
            "msg_id",
            *same,
            F.col("start_ts").alias("failed_at"),
            recovered.alias("recovered_at"),
            (F.unix_millis(recovered) - F.unix_millis("start_ts")).alias("wait_ms"),
        )
    )
