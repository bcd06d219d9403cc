"""Mixing sources to target weights by temperature.

A source's share of tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are). The exponent is found by bisection, so that the mix
has a wanted entropy or repeats no source too often. Each source is then
repeated whole and in part until it has its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.config import stored_copy
from rechargeflow.llm.columns import unused_names

#: Blocks per source; one of them is cut where a budget ends.
BLOCKS = 4096
#: Exponents tried in one pass over the sources, worth four halvings.
AT_ONCE = 15


#: A plan of more rows is joined by shuffle.
BROADCAST_ROWS = 500_000


def estimate_tokens(text: Column) -> Column:
    """A text's tokens, taken as four bytes of UTF-8 each, and at least 1.

    Unlike a count of words this is fair to scripts without spaces.
    """
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("long")


def _entropy(exponent: float) -> Column:
    """Entropy in nats of the mix with this exponent."""
    raised = F.pow("share", F.lit(exponent))
    return F.log(F.sum(raised)) - F.lit(exponent) * F.sum(raised * F.log("share")) / F.sum(raised)


def _repeats(exponent: float) -> Column:
    """How often the most repeated source is read for each reading of the least repeated."""
    often = F.pow("share", F.lit(exponent - 1))
    return F.max(often) / F.min(often)


def find_exponent(shares: DataFrame, entropy: float | None = None, most_repeats: float | None = None) -> float:
    """The largest exponent with at least ``entropy``, or the smallest within ``most_repeats``.

    ``shares`` has a column ``share`` that sums to 1. Both figures fall as the
    exponent rises. An entropy beyond that of equal weights gives 0.
    """
    if (entropy is None) == (most_repeats is None):
        raise ValueError("give either an entropy or a repetition limit")
    measure, limit = (_entropy, entropy) if most_repeats is None else (_repeats, most_repeats)
    low, high = 0.0, 1.0
    for _ in range(6):
        tried = [low + (high - low) * n / (AT_ONCE + 1) for n in range(AT_ONCE + 2)]
        found = shares.agg(*[measure(x).alias(f"x{n}") for n, x in enumerate(tried)]).first()
        if found[0] is None:
            return 1.0
        above = sum(value > limit for value in found)
        if above == 0:
            return low if most_repeats is not None else 0.0
        if above == len(tried):
            return high
        low, high = tried[above - 1], tried[above]
    return high if most_repeats is not None else low


def mix_sources(
    docs: DataFrame,
    entropy: float | None = None,
    most_repeats: float | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Documents as often as the mix reads them, with ``epoch`` and ``block``.

    The source that needs the fewest repetitions is read once, so every
    document occurs at least once, in epoch 0. A later epoch that the budget
    does not fill holds whole blocks in a random order and a part of one more,
    within one document of the budget in tokens. ``block`` is the place of the
    document's block in the epoch's order, so sorting by ``epoch`` and
    ``block`` gives the reading order within a source.

    ``tokens`` are the documents' token counts, if known; otherwise they are estimated
    from the texts. A null source counts as one with an empty name; an empty text weighs
    one token. Copies with one id are taken or left together. Columns named
    ``epoch`` and ``block`` are replaced.
    """
    name = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS)).cast("int")
    narrow = docs.select(
        name.alias("_source"), bucket.alias("_bucket"), F.col(id_col).alias("_id"), (estimate_tokens(F.col(text_col)) if tokens is None else tokens).alias("_tokens")
    )
    blocks = stored_copy(narrow.groupBy("_source", "_bucket").agg(F.sum("_tokens").alias("_tokens")), "source-blocks")
    sizes = blocks.groupBy("_source").agg(F.sum("_tokens").alias("_total"))
    total = sizes.agg(F.sum("_total")).first()[0] or 1
    shares = sizes.withColumn("share", F.col("_total") / F.lit(total))
    exponent = find_exponent(shares, entropy, most_repeats)
    often = F.pow("share", F.lit(exponent - 1))
    least = shares.agg(F.min(often)).first()[0] or 1.0
    readings = shares.select("_source", "_total", F.round(often / F.lit(least), 9).alias("_readings"))

    order = F.xxhash64(F.lit(seed), "_source", "epoch", "_bucket")
    epochs = Window.partitionBy("_source", "epoch").orderBy(order, "_bucket")
    planned = (
        blocks.join(readings, "_source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("_readings").cast("int") - 1)))
        .withColumn("_budget", F.col("_total") * F.least(F.col("_readings") - F.col("epoch"), F.lit(1.0)))
        .withColumn("block", F.row_number().over(epochs) - 1)
        .withColumn("_before", F.sum("_tokens").over(epochs) - F.col("_tokens"))
        .where("_before < _budget")
        .withColumn("_left", F.col("_budget") - F.col("_before"))
        .select("_source", "_bucket", "epoch", "block", "_tokens", "_left")
    )
    planned = stored_copy(planned, "planned-blocks")
    # In the block where a budget ends, documents are read in the order of a hash until it is used up.
    draw = F.xxhash64(F.lit(seed), F.col("epoch"), F.col("_id"))
    within = Window.partitionBy("_source", "epoch").orderBy("_draw").rangeBetween(Window.unboundedPreceding, 0)
    cut = planned.where("_tokens > _left").drop("_tokens")
    last = (
        narrow.join(cut, ["_source", "_bucket"])
        .withColumn("_draw", draw)
        .withColumn("_before", F.sum("_tokens").over(within) - F.col("_tokens"))
        .where("_before < _left")
        .groupBy("_source", "epoch")
        .agg(F.max("_draw").alias("_last"))
    )
    cuts = planned.where("_tokens > _left").join(last, ["_source", "epoch"])
    planned = planned.where("_tokens <= _left").withColumn("_last", F.lit(None).cast("long")).unionByName(cuts)
    planned = planned.select("_source", "_bucket", "epoch", "block", "_last")
    kept = docs.drop("epoch", "block")
    names = unused_names(kept, "_source", "_bucket", "_last")
    planned = planned.withColumnsRenamed(dict(zip(("_source", "_bucket", "_last"), names)))
    planned = stored_copy(planned, "mixing-plan")
    if planned.count() <= BROADCAST_ROWS:
        planned = F.broadcast(planned)
    source, part, last = names
    read = kept.withColumn(source, name).withColumn(part, bucket).join(planned, [source, part])
    read = read.where(F.col(last).isNull() | (F.xxhash64(F.lit(seed), F.col("epoch"), F.col(id_col)) <= F.col(last)))
    return read.select(*kept.columns, "epoch", "block")
