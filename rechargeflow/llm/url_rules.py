"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and a path prefix; it fits the host, all its subdomains and
every path that begins with the prefix. With host labels in reverse order the
URLs below a rule are one interval of sorted keys, so one sorted sweep over
rules and URLs finds the rules of every URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.operators.ranking import place_rows

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Between host and path in a key; sorts before anything else.
END_OF_HOST = "\0"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit(END_OF_HOST), path)


def _labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the rules active at it: itself and those around it, outermost first.

    Only rules of one host can be nested in keys. A rule's possible outer rules
    are its path cut to the lengths that the host's other rules have.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    sizes = rules.select("host", F.length("path").alias("size")).distinct()
    outer = rules.select("host", F.col("path").alias("outer"), "verdict")
    cut = rules.select("host", "path").join(sizes, "host").where(F.col("size") <= F.length("path"))
    return (
        cut.withColumn("outer", F.substring(F.col("path"), F.lit(1), F.col("size")))
        .join(outer, ["host", "outer"])
        .groupBy("host", "path")
        .agg(F.sort_array(F.collect_list(F.struct("size", F.col("outer").alias("path"), "verdict"))).alias("stack"))
        .select(_key(_labels(F.col("host")), F.col("path")).alias("key"), "host", "stack")
    )


def judge_urls(
    df: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """(id, ``host``, ``path``, ``rule``, ``verdict``) for every row.

    ``rules`` has string columns ``host``, ``path`` and ``verdict`` (``allow``
    or ``block``). The longest fitting rule decides, host and path together;
    between equally long ones the one with the longer host; ``block`` if one
    rule is listed with both verdicts. Without a fitting rule ``rule`` is null
    and the verdict is ``default``. A null URL, or one without ``://``, has an
    empty host and path. Repeated rows are kept.

    A URL enters the sweep once for every host level that rules can have: as
    its own host, its parent domain and so on. In sorted order, the last rule at or
    before a URL has on its stack every rule that the URL lies within. Rules
    and URLs are range-partitioned together, so a host with very many URLs is
    spread over tasks; each range takes over the stack that the ranges before
    it end with.
    """
    rules = rules.select("host", "path", "verdict")
    deepest = rules.agg(F.max(F.size(_labels(F.col("host"))))).first()[0] or 0
    labels = _labels(F.col("host"))
    pages = df.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    pages = pages.withColumn("levels", F.greatest(F.least(F.size(labels), F.lit(deepest)), F.lit(1)))
    urls = pages.withColumn("level", F.explode(F.sequence(F.lit(1), F.col("levels")))).withColumn(
        "key", _key(F.slice(labels, -F.col("level"), F.col("level")), F.col("path"))
    )
    starts = _rule_stacks(rules).select(
        "key", F.col("host").alias("rule_host"), "stack", F.lit(True).alias("is_rule")
    )
    swept = place_rows(
        urls.withColumn("is_rule", F.lit(False)).unionByName(starts, allowMissingColumns=True),
        [F.col("key"), F.col("is_rule").desc()],
    )
    active = F.when(F.col("is_rule"), F.struct("rule_host", "stack"))
    ends = swept.where("is_rule").groupBy("_part").agg(F.max_by(active, "_place").alias("_end"))
    parts = swept.select("_part").distinct().join(ends, "_part", "left")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_part", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    here = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    top = F.coalesce(F.last(active, ignorenulls=True).over(here), F.col("_carried"))
    found = swept.join(F.broadcast(carried), "_part").withColumn("top", top).where(~F.col("is_rule"))
    same_host = F.expr("substring_index(host, '.', -level)") == F.col("top.rule_host")
    fitting = F.filter("top.stack", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.when(same_host, F.element_at(F.when(F.size(fitting) > 0, fitting), -1))
    rule = F.concat("top.rule_host", best["path"])
    choice = F.when(best.isNotNull(), F.struct(
        F.length(rule).alias("size"), F.length("top.rule_host").alias("host_size"), rule.alias("rule"),
        best["verdict"].alias("verdict")))
    judged = found.groupBy("id", "host", "path", "levels").agg(
        F.max(choice).alias("choice"), (F.count("*") / F.col("levels")).cast("long").alias("copies")
    )
    return judged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("choice.rule").alias("rule"),
        F.coalesce("choice.verdict", F.lit(default)).alias("verdict"),
    )
