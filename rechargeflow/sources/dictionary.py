"""The province dictionary: a text file of ``code <white space> name`` lines.

Lines are trimmed of spaces, tabs, carriage returns and line feeds, split on
runs of that white space, and kept when they hold at least two tokens; extra
tokens are ignored. When a code is defined on several lines the line with
the highest line number wins. Several codes may share one name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.schema import PROVINCE_LINES_SCHEMA

_WHITE = "[ \\t\\r\\n]"


def read_province_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read dictionary lines as ``(line_no, line)``.

    ``fmt="text"`` reads a plain text file; line numbers then follow the file
    order (they only decide which duplicate definition wins). ``"parquet"``
    reads lines already stored with their numbers.
    """
    if fmt == "text":
        return spark.read.text(path).select(
            (F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("line")
        )
    if fmt == "parquet":
        return spark.read.schema(PROVINCE_LINES_SCHEMA).parquet(path)
    raise ValueError(f"unsupported dictionary format: {fmt}")


def dictionary_tokens(lines: DataFrame) -> DataFrame:
    """Tokenise dictionary lines into ``(line_no, code, name)``.

    Lines with fewer than two tokens (empty, blank or one-token lines) are
    dropped; a header-like line is treated like any other line.
    """
    trimmed = F.regexp_replace(F.col("line"), f"^{_WHITE}+|{_WHITE}+$", "")
    tokens = F.split(trimmed, f"{_WHITE}+")
    return (
        lines.select("line_no", tokens.alias("tokens"))
        .where(F.size("tokens") >= 2)
        .select(
            "line_no",
            F.get(F.col("tokens"), 0).alias("code"),
            F.get(F.col("tokens"), 1).alias("name"),
        )
    )


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """One ``(code, name)`` row per distinct code, the last definition winning."""
    return (
        dictionary_tokens(lines)
        .groupBy("code")
        .agg(F.max_by("name", "line_no").alias("name"))
    )


def load_dictionary(
    spark: SparkSession, path: str, fmt: str = "parquet", *, materialize: bool = False
) -> DataFrame:
    """Parse the dictionary at ``path``.

    With ``materialize`` the parsed rows are written once to the session's
    checkpoint folder and later reads use that copy, so a long-running stream
    loads the dictionary once, like a broadcast lookup table, and survives
    the loss of an executor.
    """
    parsed = parse_dictionary(read_province_lines(spark, path, fmt))
    if materialize:
        from rechargeflow.config import checkpoint_root

        checkpoint_root(spark)
        parsed = parsed.checkpoint(eager=True)
    return parsed
