"""Decoding queue message JSON into the six report fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargeflow.schema import REPORT_FIELDS

# A value is parsed as the first element of an array whose second one holds the
# value's own hash. Text after the value's end changes the number of elements
# or hides the hash, so it makes the whole invalid.
_END = "_message_end"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON reader renders a JSON number read into a text field through a
# double, so ``50.00`` would come out as ``50.0``. Numbers are therefore turned
# into strings first. A JSON text is a row of strings, other text and numbers;
# what only looks like a number, or is one in the place of a field name, stays
# as it is and makes the text invalid. Whole numbers come out as written, so only
# texts with another number after a colon are rewritten.
_REWRITTEN = r":\s*-?(?:[0-9]++[.eE]|0)"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_TOKENS = rf'("(?:[^"\\]++|\\.)*+"|[^"0-9-]++)|({_NUMBER})(?![0-9.eE+-]|\s*:)|([0-9-][0-9.eE+-]*+)'
# Not allowed in JSON unless escaped.
_MARK = "\x01"


def _numbers_quoted(value: F.Column) -> F.Column:
    """The JSON text with every number turned into a string of the same characters.

    Each token is followed by two marks, with a number between them. Two marks
    side by side are then dropped, and what is left are the places of quotes.
    """
    marked = F.regexp_replace(value, _TOKENS, f"$1$3{_MARK}$2{_MARK}")
    quoted = F.translate(F.replace(marked, F.lit(_MARK * 2), F.lit("")), _MARK, '"')
    return F.when(~value.rlike(_REWRITTEN), value).when(~F.contains(value, F.lit(_MARK)), quoted)


def decode_messages(messages: DataFrame, names: tuple[str, ...] = REPORT_FIELDS) -> DataFrame:
    """Decode each message's ``value`` into the six report fields, or into ``names``.

    Field names match case-sensitively; a missing field or JSON ``null`` is
    NULL, a string is kept as is (spaces included) and a JSON number is kept
    as the text written. Other fields, nested ones included, are ignored.
    When the value is NULL or not a JSON object, ``is_json`` is false and all
    fields are NULL. Message position columns and ``value`` are kept.
    Works on batch and streaming DataFrames.

    The parsed value and the decoded fields are each produced by a
    one-element ``explode``. The optimizer cannot fold later filters and
    projections through a generator, so every message is parsed exactly once
    however many checks and measures read its fields.
    """
    end = F.xxhash64("value").cast("string")
    whole = F.concat(F.lit("["), _numbers_quoted(F.col("value")), F.lit(f',{{"{_END}":"'), end, F.lit('"}]'))
    keep = list(messages.columns)
    element = T.StructType([T.StructField(name, T.StringType()) for name in (*names, _END)])
    parsed = F.struct(F.from_json(whole, T.ArrayType(element), _STRICT).alias("elements"), end.alias("end"))
    staged = messages.select(*keep, F.explode(F.array(parsed)).alias("_parsed"))
    elements = F.col("_parsed.elements")
    value = F.get(elements, F.lit(0))
    ended = (F.size(elements) == 2) & (F.get(elements, F.lit(1))[_END] == F.col("_parsed.end"))
    is_json = F.coalesce(value.isNotNull() & ended, F.lit(False))
    fields = [F.when(is_json, value[name]).alias(name) for name in names]
    decoded = F.struct(is_json.alias("is_json"), *fields)
    return staged.select(*keep, F.explode(F.array(decoded)).alias("_decoded")).select(*keep, "_decoded.*")


DECODED_COLUMNS = (
    "msg_id",
    "kafka_partition",
    "msg_offset",
    "broker_ts",
    "is_json",
    *REPORT_FIELDS,
)
