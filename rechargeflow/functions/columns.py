"""Scalar column functions: time buckets, fees, outcomes, times and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rechargeflow.schema import FEE_TYPE

# Result code of a successful recharge; any other text, spaces included, is a
# failure.
SUCCESS_CODE = "0000"

# Service name of a recharge notification, compared after lower-casing.
RECHARGE_SERVICE = "rechargenotifyreq"

# A fee is numeric text: optional sign, digits, optional point and digits.
FEE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A start or end time is exactly 17 digits: yyyyMMddHHmmssSSS.
TIME_PATTERN = r"^[0-9]{17}\z"

# Milliseconds per duration tick (one tick is 3.6 seconds).
MS_PER_TICK = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(request_id: Column | str = "requestId") -> Column:
    """Day bucket: the first 8 characters of the request id (yyyyMMdd)."""
    return F.substring(_col(request_id), 1, 8)


def hour_of(request_id: Column | str = "requestId") -> Column:
    """Hour bucket: the first 10 characters of the request id (yyyyMMddHH)."""
    return F.substring(_col(request_id), 1, 10)


def minute_of(request_id: Column | str = "requestId") -> Column:
    """Minute bucket: the first 12 characters of the request id."""
    return F.substring(_col(request_id), 1, 12)


def start_text(request_id: Column | str = "requestId") -> Column:
    """Start time text: the first 17 characters of the request id."""
    return F.substring(_col(request_id), 1, 17)


def is_recharge(service: Column | str = "serviceName") -> Column:
    """True for a recharge notification, ignoring letter case only."""
    return F.lower(_col(service)) == F.lit(RECHARGE_SERVICE)


def fee_is_valid(fee_text: Column | str = "chargefee") -> Column:
    """True when the fee, without surrounding spaces, is a finite decimal.

    NULL, empty text, ``NaN``, thousands separators and words are invalid.
    """
    return F.coalesce(F.trim(_col(fee_text)).rlike(FEE_PATTERN), F.lit(False))


def fee_value(fee_text: Column | str = "chargefee") -> Column:
    """The fee as ``decimal(18,2)``, rounded half up; NULL when invalid."""
    trimmed = F.trim(_col(fee_text))
    return F.when(trimmed.rlike(FEE_PATTERN), trimmed.try_cast(FEE_TYPE))


def success_flag(result: Column | str = "bussinessRst") -> Column:
    """1 when the result code is exactly ``0000``, else 0 (as bigint)."""
    return F.when(_col(result) == F.lit(SUCCESS_CODE), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def failure_flag(result: Column | str = "bussinessRst") -> Column:
    """1 minus the success flag."""
    return (F.lit(1) - success_flag(result)).cast("bigint")


def paid_amount(success: Column | str, fee: Column | str) -> Column:
    """The fee on success and 0.00 on failure."""
    return F.when(_col(success) == 1, _col(fee)).otherwise(F.lit(0).cast(FEE_TYPE)).cast(FEE_TYPE)


def truncated_paid(success: Column | str, fee: Column | str) -> Column:
    """The fee truncated toward zero to a whole number on success, else 0."""
    return F.when(_col(success) == 1, _col(fee).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def strict_timestamp(text: Column | str) -> Column:
    """Parse ``yyyyMMddHHmmssSSS`` strictly as a UTC timestamp.

    The text must be exactly 17 digits forming a real date and time; any
    other text (month 13, day 31 of June, second 60, a shorter id) gives
    NULL instead of rolling over.
    """
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    seconds = F.concat(F.substring(t, 13, 2), F.lit("."), F.substring(t, 15, 3)).try_cast("decimal(8,6)")
    ts = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), seconds, F.lit("UTC")
    )
    return F.when(t.rlike(TIME_PATTERN) & (part(13, 2) < 60), ts)


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp as ``yyyyMMdd``, whatever the session's time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_millis(_col(ts)) / 86_400_000).cast("int")), "yyyyMMdd")


def duration_ms(success: Column | str, start_ts: Column | str, end_ts: Column | str) -> Column:
    """End minus start in milliseconds on success, 0 on failure.

    NULL on success when either time is NULL. May be negative.
    """
    diff = F.unix_millis(_col(end_ts)) - F.unix_millis(_col(start_ts))
    return F.when(_col(success) == 1, diff).otherwise(F.lit(0).cast("bigint")).cast("bigint")


def duration_ticks(ms: Column | str) -> Column:
    """Duration in 3.6-second ticks, truncated toward zero (-7199 ms is -1)."""
    m = _col(ms).cast("bigint")
    # The remainder takes the sign of the dividend, so subtracting it first
    # leaves an exact multiple and the quotient truncates toward zero.
    return ((m - m % MS_PER_TICK) / F.lit(MS_PER_TICK)).cast("bigint")


def label(*parts: Column | str, sep: str) -> Column:
    """Join parts with ``sep``; a NULL part prints as the text ``null``."""
    cols = [F.coalesce(_col(p).cast("string"), F.lit("null")) for p in parts]
    return F.concat_ws(sep, *cols)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded fraction as a double; NULL when the denominator is 0."""
    return (_col(numerator).cast("double") / _col(denominator).cast("double")).cast("double")
