"""Column expressions shared by every report.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and work on batch and streaming DataFrames.
"""

from rechargeflow.functions.columns import (
    SUCCESS_CODE,
    RECHARGE_SERVICE,
    day_of,
    duration_ms,
    duration_ticks,
    failure_flag,
    fee_is_valid,
    fee_value,
    hour_of,
    is_recharge,
    label,
    minute_of,
    paid_amount,
    ratio,
    start_text,
    strict_timestamp,
    success_flag,
    truncated_paid,
)

__all__ = [
    "SUCCESS_CODE",
    "RECHARGE_SERVICE",
    "day_of",
    "duration_ms",
    "duration_ticks",
    "failure_flag",
    "fee_is_valid",
    "fee_value",
    "hour_of",
    "is_recharge",
    "label",
    "minute_of",
    "paid_amount",
    "ratio",
    "start_text",
    "strict_timestamp",
    "success_flag",
    "truncated_paid",
]
