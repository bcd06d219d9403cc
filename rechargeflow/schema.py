"""Schemas of the inputs and of the shared intermediate rows."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one recharge log line as written by the billing platform, in the
# order they appear in a line. Every field is kept as text; a missing field
# is NULL. ``bussinessRst`` keeps the platform's spelling.
LOG_FIELDS = (
    "orderId",
    "serviceName",
    "requestId",
    "receiveNotifyTime",
    "chargefee",
    "shouldfee",
    "bussinessRst",
    "retMsg",
    "provinceCode",
    "channelCode",
    "phoneNo",
    "clientIp",
)

# Column that holds the raw text of a line that is not valid JSON.
CORRUPT_COLUMN = "_corrupt_record"

RAW_LOG_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in LOG_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

# The six fields the reports read from a log line or message.
REPORT_FIELDS = (
    "serviceName",
    "requestId",
    "receiveNotifyTime",
    "chargefee",
    "bussinessRst",
    "provinceCode",
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

PROVINCE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

FEE_TYPE = T.DecimalType(18, 2)
