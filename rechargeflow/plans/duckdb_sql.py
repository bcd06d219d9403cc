"""The reports restated as DuckDB SQL over the same input tables.

Each constant is one self-contained statement over the views
``recharge_log``, ``notify_messages`` and ``province_lines``. They state
what the Spark jobs compute in a second engine, and the test suite compares
the two. JSON numbers are taken as written (both engines render them
through a double otherwise), and fees are truncated with ``trunc`` because
DuckDB's cast to an integer rounds.
"""

from __future__ import annotations

# A fee is numeric text: optional sign, digits, optional point and digits.
_FEE_RE = r"[+-]?[0-9]+(\.[0-9]+)?"

DICTIONARY_CTE = r"""
dict_tokens AS (
    SELECT line_no,
           string_split_regex(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+') AS tok
    FROM province_lines
),
dict_lines AS (
    SELECT line_no, tok[1] AS code, tok[2] AS name FROM dict_tokens WHERE len(tok) >= 2
),
dict AS (
    SELECT code, arg_max(name, line_no) AS name FROM dict_lines GROUP BY code
)"""

LOG_FACTS_CTE = DICTIONARY_CTE + rf""",
logs_valid AS (
    SELECT *, trim(chargefee) AS fee_text FROM recharge_log
    WHERE _corrupt_record IS NULL AND requestId IS NOT NULL AND length(requestId) >= 12
      AND regexp_full_match(trim(chargefee), '{_FEE_RE}') AND bussinessRst IS NOT NULL
),
facts AS (
    SELECT l.*,
           substr(l.requestId, 1, 8) AS day,
           substr(l.requestId, 1, 10) AS hour,
           substr(l.requestId, 1, 12) AS minute,
           coalesce(d.name, l.provinceCode) AS province,
           CASE WHEN l.bussinessRst = '0000' THEN 1 ELSE 0 END::BIGINT AS success,
           CASE WHEN l.bussinessRst = '0000' THEN 0 ELSE 1 END::BIGINT AS failure,
           CAST(l.fee_text AS DECIMAL(18,2)) AS fee,
           CASE WHEN l.bussinessRst = '0000' THEN CAST(l.fee_text AS DECIMAL(18,2))
                ELSE CAST(0 AS DECIMAL(18,2)) END AS paid
    FROM logs_valid l LEFT JOIN dict d ON l.provinceCode = d.code
)"""


def _field(name: str) -> str:
    raw = rf"""regexp_extract(value, '"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)"""
    return (
        f"CASE WHEN is_json THEN (CASE WHEN json_type(jv, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN {raw} ELSE json_extract_string(jv, '$.{name}') END) END AS {name}"
    )


_FIELDS = ("serviceName", "requestId", "receiveNotifyTime", "chargefee", "bussinessRst", "provinceCode")

DECODED_CTE = (
    """
msg_parsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM notify_messages
),
msg_obj AS (
    SELECT *, coalesce(jv IS NOT NULL AND json_type(jv) = 'OBJECT', false) AS is_json FROM msg_parsed
),
decoded AS (
    SELECT msg_id, kafka_partition, msg_offset, broker_ts, value, is_json,
           """
    + ",\n           ".join(_field(f) for f in _FIELDS)
    + """
    FROM msg_obj
)"""
)

MESSAGE_FACTS_CTE = DICTIONARY_CTE + "," + DECODED_CTE + rf""",
mvalid AS (
    SELECT *, trim(chargefee) AS fee_text FROM decoded
    WHERE is_json AND lower(serviceName) = 'rechargenotifyreq'
      AND requestId IS NOT NULL AND length(requestId) >= 12
      AND regexp_full_match(trim(chargefee), '{_FEE_RE}') AND bussinessRst IS NOT NULL
),
mtimed AS (
    SELECT m.*,
           CASE WHEN bussinessRst = '0000' THEN 1 ELSE 0 END::BIGINT AS success,
           CASE WHEN regexp_full_match(substr(requestId, 1, 17), '[0-9]{{17}}')
                THEN try_strptime(substr(requestId, 1, 17), '%Y%m%d%H%M%S%g') END AS start_ts,
           CASE WHEN regexp_full_match(receiveNotifyTime, '[0-9]{{17}}')
                THEN try_strptime(receiveNotifyTime, '%Y%m%d%H%M%S%g') END AS end_ts
    FROM mvalid m
),
mfacts AS (
    SELECT t.*,
           substr(t.requestId, 1, 8) AS day,
           substr(t.requestId, 1, 10) AS hour,
           substr(t.requestId, 1, 12) AS minute,
           coalesce(d.name, t.provinceCode) AS province,
           (1 - t.success)::BIGINT AS failure,
           CAST(t.fee_text AS DECIMAL(18,2)) AS fee,
           CASE WHEN t.success = 1 THEN CAST(t.fee_text AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS paid,
           CASE WHEN t.success = 1 THEN CAST(trunc(CAST(t.fee_text AS DECIMAL(18,2))) AS BIGINT) ELSE 0 END AS paid_units,
           CASE WHEN t.success = 1 THEN epoch_ms(t.end_ts) - epoch_ms(t.start_ts) ELSE 0 END::BIGINT AS duration_ms
    FROM mtimed t LEFT JOIN dict d ON t.provinceCode = d.code
)"""

COUNTED_CTE = DICTIONARY_CTE + "," + DECODED_CTE + """,
counted AS (
    SELECT coalesce(d.name, c.provinceCode) AS province,
           CASE WHEN c.bussinessRst = '0000' THEN 1 ELSE 0 END AS success
    FROM decoded c LEFT JOIN dict d ON c.provinceCode = d.code
    WHERE c.is_json AND lower(c.serviceName) = 'rechargenotifyreq' AND c.bussinessRst IS NOT NULL
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


# ------------------------------------------------------------ dictionary

PROVINCE_DICTIONARY_SQL = _with(DICTIONARY_CTE, "SELECT code, name FROM dict")

DICTIONARY_CONFLICTS_SQL = _with(
    DICTIONARY_CTE,
    """
SELECT 'repeated_code' AS kind, code AS subject, count(*) AS entries, arg_max(name, line_no) AS kept_name
FROM dict_lines GROUP BY code HAVING count(*) >= 2
UNION ALL
SELECT 'shared_name' AS kind, name AS subject, count(*) AS entries, name AS kept_name
FROM dict GROUP BY name HAVING count(*) >= 2""",
)

# ------------------------------------------------------------ batch logs

RECHARGE_FACTS_BATCH_SQL = _with(
    LOG_FACTS_CTE,
    "SELECT orderId, day, hour, minute, province, success, failure, fee, paid FROM facts",
)

LOG_VALIDATION_REJECTS_SQL = rf"""
SELECT reason, orderId, requestId, chargefee, raw FROM (
    SELECT CASE
             WHEN _corrupt_record IS NOT NULL THEN 'bad_json'
             WHEN requestId IS NULL OR length(requestId) < 12 THEN 'bad_request_id'
             WHEN NOT coalesce(regexp_full_match(trim(chargefee), '{_FEE_RE}'), false) THEN 'bad_fee'
             WHEN bussinessRst IS NULL THEN 'no_result'
           END AS reason,
           orderId, requestId, chargefee, _corrupt_record AS raw
    FROM recharge_log
) WHERE reason IS NOT NULL"""

PROVINCE_ENRICHED_LOGS_SQL = _with(
    DICTIONARY_CTE,
    """
SELECT l.orderId, l.provinceCode, coalesce(d.name, l.provinceCode) AS province,
       CASE WHEN l.provinceCode IS NULL THEN NULL ELSE d.code IS NOT NULL END AS known
FROM recharge_log l LEFT JOIN dict d ON l.provinceCode = d.code""",
)

UNKNOWN_PROVINCE_CODES_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT provinceCode, count(*) AS lines, sum(failure)::BIGINT AS failures
FROM facts WHERE provinceCode IS NOT NULL AND provinceCode NOT IN (SELECT code FROM dict)
GROUP BY provinceCode""",
)

DUPLICATE_REQUESTS_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT requestId, count(*) AS occurrences,
       count(DISTINCT (orderId, serviceName, requestId, receiveNotifyTime, chargefee, shouldfee,
                       bussinessRst, retMsg, provinceCode, channelCode, phoneNo, clientIp)) = 1 AS identical,
       CAST(sum(paid) - max(paid) AS DOUBLE) AS extra_amount
FROM facts GROUP BY requestId HAVING count(*) >= 2""",
)

SERVICE_MIX_DAILY_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT day, lower(serviceName) AS service, count(*) AS lines,
       coalesce(lower(serviceName) = 'rechargenotifyreq', false) AS recharge
FROM facts GROUP BY day, lower(serviceName)""",
)

PROVINCE_FAILURE_RATE_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT province, count(*) AS orders, sum(failure)::BIGINT AS failures,
       sum(failure) / count(*)::DOUBLE AS failure_rate
FROM facts GROUP BY province""",
)

PROVINCE_HOURLY_SQL = _with(
    LOG_FACTS_CTE,
    "SELECT province, hour, count(*) AS orders, CAST(sum(paid) AS DOUBLE) AS amount FROM facts GROUP BY province, hour",
)

PROVINCE_MINUTELY_SQL = _with(
    LOG_FACTS_CTE,
    "SELECT province, minute, count(*) AS orders, CAST(sum(paid) AS DOUBLE) AS amount FROM facts GROUP BY province, minute",
)

DAILY_FAILURE_RATE_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT day, count(*) AS orders, sum(failure)::BIGINT AS failures, sum(failure) / count(*)::DOUBLE AS failure_rate
FROM facts GROUP BY day""",
)

PROVINCE_DAILY_OVERVIEW_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT day, province, count(*) AS orders, sum(success)::BIGINT AS successes, sum(failure)::BIGINT AS failures,
       CAST(sum(paid) AS DOUBLE) AS amount, sum(success) / count(*)::DOUBLE AS success_rate
FROM facts GROUP BY day, province""",
)

FAILURE_CODE_BREAKDOWN_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT province, code, failures, failures / sum(failures) OVER (PARTITION BY province)::DOUBLE AS share
FROM (SELECT province, bussinessRst AS code, count(*) AS failures FROM facts WHERE failure = 1
      GROUP BY province, bussinessRst)""",
)

PEAK_MINUTE_PER_DAY_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT day, minute, orders FROM (
    SELECT substr(minute, 1, 8) AS day, minute, orders,
           row_number() OVER (PARTITION BY substr(minute, 1, 8) ORDER BY orders DESC, minute) AS rn
    FROM (SELECT minute, count(*) AS orders FROM facts GROUP BY minute)
) WHERE rn = 1""",
)

PROVINCE_FAILURE_RATE_RANK_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT CAST(row_number() OVER (ORDER BY failure_rate DESC, orders DESC, province ASC NULLS LAST) AS INTEGER) AS rank,
       province, orders, failure_rate
FROM (SELECT province, count(*) AS orders, sum(failure) / count(*)::DOUBLE AS failure_rate
      FROM facts GROUP BY province)""",
)

TOP_PROVINCES_BY_AMOUNT_DAILY_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT day, CAST(rn AS INTEGER) AS rank, province, CAST(amount AS DOUBLE) AS amount FROM (
    SELECT day, province, amount,
           row_number() OVER (PARTITION BY day ORDER BY amount DESC, province ASC NULLS LAST) AS rn
    FROM (SELECT day, province, sum(paid) AS amount FROM facts GROUP BY day, province)
) WHERE rn <= 3""",
)

HOUR_OF_DAY_PROFILE_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT province, substr(requestId, 9, 2) AS hour_of_day, count(*) AS orders,
       sum(success)::BIGINT AS successes, count(DISTINCT day) AS days
FROM facts GROUP BY province, substr(requestId, 9, 2)""",
)

FEE_VALUE_COUNTS_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT fee, count(*) AS successes, CAST(fee * count(*) AS DOUBLE) AS amount
FROM facts WHERE success = 1 GROUP BY fee""",
)

FAILURE_RATE_SPIKE_HOURS_SQL = _with(
    LOG_FACTS_CTE,
    """,
ph AS (SELECT province, hour, count(*) AS n, sum(failure) AS f FROM facts WHERE province IS NOT NULL
       GROUP BY province, hour),
pp AS (SELECT province, sum(f) / sum(n)::DOUBLE AS p FROM ph GROUP BY province),
z AS (SELECT ph.*, pp.p, (f - n * pp.p) / sqrt(n * pp.p * (1 - pp.p)) AS z FROM ph JOIN pp USING (province)
      WHERE n >= 20 AND pp.p > 0 AND pp.p < 1)
SELECT province, hour, n AS orders, f::BIGINT AS failures, f / n::DOUBLE AS failure_rate, z
FROM z WHERE z > 3""",
)

DEDUPLICATED_PROVINCE_FAILURE_RATE_SQL = PROVINCE_FAILURE_RATE_SQL.replace(
    "SELECT *, trim(chargefee) AS fee_text FROM recharge_log",
    "SELECT *, trim(chargefee) AS fee_text FROM (SELECT DISTINCT * FROM recharge_log)",
)

PROVINCE_FAILURE_REPORT_JOB_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT province, CAST(count(*) AS INTEGER) AS orders, sum(failure) / count(*)::DOUBLE AS failure_rate
FROM facts GROUP BY province""",
)

PROVINCE_HOURLY_REPORT_JOB_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT coalesce(province, 'null') || '-' || hour AS label, CAST(count(*) AS INTEGER) AS orders,
       CAST(sum(paid) AS DOUBLE) AS amount
FROM facts GROUP BY coalesce(province, 'null') || '-' || hour""",
)

PROVINCE_MINUTELY_REPORT_JOB_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT coalesce(province, 'null') || '-' || minute AS label, CAST(count(*) AS INTEGER) AS orders,
       CAST(sum(paid) AS DOUBLE) AS amount
FROM facts GROUP BY coalesce(province, 'null') || '-' || minute""",
)

FACTS_BY_DAY_EXPORT_SQL = RECHARGE_FACTS_BATCH_SQL

# -------------------------------------------------------------- messages

DECODE_MESSAGES_SQL = _with(
    DECODED_CTE,
    """
SELECT msg_id, kafka_partition, msg_offset, broker_ts, is_json, serviceName, requestId, receiveNotifyTime,
       chargefee, bussinessRst, provinceCode
FROM decoded""",
)

RECHARGE_FACTS_STREAM_SQL = _with(
    MESSAGE_FACTS_CTE,
    """
SELECT msg_id, day, hour, minute, province, success, failure, fee, paid, duration_ms,
       CAST(trunc(duration_ms / 3600.0) AS BIGINT) AS duration_ticks
FROM mfacts""",
)

MESSAGE_VALIDATION_REJECTS_SQL = _with(
    DECODED_CTE,
    rf"""
SELECT msg_id, reason, value FROM (
    SELECT msg_id, value,
           CASE
             WHEN NOT is_json THEN 'bad_json'
             WHEN serviceName IS NULL THEN 'no_service'
             WHEN lower(serviceName) <> 'rechargenotifyreq' THEN NULL
             WHEN requestId IS NULL OR length(requestId) < 12 THEN 'bad_request_id'
             WHEN NOT coalesce(regexp_full_match(trim(chargefee), '{_FEE_RE}'), false) THEN 'bad_fee'
             WHEN bussinessRst IS NULL THEN 'no_result'
           END AS reason
    FROM decoded
) WHERE reason IS NOT NULL""",
)

RECHARGE_DURATION_SQL = _with(
    MESSAGE_FACTS_CTE,
    """
SELECT msg_id, start_ts, end_ts, duration_ms, CAST(trunc(duration_ms / 3600.0) AS BIGINT) AS duration_ticks
FROM mfacts""",
)

DAILY_AMOUNT_SQL = _with(MESSAGE_FACTS_CTE, "SELECT day, sum(paid_units)::BIGINT AS amount FROM mfacts GROUP BY day")

HOURLY_SUCCESS_COUNT_SQL = _with(
    MESSAGE_FACTS_CTE, "SELECT hour, sum(success)::BIGINT AS successes FROM mfacts GROUP BY hour"
)

HOURLY_SUCCESS_AMOUNT_SQL = _with(
    MESSAGE_FACTS_CTE, "SELECT hour, CAST(sum(paid) AS DOUBLE) AS amount FROM mfacts GROUP BY hour"
)

HOURLY_PROVINCE_FAILURES_SQL = _with(
    MESSAGE_FACTS_CTE,
    "SELECT hour, province, count(*) AS failures FROM mfacts WHERE failure = 1 GROUP BY hour, province",
)

DAILY_SUCCESS_COUNT_SQL = _with(
    MESSAGE_FACTS_CTE, "SELECT day, sum(success)::BIGINT AS successes FROM mfacts GROUP BY day"
)

NETWORK_DAILY_OVERVIEW_SQL = _with(
    MESSAGE_FACTS_CTE,
    """
SELECT day, count(*) AS orders, sum(success)::BIGINT AS successes, sum(paid_units)::BIGINT AS amount
FROM mfacts GROUP BY day""",
)

TOTAL_ORDER_COUNT_SQL = _with(MESSAGE_FACTS_CTE, "SELECT count(*) AS orders FROM mfacts")

PROVINCE_SUCCESS_COUNT_SQL = _with(
    COUNTED_CTE, "SELECT province, sum(success)::BIGINT AS successes FROM counted GROUP BY province"
)

PROVINCE_SUCCESS_RATE_SQL = _with(
    COUNTED_CTE,
    """
SELECT province, count(*) AS orders, sum(success)::BIGINT AS successes, sum(success) / count(*)::DOUBLE AS success_rate
FROM counted GROUP BY province""",
)

PROVINCE_SORTED_SQL = _with(
    COUNTED_CTE,
    """
SELECT province, sum(success)::BIGINT AS successes FROM counted GROUP BY province
ORDER BY province ASC NULLS FIRST""",
)

PROVINCE_TOP10_SQL = _with(
    COUNTED_CTE,
    """
SELECT province, sum(success)::BIGINT AS successes FROM counted GROUP BY province
ORDER BY successes DESC, province ASC NULLS LAST LIMIT 10""",
)

HOUR_OVER_HOUR_CHANGE_SQL = _with(
    MESSAGE_FACTS_CTE,
    """,
ph AS (SELECT hour, count(*) AS orders FROM mfacts GROUP BY hour),
pv AS (SELECT hour, orders,
              CASE WHEN regexp_full_match(hour, '[0-9]{10}')
                   THEN strftime(try_strptime(hour, '%Y%m%d%H') - INTERVAL 1 HOUR, '%Y%m%d%H') END AS prev_hour
       FROM ph)
SELECT pv.hour, pv.orders,
       CASE WHEN pv.prev_hour IS NULL THEN NULL ELSE coalesce(p.orders, 0) END AS prev_orders,
       pv.orders - CASE WHEN pv.prev_hour IS NULL THEN NULL ELSE coalesce(p.orders, 0) END AS change
FROM pv LEFT JOIN ph p ON p.hour = pv.prev_hour""",
)

CUMULATIVE_DAILY_AMOUNT_SQL = _with(
    MESSAGE_FACTS_CTE,
    """
SELECT hour, substr(hour, 1, 8) AS day, CAST(amount AS DOUBLE) AS amount,
       CAST(sum(amount) OVER (PARTITION BY substr(hour, 1, 8) ORDER BY hour
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_amount
FROM (SELECT hour, sum(paid) AS amount FROM mfacts GROUP BY hour)""",
)

DURATION_STATS_BY_PROVINCE_SQL = _with(
    MESSAGE_FACTS_CTE,
    """
SELECT province, count(*) AS recharges, min(duration_ms) AS min_ms, max(duration_ms) AS max_ms,
       avg(duration_ms)::DOUBLE AS avg_ms
FROM mfacts WHERE success = 1 AND duration_ms IS NOT NULL GROUP BY province""",
)

LONGEST_RECHARGES_TOP100_SQL = _with(
    MESSAGE_FACTS_CTE,
    """
SELECT CAST(row_number() OVER (ORDER BY duration_ms DESC, msg_id) AS INTEGER) AS rank,
       msg_id, province, hour, duration_ms
FROM mfacts WHERE success = 1 AND duration_ms IS NOT NULL
ORDER BY duration_ms DESC, msg_id LIMIT 100""",
)

NEGATIVE_DURATION_RECORDS_SQL = _with(
    MESSAGE_FACTS_CTE,
    "SELECT msg_id, province, start_ts, end_ts, duration_ms FROM mfacts WHERE success = 1 AND duration_ms < 0",
)

FIRST_LAST_ORDER_PER_PROVINCE_DAY_SQL = _with(
    MESSAGE_FACTS_CTE,
    """
SELECT day, province, min(start_ts) AS first_ts, max(start_ts) AS last_ts, count(*) AS orders
FROM mfacts WHERE start_ts IS NOT NULL GROUP BY day, province""",
)

PARTITION_OFFSETS_SUMMARY_SQL = """
SELECT kafka_partition, count(*) AS messages, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(broker_ts) AS last_broker_ts
FROM notify_messages GROUP BY kafka_partition"""

MESSAGE_LATENESS_BY_DAY_SQL = _with(
    MESSAGE_FACTS_CTE,
    """
SELECT day, count(*) AS messages,
       sum(CASE WHEN epoch_ms(broker_ts) >= (floor(epoch_ms(start_ts) / 3600000) + 1) * 3600000 THEN 1 ELSE 0 END)::BIGINT
           AS after_hour,
       max(epoch_ms(broker_ts) - epoch_ms(start_ts))::BIGINT AS max_lateness_ms
FROM mfacts WHERE start_ts IS NOT NULL GROUP BY day""",
)

DAILY_AMOUNT_RECONCILIATION_SQL = _with(
    MESSAGE_FACTS_CTE,
    """
SELECT day, sum(paid_units)::BIGINT AS truncated_amount, CAST(sum(paid) AS DOUBLE) AS exact_amount,
       CAST(sum(paid) - sum(paid_units) AS DOUBLE) AS difference
FROM mfacts GROUP BY day""",
)

# ------------------------------------------------------------ stream jobs

DAILY_AMOUNT_STREAM_JOB_SQL = _with(
    MESSAGE_FACTS_CTE,
    "SELECT 'totalMoney' AS name, day AS field, sum(paid_units)::BIGINT AS value FROM mfacts GROUP BY day",
)

HOURLY_SUCCESS_COUNT_STREAM_JOB_SQL = _with(
    MESSAGE_FACTS_CTE, "SELECT hour, CAST(sum(success) AS INTEGER) AS successes FROM mfacts GROUP BY hour"
)

HOURLY_SUCCESS_AMOUNT_STREAM_JOB_SQL = HOURLY_SUCCESS_AMOUNT_SQL

HOURLY_PROVINCE_FAILURES_STREAM_JOB_SQL = _with(
    MESSAGE_FACTS_CTE,
    """
SELECT hour || '--' || coalesce(province, 'null') AS label, CAST(count(*) AS INTEGER) AS failures
FROM mfacts WHERE failure = 1 GROUP BY hour || '--' || coalesce(province, 'null')""",
)

TOTAL_ORDERS_SCALAR_SINK_SQL = _with(
    MESSAGE_FACTS_CTE, "SELECT 'sumOrders' AS name, count(*)::BIGINT AS value FROM mfacts"
)

# ------------------------------------------------------ building blocks

TIME_BUCKETS_SQL = """
SELECT orderId, requestId, substr(requestId, 1, 8) AS day, substr(requestId, 1, 10) AS hour,
       substr(requestId, 1, 12) AS minute, substr(requestId, 1, 17) AS start_text
FROM recharge_log WHERE requestId IS NOT NULL"""

FEE_CAST_SQL = rf"""
SELECT orderId, chargefee,
       CASE WHEN regexp_full_match(trim(chargefee), '{_FEE_RE}') THEN CAST(trim(chargefee) AS DECIMAL(18,2)) END AS fee
FROM recharge_log"""

FEE_TRUNCATE_SQL = _with(MESSAGE_FACTS_CTE, "SELECT msg_id, success, fee, paid_units AS fee_units FROM mfacts")

OUTCOME_MEASURES_SQL = _with(
    LOG_FACTS_CTE, "SELECT orderId, bussinessRst, success, failure, fee, paid FROM facts"
)

REPORT_LABELS_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT orderId, coalesce(province, 'null') || '-' || hour AS province_hour,
       coalesce(province, 'null') || '-' || minute AS province_minute,
       hour || '--' || coalesce(province, 'null') AS hour_province
FROM facts""",
)

RECHARGE_NOTIFICATIONS_SQL = _with(
    DECODED_CTE,
    """
SELECT msg_id, kafka_partition, msg_offset, broker_ts, is_json, serviceName, requestId, receiveNotifyTime,
       chargefee, bussinessRst, provinceCode
FROM decoded WHERE is_json AND lower(serviceName) = 'rechargenotifyreq'""",
)

FAILED_ORDERS_SQL = _with(
    MESSAGE_FACTS_CTE, "SELECT msg_id, hour, province, bussinessRst FROM mfacts WHERE failure = 1"
)

EVENT_TIMESTAMPS_SQL = _with(
    DECODED_CTE,
    """
SELECT msg_id, requestId, receiveNotifyTime,
       CASE WHEN regexp_full_match(substr(requestId, 1, 17), '[0-9]{17}')
            THEN try_strptime(substr(requestId, 1, 17), '%Y%m%d%H%M%S%g') END AS start_ts,
       CASE WHEN regexp_full_match(receiveNotifyTime, '[0-9]{17}')
            THEN try_strptime(receiveNotifyTime, '%Y%m%d%H%M%S%g') END AS end_ts
FROM decoded WHERE is_json""",
)

CONSUMED_MESSAGES_SQL = "SELECT * FROM notify_messages"

# Stored messages in one file are read in a single micro-batch, id 0, whose
# snapshot holds every province's final count.
PROVINCE_SUCCESS_SNAPSHOT_STREAM_JOB_SQL = _with(
    COUNTED_CTE,
    """
SELECT CAST(0 AS BIGINT) AS batch_id, province, CAST(sum(success) AS INTEGER) AS successes
FROM counted GROUP BY province""",
)

# ------------------------------------------- incidents, bursts and subtotals

CHANNEL_DAILY_OVERVIEW_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT day, channelCode, count(*) AS orders, sum(success)::BIGINT AS successes, CAST(sum(paid) AS DOUBLE) AS amount
FROM facts GROUP BY day, channelCode""",
)

TOTALS_AT_ALL_LEVELS_SQL = _with(
    LOG_FACTS_CTE,
    """
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END,
                                 CASE WHEN grouping(province) = 0 THEN 'province' END,
                                 CASE WHEN grouping(channelCode) = 0 THEN 'channelCode' END), ''), 'all') AS level,
       day, province, channelCode, count(*) AS orders, sum(success)::BIGINT AS successes, CAST(sum(paid) AS DOUBLE) AS amount
FROM facts GROUP BY CUBE (day, province, channelCode) HAVING count(*) > 0""",
)

FAILURE_PATTERNS_SQL = _with(
    LOG_FACTS_CTE,
    """,
whole AS (SELECT count(*) AS orders, sum(failure) AS failures FROM facts),
patterns AS (
    SELECT concat_ws(',', CASE WHEN grouping(province) = 0 THEN 'province' END,
                     CASE WHEN grouping(channelCode) = 0 THEN 'channelCode' END,
                     CASE WHEN grouping(serviceName) = 0 THEN 'serviceName' END,
                     CASE WHEN grouping(fee) = 0 THEN 'fee' END,
                     CASE WHEN grouping(hour_of_day) = 0 THEN 'hour_of_day' END) AS fields,
           province, channelCode, serviceName, fee, hour_of_day, count(*) AS orders, sum(failure)::BIGINT AS failures
    FROM (SELECT *, substr(requestId, 9, 2) AS hour_of_day FROM facts)
    GROUP BY CUBE (province, channelCode, serviceName, fee, hour_of_day)
)
SELECT p.*, p.failures / p.orders::DOUBLE AS failure_rate
FROM patterns p, whole w
WHERE p.fields <> '' AND p.failures > 0 AND 100 * p.failures >= w.failures
  AND 2 * p.failures * w.orders >= 3 * w.failures * p.orders""",
)

# Excess is counted in parts of 1 / (2 * orders of the province), so that it stays a whole number. A sum that
# never falls below 0 is the plain running sum less its lowest value so far.
FAILURE_RATE_SHIFTS_SQL = _with(
    LOG_FACTS_CTE,
    """,
hours AS (
    SELECT province, hour, count(*) AS n, sum(failure) AS f FROM facts WHERE province IS NOT NULL GROUP BY province, hour
),
steps AS (
    SELECT *, sum(n) OVER (PARTITION BY province) AS all_n, sum(f) OVER (PARTITION BY province) AS all_f FROM hours
),
sums AS (
    SELECT *, sum(2 * all_n * f - 3 * all_f * n) OVER (PARTITION BY province ORDER BY hour) AS total FROM steps
),
excesses AS (
    SELECT *, total - least(0, min(total) OVER (PARTITION BY province ORDER BY hour)) AS excess FROM sums
),
numbered AS (
    SELECT *, sum(CASE WHEN excess = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY province ORDER BY hour) AS run FROM excesses
),
peaks AS (
    SELECT province, run, min(hour) AS started, max(excess) AS top, any_value(all_n) AS all_n
    FROM numbered WHERE excess > 0 GROUP BY province, run HAVING max(excess) >= 20 * any_value(all_n)
),
placed AS (
    SELECT p.*, (SELECT min(hour) FROM numbered x WHERE x.province = p.province AND x.run = p.run AND x.excess = p.top) AS peak
    FROM peaks p
)
SELECT p.province, p.started, p.peak, p.top / (2 * p.all_n)::DOUBLE AS excess, sum(h.n)::BIGINT AS orders,
       sum(h.f)::BIGINT AS failures, sum(h.f) / sum(h.n)::DOUBLE AS failure_rate
FROM placed p JOIN hours h ON h.province = p.province AND h.hour BETWEEN p.started AND p.peak
GROUP BY ALL""",
)

DAILY_FIGURES_AS_KNOWN_SQL = _with(
    MESSAGE_FACTS_CTE,
    """,
arrived AS (
    SELECT day, strftime(broker_ts, '%Y%m%d') AS arrival_day, count(*) AS new_orders, sum(paid) AS new_amount
    FROM mfacts GROUP BY ALL
)
SELECT day, arrival_day, new_orders, CAST(new_amount AS DOUBLE) AS new_amount,
       (sum(new_orders) OVER so_far)::BIGINT AS known_orders, CAST(sum(new_amount) OVER so_far AS DOUBLE) AS known_amount,
       sum(new_orders) OVER so_far / (sum(new_orders) OVER (PARTITION BY day))::DOUBLE AS final_share
FROM arrived WINDOW so_far AS (PARTITION BY day ORDER BY arrival_day)""",
)

PROVINCE_OUTAGES_SQL = _with(
    MESSAGE_FACTS_CTE,
    """,
once AS (
    SELECT * FROM mfacts WHERE start_ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY value ORDER BY msg_id) = 1
),
runs AS (
    SELECT *, sum(success) OVER (PARTITION BY province ORDER BY start_ts, msg_id ROWS UNBOUNDED PRECEDING) AS run FROM once
)
SELECT arg_min(msg_id, (start_ts, msg_id)) AS first_msg_id, province, min(start_ts) AS started_at, max(start_ts) AS ended_at,
       count(*) AS failures, CAST(sum(fee) AS DOUBLE) AS lost_amount
FROM runs WHERE failure = 1 GROUP BY province, run HAVING count(*) >= 3""",
)

RECHARGE_BURSTS_SQL = _with(
    MESSAGE_FACTS_CTE,
    """,
once AS (
    SELECT * FROM mfacts WHERE start_ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY value ORDER BY msg_id) = 1
),
gaps AS (
    SELECT *, CASE WHEN start_ts - lag(start_ts) OVER in_order <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS new
    FROM once WINDOW in_order AS (PARTITION BY province ORDER BY start_ts, msg_id)
),
bursts AS (
    SELECT *, sum(new) OVER (PARTITION BY province ORDER BY start_ts, msg_id ROWS UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT province, min(start_ts) AS started_at, max(start_ts) AS ended_at, count(*) AS orders,
       sum(success)::BIGINT AS successes, CAST(sum(paid) AS DOUBLE) AS amount
FROM bursts GROUP BY province, burst HAVING count(*) >= 2""",
)

_MORE_FIELDS_CTE = MESSAGE_FACTS_CTE + f""",
more_fields AS (SELECT msg_id, {_field("orderId")}, {_field("channelCode")} FROM msg_obj)"""

RECOVERY_AFTER_FAILURE_SQL = _with(
    _MORE_FIELDS_CTE,
    """,
placed AS (
    SELECT f.*, channelCode, coalesce('=' || province, '') AS p, coalesce('=' || channelCode, '') AS c
    FROM mfacts f JOIN more_fields USING (msg_id) WHERE start_ts IS NOT NULL
)
SELECT f.msg_id, f.province, f.channelCode, f.start_ts AS failed_at, s.start_ts AS recovered_at,
       epoch_ms(s.start_ts) - epoch_ms(f.start_ts) AS wait_ms
FROM (SELECT * FROM placed WHERE success = 0) f
ASOF LEFT JOIN (SELECT DISTINCT p, c, start_ts FROM placed WHERE success = 1) s
ON f.p = s.p AND f.c = s.c AND f.start_ts < s.start_ts""",
)

PROVINCE_OUTAGE_ALERTS_STREAM_JOB_SQL = _with(
    MESSAGE_FACTS_CTE,
    """,
once AS (
    SELECT * FROM mfacts WHERE epoch_us(start_ts) >= epoch_us(broker_ts) - 3600000000
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY broker_ts, msg_id) = 1
),
runs AS (
    SELECT *, sum(success) OVER in_order - success AS run
    FROM once WINDOW in_order AS (PARTITION BY province ORDER BY broker_ts, msg_id ROWS UNBOUNDED PRECEDING)
),
counted AS (
    SELECT *, sum(failure) OVER (PARTITION BY province, run ORDER BY broker_ts, msg_id ROWS UNBOUNDED PRECEDING) AS failed
    FROM runs
)
SELECT msg_id, province, CASE WHEN success = 1 THEN 'recovery' ELSE 'outage' END AS kind, broker_ts AS alerted_at,
       failed::BIGINT AS failures
FROM counted WHERE (success = 1 AND failed >= 3) OR (failure = 1 AND failed = 3)""",
)

FINAL_HOURLY_REPORT_STREAM_JOB_SQL = _with(
    MESSAGE_FACTS_CTE,
    """,
closing AS (
    SELECT *, epoch_us(date_trunc('hour', start_ts)) + 25 * 3600000000 AS closes FROM mfacts WHERE start_ts IS NOT NULL
),
marked AS (
    SELECT *, epoch_us(broker_ts) >= closes AS late,
           row_number() OVER (PARTITION BY value, epoch_us(broker_ts) >= closes ORDER BY msg_id) = 1 AS first
    FROM closing WHERE closes <= (SELECT max(epoch_us(broker_ts)) FROM notify_messages)
)
SELECT hour, count(*) FILTER (NOT late AND first) AS orders,
       coalesce(sum(success) FILTER (NOT late AND first), 0)::BIGINT AS successes,
       CAST(coalesce(sum(paid) FILTER (NOT late AND first), 0) AS DOUBLE) AS amount, count(*) FILTER (late) AS late_messages
FROM marked GROUP BY hour""",
)

HISTORY_AND_LIVE_REPORT_JOB_SQL = (
    "SELECT province, hour, count(*) AS orders, sum(success)::BIGINT AS successes, CAST(sum(paid) AS DOUBLE) AS amount FROM ("
    + _with(
        LOG_FACTS_CTE,
        """
SELECT orderId, requestId, receiveNotifyTime, chargefee, bussinessRst, provinceCode, province, hour, success, paid
FROM facts WHERE lower(serviceName) = 'rechargenotifyreq'""",
    )
    + "\nUNION\n("
    + _with(
        _MORE_FIELDS_CTE,
        """
SELECT orderId, requestId, receiveNotifyTime, chargefee, bussinessRst, provinceCode, province, hour, success, paid
FROM mfacts JOIN more_fields USING (msg_id)""",
    )
    + ")) GROUP BY province, hour"
)

# Every service counts, unlike in the message reports.
JSON_RECORDS_CTE = DICTIONARY_CTE + "," + DECODED_CTE + f""",
records AS (
    SELECT m.*, coalesce(d.name, m.provinceCode) AS province, CASE WHEN bussinessRst = '0000' THEN 1 ELSE 0 END AS success,
           CASE WHEN bussinessRst = '0000' THEN CAST(trim(chargefee) AS DECIMAL(18,2)) ELSE 0 END AS paid
    FROM decoded m LEFT JOIN dict d ON m.provinceCode = d.code
    WHERE is_json AND length(requestId) >= 12 AND regexp_full_match(trim(chargefee), '{_FEE_RE}') AND bussinessRst IS NOT NULL
)"""

JSON_LOG_REPORT_RUN_SQL = _with(
    JSON_RECORDS_CTE,
    """
SELECT 'LxFairPro' AS target, province AS label, count(*) AS orders, (count(*) - sum(success)) / count(*)::DOUBLE AS value
FROM records GROUP BY province
UNION ALL
SELECT 'hourCountAndMoney', coalesce(province, 'null') || '-' || substr(requestId, 1, 10) AS l, count(*), CAST(sum(paid) AS DOUBLE)
FROM records GROUP BY l
UNION ALL
SELECT 'minuteCountAndMoney', coalesce(province, 'null') || '-' || substr(requestId, 1, 12) AS l, count(*), CAST(sum(paid) AS DOUBLE)
FROM records GROUP BY l""",
)
