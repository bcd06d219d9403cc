"""Every report as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as Parquet:
``recharge_log.parquet`` (batch log lines), ``notify_messages.parquet``
(queue messages) and ``province_lines.parquet`` (dictionary text lines).
Each function returns the report as a DataFrame. The streaming jobs run to
completion over the stored messages in a fresh folder below the session's
checkpoint folder and return their target table read back.

Reports over messages are the same functions the streaming jobs run; here
they are evaluated over the stored messages in one batch, which gives the
same final result as consuming them as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.config import run_folder, stored_copy, table_path
from rechargeflow.operators import activity as AC
from rechargeflow.operators import facts as FX
from rechargeflow.operators import failures as FL
from rechargeflow.operators import forecast as FC
from rechargeflow.operators import reports as R
from rechargeflow.operators import stream_reports as S
from rechargeflow.operators import decode as DC
from rechargeflow.plans import live_jobs as LJ
from rechargeflow.plans import stream_jobs as SJ
from rechargeflow.schema import REPORT_FIELDS
from rechargeflow.sources.dictionary import dictionary_tokens, load_dictionary, read_province_lines
from rechargeflow.sources.logs import read_recharge_log
from rechargeflow.sources.messages import read_messages


# ------------------------------------------------------------------ inputs


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_recharge_log(spark, table_path(data_dir, "recharge_log"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_province_lines(spark, table_path(data_dir, "province_lines"))


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dictionary(spark, table_path(data_dir, "province_lines"))


def _batch_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.batch_fact_rows(_logs(spark, data_dir), _dictionary(spark, data_dir))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return DC.decode_messages(read_messages(spark, table_path(data_dir, "notify_messages")))


def _message_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.stream_fact_rows(_decoded(spark, data_dir), _dictionary(spark, data_dir))


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.counted_messages(_decoded(spark, data_dir), _dictionary(spark, data_dir))


# -------------------------------------------------------------- dictionary


def province_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One code-to-name row per distinct code, last definition winning."""
    return _dictionary(spark, data_dir)


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes defined on several lines and names shared by several codes."""
    tokens = dictionary_tokens(_lines(spark, data_dir))
    repeated = (
        tokens.groupBy("code")
        .agg(F.count(F.lit(1)).alias("entries"), F.max_by("name", "line_no").alias("kept_name"))
        .where(F.col("entries") >= 2)
        .select(F.lit("repeated_code").alias("kind"), F.col("code").alias("subject"), "entries", "kept_name")
    )
    final = tokens.groupBy("code").agg(F.max_by("name", "line_no").alias("name"))
    shared = (
        final.groupBy("name")
        .agg(F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") >= 2)
        .select(F.lit("shared_name").alias("kind"), F.col("name").alias("subject"), "entries",
                F.col("name").alias("kept_name"))
    )
    return repeated.unionByName(shared)


# --------------------------------------------------------------- batch logs


def recharge_facts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per valid log line (every service, repeats kept)."""
    return _batch_facts(spark, data_dir).select(*FX.BATCH_FACT_COLUMNS)


def log_validation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line that cannot become a fact, with the first reason."""
    return FX.log_rejects(_logs(spark, data_dir))


def province_enriched_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line with its province name and whether the code is known."""
    return FX.enrich_logs(_logs(spark, data_dir), _dictionary(spark, data_dir))


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used by valid log lines that the dictionary does not define, with line and failure counts."""
    return R.unknown_province_codes(_batch_facts(spark, data_dir), _dictionary(spark, data_dir))


def duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids found on several valid log lines, whether the lines are identical, and the amount they add."""
    return R.duplicate_requests(_batch_facts(spark, data_dir))


def service_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid log lines per day and lower-cased service name, flagging recharge notifications."""
    return R.service_mix_daily(_batch_facts(spark, data_dir))


def province_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: all orders, failures and failure rate over the batch logs."""
    return R.province_failure_rate(_batch_facts(spark, data_dir))


def province_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and hour: all orders and the successful amount over the batch logs."""
    return R.province_hourly(_batch_facts(spark, data_dir))


def province_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and minute: all orders and the successful amount over the batch logs."""
    return R.province_minutely(_batch_facts(spark, data_dir))


def daily_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide orders, failures and failure rate per day over the batch logs."""
    return R.daily_failure_rate(_batch_facts(spark, data_dir))


def province_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and province: orders, successes, failures, successful amount and success rate."""
    return R.province_daily_overview(_batch_facts(spark, data_dir))


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and result code: failed orders and their share of the province's failures."""
    return R.failure_code_breakdown(_batch_facts(spark, data_dir))


def peak_minute_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the network-wide minute with most orders (earliest on a tie)."""
    return R.peak_minute_per_day(_batch_facts(spark, data_dir))


def province_failure_rate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All provinces ranked by failure rate, worst first, then by orders and name."""
    return R.province_failure_rate_rank(_batch_facts(spark, data_dir))


def top_provinces_by_amount_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the three provinces with the largest successful amount."""
    return R.top_provinces_by_amount_daily(_batch_facts(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and hour of day: orders, successes and number of days seen."""
    return R.hour_of_day_profile(_batch_facts(spark, data_dir))


def fee_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fee value of successful orders: how many paid it and the total paid."""
    return R.fee_value_counts(_batch_facts(spark, data_dir))


def approx_distinct_requests_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact valid lines and an estimate of distinct request ids."""
    return R.approx_distinct_requests_daily(_batch_facts(spark, data_dir))


def failure_rate_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province-hours whose failures are far above the province's overall failure rate."""
    return R.failure_rate_spike_hours(_batch_facts(spark, data_dir))


def deduplicated_province_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province failure rates with exactly repeated log lines counted once."""
    unique = R.distinct_lines(_logs(spark, data_dir))
    return R.province_failure_rate(FX.batch_fact_rows(unique, _dictionary(spark, data_dir)))


def hourly_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next day's hourly orders per province from the daily and hourly pattern."""
    return FC.hourly_order_forecast(_batch_facts(spark, data_dir))


# ----------------------------------------------------------------- messages


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into the six report fields."""
    return _decoded(spark, data_dir).select(*DC.DECODED_COLUMNS)


def recharge_facts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per valid recharge message: buckets, province, measures and durations."""
    return _message_facts(spark, data_dir).select(*FX.STREAM_FACT_COLUMNS)


def message_validation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every faulty message with the first reason that applies, appended to a
    quarantine table by a stream over the stored messages; the table read back."""
    job = SJ.message_quarantine_job(spark, message_stream_config(spark, data_dir, "message_quarantine"))
    job.await_completion()
    return SJ.read_quarantine(spark, job)


def recharge_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end times and durations of every recharge message fact."""
    return _message_facts(spark, data_dir).select(
        "msg_id", "start_ts", "end_ts", "duration_ms", "duration_ticks"
    )


def daily_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: successful fees truncated to whole units, then summed."""
    return S.daily_amount(_message_facts(spark, data_dir))


def hourly_success_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: successful recharges, zero for hours with only failures."""
    return S.hourly_success_count(_message_facts(spark, data_dir))


def hourly_success_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: exact successful amount as a double."""
    return S.hourly_success_amount(_message_facts(spark, data_dir))


def hourly_province_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and province with a failure: failed recharges."""
    return S.hourly_province_failures(_message_facts(spark, data_dir))


def daily_success_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: successful recharges."""
    return S.daily_success_count(_message_facts(spark, data_dir))


def network_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: orders, successes and truncated successful amount."""
    return S.network_daily_overview(_message_facts(spark, data_dir))


def total_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All recharge message facts since the start."""
    return S.total_order_count(_message_facts(spark, data_dir))


def province_success_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: successes among counted recharge messages, zeros kept."""
    return S.province_success_count(_counted(spark, data_dir))


def province_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: counted messages, successes and success rate."""
    return S.province_success_rate(_counted(spark, data_dir))


def province_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-province successes in ascending province order."""
    return S.province_sorted(S.province_success_count(_counted(spark, data_dir)))


def province_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten provinces with most successes."""
    return S.province_top(S.province_success_count(_counted(spark, data_dir)), 10)


def hour_over_hour_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per hour next to the previous clock hour's orders and the change."""
    return S.hour_over_hour_change(_message_facts(spark, data_dir))


def cumulative_daily_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: successful amount and the running total within its day."""
    return S.cumulative_daily_amount(_message_facts(spark, data_dir))


def duration_stats_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: count, min, max and mean duration of timed successes."""
    return S.duration_stats_by_province(_message_facts(spark, data_dir))


def longest_recharges_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred timed successes that took longest, ranked."""
    return S.longest_recharges(_message_facts(spark, data_dir), 100)


def negative_duration_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful recharges notified before they were requested."""
    return S.negative_duration_records(_message_facts(spark, data_dir))


def first_last_order_per_province_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and province: first and last request time and orders."""
    return S.first_last_order_per_province_day(_message_facts(spark, data_dir))


def approx_duration_quantiles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: exact count and approximate median and 95th percentile duration."""
    return S.approx_duration_quantiles_by_province(_message_facts(spark, data_dir))


def partition_offsets_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue partition: records, offset range and latest broker time."""
    return S.partition_offsets_summary(read_messages(spark, table_path(data_dir, "notify_messages")))


def message_lateness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: timed messages, those arriving after their hour ended, worst lateness."""
    return S.message_lateness_by_day(_message_facts(spark, data_dir))


def daily_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: truncated and exact successful amounts and the gap between them."""
    return S.daily_amount_reconciliation(_message_facts(spark, data_dir))


def channel_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, successes and amount per day and sales channel."""
    return R.channel_daily_overview(_batch_facts(spark, data_dir))


def daily_figures_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's figures grew as late messages arrived."""
    return S.daily_figures_as_known(_message_facts(spark, data_dir))


def province_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's unbroken runs of failed recharges."""
    return S.province_outages(_message_facts(spark, data_dir))


# ------------------------------------------------------------- stream jobs


def message_stream_config(spark: SparkSession, data_dir: str, name: str, **kw) -> SJ.MessageStreamConfig:
    """Configuration reading the stored messages of ``data_dir`` as a stream."""
    return SJ.MessageStreamConfig(
        work_dir=run_folder(spark, name),
        messages=table_path(data_dir, "notify_messages"),
        province_lines=table_path(data_dir, "province_lines"),
        **kw,
    )


def _finish(job) -> None:
    job.await_completion()


def daily_amount_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: daily truncated amounts kept as absolute totals in the counter hash; read back."""
    job = SJ.daily_amount_stream_job(spark, message_stream_config(spark, data_dir, "daily_amount"))
    _finish(job)
    return SJ.read_hashes(spark, job)


def hourly_success_count_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: hourly successes upserted by hour; the table read back."""
    job = SJ.hourly_success_count_stream_job(spark, message_stream_config(spark, data_dir, "succ_num"))
    _finish(job)
    return SJ.read_succ_num(spark, job)


def hourly_success_amount_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: hourly successful amounts upserted by hour; the table read back."""
    job = SJ.hourly_success_amount_stream_job(spark, message_stream_config(spark, data_dir, "succ_money"))
    _finish(job)
    return SJ.read_succ_money(spark, job)


def hourly_province_failures_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: failures upserted by hour--province label; the table read back."""
    job = SJ.hourly_province_failures_stream_job(
        spark, message_stream_config(spark, data_dir, "fail_province")
    )
    _finish(job)
    return SJ.read_fail_province(spark, job)


def province_success_snapshot_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: per-batch snapshots of province successes; the table read back."""
    job = SJ.province_success_snapshot_stream_job(
        spark, message_stream_config(spark, data_dir, "province_snapshot")
    )
    _finish(job)
    return SJ.read_snapshots(spark, job)


def live_report_targets_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: all live report tables kept current by one stream; every total handed over, by batch."""
    job = SJ.live_report_targets_stream_job(spark, message_stream_config(spark, data_dir, "live_targets"))
    _finish(job)
    return SJ.read_handed_over(spark, job)


def total_orders_scalar_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: running order total stored under sumOrders; the store read back."""
    job = SJ.total_orders_stream_job(spark, message_stream_config(spark, data_dir, "total_orders"))
    _finish(job)
    return SJ.read_scalars(spark, job)


def microbatch_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: orders in each micro-batch stored by batch id; the table read back."""
    job = SJ.microbatch_order_count_stream_job(
        spark, message_stream_config(spark, data_dir, "batch_orders")
    )
    _finish(job)
    return SJ.read_batch_counts(spark, job)


# ------------------------------------------------------ building blocks


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, hour, minute and start-time text of every log line with a request id."""
    from rechargeflow.functions import columns as C

    return _logs(spark, data_dir).where(F.col("requestId").isNotNull()).select(
        "orderId",
        "requestId",
        C.day_of().alias("day"),
        C.hour_of().alias("hour"),
        C.minute_of().alias("minute"),
        C.start_text().alias("start_text"),
    )


def fee_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line's fee text and its two-decimal value (NULL when invalid)."""
    from rechargeflow.functions import columns as C

    return _logs(spark, data_dir).select("orderId", "chargefee", C.fee_value("chargefee").alias("fee"))


def fee_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message fact's fee and, on success, that fee truncated toward zero."""
    from rechargeflow.functions import columns as C

    return _message_facts(spark, data_dir).select(
        "msg_id", "success", "fee", C.truncated_paid("success", "fee").alias("fee_units")
    )


def outcome_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid log line's result code with its success, failure, fee and paid amount."""
    return _batch_facts(spark, data_dir).select(
        "orderId", "bussinessRst", "success", "failure", "fee", "paid"
    )


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table labels of each valid log line: province-hour, province-minute and
    hour--province, a NULL province printed as null."""
    from rechargeflow.functions import columns as C

    return _batch_facts(spark, data_dir).select(
        "orderId",
        C.label("province", "hour", sep="-").alias("province_hour"),
        C.label("province", "minute", sep="-").alias("province_minute"),
        C.label("hour", "province", sep="--").alias("hour_province"),
    )


def recharge_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages kept by the recharge filter (service name, any letter case)."""
    from rechargeflow.functions import columns as C

    return _decoded(spark, data_dir).where(F.col("is_json") & C.is_recharge()).select(
        *DC.DECODED_COLUMNS
    )


def failed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message fact rows of failed recharges, the input of the failure counts."""
    return _message_facts(spark, data_dir).where(F.col("failure") == 1).select(
        "msg_id", "hour", "province", "bussinessRst"
    )


def event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end times of every JSON message, parsed strictly as UTC
    (NULL for text that is not 17 digits of a real time)."""
    from rechargeflow.functions import columns as C

    return _decoded(spark, data_dir).where(F.col("is_json")).select(
        "msg_id",
        "requestId",
        "receiveNotifyTime",
        C.strict_timestamp(C.start_text()).alias("start_ts"),
        C.strict_timestamp(F.col("receiveNotifyTime")).alias("end_ts"),
    )


def consumed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored message read as a stream from the earliest record and
    appended by a file sink; the sink read back."""
    from rechargeflow.schema import MESSAGE_SCHEMA
    from rechargeflow.sources.messages import read_message_stream
    from rechargeflow.streaming.runner import start_file_stream

    work = run_folder(spark, "consumed_messages")
    stream = read_message_stream(spark, table_path(data_dir, "notify_messages"))
    start_file_stream(stream, f"{work}/messages", checkpoint=f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/messages")


# ------------------------------------------- patterns, recoveries, activity


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of province, channel, service, amount and hour of day that fail unusually often."""
    return FL.failure_patterns(_batch_facts(spark, data_dir))


def failure_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times in which a province's failure rate lay above its usual level for a while."""
    return FL.failure_rate_shifts(_batch_facts(spark, data_dir))


def totals_at_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, successes and amount by day, province and channel with every subtotal."""
    return AC.totals_at_all_levels(_batch_facts(spark, data_dir))


def active_phones_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct phones per day, week and month, from one stored summary per day."""
    summaries = AC.daily_phone_summaries(_batch_facts(spark, data_dir))
    return AC.active_phones(stored_copy(summaries, "phone-summaries"))


def recovery_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long it took after each failed recharge until one succeeded in the same province and channel."""
    messages = read_messages(spark, table_path(data_dir, "notify_messages"))
    decoded = DC.decode_messages(messages, (*REPORT_FIELDS, "channelCode"))
    return FL.recovery_after_failure(FX.stream_fact_rows(decoded, _dictionary(spark, data_dir)))


def recharge_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of recharges per province that follow each other within five minutes."""
    return AC.join_bursts(AC.burst_slots(AC.without_redeliveries(_message_facts(spark, data_dir))))


def province_outage_alerts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of provinces that fail three times in a row, and of their recovery."""
    job = LJ.outage_alerts_job(spark, message_stream_config(spark, data_dir, "outage_alerts"))
    _finish(job)
    return LJ.read_alerts(spark, job)


def final_hourly_report_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each closed hour's figures, published once, with the number of messages that came too late."""
    cfg = message_stream_config(spark, data_dir, "final_hourly_report")
    _finish(LJ.final_hourly_report_job(spark, cfg))
    return LJ.read_final_hours(spark, cfg)


def history_and_live_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly province report over logs and messages, each recharge counted once."""
    cfg = message_stream_config(spark, data_dir, "history_and_live")
    job = LJ.history_and_live_job(spark, cfg, table_path(data_dir, "recharge_log"))
    _finish(job)
    return LJ.read_province_hours(spark, job)
