"""Run one report from the command line.

    python -m rechargeflow list
    python -m rechargeflow run QUERY DATA_DIR [--out PATH] [--show N] [--master local[8]]
    python -m rechargeflow stream JOB --work DIR --dictionary FILE
        (--messages DIR | --kafka-servers HOSTS --topic NAME)
        [--trigger "2 seconds"] [--max-offsets N] [--max-files N] [--fail-on-invalid]
    python -m rechargeflow report-logs --logs PATH --dictionary FILE --work DIR
        [--log-format json] [--dictionary-format text] [--fail-on-invalid]

``DATA_DIR`` holds ``recharge_log.parquet``, ``notify_messages.parquet`` and
``province_lines.parquet``. With ``--out`` the report is written as Parquet;
otherwise its first rows are printed. ``stream`` starts one streaming job and
keeps it running until it stops or is interrupted; rerunning it with the
same ``--work`` folder resumes from the checkpoint. ``report-logs`` appends
the failure, hourly and minute reports of a batch of logs to the tables in the
``--work`` folder and quarantines faulty lines there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rechargeflow.plans import queries


def _registry() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and name != "message_stream_config"
    }


STREAM_JOBS = (
    "daily_amount",
    "hourly_success_count",
    "hourly_success_amount",
    "hourly_province_failures",
    "province_success_snapshot",
    "live_report_targets",
    "total_orders",
    "microbatch_order_count",
    "message_quarantine",
)


def _stream(args) -> int:
    from rechargeflow.plans import stream_jobs
    from rechargeflow.session import build_session

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    kafka = None
    if args.kafka_servers:
        kafka = {"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic}
    cfg = stream_jobs.MessageStreamConfig(
        work_dir=args.work,
        messages=args.messages,
        province_lines=args.dictionary,
        lines_format=args.dictionary_format,
        kafka_options=kafka,
        trigger=args.trigger,
        max_files_per_trigger=args.max_files,
        max_offsets_per_trigger=args.max_offsets,
        on_invalid="fail" if args.fail_on_invalid else "quarantine",
    )
    name = "message_quarantine_job" if args.job == "message_quarantine" else f"{args.job}_stream_job"
    job = getattr(stream_jobs, name)(spark, cfg)
    try:
        job.await_completion()
    except KeyboardInterrupt:
        job.stop(graceful=True)
    return 0


def _report_logs(args) -> int:
    from rechargeflow.plans.batch_jobs import LogJobConfig, province_report_run
    from rechargeflow.session import build_session

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    cfg = LogJobConfig(
        logs=args.logs,
        province_lines=args.dictionary,
        work_dir=args.work,
        log_format=args.log_format,
        lines_format=args.dictionary_format,
        on_invalid="fail" if args.fail_on_invalid else "quarantine",
    )
    for name, target in province_report_run(spark, cfg).items():
        print(f"{name}: {target}")
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rechargeflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    run.add_argument("--shuffle-partitions", type=int)
    stream = sub.add_parser("stream", help="run one streaming job")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--work", required=True)
    stream.add_argument("--dictionary")
    stream.add_argument("--dictionary-format", default="parquet", choices=("parquet", "text"))
    stream.add_argument("--messages")
    stream.add_argument("--kafka-servers")
    stream.add_argument("--topic")
    stream.add_argument("--trigger", default="2 seconds")
    stream.add_argument("--max-offsets", type=int)
    stream.add_argument("--max-files", type=int)
    stream.add_argument("--fail-on-invalid", action="store_true")
    stream.add_argument("--master")
    stream.add_argument("--shuffle-partitions", type=int)
    logs = sub.add_parser("report-logs", help="append the province reports of a batch of logs")
    logs.add_argument("--logs", required=True)
    logs.add_argument("--dictionary", required=True)
    logs.add_argument("--work", required=True)
    logs.add_argument("--log-format", default="json", choices=("json", "json_column", "parquet"))
    logs.add_argument("--dictionary-format", default="text", choices=("parquet", "text"))
    logs.add_argument("--fail-on-invalid", action="store_true")
    logs.add_argument("--master")
    logs.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    if args.command == "report-logs":
        return _report_logs(args)
    if args.command == "stream":
        return _stream(args)
    registry = _registry()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.query not in registry:
        print(f"unknown report: {args.query}", file=sys.stderr)
        return 2
    from rechargeflow.session import build_session

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    df = registry[args.query](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
