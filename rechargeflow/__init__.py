"""Spark reports over mobile top-up (recharge) logs and notification messages.

The package turns raw recharge log lines and queue messages into validated
fact rows, looks up province names, and aggregates orders, amounts, success
and failure measures by day, hour, minute and province. Every report is a
plain ``DataFrame -> DataFrame`` function, so the same code runs over a batch
table and under Structured Streaming.

Layout:

* ``sources``   -- readers for logs, messages (batch, file stream, Kafka) and
                   the province dictionary text.
* ``functions`` -- column expressions: time buckets, fee parsing, outcome
                   flags, strict timestamps, durations, labels, ratios.
* ``operators`` -- message decoding, validation, fact building, province
                   lookup and every report.
* ``sinks``     -- append, partition replace and keyed merge into tables,
                   a counter-hash store and a scalar store.
* ``streaming`` -- running a report as a checkpointed streaming query.
* ``plans``     -- the jobs and queries that wire sources, operators and
                   sinks together, each taking a folder of input tables.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
