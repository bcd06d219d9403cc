"""Starting, stopping and resuming streaming report queries.

Every query has its own checkpoint folder, so a restarted query resumes
from the last committed offsets and state instead of replaying the source,
and no two queries share state. Writers that go through ``foreachBatch``
get the micro-batch persisted for the duration of the call, so several
actions on it never recompute the stateful part of the plan.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]


def trigger_options(trigger: str | None) -> dict:
    """Keyword arguments of ``DataStreamWriter.trigger`` for a trigger name.

    ``"available_now"`` (the default) processes everything available and
    stops; ``"once"`` is one batch; any other text is a processing-time
    interval such as ``"2 seconds"``.
    """
    if trigger in (None, "available_now"):
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


@contextmanager
def _shuffle_partitions(spark: SparkSession, most: int | None) -> Iterator[None]:
    """At most so many shuffle partitions for a query that starts meanwhile.

    A streaming query keeps a copy of the settings that the session has at its start.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if most is None or int(before) <= most:
        yield
        return
    spark.conf.set(key, str(most))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_batch_stream(
    result: DataFrame,
    writer: BatchWriter,
    *,
    checkpoint: str,
    output_mode: str,
    trigger: str | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``result`` with ``writer`` called once per micro-batch.

    Every micro-batch runs one task and stores one state file for each partition
    of the running state, however few rows changed. ``state_partitions`` limits them
    where the session has more shuffle partitions; a checkpoint keeps its number.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            writer(batch, batch_id)
        finally:
            batch.unpersist()

    w = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(**trigger_options(trigger))
    )
    if name:
        w = w.queryName(name)
    with _shuffle_partitions(result.sparkSession, state_partitions):
        return w.start()


def start_file_stream(
    result: DataFrame,
    path: str,
    *,
    checkpoint: str,
    trigger: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append rows of a stateless stream to files, exactly once per batch."""
    return (
        result.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


@dataclass
class StreamJob:
    """The running queries of one job and where it keeps its output."""

    queries: list[StreamingQuery]
    target: str
    checkpoint: str
    quarantine: str | None = None

    def await_completion(self, timeout: float | None = None) -> None:
        """Wait until every query stops (available-now and once triggers stop
        by themselves); re-raises a query's failure."""
        for q in self.queries:
            if timeout is None:
                q.awaitTermination()
            else:
                q.awaitTermination(timeout)

    def process_all_available(self) -> None:
        for q in self.queries:
            q.processAllAvailable()

    def stop(self, graceful: bool = True, timeout: float = 120.0) -> None:
        """Stop every query. Gracefully, a query is stopped between
        micro-batches, after the running one has committed; otherwise a
        running micro-batch is interrupted and redone after a restart."""
        deadline = time.monotonic() + timeout
        for q in self.queries:
            while graceful and q.isActive and q.status.get("isTriggerActive") and time.monotonic() < deadline:
                time.sleep(0.05)
            q.stop()

    def wait_for_batches(self, n: int, timeout: float = 120.0) -> None:
        """Block until the report query has completed at least ``n`` batches."""
        deadline = time.monotonic() + timeout
        q = self.queries[0]
        while time.monotonic() < deadline:
            done = [p for p in q.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= n or not q.isActive:
                return
            time.sleep(0.2)
        raise TimeoutError(f"fewer than {n} micro-batches completed")
