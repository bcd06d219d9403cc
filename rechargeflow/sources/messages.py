"""Queue messages carrying recharge events, in batch or as a stream.

A message has a topic, a partition, an offset, a broker arrival time, an
optional key and a JSON text ``value``. The same columns come from a Kafka
topic or from Parquet files holding delivered messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.schema import MESSAGE_SCHEMA

# A Kafka record has no row id; one is built from its partition and offset so
# that (partition, offset) keeps identifying it.
_OFFSET_BITS = 40


def read_messages(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Read stored messages as one batch (see ``logs.spread`` for
    ``min_partitions``)."""
    from rechargeflow.sources.logs import spread

    return spread(spark.read.schema(MESSAGE_SCHEMA).parquet(path), min_partitions)


def _file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # The file stream source watches folders; a single stored file is
        # watched through its folder with a name filter.
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def _kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    opts = {"startingOffsets": "earliest", **options}
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << _OFFSET_BITS) + F.col("offset")).alias("msg_id"),
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_message_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read messages as a streaming DataFrame from the earliest record.

    With ``kafka_options`` (for example ``kafka.bootstrap.servers`` and
    ``subscribe``) the topic is read through Spark's Kafka source starting
    at the earliest offsets, capped at ``max_offsets_per_trigger`` records
    per micro-batch. Otherwise Parquet files of delivered messages under
    ``path`` are read in arrival order, ``max_files_per_trigger`` at a time.
    """
    if kafka_options is not None:
        opts = dict(kafka_options)
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return _kafka_stream(spark, opts)
    if path is None:
        raise ValueError("either a message folder or Kafka options are required")
    return _file_stream(spark, path, max_files_per_trigger)
