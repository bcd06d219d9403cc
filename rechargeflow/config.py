"""Where jobs keep their checkpoints, sink tables and scratch output.

Everything a job writes goes below the folder named by the session's
``spark.checkpoint.dir``, which on a cluster must be shared storage that
every executor and the driver can reach. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it if needed.

    The folder comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting. When neither is set, a local session
    gets a fresh temporary folder; any other session raises, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and sink tables"
            )
        configured = tempfile.mkdtemp(prefix="rechargeflow-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def stored_copy(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` below the checkpoint root and read it back.

    Cuts the lineage: later steps all see the same rows, whatever executors
    are lost, and nothing before this point runs again. The copy is
    compressed Parquet, so it is smaller than a checkpoint of the same rows.
    ``options`` are those of the Parquet writer.
    """
    path = run_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Path of one input table stored as ``<data_dir>/<table>.parquet``."""
    return os.path.join(data_dir, f"{table}.parquet")
