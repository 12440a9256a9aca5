"""Session construction and the shared work folder.

Jobs that cut lineage, stage tables or keep streaming progress write under the shared
folder the cluster names in ``spark.checkpoint.dir``. The library never invents one: a
session without it cannot run those jobs.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Large inputs: read splits and post-shuffle partitions of about 256 MB, so a task's
    # data fits executor memory while the task count stays manageable at 100 TB.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "starlens", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session or build one with the engine's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Rows for which a task's sorts and hash tables take a few hundred MB.
TASK_ROWS = 1_000_000


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and streaming checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, under the shared work folder."""
    return f"{work_root(spark)}/starlens/{name}/run-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def partitions_for(spark: SparkSession, rows: int) -> int:
    """The set number of shuffle partitions, or more if ``rows`` need them, so that the memory
    of a task stays the same however large a table grows."""
    return max(shuffle_partitions(spark), math.ceil(rows / TASK_ROWS))
