"""Session helpers: settings the jobs read, and a local session for tests and timing runs."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Rows one task should hold after the policy-year expansion; sizes the cell repartition.
TARGET_ROWS_PER_PARTITION = 1_000_000
# Folder that holds this package, for the Python workers of a local session.
LIBRARY_FOLDER = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on, no UI).

    Only for tests and timing runs: on a cluster the session comes from the caller, and the
    checkpoint and warehouse folders are the shared ones the cluster names.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("pricebook")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.executorEnv.PYTHONPATH", LIBRARY_FOLDER)
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the session names; a fresh local one only where none is set.

    A session on a cluster must name one in ``spark.checkpoint.dir``: executors cannot read a
    folder on the driver's machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="pricebook-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Partition count that keeps about ``TARGET_ROWS_PER_PARTITION`` rows per task."""
    floor = max(spark.sparkContext.defaultParallelism, 1)
    return max(floor, math.ceil(rows / TARGET_ROWS_PER_PARTITION))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored as a reliable checkpoint in the session's checkpoint folder.

    ``df`` is persisted while the checkpoint is written, so it is computed once, not once
    for the action and again for the checkpoint files; the returned DataFrame reads the files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist()
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
