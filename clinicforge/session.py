"""Spark session settings and shared working folders."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Large plans take about twice as long to build while every column expression notes its line of code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "clinicforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster configured for this session.

    Jobs that cut lineage or keep state write below it. It must be set
    (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``).
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir for this session")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once to a fresh folder below the checkpoint root and read from there.

    This cuts lineage like a checkpoint, survives lost executors, and also drops what the
    optimizer has derived about the columns, which otherwise grows with every round of a loop.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_finished(spark: SparkSession) -> None:
    """Let the cluster delete shuffle files of results that nothing refers to any more.

    Spark deletes them once the objects behind them are collected as garbage, which a long job of
    several rounds may otherwise not see before its disks are full. What the first pass finds
    can hold on to more, which only the second one frees.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
