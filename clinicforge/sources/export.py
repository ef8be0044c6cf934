"""Exports and snapshots of the register's tables."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.schemas import TABLE_SCHEMAS
from clinicforge.sources.tables import finished_attempts

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
SNAPSHOT_STAMP = "yyyyMMdd'T'HHmmss'Z'"


def export_json(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write one JSON-lines folder per table and return the rows written per table.

    Rows are ordered by id (sessions by token) through a range-partitioned
    sort, so part files are in id order without one task holding a table.
    Null fields are written as ``null``; text is written unchanged (UTF-8);
    dates are year-month-day and timestamps keep microseconds. The counts
    are read back from the written files.
    """
    for name, df in tables.items():
        ordered = df.orderBy("token" if name == "sessions" else "id")
        (ordered.write.mode("errorifexists").option("ignoreNullFields", "false")
         .option("timestampNTZFormat", TIMESTAMP_FORMAT).json(f"{out_root}/{name}"))
    counts = [read_export(spark, out_root, name).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in tables]
    return reduce(DataFrame.unionByName, counts)


def read_export(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """Read an exported table back with its declared schema."""
    return (spark.read.schema(TABLE_SCHEMAS[name]).option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .json(f"{out_root}/{name}"))


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, now: dt.datetime,
                    keep_days: int = 30) -> DataFrame:
    """Write a copy of each table stamped with ``now`` and list every snapshot under ``root``.

    A snapshot already written for the same stamp is left alone, so a rerun
    adds nothing. Each attempt has a folder of its own: what a failed one has left
    behind is neither read nor in the way. The manifest flags snapshots older than
    ``keep_days`` whole days. Counts come from the Parquet files, reading no data columns.
    """
    stamp = now.strftime("%Y%m%dT%H%M%SZ")
    parts = []
    for name, df in tables.items():
        if f"snapshot={stamp}" not in finished_attempts(spark, f"{root}/{name}/snapshot=*"):
            df.write.parquet(f"{root}/{name}/snapshot={stamp}/try={uuid.uuid4().hex[:12]}")
        folders = finished_attempts(spark, f"{root}/{name}/snapshot=*")
        snaps = spark.read.option("basePath", f"{root}/{name}").parquet(*folders.values())
        parts.append(snaps.groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.to_timestamp_ntz(F.col("snapshot").cast("string"), F.lit(SNAPSHOT_STAMP)).alias("snapshot_ts"),
                             "rows"))
    manifest = reduce(DataFrame.unionByName, parts)
    limit = F.make_dt_interval(F.lit(keep_days))
    return manifest.withColumn("expired", (F.lit(now) - F.col("snapshot_ts")) > limit)
