"""Incremental per-patient service rollup, merged batch by batch.

The rollup and the ledger of merged batch names are versioned together:
version ``n`` of both is the state after ``n`` merges. A batch already in
the ledger is skipped, so rerunning any merge adds nothing twice; merging is
a sum and a maximum per key, so batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.functions.dates import service_day
from clinicforge.sources.tables import TableStore

ROLLUP = "service_rollup"
LEDGER = "service_rollup_batches"


def _empty(spark):
    return (spark.createDataFrame([], "anketa_number string, lines long, total long, last_service date"),
            spark.createDataFrame([], "batch string"))


def merge_service_batch(spark: SparkSession, store: TableStore, lines: DataFrame, batch_name: str) -> bool:
    """Merge one batch of service lines into the stored rollup; False when it was merged before."""
    empty_rollup, empty_ledger = _empty(spark)
    n = store.current_version(ROLLUP)
    n = 0 if n is None else n
    ledger = store.read_version_or(LEDGER, n, empty_ledger) if n else empty_ledger
    if ledger.where(F.col("batch") == batch_name).limit(1).count() > 0:
        return False
    rollup = store.read_version_or(ROLLUP, n, empty_rollup) if n else empty_rollup
    partial = (lines.groupBy("anketa_number")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("total"),
                    F.max(service_day(F.col("created_at"))).alias("last_service")))
    merged = (rollup.unionByName(partial).groupBy("anketa_number")
              .agg(F.sum("lines").cast("long").alias("lines"), F.sum("total").cast("long").alias("total"),
                   F.max("last_service").alias("last_service")))
    store.write(LEDGER, ledger.unionByName(spark.createDataFrame([(batch_name,)], "batch string")), version=n + 1)
    store.write(ROLLUP, merged, version=n + 1)
    return True


def current_rollup(spark: SparkSession, store: TableStore) -> DataFrame:
    n = store.current_version(ROLLUP)
    return store.read_version_or(ROLLUP, n, _empty(spark)[0]) if n else _empty(spark)[0]
