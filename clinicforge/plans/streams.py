"""Continuous and incremental jobs over a register folder.

Each call runs its stream over everything currently available (an
``availableNow`` trigger) with state and output in a fresh folder below the
session's checkpoint root, then returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.session import new_work_dir
from clinicforge.sources.tables import TableStore, read_table, stream_source_path
from clinicforge.streaming import intake as intake_stream
from clinicforge.streaming import revenue, rollup, sessions


def live_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "live-revenue")
    return revenue.live_daily_revenue(spark, stream_source_path(spark, root, "service_orders"),
                                      f"{work}/store", f"{work}/checkpoint")


def stream_session_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "session-lifetimes")
    return sessions.stream_session_lifetimes(spark, stream_source_path(spark, root, "activity"),
                                             f"{work}/store", f"{work}/checkpoint")


def stream_intake(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "intake")
    base = {n: read_table(spark, root, n, missing_ok=(n == "audit_log")) for n in intake_stream.TABLES}
    return intake_stream.stream_intake(spark, stream_source_path(spark, root, "requests"), base,
                                       f"{work}/store", f"{work}/checkpoint")


def refresh_service_rollup(spark: SparkSession, root: str, parts: int = 4) -> DataFrame:
    """Merge service lines into the stored rollup in ``parts`` hash-split batches, out of order."""
    store = TableStore(spark, new_work_dir(spark, "service-rollup"))
    services = read_table(spark, root, "service_orders")
    split = F.pmod(F.xxhash64("id"), F.lit(parts))
    for part in reversed(range(parts)):
        rollup.merge_service_batch(spark, store, services.where(split == part), f"part-{part}-of-{parts}")
    return rollup.current_rollup(spark, store)
