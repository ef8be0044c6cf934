"""Live revenue per branch and service day from service lines arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.functions.dates import service_day
from clinicforge.sources.tables import TableStore
from clinicforge.streaming.common import file_stream, run_available

TABLE = "daily_revenue"


def _partials(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("branch", service_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")))


def merge_revenue(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a batch of lines to the per-(branch, day) table; late lines go to their own day."""
    both = current.select("branch", "day", "lines", "revenue").unionByName(_partials(lines))
    return (both.groupBy("branch", "day")
            .agg(F.sum("lines").cast("long").alias("lines"), F.sum("revenue").cast("long").alias("revenue")))


def live_daily_revenue(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the current per-day table."""
    store = TableStore(spark, store_root)
    empty = spark.createDataFrame([], "branch string, day date, lines long, revenue long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = store.current_version(TABLE)
        if current is not None and current >= batch_id + 1:
            return
        previous = store.read(TABLE) if current is not None else empty
        store.write(TABLE, merge_revenue(previous, batch), version=batch_id + 1)

    run_available(file_stream(spark, source, "service_orders", max_files), handle, checkpoint, "live_daily_revenue")
    return store.read(TABLE) if store.current_version(TABLE) is not None else empty
