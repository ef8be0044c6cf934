"""Session lifetimes maintained from the activity stream, late and repeated rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.operators.access import activity_buckets, lifetimes_from_buckets
from clinicforge.sources.log import LogTable
from clinicforge.streaming.common import file_stream, run_available


def stream_session_lifetimes(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                             max_files: int | None = None) -> DataFrame:
    """Run the activity stream over everything available and return the lifetimes table.

    Each batch writes only what it adds: the (token, time) pairs not seen
    before (a log partitioned by month, so the duplicate check reads only the
    months the batch's rows fall on), their per-(token, bucket) partial
    summaries, and recomputed lifetimes of the tokens it touched. The current
    lifetime of a token is its row from the latest batch that touched it.
    Arrival order does not matter: summaries are those of the distinct times
    seen so far, so late rows change earlier results until all have arrived.
    """
    seen = LogTable(spark, store_root, "activity_seen",
                    spark.createDataFrame([], "token string, at timestamp_ntz, month date"), key="token",
                    partition_by="month")
    partials = LogTable(spark, store_root, "session_buckets", spark.createDataFrame(
        [], "token string, bucket long, first_at timestamp_ntz, last_at timestamp_ntz, n long"), key="token")
    lifetimes = LogTable(spark, store_root, "session_lifetimes", spark.createDataFrame(
        [], "token string, login_at timestamp_ntz, last_at timestamp_ntz, accepted long, expires_at timestamp_ntz"),
        key="token")

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs = (batch.where(F.col("at").isNotNull() & F.col("token").isNotNull())
                 .select("token", "at", F.trunc(F.to_date("at"), "month").alias("month")).distinct())
        known = seen.state(batch_id)
        fresh = pairs.join(known.join(pairs.select("month").distinct(), "month", "left_semi"),
                           ["token", "at", "month"], "left_anti").cache()
        seen.append(batch_id, fresh)
        partials.append(batch_id, activity_buckets(fresh).withColumn("n", F.col("n").cast("long")))
        touched = fresh.select("token").distinct()
        buckets = (partials.state(batch_id + 1).join(touched, "token", "left_semi")
                   .groupBy("token", "bucket")
                   .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                        F.sum("n").cast("long").alias("n")))
        lifetimes.append(batch_id, lifetimes_from_buckets(buckets))
        fresh.unpersist()

    run_available(file_stream(spark, source, "activity", max_files), handle, checkpoint, "session_lifetimes")
    return current_lifetimes(lifetimes)


def current_lifetimes(lifetimes: LogTable) -> DataFrame:
    """Per token, the lifetime written by the latest batch that touched it."""
    entries = lifetimes.entries()
    if entries is None:
        return lifetimes.base
    latest = entries.groupBy("token").agg(F.max_by(F.struct(*lifetimes.base.columns), "batch").alias("r"))
    return latest.select("r.*")
