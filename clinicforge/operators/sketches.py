"""Approximate panels over very large histories: distinct counts, quantiles, frequent items.

All three are single aggregation passes with map-side partial aggregates:
HyperLogLog++ sketches for distinct counts, Greenwald-Khanna summaries for
quantiles and partial counts for frequent names. None holds a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_patients_per_doctor(services: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patient numbers per doctor value (NULL its own group).

    ``rsd`` 0.01 keeps the typical relative error near 1%; small groups are
    counted exactly by the sparse sketch.
    """
    return services.groupBy("doctor").agg(
        F.approx_count_distinct("anketa_number", rsd).cast("long").alias("patients"))


def service_price_quantiles(services: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile price per category, and the exact line count.

    The returned prices are values from the data whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (services.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", F.col("lines").cast("long"), F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def top_services(services: DataFrame, share: float = 0.01) -> DataFrame:
    """Service names holding at least ``share`` of all lines, with their line counts.

    Counts per name are partial-aggregated in every task, so the result is
    exact at the cost of one small shuffle (one row per name and task); the
    total is a one-row aggregate joined back.
    """
    counts = services.groupBy("service_name").agg(F.count(F.lit(1)).alias("est_lines"))
    total = services.agg(F.count(F.lit(1)).alias("_n"))
    return (counts.crossJoin(total).where(F.col("est_lines") >= F.col("_n") * F.lit(share))
            .select("service_name", F.col("est_lines").cast("long")))
