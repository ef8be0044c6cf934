"""Running totals and row positions that stay parallel on hot groups.

A window over a whole group puts the group in one task. These helpers cut
each group into chunks of a monotone chunk key, compute running values inside
each chunk, and add the totals of earlier chunks from a small per-chunk table.
No task ever holds more than one chunk of one group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicforge.session import stored


def prefix_scan(df: DataFrame, keys: list[str], order: list[Column], chunk: Column,
                sums: dict[str, Column] | None = None,
                maxes: dict[str, Column] | None = None, before: bool = False) -> DataFrame:
    """Add running sums and maxima within ``keys`` in ``order``: up to each row, or only over those ``before`` it.

    ``chunk`` must never decrease along ``order`` (for example
    ``floor(request_id / 2**20)`` for rows ordered by request id). Chunk
    totals are taken from the rows with their chunk-local running values, so the
    input is shuffled once and both branches reuse that exchange.
    """
    sums = sums or {}
    maxes = maxes or {}
    names = list(sums) + list(maxes)
    base = df.select("*", chunk.alias("_chunk"),
                     *[expr.alias(f"_v_{n}") for n, expr in {**sums, **maxes}.items()])
    local_w = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow))
    local = base.select("*", *[F.sum(f"_v_{n}").over(local_w).alias(f"_l_{n}") for n in sums],
                        *[F.max(f"_v_{n}").over(local_w).alias(f"_l_{n}") for n in maxes])
    totals = local.groupBy(*keys, "_chunk").agg(
        *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums],
        *[F.max(f"_v_{n}").alias(f"_t_{n}") for n in maxes])
    prev_w = (Window.partitionBy(*keys).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    prev = totals.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_chunk").alias("_k_chunk"),
        *[F.coalesce(F.sum(f"_t_{n}").over(prev_w), F.lit(0)).alias(f"_p_{n}") for n in sums],
        *[F.max(f"_t_{n}").over(prev_w).alias(f"_p_{n}") for n in maxes])
    # Plain equality, where no key is null, lets the join use the window's partitions.
    nullable = {f.name for f in local.schema if f.nullable}
    cond = reduce(lambda a, b: a & b,
                  [local[k].eqNullSafe(prev[f"_k_{k}"]) if k in nullable else local[k] == prev[f"_k_{k}"] for k in keys],
                  local["_chunk"] == prev["_k_chunk"])
    joined = local.join(prev, cond, "inner")
    out = [F.col(c) for c in df.columns]
    out += [(F.col(f"_p_{n}") + F.coalesce(f"_l_{n}", F.lit(0))).alias(n) for n in sums]
    out += [F.greatest(F.col(f"_p_{n}"), F.col(f"_l_{n}")).alias(n) for n in maxes]
    return joined.select(*out)


def row_positions(df: DataFrame, keys: list[str], order: list[Column], chunk: Column,
                  out: str = "position") -> DataFrame:
    """Dense 1-based position of each row within ``keys`` in ``order`` (``order`` must be total)."""
    return prefix_scan(df, keys, order, chunk, sums={out: F.lit(1).cast("long")})


REQUEST_CHUNK = 1 << 20


def request_chunk(col: Column) -> Column:
    """Chunk key for rows ordered by an arrival number such as ``request_id``."""
    return F.floor(col / F.lit(REQUEST_CHUNK))


def assign_ids(df: DataFrame, order: list[Column], chunk: Column, start_after: Column,
               out: str = "id") -> DataFrame:
    """Give rows increasing ids ``start_after + 1, + 2, ...`` in ``order``.

    ``start_after`` is a one-value column expression such as a scalar
    subquery result joined in; rows keep their other columns.
    """
    numbered = row_positions(df, [], order, chunk, out="_row_position")
    return numbered.withColumn(out, (start_after + F.col("_row_position")).cast("long")).drop("_row_position")


def even_chunks(df: DataFrame, order: list[Column], out: str = "cut") -> DataFrame:
    """The rows, stored in ``order``, with a chunk number that rises along it.

    Chunks are range partitions, so they hold about as many rows each whatever the values are.
    The number serves ``prefix_scan`` and ``row_positions`` where no column gives even chunks.
    """
    return stored(df.orderBy(*order).withColumn(out, F.spark_partition_id()), "sorted")
