"""Interleaving of sources so that every stretch of the corpus has the target weights.

Documents of a source are cut into blocks. With weight w, block j may start at slot (j - 1) / w
and must have started by slot j / w; each slot goes to the waiting block with the earliest
deadline. No source is then ever a whole block ahead of or behind its share. The order is worked
out for one cycle of slots, which is as long as the corpus, so that rounding the weights to whole
slots moves no source by a block either. Blocks grow when a corpus has more than a cycle can hold.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.functions.sequence import row_positions

#: Slots of one cycle, at least and at most.
CYCLE, MOST_SLOTS = 1000, 1 << 20
#: Documents of one block, at least.
BLOCK_ROWS = 16


def slot_shares(weights: Mapping[str | None, float], cycle: int = CYCLE) -> dict[str | None, int]:
    """Whole slots for each source by largest remainder, one at least, that add up to the cycle (longer if there are more sources)."""
    order = sorted(weights, key=lambda s: (s is None, s or ""))
    if any(not weights[s] > 0 for s in order):
        raise ValueError("weights must be above zero")
    cycle, total = max(cycle, 2 * len(order)), sum(weights.values())
    exact = {s: cycle * weights[s] / total for s in order}
    shares = {s: max(1, int(exact[s])) for s in order}
    while (left := cycle - sum(shares.values())) > 0:
        for s in sorted(order, key=lambda s: shares[s] - exact[s])[:left]:
            shares[s] += 1
    for _ in range(-left):  # sources that would get none take theirs from those with most above their weight
        shares[max((s for s in order if shares[s] > 1), key=lambda s: shares[s] - exact[s])] -= 1
    return shares


def cycle_slots(shares: Mapping[str | None, int]) -> dict[str | None, list[int]]:
    """The slots of each source's blocks within one cycle, by earliest deadline among the released blocks."""
    cycle = sum(shares.values())
    slots: dict[str | None, list[int]] = {s: [] for s in shares}
    sources = list(shares.items())
    waiting, released = [(0, k) for k in range(len(sources))], []
    for now in range(cycle):
        while waiting and waiting[0][0] <= now:
            k = heappop(waiting)[1]
            s, n = sources[k]
            heappush(released, (-(-(len(slots[s]) + 1) * cycle // n), k))
        k = heappop(released)[1]
        s, n = sources[k]
        slots[s].append(now)
        if len(slots[s]) < n:
            heappush(waiting, (len(slots[s]) * cycle // n, k))
    return slots


def cycle_size(rows: Mapping[str | None, int], weights: Mapping[str | None, float], block_rows: int = BLOCK_ROWS) -> tuple[int, int]:
    """(slots of a cycle, documents of a block) for sources of so many rows.

    The cycle lasts until the last source has run out. If that takes more than ``MOST_SLOTS``, it still
    lasts until the first one has: by then no more slots have passed than there are blocks.
    """
    block_rows = max(block_rows, -(-sum(rows.values()) // MOST_SLOTS))
    total = sum(weights.values())
    slots = max((-(-n // block_rows) * total / weights[s] for s, n in rows.items() if weights.get(s, 0) > 0), default=0)
    return int(min(max(slots + 1, CYCLE), MOST_SLOTS)), block_rows


def source_rows(docs: DataFrame, source: str = "source") -> dict[str | None, int]:
    """Rows of each source."""
    return {r[0]: r["count"] for r in docs.groupBy(docs[source].alias("_source")).count().collect()}


def tempered_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5) -> dict[str | None, float]:
    """Weights that grow slower than the sources: rows to the power ``exponent``. One number for each source."""
    return {s: float(n) ** exponent for s, n in source_rows(docs, source).items()}


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float], source: str = "source", key: str = "doc_id",
                block_rows: int = BLOCK_ROWS, slot: str = "mix_slot") -> DataFrame:
    """All rows in mixed order, with the slot of their block; a column of that name is replaced.

    Within a source the order is that of a hash of the key. Every row stays, repeated ones too:
    when a source has no blocks left its slots stay empty, and the others go on in their proportions. A
    null source is a source of its own. Every source of the table needs a weight; a missing one raises.
    Blocks have ``block_rows`` documents, or more in a corpus too large for that.
    """
    length, block_rows = cycle_size(source_rows(docs, source), weights, block_rows)
    shares = slot_shares(weights, length) if weights else {}
    slots = cycle_slots(shares)
    cycle = sum(shares.values())
    # MOST_SLOTS numbers at most, whatever the size of the corpus.
    plan = docs.sparkSession.createDataFrame([(s, shares[s], slots[s]) for s in shares], "_of string, _share long, _slots array<long>")
    # Never null, so that counting the places deals the rows out only once.
    own = F.coalesce(F.concat(F.lit("="), docs[source].cast("string")), F.lit(""))
    kept = [c for c in docs.columns if c != slot]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"), docs[key].alias("key"), F.xxhash64(F.lit(1), docs[key]).alias("hash"),
                       docs[source].alias("source"), own.alias("own"))
    placed = row_positions(rows, ["own"], [F.col("hash"), F.col("key")], F.shiftright("hash", 52), out="place")
    block = F.floor((F.col("place") - 1) / block_rows)
    joined = placed.join(F.broadcast(plan), placed["source"].eqNullSafe(plan["_of"]), "left")
    at = F.when(F.col("_share").isNull(), F.raise_error(F.concat(F.lit("no weight for source "), F.coalesce(F.col("source"), F.lit("null"))))).otherwise(
        F.floor(block / F.col("_share")) * cycle + F.element_at("_slots", (block % F.greatest("_share", F.lit(1)) + 1).cast("int")))
    mixed = joined.select("row", "place", at.cast("long").alias("slot")).orderBy("slot", "place")
    return mixed.select(*[F.col("row")[c].alias(c) for c in kept], F.col("slot").alias(slot))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in an order that mixes their sources, large ones held back to the root of their size."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix_sources(docs, tempered_weights(docs))
