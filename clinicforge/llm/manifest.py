"""A Merkle tree over all records of a corpus, with a proof for every record.

Each group of records (such as a source) has a tree of its own, and their roots form one more.
Where a record stands in its tree follows from a bitmap of the keys of its group: words of 64
keys, empty ones left out, next to a directory of how many keys stand before each word. A rank
query is then one look-up and one count of bits, and the records themselves are never sorted.
Up to ``FAN`` neighbours meet in an array by slot and become one digest of the next level.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicforge.functions.sequence import even_chunks, prefix_scan, row_positions
from clinicforge.session import stored

FAN = 16
_STEPS = "array<struct<before:string,after:string>>"


@dataclass
class Manifest:
    """The root digest (None without records), where records stand, and the siblings of every run of leaves."""
    root: str | None
    directory: DataFrame
    runs: DataFrame


def record_digest(*fields: Column) -> Column:
    """SHA-256 over the fields: ``-`` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def leaves(rows: DataFrame, key: Column, group: Column, **digests: Column) -> DataFrame:
    """Whole-number key, group and the given digests of every row. A null key stands before all others."""
    return rows.select(F.coalesce(key.cast("long"), F.lit(-(1 << 63))).alias("at"),
                       F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("tree"),
                       key.alias("key"), *[d.alias(name) for name, d in digests.items()])


def _directory(records: DataFrame) -> DataFrame:
    """(tree, word, bits, before, n): the keys of a tree as a bitmap, the keys before each word, and all of them."""
    bit = F.expr("shiftleft(1L, cast(at & 63 AS int))")
    words = records.groupBy("tree", F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    cut = even_chunks(words.withColumn("held", F.bit_count("bits").cast("long")), [F.col("tree"), F.col("word")])
    counted = prefix_scan(cut, ["tree"], [F.col("word")], F.col("cut"), sums={"upto": F.col("held")})
    totals = cut.groupBy("tree").agg(F.sum("held").alias("n"))
    return stored(counted.join(totals, "tree").select("tree", "word", "bits", (F.col("upto") - F.col("held")).alias("before"), "n"), "directory")


def _placed(records: DataFrame, directory: DataFrame) -> DataFrame:
    """Every record with its place in its tree, from 0, and the size of the tree; both null where the key is unknown."""
    found = records.withColumn("word", F.shiftright("at", 6)).join(directory, ["tree", "word"], "left")
    lower = F.expr("bit_count(bits & ~shiftleft(-1L, cast(at & 63 AS int)))")
    known = F.expr("(shiftright(bits, cast(at & 63 AS int)) & 1) = 1")
    return found.withColumn("place", F.when(known, F.col("before") + lower)).drop("word", "bits", "before")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The runs of every level, from the leaves up: (tree, n, run, digests, digest).

    ``nodes`` has (tree, n, place, digest), n being the nodes of its tree. A node alone in its tree keeps its digest.
    """
    levels = []
    while True:
        # Equal rows fall together in the set; of different ones for a slot the least digest counts.
        runs = (nodes.groupBy("tree", "n", F.shiftright("place", 4).alias("run"))
                .agg(F.array_sort(F.collect_set(F.struct((F.col("place") % FAN).alias("slot"), "digest"))).alias("slots"))
                .withColumn("slots", F.expr("filter(slots, (x, i) -> i = 0 OR slots[greatest(i, 1) - 1].slot <> x.slot)"))
                .select("tree", "n", "run", F.col("slots.digest").alias("digests")))
        joined = F.array_join("digests", "")
        levels.append(stored(runs.withColumn("digest", F.when(F.col("n") == 1, joined).otherwise(F.sha2(joined, 256))), "level"))
        nodes = levels[-1].where(f"n > {FAN}").select("tree", F.ceil(F.col("n") / FAN).alias("n"), F.col("run").alias("place"), "digest")
        if nodes.isEmpty():
            return levels


def _step(slot: Column) -> Column:
    """What stands left and right of a slot of the run; nothing to do for a node alone in its tree."""
    side = F.struct(F.array_join(F.slice("digests", F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice("digests", slot + 2, F.lit(FAN)), "").alias("after"))
    return F.when(F.col("n") == 1, F.array().cast(_STEPS)).otherwise(F.array(side))


def _with_steps(levels: list[DataFrame]) -> DataFrame:
    """The runs of leaves, each with the steps from its digest up to the root of its tree."""
    runs = levels[-1].withColumn("steps", F.array().cast(_STEPS))
    for level in reversed(levels[:-1]):
        above = runs.select("tree", "n", "run", "digests", "steps", F.posexplode("digests").alias("slot", "_")).select(
            "tree", (F.col("run") * FAN + F.col("slot")).alias("run"), F.concat(_step(F.col("slot")), "steps").alias("steps"))
        runs = level.join(above, ["tree", "run"], "left").withColumn("steps", F.coalesce("steps", F.array().cast(_STEPS)))
    return runs


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of every tree's root."""
    return reduce(DataFrame.union, [level.where(f"n <= {FAN}").select("tree", "digest") for level in levels])


def build_manifest(records: DataFrame) -> Manifest:
    """The manifest of records as ``leaves`` gives them, with their digest in ``leaf``.

    Records stand in the order of their keys, and groups in that of their names, null first. Rows
    that repeat a record count once. Where rows of one key and group differ, the one of the least
    digest is in the tree and the others fail to verify. Without rows there is no root.
    """
    directory = _directory(records)
    levels = _levels(_placed(records.select("at", "tree", F.col("leaf").alias("digest")), directory))
    groups = even_chunks(_tops(levels), [F.col("tree")])
    count = groups.count()
    order = row_positions(groups, [], [F.col("tree")], F.col("cut")).select(
        F.lit("").alias("tree"), F.lit(count).cast("long").alias("n"), (F.col("position") - 1).alias("place"), "digest", F.col("tree").alias("of"))
    order = stored(order, "groups")
    upper = _levels(order.drop("of"))
    found = _tops(upper).collect()  # one row
    tops = (order.select("of", "place", F.col("digest").alias("subroot"))
            .join(_with_steps(upper).select("run", "n", "digests", F.col("steps").alias("higher")), F.shiftright("place", 4) == F.col("run"))
            .select(F.col("of").alias("tree"), "subroot", F.concat(_step((F.col("place") % FAN).cast("int")), "higher").alias("top")))
    runs = _with_steps(levels).join(tops, "tree").select("tree", "run", "n", "digests", "subroot", F.concat("steps", "top").alias("steps"))
    return Manifest(found[0].digest if found else None, directory, stored(runs, "runs"))


def verify(manifest: Manifest, records: DataFrame) -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified) of every record.

    ``records`` are as ``leaves`` gives them, with the digest on record in ``leaf`` and that of what was
    received in ``received``. The latter is folded with the siblings on record up to a root, which is
    the manifest's only if nothing has changed. ``proof_sha256`` is the digest of all siblings. Records
    whose key the manifest lacks are left with nulls and are not verified.
    """
    placed = _placed(records, manifest.directory.drop("n")).withColumn("run", F.shiftright("place", 4))
    found = (placed.join(manifest.runs, ["tree", "run"], "left")
             .withColumn("steps", F.concat(_step((F.col("place") % FAN).cast("int")), "steps")))
    folded = F.aggregate("steps", F.col("received"), lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    return (found.withColumn("folded_root", folded)
            .select("key", "leaf", "subroot", F.lit(manifest.root).cast("string").alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
                    "folded_root", F.coalesce(F.col("folded_root") == F.lit(manifest.root), F.lit(False)).alias("verified")))
