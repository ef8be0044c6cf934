"""The tree over all records against one built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clinicforge.llm.manifest import FAN, build_manifest, leaves, record_digest, verify


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """Root of a list of digests, and the siblings of each one from its run upwards."""
    steps, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + FAN, len(nodes))) for k in range(0, len(nodes), FAN)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    steps[i].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        nodes, below = [digest(nodes[run[0]:run[-1] + 1]) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], steps


def test_proofs_by_a_plain_tree(spark):
    # Made-up records; "other" is what was received instead of the text, for a few of them.
    rows = [(i * 37 - 900, ("a", "b", None, "é", "", "z")[0 if i % 3 else i % 6], None if i % 50 == 7 else f"text é {i}", i % 11 == 0) for i in range(700)]
    rows += [(None, "a", "no key", False), (5, "alone", "", False)]
    table = spark.createDataFrame(rows, "id long, source string, text string, changed boolean")
    leaf = record_digest(F.col("id"), F.col("source"), F.col("text"))
    received = F.when(F.col("changed"), record_digest(F.col("id"), F.col("source"), F.concat("text", F.lit("?")))).otherwise(leaf)
    records = leaves(table.union(table.limit(9)), F.col("id"), F.col("source"), leaf=leaf, received=received)
    got = verify(build_manifest(records), records).collect()
    assert len(got) == len(rows) + 9

    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([digest(map(field, r[:3])) for r in groups[s]]) for s in names]
    root, tops = tree([t[0] for t in trees])
    want = {}
    for s, (subroot, steps), top in zip(names, trees, tops):
        for r, own in zip(groups[s], steps):
            folded = digest(map(field, (r[0], r[1], r[2] and r[2] + "?"))) if r[3] else digest(map(field, r[:3]))
            for before, after in own + top:
                folded = digest([before, folded, after])
            siblings = [x + y for x, y in own + top]
            want[r[0], r[1]] = (digest(map(field, r[:3])), subroot, root, digest(siblings), folded, folded == root)
    sources = {r[0]: r[1] for r in rows}
    for r in got:
        assert tuple(r)[1:] == want[r.key, sources[r.key]]
    assert 0 < sum(not r.verified for r in got) < len(rows) // 8


def test_unknown_differing_and_missing_records(spark):
    table = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (2, "a", "x")], "id long, source string, text string")

    def of(rows):
        leaf = record_digest(F.col("id"), F.col("text"))
        return leaves(rows, F.col("id"), F.col("source"), leaf=leaf, received=leaf)

    made = build_manifest(of(table))
    assert sorted((r.key, r.verified) for r in verify(made, of(table)).collect()) == [(1, False), (1, True), (2, True)]
    strange = spark.createDataFrame([(3, "a", "x"), (1, "b", "x")], table.schema)
    assert [r.verified for r in verify(made, of(strange)).collect()] == [False, False]
    none = build_manifest(of(table.limit(0)))
    assert none.root is None and verify(none, of(table.limit(0))).isEmpty()


@pytest.mark.parametrize("value, text", [(None, "-"), ("", "0:"), ("é", "2:é"), (12, "2:12")])
def test_fields_are_told_apart(spark, value, text):
    got = spark.range(1).select(record_digest(F.lit(value).cast("string"), F.lit("a"))).collect()[0][0]
    assert got == digest([text, "1:a"])
