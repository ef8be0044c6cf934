"""Connected components against hand-made graphs."""

from clinicforge.functions.graph import component_labels
from clinicforge.operators.identity import identity_clusters


def labels(spark, pairs):
    edges = spark.createDataFrame(pairs, "a long, b long")
    return {r.node: r.component for r in component_labels(edges).collect()}


def test_long_chain_is_one_component(spark):
    n = 150
    order = [(i * 67) % n for i in range(n)]
    assert set(labels(spark, list(zip(order, order[1:]))).values()) == {0}


def test_loops_repeats_nulls_and_empty(spark):
    got = labels(spark, [(5, 5), (7, 9), (9, 7), (7, 9), (9, 8), (3, None)])
    assert got == {5: 5, 7: 7, 8: 7, 9: 7}
    assert labels(spark, []) == {}


def test_identity_follows_links_of_any_length(spark):
    rows = [(i, f"10{i // 2:06d}", f"P{(i + 1) // 2}", None) for i in range(40)] + [(99, "", "", "")]
    people = spark.createDataFrame(rows, "id long, phone string, passport string, email string")
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(people).collect()}
    assert got[99] == (99, 1)
    assert {got[i] for i in range(40)} == {(0, 40)}
