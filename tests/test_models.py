"""Identity clusters against a recursive SQL walk and hand-made links; no-show model on held-out rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from clinicforge.operators import identity, risk
from clinicforge.plans import reports
from clinicforge.schemas import TABLE_SCHEMAS
from clinicforge.sources.tables import read_table
from tests.conftest import data_root
from tests.helpers import assert_same

NOW = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clusters_match_recursive_walk(spark, sf):
    root = data_root(sf)
    assert_same(reports.patient_identity_clusters(spark, root), identity.PATIENT_IDENTITY_CLUSTERS_SQL, root)


def test_clusters_follow_links_transitively(spark):
    # Made-up registrations: 1-2 share a phone (spacing differs), 2-3 a passport,
    # 3-4 an email in different case; 5 has a too-short phone; 6 an empty passport.
    rows = [(1, "+999 11 222333", None, None), (2, "99911222333", "AB1", None), (3, None, "AB1", "X@Y.org"),
            (4, None, None, "x@y.ORG"), (5, "12345", None, None), (6, "12345", "", "")]
    full = [(i, f"T-{i}", dt.date(2024, 1, 1), "Terrace", "F", "L", None, None, passport, phone, email,
             None, None, None, NOW, NOW) for i, phone, passport, email in rows]
    patients = spark.createDataFrame(full, TABLE_SCHEMAS["patients"])
    out = {r["patient_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.identity_clusters(patients).collect()}
    assert out[1] == out[2] == out[3] == out[4] == (1, 4)
    assert out[5] == (5, 1) and out[6] == (6, 1)


def test_no_show_model_holds_out(spark, sf01):
    appointments = read_table(spark, sf01, "appointments")
    services = read_table(spark, sf01, "service_orders")
    feats = risk.appointment_features(appointments, services, dt.date(2024, 1, 17))
    labelled = feats.where(F.col("label").isNotNull())
    train = labelled.where(F.pmod(F.xxhash64("id"), F.lit(5)) != 0)
    held = labelled.where(F.pmod(F.xxhash64("id"), F.lit(5)) == 0)
    model = risk.fit_no_show_model(train)
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(held).select("label", vector_to_array("probability")[1].alias("p")).collect()
    rate = sum(r["label"] for r in train.select("label").collect()) / train.count()
    n = len(scored)
    mean_p = sum(r["p"] for r in scored) / n
    observed = sum(r["label"] for r in scored) / n
    assert abs(mean_p - observed) < 0.05

    def loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r["p"], r["label"]) for r in scored) / n
    constant_loss = sum(loss(rate, r["label"]) for r in scored) / n
    assert model_loss <= constant_loss * 1.02
    out = reports.no_show_risk(spark, sf01).collect()
    assert out and all(0.0 <= r["risk"] <= 1.0 for r in out)


def test_history_has_only_earlier_appointments(spark):
    # Made-up appointments of one patient, and a walk-in.
    rows = [(i, dt.date(2023, month, 5), "10:00", "Terrace", "Dr", number, None, None, None, status, None, NOW, NOW)
            for i, month, number, status in [(1, 1, "T-1", "no_show"), (2, 2, "T-1", "arrived"), (3, 2, "T-1", "no_show"), (4, 9, "T-1", "cancelled"),
                                             (5, 11, "T-1", "scheduled"), (6, 3, "", "no_show")]]
    appointments = spark.createDataFrame(rows, TABLE_SCHEMAS["appointments"])
    services = spark.createDataFrame([], TABLE_SCHEMAS["service_orders"])
    got = {r.id: (r.prior_visits, r.prior_no_shows) for r in risk.appointment_features(appointments, services, dt.date(2023, 10, 1)).collect()}
    assert got == {1: (0, 0), 2: (1, 1), 3: (2, 1), 4: (3, 2), 5: (3, 2), 6: (0, 0)}
