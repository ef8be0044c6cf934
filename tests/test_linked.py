"""Logs of requests that build on one another, against a plain model that applies one request at a time."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clinicforge.operators import linked
from clinicforge.schemas import TABLE_SCHEMAS
from clinicforge.sources.tables import read_table
from clinicforge.streaming.intake import TABLES as STORED, commit_requests, current_table, row_changes
from tests import sequential_models as model
from tests.conftest import data_root
from tests.helpers import duck, rows_of

TABLES = ["patients", "appointments", "holters", "service_orders", "doctor_notes", "users"]
NOW = dt.datetime(2024, 1, 10, 9)


def _base(spark, root):
    return {n: read_table(spark, root, n, missing_ok=(n == "audit_log")) for n in STORED}


def _applied(spark, store):
    return {tuple(r) for r in row_changes(spark, store).collect()}


@pytest.mark.parametrize("sf, cuts", [("sf0.01", []), ("odd", [0.2, 0.21, 0.8])])
def test_a_whole_log_in_any_batches(spark, scratch, sf, cuts):
    root = data_root(sf)
    con, base = duck(root), _base(spark, root)
    want, changes = model.apply_log(rows_of(con, "SELECT * FROM linked_requests"), {n: rows_of(con, f"SELECT * FROM {n}") for n in TABLES})
    log = read_table(spark, root, "linked_requests")
    low, high = log.agg(F.min("request_id"), F.max("request_id")).first()
    bounds = [low, *[int(low + c * (high - low)) for c in cuts], high + 1]
    for start, end in zip(bounds, bounds[1:]):
        out = commit_requests(spark, log.where((F.col("request_id") >= start) & (F.col("request_id") < end)), base, scratch)
    assert {r.request_id: (r.entity, r.accepted, r.reason) for r in out.collect()} == want
    assert _applied(spark, scratch) == changes
    for name in ("patients", "sessions"):
        now = current_table(spark, scratch, name, base[name])
        if name == "patients":
            assert now.count() == base[name].count() + sum((t == name) * (1 if c == "added" else -1) for t, _, c, _ in changes)
        else:
            gone = [i for t, i, c, _ in changes if t == "users" and c == "removed"]
            assert now.where(F.col("user_id").isin(gone)).isEmpty()


def _log(spark, *requests):
    """Made-up requests by account and entity, a minute apart."""
    rows = [(i, user, NOW + dt.timedelta(minutes=i), entity, json.dumps(body)) for i, (user, entity, body) in enumerate(requests, 1)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["requests"])


def _register(spark, **tables):
    """Empty tables but for an admin and what is given."""
    rows = {"users": [(1, "admin", "", "admin", None, None, 1, NOW)], **tables}
    return {n: spark.createDataFrame(rows.get(n, []), TABLE_SCHEMAS[n]) for n in STORED}


def _patient(**fields):
    return 1, "patient", {"branch": "Terrace", "visit_date": "2024-01-10", "first_name": "A", "last_name": "B", **fields}


def _stored_patient(key, number, branch):
    return (key, number, NOW.date(), branch, "A", "B", *[None] * 8, NOW, NOW)


def test_chain_of_made_up_requests(spark, scratch):
    booking = {"appointment_date": "2024-01-10", "appointment_time": "09:00", "branch": "Terrace"}
    log = _log(spark, _patient(), (1, "user", {"username": "doc", "role": "doctor", "doctor_name": "D"}),
               (2, "note", {"anketa_number": "T-000001", "diagnosis": "x"}), (1, "delete", {"entity": "users", "entity_id": 2}),
               (1, "delete", {"entity": "patients", "entity_id": 1}), (2, "note", {"anketa_number": "T-000001", "diagnosis": "x"}), _patient(),
               (1, "appointment", {**booking, "doctors": ["D", "E"]}), (1, "appointment", {**booking, "doctor": "E"}),
               (1, "delete", {"entity": "appointments", "entity_id": 2}), (1, "appointment", {**booking, "doctor": "E"}),
               (1, "user", {"username": "new", "role": "admin"}), (3, "delete", {"entity": "users", "entity_id": 1}), _patient())
    out = {r.request_id: r.reason for r in commit_requests(spark, log, _register(spark), scratch).collect()}
    refused = {4: "authored_notes", 6: "unknown_patient", 9: "conflict", 14: "forbidden"}
    assert out == {i: refused.get(i) for i in range(1, 15)}
    assert sorted(i for t, i, c, _ in _applied(spark, scratch) if t == "appointments" and c == "added") == [1, 2, 3]
    assert [r.anketa_number for r in current_table(spark, scratch, "patients", _register(spark)["patients"]).collect()] == ["T-000001"]


def test_a_number_that_another_branch_holds_does_not_count(spark):
    tables = _register(spark, patients=[_stored_patient(5, "T-000007", "Northgate"), _stored_patient(6, "T-000005", "Terrace")])
    log = _log(spark, _patient(), _patient(), _patient(), _patient(anketa_number="x9"), _patient(), _patient(branch="Northgate"))
    result = linked.register_patients(log, tables["patients"], tables["users"])
    assert [(r.reason, r.anketa_number, r.id) for r in result.outcomes.orderBy("request_id").collect()] == [
        (None, "T-000006", 7), ("number_taken", None, None), ("number_taken", None, None), (None, "x9", 8), (None, "T-000010", 9), (None, "N-000008", 10)]
    assert result.rows.count() == 4 == result.audit.count()


def test_very_long_numbers_and_a_log_without_requests(spark):
    tables = _register(spark, patients=[_stored_patient(1, "99999999999999999999", "Terrace")])
    result = linked.register_patients(_log(spark, _patient()), tables["patients"], tables["users"])
    assert result.outcomes.first().anketa_number == "T-100000000000000000000"
    none = linked.register_patients(_log(spark, _patient()).limit(0), tables["patients"], tables["users"])
    assert none.outcomes.isEmpty() and none.rows.isEmpty()


def test_slices_cover_the_log_in_order(spark, monkeypatch):
    monkeypatch.setattr(linked, "SLICE", 4)
    log = spark.createDataFrame([(i,) for i in [*range(9), 40, 41, 900]], "request_id long")
    slices = linked.log_slices(log)
    assert [sum(low <= r.request_id <= high for r in log.collect()) for low, high in slices] == [4, 4, 4]
