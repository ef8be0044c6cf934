"""Documents, access and integrity jobs compared with DuckDB SQL and hand-made cases."""

import datetime as dt
import json
import math

import pytest

from clinicforge.operators import access, documents, integrity
from clinicforge.plans import views
from clinicforge.schemas import TABLE_SCHEMAS
from tests.helpers import duck


def test_session_idle_rule(spark):
    t = lambda h, m: dt.datetime(2024, 1, 17, h, m)
    rows = [("a", t(10, 0), "/"), ("a", t(10, 14), "/"), ("a", t(10, 14), "/"), ("a", t(10, 29), "/"),
            ("a", t(10, 30), "/"), ("b", t(9, 0), "/")]
    out = {r["token"]: r for r in access.session_lifetimes(
        spark.createDataFrame(rows, TABLE_SCHEMAS["activity"])).collect()}
    assert out["a"]["accepted"] == 2 and out["a"]["last_at"] == t(10, 14)
    assert out["a"]["expires_at"] == t(10, 29)
    assert out["b"]["accepted"] == 1


def test_note_escaping_and_deleted_patient(spark):
    now = dt.datetime(2024, 1, 17, 9, 30, 45)
    notes = spark.createDataFrame([(1, "T-000009", "Dr", "diagnosis", None, "a<b", "x & 'y'", None, 1, now, now)],
                                  TABLE_SCHEMAS["doctor_notes"])
    people = spark.createDataFrame([], TABLE_SCHEMAS["patients"])
    doctors = spark.createDataFrame([(1, "Dr", "", 1)], TABLE_SCHEMAS["doctors"])
    row = documents.note_documents(notes, people, doctors).collect()[0]
    assert row["display_name"] == "T-000009" and row["diagnosis"] == "a&lt;b"
    assert row["third_body"] == "x &amp; &#x27;y&#x27;" and row["specialty"] == "doctor"
    assert row["written"] == "2024-01-17 09:30" and row["complaints"] == ""


def test_sketches_within_bounds(spark, sf01):
    con = duck(sf01)
    exact = dict(con.execute("SELECT doctor, count(DISTINCT anketa_number) FROM service_orders GROUP BY ALL").fetchall())
    got = {r["doctor"]: r["patients"] for r in views.approx_patients_per_doctor(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v
    prices = {}
    for cat, price in con.execute("SELECT category, price FROM service_orders").fetchall():
        prices.setdefault(cat, []).append(price)
    for r in views.service_price_quantiles(spark, sf01).collect():
        values = sorted(prices[r["category"]])
        n = len(values)
        assert r["lines"] == n
        for q, got_v in [(0.5, r["p50"]), (0.9, r["p90"])]:
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == got_v]
            assert ranks and min(abs(x - rank) for x in ranks) <= max(1, 0.01 * n)
    n = con.execute("SELECT count(*) FROM service_orders").fetchone()[0]
    counts = dict(con.execute("SELECT service_name, count(*) FROM service_orders GROUP BY ALL").fetchall())
    top = {r["service_name"]: r["est_lines"] for r in views.top_services_sketch(spark, sf01).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(top)
    assert all(counts[k] >= 0.009 * n and abs(counts[k] - v) <= 0.001 * n for k, v in top.items())


def test_check_constraints_clean_and_dirty(spark, sf01):
    rows = views.check_constraints(spark, sf01).collect()
    assert all(r["rule"] for r in rows)
    users = spark.createDataFrame([(1, "u", "h", "boss", None, None, 1, dt.datetime(2024, 1, 1)),
                                   (1, "u", "h", "staff", None, None, 1, dt.datetime(2024, 1, 1))],
                                  TABLE_SCHEMAS["users"])
    empty = {n: spark.createDataFrame([], TABLE_SCHEMAS[n]) for n in
             ["patients", "appointments", "holters", "service_orders", "doctors", "doctor_notes", "sessions"]}
    out = {(r["rule"], r["row_key"]) for r in integrity.check_constraints({**empty, "users": users}).collect()}
    assert ("pk", "1") in out and ("unique_username", "1") in out and ("role", "1") in out


def test_scope_rows_by_role(spark, sf01):
    from clinicforge.sources.tables import read_table
    people = read_table(spark, sf01, "patients")
    total = people.count()
    terrace = people.where("branch = 'Terrace'").count()
    assert access.scope_rows(people, "admin", None).count() == total
    assert access.scope_rows(people, "manager", None, "Terrace").count() == terrace
    assert access.scope_rows(people, "manager", None, "Harbor").count() == total
    assert access.scope_rows(people, "staff", "Terrace", "Northgate").count() == terrace
    assert access.scope_rows(people, "doctor", None).count() == total
    assert access.scope_rows(people, "doctor", None, strict=True).count() == 0


def test_wall_clock_times_whatever_the_session_zone(spark):
    # The clocks of this zone go from 02:00 to 03:00 on that day.
    at = lambda h, m: dt.datetime(2024, 3, 10, h, m)
    activity = spark.createDataFrame([("a", at(2, 10), "/"), ("a", at(3, 12), "/")], TABLE_SCHEMAS["activity"])
    notes = spark.createDataFrame([(1, "T-1", "Dr", "diagnosis", None, None, None, None, 1, at(2, 10), at(2, 10))], TABLE_SCHEMAS["doctor_notes"])
    empty = [spark.createDataFrame([], TABLE_SCHEMAS[n]) for n in ("patients", "doctors")]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert access.session_lifetimes(activity).select("accepted").collect() == [(1,)]
        assert documents.note_documents(notes, *empty).select("written").collect() == [("2024-03-10 02:10",)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _log(spark, entity, bodies):
    now = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, 1, now, entity, json.dumps(b)) for i, b in enumerate(bodies, 1)], TABLE_SCHEMAS["requests"])


def test_role_changes(spark):
    # Made-up accounts and changes.
    now = dt.datetime(2024, 1, 1)
    users = spark.createDataFrame([(1, "ann", "h", "staff", "Terrace", None, 1, now), (2, "bo", "h", "doctor", None, "Dr Bo", 1, now),
                                   (3, "cy", "h", "manager", None, "Dr Cy", 0, now), (4, "di", "h", "staff", "Northgate", None, 1, now)],
                                  TABLE_SCHEMAS["users"])
    log = _log(spark, "role_change", [{"username": "ann", "role": "doctor"}, {"username": "ann", "role": "manager"}, {"username": "bo", "role": "staff"},
                                      {"username": "cy", "role": "doctor"}, {"username": "di", "role": "boss"}, {"username": "nobody", "role": "admin"}])
    got = access.apply_role_changes(log, users).select("username", "role", "branch", "doctor_name", "active").orderBy("id").collect()
    assert [tuple(r) for r in got] == [("ann", "manager", None, None, 1), ("bo", "staff", None, None, 1), ("cy", "doctor", None, "Dr Cy", 0),
                                       ("di", "staff", "Northgate", None, 1)]


def test_revoked_sessions(spark):
    # Made-up tokens.
    now = dt.datetime(2024, 1, 1)
    sessions = spark.createDataFrame([(t, u, now) for t, u in [("a1", 1), ("a2", 1), ("b1", 2), ("b2", 2), ("c1", 3), ("c2", 3), ("d1", 4)]],
                                     TABLE_SCHEMAS["sessions"])
    log = _log(spark, "revoke", [{"token": "a1"}, {"user_id": 2, "scope": "all"}, {"user_id": 3, "scope": "others", "token": "c2"},
                                 {"user_id": 4, "scope": "some"}, {"scope": "all"}])
    assert {r.token for r in access.revoke_sessions(log, sessions).collect()} == {"a2", "c2", "d1"}
