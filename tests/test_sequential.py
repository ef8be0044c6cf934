"""Order-dependent intake rules against plain sequential models over whole request logs."""

import pytest

from clinicforge.plans import intake
from tests.conftest import data_root
from tests.helpers import duck, rows_of
from tests import sequential_models as model


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_registration_matches_sequential_model(spark, sf):
    root = data_root(sf)
    con = duck(root)
    want = model.register_patients(rows_of(con, "SELECT * FROM requests"), rows_of(con, "SELECT * FROM patients"),
                                   rows_of(con, "SELECT * FROM users"))
    got = {r["request_id"]: (r["accepted"], r["reason"], r["anketa_number"])
           for r in intake.register_patients(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_bookings_match_sequential_model(spark, sf):
    root = data_root(sf)
    con = duck(root)
    want = model.book_appointments(rows_of(con, "SELECT * FROM requests"), rows_of(con, "SELECT * FROM appointments"),
                                   rows_of(con, "SELECT * FROM users"))
    got = {}
    for r in intake.book_appointments(spark, root).collect():
        accepted, reason, doctors = got.get(r["request_id"], (r["accepted"], r["reason"], []))
        if r["doctor"] is not None:
            doctors = sorted(doctors + [r["doctor"]])
        got[r["request_id"]] = (accepted, reason, doctors)
    assert got == {k: (ok, reason, sorted(doctors)) for k, (ok, reason, doctors) in want.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_row_wise_intake_matches_models(spark, sf):
    root = data_root(sf)
    con = duck(root)
    requests = rows_of(con, "SELECT * FROM requests")
    users = rows_of(con, "SELECT * FROM users")
    patients = rows_of(con, "SELECT * FROM patients")
    want = model.issue_holters(requests, users)
    got = {r["request_id"]: (r["accepted"], r["reason"], r["return_at"])
           for r in intake.issue_holters(spark, root).collect()}
    assert got == want
    want = model.order_services(requests, users)
    got = {}
    for r in intake.order_services(spark, root).collect():
        accepted, reason, lines = got.get(r["request_id"], (r["accepted"], r["reason"], []))
        if r["line_no"] is not None:
            lines = sorted(lines + [(r["line_no"], r["service_name"], r["doctor"], r["price"])])
        got[r["request_id"]] = (accepted, reason, lines)
    assert got == want
    want = model.write_doctor_notes(requests, patients, users)
    got = {r["request_id"]: (r["accepted"], r["reason"], r["doctor"], r["note_type"])
           for r in intake.write_doctor_notes(spark, root).collect()}
    assert got == want
    want = model.create_users(requests, users)
    got = {r["request_id"]: (r["accepted"], r["reason"], r["role"]) for r in intake.create_users(spark, root).collect()}
    assert got == want
    tables = {n: rows_of(con, f"SELECT * FROM {n}")
              for n in ["patients", "appointments", "holters", "service_orders", "users"]}
    want = model.apply_deletions(requests, users, tables, rows_of(con, "SELECT * FROM doctor_notes"))
    got = {r["request_id"]: (r["deleted"], r["reason"]) for r in intake.apply_deletions(spark, root).collect()}
    assert got == want
