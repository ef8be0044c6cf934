"""Intake jobs on small made-up request logs with hand-derived outcomes."""

import datetime as dt
import json

from clinicforge.operators import intake, linked
from clinicforge.schemas import TABLE_SCHEMAS

NOW = dt.datetime(2024, 1, 10, 9, 0)


def _users(spark):
    # Made-up accounts for the tests.
    rows = [(1, "admin", "x", "admin", None, None, 1, NOW), (2, "staff.t", "x", "staff", "Terrace", None, 1, NOW),
            (3, "dr.a", "x", "doctor", None, "A", 1, NOW), (4, "dr.b", "x", "doctor", None, "", 1, NOW),
            (5, "old.staff", "x", "staff", "Terrace", None, 0, NOW)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["users"])


def _requests(spark, entity, bodies, user_id=1):
    rows = []
    for i, body in enumerate(bodies, start=1):
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((i, user_id, NOW + dt.timedelta(minutes=i), entity, text))
    return spark.createDataFrame(rows, TABLE_SCHEMAS["requests"])


def _patients(spark, rows):
    full = [(i, num, dt.date(2024, 1, 1), branch, "F", "L", None, None, None, None, None, None, None, None, NOW, NOW)
            for i, (num, branch) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, TABLE_SCHEMAS["patients"])


def _by_id(df, key="request_id"):
    return {r[key]: r for r in df.collect()}


def test_record_numbers_follow_explicit_numbers(spark):
    patients = _patients(spark, [("T-000002", "Terrace"), ("old1", "Terrace")])
    base = {"branch": "Terrace", "visit_date": "2024-1-5", "first_name": " Ani\t", "last_name": "K"}
    reqs = _requests(spark, "patient", [base, {**base, "anketa_number": "T-000010"}, base,
                                        {**base, "anketa_number": "T-000002"}, {**base, "visit_date": "2024-02-30"},
                                        {**base, "phone": "+"}, {**base, "phone": "+000 11 22"},
                                        "{\"branch\": "])  # the last body is made-up truncated JSON
    res = linked.register_patients(reqs, patients, _users(spark))
    out = _by_id(res.outcomes)
    assert [out[i]["anketa_number"] for i in (1, 2, 3)] == ["T-000003", "T-000010", "T-000011"]
    assert out[4]["reason"] == "number_taken" and out[5]["reason"] == "bad_date"
    assert out[6]["reason"] == "bad_phone" and out[7]["accepted"] and out[8]["reason"] == "bad_json"
    assert [out[i]["id"] for i in (1, 2, 3, 7)] == [3, 4, 5, 6]
    rows = {r["id"]: r for r in res.rows.collect()}
    assert rows[3]["first_name"] == "Ani" and rows[3]["status"] == "new"
    assert res.audit.count() == 4


def test_record_number_for_empty_branch_and_rights(spark):
    patients = _patients(spark, [("T-999999", "Terrace")])
    base = {"visit_date": "2024-01-05", "first_name": "A", "last_name": "B"}
    reqs = _requests(spark, "patient", [{**base, "branch": "Northgate"}, {**base, "branch": "Terrace"},
                                        {**base, "branch": "Harbor"}])
    out = _by_id(linked.register_patients(reqs, patients, _users(spark)).outcomes)
    assert out[1]["anketa_number"] == "N-000001" and out[2]["anketa_number"] == "T-1000000"
    assert out[3]["reason"] == "unknown_branch"
    staff = _by_id(linked.register_patients(_requests(spark, "patient", [{**base, "branch": "Northgate"}], 2),
                                            patients, _users(spark)).outcomes)
    assert staff[1]["reason"] == "forbidden"


def _appointments(spark, rows):
    full = [(i, d, t, b, doc, "", None, None, None, s, None, NOW, NOW) for i, (d, t, b, doc, s) in enumerate(rows, 1)]
    return spark.createDataFrame(full, TABLE_SCHEMAS["appointments"])


def test_bookings_first_come_and_whole_request(spark):
    stored = _appointments(spark, [(dt.date(2024, 1, 15), "10:00", "Northgate", "C", "cancelled")])
    slot = {"appointment_date": "2024-01-15", "appointment_time": "9:00", "branch": "Terrace"}
    reqs = _requests(spark, "appointment", [
        {**slot, "doctor": "A"}, {**slot, "doctors": ["A", "B"]}, {**slot, "doctors": [" B", "B", "", "D"]},
        {**slot, "appointment_time": "10:00", "doctor": "C"},
        {**slot, "appointment_date": "2024-01-20", "doctor": "E"},
        {**slot, "appointment_time": "24:00", "doctor": "E"}])
    res = intake.book_appointments(reqs, stored, _users(spark))
    rows = res.outcomes.collect()
    accepted = sorted((r["request_id"], r["doctor"]) for r in rows if r["accepted"])
    assert accepted == [(1, "A"), (3, "B"), (3, "D")]
    reasons = {r["request_id"]: r["reason"] for r in rows if not r["accepted"]}
    assert reasons == {2: "conflict", 4: "conflict", 5: "closed", 6: "bad_time"}
    assert {r["appointment_time"] for r in rows if r["accepted"]} == {"09:00"}
    new = res.rows.collect()
    assert sorted(r["id"] for r in new) == [2, 3, 4] and {r["status"] for r in new} == {"scheduled"}
    audit = {r["entity_id"] for r in res.audit.collect()}
    assert audit == {"2", "3,4"}


def test_holter_due_time_and_duration(spark):
    base = {"branch": "Terrace", "provided_date": "2024-02-28", "provided_time": "10:00"}
    reqs = _requests(spark, "holter", [{**base, "duration_hours": 48}, {**base, "duration_hours": 36},
                                       {**base, "duration_hours": "24x"}, base, {**base, "duration_hours": "72"},
                                       {**base, "duration_hours": 2.5}])
    out = _by_id(intake.issue_holters(reqs, _users(spark)).outcomes)
    assert out[1]["return_at"] == dt.datetime(2024, 3, 1, 10, 0)
    assert out[2]["reason"] == "bad_duration" and out[3]["reason"] == "not_integer"
    assert out[4]["duration_hours"] == 24 and out[5]["duration_hours"] == 72
    assert out[6]["reason"] == "not_integer"


def test_service_orders_all_or_nothing(spark):
    base = {"kind": "general", "branch": "Terrace", "anketa_number": "T-000001"}
    reqs = _requests(spark, "service_order", [
        {**base, "services": [{"service_name": ""}, {"service_name": "ECG", "doctor": "A", "price": ""}]},
        {**base, "services": [{"service_name": "ECG", "doctor": "A", "price": 100},
                              {"service_name": "Echo", "doctor": " "}]},
        {**base, "services": [{"service_name": "ECG", "doctor": "A", "price": "12.5"}]},
        {**base, "service_name": "ECG", "doctor": "A", "price": "-300"},
        {**base, "services": []}])
    rows = intake.order_services(reqs, _users(spark)).outcomes.collect()
    got = {(r["request_id"], r["line_no"]): r for r in rows}
    assert got[(1, 1)]["price"] == 0 and (1, 0) not in got
    assert got[(2, None)]["reason"] == "missing_doctor"
    assert got[(3, None)]["reason"] == "bad_price"
    assert got[(4, 0)]["price"] == -300
    assert got[(5, None)]["reason"] == "no_lines"


def test_notes_need_doctor_and_results(spark):
    patients = _patients(spark, [("T-000001", "Terrace")])
    base = {"anketa_number": "T-000001", "diagnosis": "ok"}
    reqs = _requests(spark, "note", [{**base, "note_type": "echo"}, base, {**base, "anketa_number": "T-9"}], 4)
    out = _by_id(intake.write_doctor_notes(reqs, patients, _users(spark)).outcomes)
    assert out[1]["reason"] == "missing_result"
    assert out[2]["accepted"] and out[2]["doctor"] == "dr.b" and out[2]["note_type"] == "diagnosis"
    assert out[3]["reason"] == "unknown_patient"
    staff = _by_id(intake.write_doctor_notes(_requests(spark, "note", [base], 2), patients, _users(spark)).outcomes)
    assert staff[1]["reason"] == "forbidden"


def test_users_first_request_wins(spark):
    reqs = _requests(spark, "user", [{"username": "new", "role": "doctor", "doctor_name": "Z", "branch": "Terrace"},
                                     {"username": "new", "branch": "Terrace"}, {"username": "dr.a", "role": "manager"},
                                     {"username": "x", "role": "staff"}, {"username": "y", "role": "boss"}])
    out = _by_id(intake.create_users(reqs, _users(spark)).outcomes)
    assert out[1]["accepted"] and out[1]["branch"] is None and out[1]["doctor_name"] == "Z"
    assert out[2]["reason"] == "username_taken" and out[3]["reason"] == "username_taken"
    assert out[4]["reason"] == "missing_branch" and out[5]["reason"] == "bad_role"


def test_deletions_first_allowed_request_deletes(spark):
    users = _users(spark)
    patients = _patients(spark, [("T-1", "Terrace"), ("N-1", "Northgate")])
    empty = {n: spark.createDataFrame([], TABLE_SCHEMAS[n]) for n in ["appointments", "holters", "service_orders"]}
    notes = spark.createDataFrame([(1, "T-1", "A", "diagnosis", None, "d", None, None, 3, NOW, NOW)],
                                  TABLE_SCHEMAS["doctor_notes"])
    sessions = spark.createDataFrame([("t1", 5, NOW), ("t2", 1, NOW)], TABLE_SCHEMAS["sessions"])
    bodies = [{"entity": "patients", "entity_id": 2}, {"entity": "patients", "entity_id": 1},
              {"entity": "patients", "entity_id": 1}, {"entity": "users", "entity_id": 5},
              {"entity": "users", "entity_id": 3}, {"entity": "users", "entity_id": 1}, {"entity": "doctors"}]
    rows = [(i, u, NOW + dt.timedelta(minutes=i), "delete", json.dumps(b))
            for i, (u, b) in enumerate(zip([2, 2, 1, 1, 1, 1, 1], bodies), start=1)]
    reqs = spark.createDataFrame(rows, TABLE_SCHEMAS["requests"])
    res, tables = intake.apply_deletions(reqs, users, {**empty, "patients": patients, "users": users},
                                         notes, sessions)
    out = _by_id(res.outcomes)
    assert out[1]["reason"] == "forbidden" and out[2]["deleted"] and out[3]["reason"] == "not_found"
    assert out[4]["deleted"] and out[5]["reason"] == "authored_notes" and out[6]["reason"] == "self"
    assert out[7]["reason"] == "unknown_table"
    assert sorted(r["id"] for r in tables["patients"].collect()) == [2]
    assert [r["token"] for r in tables["sessions"].collect()] == ["t2"]


def test_a_lone_plus_is_no_bad_phone_for_bookings_and_loans(spark):
    booking = {"branch": "Terrace", "doctor": "Dr", "appointment_date": "2024-01-05", "appointment_time": "10:00"}
    loan = {"branch": "Terrace", "provided_date": "2024-01-05", "provided_time": "10:00"}
    for entity, body, judge in [("appointment", booking, intake.booking_form), ("holter", loan, intake.loan_form)]:
        log = _requests(spark, entity, [{**body, "phone": p} for p in ("+", "+ 1", "+a")])
        rows, failed = judge(intake.with_submitter(intake.requests_of(log, entity), _users(spark)))
        assert [r[0] for r in rows.orderBy("request_id").select(failed).collect()] == [None, None, "bad_phone"]
