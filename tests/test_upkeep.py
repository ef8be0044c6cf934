"""Bundle import, roster sync, exports and snapshots: exact round trips and hand-made bundles."""

import datetime as dt
import json

from clinicforge.plans import upkeep
from clinicforge.schemas import TABLE_SCHEMAS
from clinicforge.sources import bundle as bundle_io
from clinicforge.sources import export as export_io
from clinicforge.sources.tables import read_table

NOW = dt.datetime(2024, 1, 1, 12, 0)


def _bundle(spark, lines):
    rows = [(i, table, payload if isinstance(payload, str) else json.dumps(payload))
            for i, (table, payload) in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["legacy_bundle"])


def _patients(spark):
    return spark.createDataFrame(
        [(1, "T-000001", dt.date(2024, 1, 1), "Terrace", "A", "B", None, None, "P1", "+1 2", None, "new", None, None,
          NOW, NOW)], TABLE_SCHEMAS["patients"])


def test_upsert_by_id_rules(spark):
    bundle = _bundle(spark, [
        ("patients", {"id": 1, "phone": "555", "first_name": "X"}),
        ("patients", {"id": 1, "phone": None, "visit_date": "2023-3-5", "created_at": "2023-03-05 10:00:00.5+00"}),
        ("patients", {"id": 7, "anketa_number": "old7", "updated_at": "2023-03-05T10:00:00+00:00",
                      "birth_date": "1990-02-30"}),
        ("patients", '{"id": 8, "anketa'),  # made-up truncated line
    ])
    out = {r["id"]: r for r in bundle_io.upsert_by_id(_patients(spark), bundle, "patients").collect()}
    assert set(out) == {1, 7}
    assert out[1]["phone"] is None and out[1]["first_name"] == "A" and out[1]["passport"] == "P1"
    assert out[1]["visit_date"] == dt.date(2023, 3, 5)
    assert out[1]["created_at"] == dt.datetime(2023, 3, 5, 10, 0, 0, 500000)
    assert out[7]["anketa_number"] == "old7" and out[7]["branch"] is None and out[7]["birth_date"] is None
    assert out[7]["updated_at"] == dt.datetime(2023, 3, 5, 10, 0)


def test_note_type_default_and_rerun(spark):
    notes = spark.createDataFrame([], TABLE_SCHEMAS["doctor_notes"])
    bundle = _bundle(spark, [("doctor_notes", {"id": 3, "anketa_number": "T-1", "doctor": "A"})])
    once = bundle_io.upsert_by_id(notes, bundle, "doctor_notes")
    assert once.collect()[0]["note_type"] == "diagnosis"
    twice = bundle_io.upsert_by_id(once, bundle, "doctor_notes")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_roster_and_doctor_merges(spark):
    users = spark.createDataFrame([(4, "kept", "h", "staff", "Terrace", None, 1, NOW)], TABLE_SCHEMAS["users"])
    bundle = _bundle(spark, [
        ("users", {"username": " kept ", "role": "manager", "branch": None}),
        ("users", {"username": "fresh", "role": "doctor", "doctor_name": "Z", "created_at": "2023-01-01 00:00:00+00"}),
        ("doctors", {"name": "Dr A", "specialty": "cardiologist"}),
        ("doctors", {"name": "Dr B", "specialty": "surgeon", "active": 0}),
        ("doctors", {"name": "Dr A", "specialty": ""})])
    out = {r["username"]: r for r in bundle_io.roster_sync(users, bundle).collect()}
    assert out["kept"]["id"] == 4 and out["kept"]["role"] == "manager" and out["kept"]["branch"] is None
    assert out["kept"]["password_hash"] == "h"
    assert out["fresh"]["id"] == 5 and out["fresh"]["active"] == 1
    assert out["fresh"]["created_at"] == dt.datetime(2023, 1, 1)
    doctors = spark.createDataFrame([(2, "Dr A", "", 1)], TABLE_SCHEMAS["doctors"])
    added = {r["name"]: r for r in bundle_io.add_missing_doctors(doctors, bundle).collect()}
    assert added["Dr A"]["id"] == 2 and added["Dr A"]["specialty"] == ""
    assert added["Dr B"]["id"] == 3 and added["Dr B"]["active"] == 0
    filled = {r["name"]: r for r in bundle_io.backfill_specialties(doctors, bundle).collect()}
    assert filled["Dr A"]["specialty"] == "cardiologist"


def test_export_round_trip(spark, sf001, scratch):
    counts = {r["table_name"]: r["rows"] for r in upkeep.export_bundle(spark, sf001, "full", f"{scratch}/x").collect()}
    assert counts["audit_log"] == 0
    for name in ["patients", "service_orders", "sessions", "doctor_notes"]:
        original = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{sf001}/{name}.parquet")
        back = export_io.read_export(spark, f"{scratch}/x", name)
        assert counts[name] == original.count()
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_snapshots_rerun_and_expiry(spark, sf001, scratch):
    first = upkeep.snapshot_tables(spark, sf001, f"{scratch}/s", dt.datetime(2024, 1, 1))
    assert first.count() == 8 and not any(r["expired"] for r in first.collect())
    again = upkeep.snapshot_tables(spark, sf001, f"{scratch}/s", dt.datetime(2024, 1, 1))
    assert again.count() == 8
    later = upkeep.snapshot_tables(spark, sf001, f"{scratch}/s", dt.datetime(2024, 2, 15))
    rows = later.collect()
    assert len(rows) == 16
    assert {r["expired"] for r in rows if r["snapshot_ts"] == dt.datetime(2024, 1, 1)} == {True}


def test_half_written_snapshot_is_neither_read_nor_in_the_way(spark, sf001, scratch):
    left = f"{scratch}/s/patients/snapshot=20240101T000000Z/try=dead"
    read_table(spark, sf001, "patients").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    rows = {r.table_name: r.rows for r in upkeep.snapshot_tables(spark, sf001, f"{scratch}/s", dt.datetime(2024, 1, 1)).collect()}
    assert rows["patients"] == read_table(spark, sf001, "patients").count()


def test_bundle_file_and_conform(spark, scratch):
    # A made-up bundle file in the older export layout.
    doc = {"patients": [{"id": 5, "anketa_number": "T-5", "visit_date": "2023-1-5", "branch": "Terrace",
                         "first_name": "A", "last_name": "B", "created_at": "2023-01-05 10:00:00+00"}],
           "doctor_notes": [{"id": 9, "anketa_number": "T-5", "doctor": "D"}],
           "sessions": [{"token": "x"}]}
    path = f"{scratch}/bundle.json"
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    tables = bundle_io.read_bundle_file(spark, path)
    assert "sessions" not in tables and tables["users"].count() == 0
    p = tables["patients"].collect()[0]
    assert p["visit_date"] == dt.date(2023, 1, 5) and p["created_at"] == dt.datetime(2023, 1, 5, 10)
    assert p["father_name"] is None
    assert tables["doctor_notes"].collect()[0]["note_type"] == "diagnosis"


def test_commit_legacy_import_writes_versions(spark, sf001, scratch):
    marks = {r["table_name"]: r["max_id"] for r in upkeep.commit_legacy_import(spark, sf001, f"{scratch}/store").collect()}
    imported = upkeep.import_legacy_tables(spark, sf001)
    assert marks["patients"] == imported["patients"].agg({"id": "max"}).collect()[0][0]
    assert set(marks) >= {"patients", "appointments", "users", "audit_log"}
    again = upkeep.import_legacy_tables(spark, sf001)["patients"]
    assert again.exceptAll(imported["patients"]).count() == 0
