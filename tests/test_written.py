"""Jobs that write: what they have written is read back, and ids are never given out again."""

import datetime as dt
import json

from pyspark.sql import functions as F

from clinicforge.plans import intake, upkeep, views
from clinicforge.schemas import TABLE_SCHEMAS
from clinicforge.sources.log import LogTable
from clinicforge.sources.tables import TableStore, read_table
from clinicforge.streaming.intake import TABLES, commit_requests, current_table

NOW = dt.datetime(2024, 1, 1, 12, 0)


def test_registrations_are_appended_once(spark, sf01, scratch):
    patients = read_table(spark, sf01, "patients")
    outcomes = intake.register_patients(spark, sf01, scratch)
    accepted = outcomes.where("accepted").select("id", "anketa_number")
    for _ in range(2):
        added = LogTable(spark, scratch, "patients", patients).entries()
        assert added.select("id", "anketa_number").exceptAll(accepted).isEmpty() and added.count() == accepted.count() > 0
        assert spark.read.parquet(f"{scratch}/audit_log/append/batch=0").count() == accepted.count()
        intake.register_patients(spark, sf01, scratch)


def test_deletions_write_every_table(spark, sf001, scratch):
    gone = intake.apply_deletions(spark, sf001, scratch).where("deleted")
    store = TableStore(spark, scratch)
    for name in ("patients", "appointments", "holters", "service_orders", "users"):
        before, after = read_table(spark, sf001, name), store.read(name)
        keys = gone.where(F.col("entity") == name).select(F.col("entity_id").alias("id"))
        assert after.count() == before.count() - keys.count() and after.join(keys, "id").isEmpty()
    users = gone.where("entity = 'users'").select(F.col("entity_id").alias("user_id"))
    assert store.read("sessions").join(users, "user_id").isEmpty()
    assert store.read("audit_log").count() == gone.count()


def test_new_versions_keep_all_columns(spark, sf001, scratch):
    views.apply_role_changes(spark, sf001, scratch)
    views.revoke_sessions(spark, sf001, scratch)
    store = TableStore(spark, scratch)
    users = read_table(spark, sf001, "users")
    kept = ["id", "username", "password_hash", "active", "created_at"]
    assert store.read("users").select(kept).exceptAll(users.select(kept)).isEmpty() and store.read("users").count() == users.count()
    assert store.read("sessions").exceptAll(read_table(spark, sf001, "sessions")).isEmpty()
    imported = upkeep.import_legacy_bundle(spark, sf001, scratch)
    marks = {r.table_name: r.max_id for r in spark.read.parquet(store.path("id_watermarks")).collect()}
    assert imported.agg(F.max("id")).first()[0] == marks["patients"]


def test_ids_of_deleted_rows_are_not_given_out_again(spark, scratch):
    base = {n: spark.createDataFrame([], TABLE_SCHEMAS[n]) for n in TABLES}
    base["users"] = spark.createDataFrame([(1, "root", "x", "admin", None, None, 1, NOW)], TABLE_SCHEMAS["users"])
    # Made-up registrations.
    person = {"branch": "Terrace", "visit_date": "2024-01-02", "first_name": "A", "last_name": "B"}
    log = [("patient", person), ("patient", person), ("delete", {"entity": "patients", "entity_id": 2}), ("patient", person)]
    rows = [(i, 1, NOW, entity, json.dumps(body)) for i, (entity, body) in enumerate(log, start=1)]
    for batch in (rows[:2], rows[2:3], rows[3:]):
        outcomes = commit_requests(spark, spark.createDataFrame(batch, TABLE_SCHEMAS["requests"]), base, scratch)
    assert outcomes.where("accepted").count() == 4
    assert sorted(r.id for r in current_table(spark, scratch, "patients", base["patients"]).collect()) == [1, 3]
