"""Panels, cohorts and review lists against DuckDB SQL, plain Python and made-up rows."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clinicforge.operators import panels, references, review
from clinicforge.operators.catalog import ELIGIBLE_SERVICES_SQL
from clinicforge.plans import review as jobs, upkeep
from clinicforge.schemas import TABLE_SCHEMAS
from clinicforge.sources.bundle import import_bundle
from clinicforge.sources.catalog import LOAD_SERVICE_CATALOG_SQL
from clinicforge.sources.tables import TableStore, read_table
from tests.conftest import data_root
from tests.helpers import assert_same, duck, rows_of

CASES = [(jobs.summary_panels, panels.SUMMARY_PANELS_SQL), (jobs.patient_mix, panels.PATIENT_MIX_SQL),
         (jobs.search_doctor_panel, panels.SEARCH_DOCTOR_PANEL_SQL), (jobs.repeated_service_lines, review.REPEATED_SERVICE_LINES_SQL),
         (jobs.doctor_utilization, review.DOCTOR_UTILIZATION_SQL)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, data_root(sf)), sql, data_root(sf))


def test_three_alike_lines_repeat_the_first(spark):
    start = dt.datetime(2024, 1, 1, 23, 59, 0)  # the run goes on past midnight
    rows = [(i, "T-1", "lab", None, "D", "c", "s", p, None, None, start + dt.timedelta(seconds=at), start)
            for i, p, at in ((9, 5, 0), (2, 5, 40), (7, 5, 80), (1, 5, 141), (4, 5, 201), (5, 6, 10), (8, 5, 201))]
    got = review.repeated_service_lines(spark.createDataFrame(rows, TABLE_SCHEMAS["service_orders"]))
    assert sorted(tuple(r) for r in got.collect()) == [(2, 9, 5), (4, 1, 5), (7, 9, 5), (8, 1, 5)]


def test_lonely_lines_are_not_put_in_order(spark):
    start = dt.datetime(2024, 3, 31, 1, 59, 30)
    rows = [(i, "T-1", "lab", None, "D", "c", "s", p, None, None, start + dt.timedelta(seconds=at), start)
            for i, p, at in ((1, 5, 0), (2, 5, 60), (3, 6, 0), (4, 5, 600), (5, 7, 0), (6, 7, 3600), (7, 8, 5), (8, 8, 5))]
    lines = spark.createDataFrame(rows, TABLE_SCHEMAS["service_orders"]).select(F.struct(*review.ALIKE).alias("alike"), "id", "created_at")
    assert sorted(r.id for r in review._close_together(lines, 60).collect()) == [1, 2, 7, 8]


def test_refused_items_are_those_that_no_pair_allows(spark, sf01):
    con = duck(sf01)
    allowed = {(r["doctor"], r["kind"], r["category"], r["name"]) for r in rows_of(con, f"""
        WITH e AS ({ELIGIBLE_SERVICES_SQL}),
             i AS ({LOAD_SERVICE_CATALOG_SQL})
        SELECT e.doctor, i.kind, i.category, i.name FROM e JOIN i ON i.kind = e.kind AND i.position = e.position""")}
    items = {k[1:] for k in allowed}
    doctors = {r["name"] for r in rows_of(con, "SELECT name FROM doctors")}
    want = sorted(r["id"] for r in rows_of(con, "SELECT * FROM service_orders") if r["doctor"] in doctors
                  and (r["kind"], r["category"], r["service_name"]) in items and (r["doctor"], r["kind"], r["category"], r["service_name"]) not in allowed)
    assert sorted(r.id for r in jobs.ineligible_service_lines(spark, sf01).collect()) == want and want


def test_persons_count_each_fact_once(spark):
    # Made-up registrations: 1 and 2 share a phone and a number, 3 is somebody else with the same number.
    day, now = dt.date(2024, 1, 5), dt.datetime(2024, 1, 5)

    def patient(i, number, phone):
        return (i, number, day + dt.timedelta(days=i), "Terrace", "A", "B", None, None, None, phone, None, None, None, None, now, now)

    patients = spark.createDataFrame([patient(1, "T-1", "123456"), patient(2, "T-1", "12 34 56"), patient(3, "T-1", None), patient(4, "", None)], TABLE_SCHEMAS["patients"])
    lines = spark.createDataFrame([(i, n, "lab", None, None, "c", "s", 10, None, None, now, now) for i, n in enumerate(["T-1", "T-1", ""])], TABLE_SCHEMAS["service_orders"])
    got = {r.person_id: r for r in review.person_histories(patients, spark.createDataFrame([], TABLE_SCHEMAS["appointments"]), lines).collect()}
    assert {k: (r.registrations, r.record_numbers, r.appointments, r.service_lines, r.service_total) for k, r in got.items()} == {
        1: (2, ["T-1"], 0, 2, 20), 3: (1, ["T-1"], 0, 2, 20), 4: (1, [""], 0, 0, 0)}
    assert (got[1].first_visit, got[1].last_visit, got[4].last_service) == (dt.date(2024, 1, 6), dt.date(2024, 1, 7), None)


def test_registrations_of_persons_add_up(spark, sf001):
    assert jobs.person_histories(spark, sf001).agg(F.sum("registrations")).first()[0] == read_table(spark, sf001, "patients").count()


def test_preview_tells_what_the_import_changes(spark, sf01):
    got = {(r.table_name, r.column_name): (r.added, r.changed, r.erased) for r in upkeep.import_preview(spark, sf01).collect()}
    names = sorted({t for t, _ in got})
    before = {n: read_table(spark, sf01, n) for n in names}
    after = import_bundle(read_table(spark, sf01, "legacy_bundle"), before)
    keys = defaultdict(set)
    for r in rows_of(duck(sf01), "SELECT table_name, payload FROM legacy_bundle"):
        try:
            body = json.loads(r["payload"])
        except ValueError:
            continue
        if isinstance(body, dict) and re.fullmatch("[0-9]+", str(body.get("id"))):
            keys[r["table_name"]] |= set(body)
    for n in names:
        old = {r.id: r for r in before[n].collect()}
        new = {r.id: r for r in after[n].collect()}
        assert {c for t, c in got if t == n} == keys[n] & set(before[n].columns)
        assert got[n, "id"] == (len(new) - len(old), 0, 0)
        for c in before[n].columns:
            changed = [i for i in old if old[i][c] != new[i][c]]
            assert got.get((n, c), (0, 0, 0))[1:] == (len(changed), sum(new[i][c] is None for i in changed)), (n, c)


def _loose(text):
    return re.sub(r"\s+", " ", text.strip()).lower()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_references_are_repaired_once(spark, sf, scratch):
    root = data_root(sf)
    con = duck(root)
    register = {"patient": {r["anketa_number"] for r in rows_of(con, "SELECT anketa_number FROM patients")},
                "doctor": {r["name"] for r in rows_of(con, "SELECT name FROM doctors")}}
    want = {}
    for table, columns in references.REFERENCES.items():
        for r in rows_of(con, f"SELECT * FROM {table}"):
            for kind, column in columns.items():
                old = r[column]
                meant = sorted(v for v in register[kind] if _loose(v) == _loose(old)) if old and old.strip() and old not in register[kind] else []
                if meant:
                    want[table, r["id"], kind] = (old, meant[0] if len(meant) == 1 else None, len(meant))
    got = upkeep.repair_references(spark, root, scratch)
    assert {(r.table_name, r.id, r.reference): (r.old_value, r.new_value, r.candidates) for r in got.collect()} == want and want
    store = TableStore(spark, scratch)
    tables = {n: store.read(n) for n in references.REFERENCES}
    again = references.broken_references(tables, read_table(spark, root, "patients"), read_table(spark, root, "doctors"))
    assert again.where("new_value IS NOT NULL").isEmpty() and again.count() == store.read("quarantined_references").count()
    assert all(tables[n].count() == read_table(spark, root, n).count() for n in tables)


def test_repairs_do_not_sort_whole_rows(spark, sf001):
    tables = {n: read_table(spark, sf001, n) for n in references.REFERENCES}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for repairs too many to send to every task
    try:
        repairs = references.broken_references(tables, read_table(spark, sf001, "patients"), read_table(spark, sf001, "doctors"))
        stored_repairs = spark.createDataFrame([], repairs.schema)
        for name, table in tables.items():
            plan = references.repaired(table, name, stored_repairs.union(repairs))._jdf.queryExecution().sparkPlan().toString()
            top = plan.split("Union")[0]
            assert "ShuffledHashJoin" in top and "SortMergeJoin" not in top
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_loose_spelling_follows_unicode(spark):
    texts = [" T-1\t", "Ա  Բ", "a b\nC"]
    assert [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(references.loose(F.col("t"))).collect()] == ["t-1", "ա բ", "a b c"]
