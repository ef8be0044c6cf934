"""Import, roster, export and snapshot jobs over a register folder.

Jobs that write take a fresh folder below the session's checkpoint root,
so a rerun never touches an earlier run's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicforge.config import CLINICAL_TABLES, FULL_TABLES, NUMBERED_TABLES
from clinicforge.operators import integrity, references
from clinicforge.plans.defaults import NOW
from clinicforge.session import new_work_dir
from clinicforge.sources import bundle as bundle_io
from clinicforge.sources import export as export_io
from clinicforge.sources.tables import TableStore, new_version, read_table


def _t(spark, root, name):
    return read_table(spark, root, name, missing_ok=(name == "audit_log"))


def import_legacy_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every imported table after upserting the legacy bundle."""
    tables = {n: _t(spark, root, n) for n in bundle_io.IMPORTED_TABLES}
    return bundle_io.import_bundle(_t(spark, root, "legacy_bundle"), tables)


def import_legacy_bundle(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Import the bundle into new versions of all tables, with their id watermarks, and return the patients."""
    store_root = store_root or new_work_dir(spark, "legacy-import")
    new_version(spark, "id_watermarks", commit_legacy_import(spark, root, store_root), store_root)
    return TableStore(spark, store_root).read("patients")


def commit_legacy_import(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Write the imported tables as new store versions and return the id watermarks to resume from."""
    store = TableStore(spark, store_root)
    imported = import_legacy_tables(spark, root)
    for name, df in imported.items():
        store.write(name, df)
    return integrity.id_watermarks(spark, {n: store.read(n) for n in NUMBERED_TABLES})


def roster_sync(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write and return users as they are after taking over the bundle's accounts."""
    users = bundle_io.roster_sync(_t(spark, root, "users"), _t(spark, root, "legacy_bundle"))
    return new_version(spark, "users", users, store_root or new_work_dir(spark, "roster")).select(
        "username", "id", "role", "branch", "doctor_name", "active", "created_at")


def add_missing_doctors(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write and return doctors with those that only the bundle has."""
    doctors = bundle_io.add_missing_doctors(_t(spark, root, "doctors"), _t(spark, root, "legacy_bundle"))
    return new_version(spark, "doctors", doctors, store_root or new_work_dir(spark, "doctors")).select(
        "name", "id", "specialty", "active")


def backfill_specialties(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write and return doctors with missing specialties taken from the bundle."""
    doctors = bundle_io.backfill_specialties(_t(spark, root, "doctors"), _t(spark, root, "legacy_bundle"))
    return new_version(spark, "doctors", doctors, store_root or new_work_dir(spark, "specialties"))


def export_bundle(spark: SparkSession, root: str, scope: str = "full", out_root: str | None = None) -> DataFrame:
    names = FULL_TABLES if scope == "full" else CLINICAL_TABLES
    out_root = out_root or new_work_dir(spark, "export")
    return export_io.export_json(spark, {n: _t(spark, root, n) for n in names}, out_root)


def snapshot_tables(spark: SparkSession, root: str, snap_root: str | None = None, now=NOW) -> DataFrame:
    names = ["patients", "appointments", "holters", "service_orders", "doctors", "doctor_notes", "users",
             "sessions"]
    snap_root = snap_root or new_work_dir(spark, "snapshots")
    return export_io.snapshot_tables(spark, {n: _t(spark, root, n) for n in names}, snap_root, now)


def import_preview(spark: SparkSession, root: str) -> DataFrame:
    """What the bundle's import would add, change and erase, by table and column."""
    return bundle_io.preview_import(_t(spark, root, "legacy_bundle"), {n: _t(spark, root, n) for n in [*CLINICAL_TABLES, "users"]})


def repair_references(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the fact tables with certain repairs made, and the uncertain ones to ``quarantined_references``; return them all."""
    store = TableStore(spark, store_root or new_work_dir(spark, "references"))
    tables = {n: _t(spark, root, n) for n in references.REFERENCES}
    store.write("repairs", references.broken_references(tables, _t(spark, root, "patients"), _t(spark, root, "doctors")))
    repairs = store.read("repairs")
    for name, table in tables.items():
        store.write(name, references.repaired(table, name, repairs))
    store.write("quarantined_references", repairs.where("new_value IS NULL"))
    return repairs
