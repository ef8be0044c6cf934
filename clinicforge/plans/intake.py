"""Intake jobs over a register folder: outcomes of every logged write request.

Each job judges the whole request log against the stored tables, writes accepted
rows, audit entries and outcomes beside them and returns the outcomes written.
``clinicforge.streaming.intake.commit_requests`` does so for all kinds of requests
and for one batch after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.config import DELETABLE_TABLES
from clinicforge.operators import intake, linked
from clinicforge.session import new_work_dir
from clinicforge.sources.log import LogTable
from clinicforge.sources.tables import TableStore, read_table
from clinicforge.streaming.intake import TABLES, commit_requests, row_changes


def _t(spark, root, name):
    return read_table(spark, root, name, missing_ok=(name == "audit_log"))


def _record(spark: SparkSession, root: str, table: str, result: intake.IntakeResult, store_root: str | None) -> DataFrame:
    """Append accepted rows, audit entries and outcomes to the logs of a store and return the outcomes written.

    What a store already has is not written again, so a rerun into the same one changes nothing.
    Without ``store_root`` the job takes a fresh folder below the checkpoint root.
    """
    store_root = store_root or new_work_dir(spark, f"{table}-intake")
    LogTable(spark, store_root, table, _t(spark, root, table)).append(0, result.rows)
    LogTable(spark, store_root, "audit_log", _t(spark, root, "audit_log")).append(0, result.audit)
    outcomes = LogTable(spark, store_root, f"{table}_outcomes", spark.createDataFrame([], result.outcomes.schema), "request_id")
    outcomes.append(0, result.outcomes)
    return outcomes.state()


def register_patients(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Register patients as requested and return the outcome of every request."""
    result = linked.register_patients(_t(spark, root, "requests"), _t(spark, root, "patients"), _t(spark, root, "users"),
                                      _t(spark, root, "audit_log"))
    return _record(spark, root, "patients", result, store_root)


def book_appointments(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Book appointments as requested and return the outcome of every request."""
    result = intake.book_appointments(_t(spark, root, "requests"), _t(spark, root, "appointments"), _t(spark, root, "users"),
                                      _t(spark, root, "audit_log"))
    return _record(spark, root, "appointments", result, store_root)


def issue_holters(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Issue heart monitors as requested and return the outcome of every request."""
    result = intake.issue_holters(_t(spark, root, "requests"), _t(spark, root, "users"), _t(spark, root, "holters"),
                                  _t(spark, root, "audit_log"))
    return _record(spark, root, "holters", result, store_root)


def order_services(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Order services as requested and return the outcome of every request."""
    result = intake.order_services(_t(spark, root, "requests"), _t(spark, root, "users"), _t(spark, root, "service_orders"),
                                   _t(spark, root, "audit_log"))
    return _record(spark, root, "service_orders", result, store_root)


def write_doctor_notes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write clinical notes as requested and return the outcome of every request."""
    result = intake.write_doctor_notes(_t(spark, root, "requests"), _t(spark, root, "patients"), _t(spark, root, "users"),
                                       _t(spark, root, "doctor_notes"), _t(spark, root, "audit_log"))
    return _record(spark, root, "doctor_notes", result, store_root)


def create_users(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Create accounts as requested and return the outcome of every request."""
    result = intake.create_users(_t(spark, root, "requests"), _t(spark, root, "users"), _t(spark, root, "audit_log"))
    return _record(spark, root, "users", result, store_root)


def apply_deletions(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the next version of every table without its deleted rows and return the outcome of every request."""
    tables = {n: _t(spark, root, n) for n in DELETABLE_TABLES}
    result, versions = intake.apply_deletions(_t(spark, root, "requests"), _t(spark, root, "users"), tables,
                                              _t(spark, root, "doctor_notes"), _t(spark, root, "sessions"),
                                              _t(spark, root, "audit_log"))
    store = TableStore(spark, store_root or new_work_dir(spark, "deletions"))
    audit = _t(spark, root, "audit_log").unionByName(result.audit)
    for name, rows in {**versions, "audit_log": audit, "deletion_outcomes": result.outcomes}.items():
        store.write(name, rows, version=0)
    return store.read("deletion_outcomes")


def _committed(spark: SparkSession, root: str, log: str, store_root: str) -> DataFrame:
    base = {n: _t(spark, root, n) for n in TABLES}
    return commit_requests(spark, _t(spark, root, log), base, store_root)


def apply_request_log(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Apply the log of requests that build on one another and return every row it added or removed.

    The store below ``store_root`` (a fresh folder without it) then has the rows, audit entries and outcomes;
    applying the same log to it again changes nothing.
    """
    store_root = store_root or new_work_dir(spark, "request-log")
    _committed(spark, root, "linked_requests", store_root)
    return row_changes(spark, store_root)


def intake_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many requests of each kind were accepted, or refused for which reason, each judged after all before it."""
    return (_committed(spark, root, "requests", new_work_dir(spark, "intake-summary")).groupBy("entity", "reason")
            .agg(F.count(F.lit(1)).alias("requests")))
