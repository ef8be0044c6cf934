"""Documents, access, integrity and approximate-panel jobs over a register folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicforge.config import BRANCH_SCOPED_TABLES, NUMBERED_TABLES
from clinicforge.operators import access, documents, integrity, sketches
from clinicforge.plans.defaults import NOW
from clinicforge.session import new_work_dir
from clinicforge.sources.tables import new_version, read_table


def _t(spark, root, name, missing_ok=False):
    return read_table(spark, root, name, missing_ok=missing_ok)


def note_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.note_documents(_t(spark, root, "doctor_notes"), _t(spark, root, "patients"),
                                    _t(spark, root, "doctors"))


def holter_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.holter_documents(_t(spark, root, "holters"), _t(spark, root, "patients"))


def visible_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.visible_documents(_t(spark, root, "users"), _t(spark, root, "doctor_notes"),
                                       _t(spark, root, "holters"), _t(spark, root, "patients"),
                                       _t(spark, root, "appointments"), _t(spark, root, "service_orders"))


def enrich_from_patients(spark: SparkSession, root: str) -> DataFrame:
    return documents.enrich_from_patients(_t(spark, root, "requests"), _t(spark, root, "patients"))


def active_doctors(spark: SparkSession, root: str) -> DataFrame:
    return access.active_doctors(_t(spark, root, "doctors"))


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    return access.user_directory(_t(spark, root, "users"))


def active_sessions(spark: SparkSession, root: str) -> DataFrame:
    return access.active_sessions(_t(spark, root, "sessions"), _t(spark, root, "users"), NOW)


def visible_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return access.visible_row_counts(_t(spark, root, "users"),
                                     {n: _t(spark, root, n) for n in BRANCH_SCOPED_TABLES})


def latest_records(spark: SparkSession, root: str) -> DataFrame:
    return access.latest_records({n: _t(spark, root, n) for n in BRANCH_SCOPED_TABLES})


def find_patients(spark: SparkSession, root: str) -> DataFrame:
    return access.find_patients(_t(spark, root, "requests"), _t(spark, root, "patients"), _t(spark, root, "users"))


def session_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return access.session_lifetimes(_t(spark, root, "activity"))


def revoke_sessions(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write and return the sessions that are left after all revocations."""
    left = access.revoke_sessions(_t(spark, root, "requests"), _t(spark, root, "sessions"))
    return new_version(spark, "sessions", left, store_root or new_work_dir(spark, "revocations")).select(
        "token", "user_id", "expires_at")


def apply_role_changes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write users with their new roles and return them without passwords."""
    users = access.apply_role_changes(_t(spark, root, "requests"), _t(spark, root, "users"))
    return new_version(spark, "users", users, store_root or new_work_dir(spark, "roles")).select(
        "id", "username", "role", "branch", "doctor_name", "active")


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    names = ["patients", "doctors", "appointments", "service_orders", "holters", "doctor_notes"]
    return integrity.orphan_references(spark, {n: _t(spark, root, n) for n in names})


def id_watermarks(spark: SparkSession, root: str) -> DataFrame:
    return integrity.id_watermarks(spark, {n: _t(spark, root, n, missing_ok=True) for n in NUMBERED_TABLES})


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    names = ["patients", "appointments", "holters", "service_orders", "doctors", "doctor_notes", "users",
             "sessions"]
    return integrity.check_constraints({n: _t(spark, root, n) for n in names})


def approx_patients_per_doctor(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_patients_per_doctor(_t(spark, root, "service_orders"))


def service_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.service_price_quantiles(_t(spark, root, "service_orders"))


def top_services_sketch(spark: SparkSession, root: str) -> DataFrame:
    return sketches.top_services(_t(spark, root, "service_orders"))
