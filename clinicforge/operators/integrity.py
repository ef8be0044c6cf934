"""Register integrity: dangling references, declared constraints and id watermarks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.config import HOLTER_DURATIONS, ROLES, SERVICE_KINDS
from clinicforge.schemas import NOT_NULL


def orphan_references(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose patient number or doctor name matches nothing in the register.

    Each fact table is first counted per distinct reference value (partial
    aggregation absorbs hot numbers), then only the distinct values are
    anti-joined against the register.
    """
    numbers = tables["patients"].select(F.col("anketa_number").alias("ref")).distinct()
    names = tables["doctors"].select(F.col("name").alias("ref")).distinct()
    plan = [("appointments", "patient", "anketa_number"), ("appointments", "doctor", "doctor"),
            ("service_orders", "patient", "anketa_number"), ("service_orders", "doctor", "doctor"),
            ("holters", "patient", "anketa_number"), ("doctor_notes", "patient", "anketa_number"),
            ("doctor_notes", "doctor", "doctor")]
    parts = []
    for table, reference, col in plan:
        refs = (tables[table].where(F.col(col).isNotNull() & (F.col(col) != ""))
                .groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("n")))
        orphan = refs.join(numbers if reference == "patient" else names, "ref", "left_anti")
        parts.append(orphan.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(reference).alias("reference"), "rows"))
    return reduce(DataFrame.unionByName, parts)


ORPHAN_REFERENCES_SQL = """
SELECT 'appointments' AS table_name, 'patient' AS reference, count(*) AS rows FROM appointments
 WHERE anketa_number <> '' AND anketa_number NOT IN (SELECT anketa_number FROM patients)
UNION ALL SELECT 'appointments', 'doctor', count(*) FROM appointments
 WHERE doctor <> '' AND doctor NOT IN (SELECT name FROM doctors)
UNION ALL SELECT 'service_orders', 'patient', count(*) FROM service_orders
 WHERE anketa_number <> '' AND anketa_number NOT IN (SELECT anketa_number FROM patients)
UNION ALL SELECT 'service_orders', 'doctor', count(*) FROM service_orders
 WHERE doctor <> '' AND doctor NOT IN (SELECT name FROM doctors)
UNION ALL SELECT 'holters', 'patient', count(*) FROM holters
 WHERE anketa_number <> '' AND anketa_number NOT IN (SELECT anketa_number FROM patients)
UNION ALL SELECT 'doctor_notes', 'patient', count(*) FROM doctor_notes
 WHERE anketa_number <> '' AND anketa_number NOT IN (SELECT anketa_number FROM patients)
UNION ALL SELECT 'doctor_notes', 'doctor', count(*) FROM doctor_notes
 WHERE doctor <> '' AND doctor NOT IN (SELECT name FROM doctors)
"""


def id_watermarks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Highest id of every numbered table, 0 when empty."""
    parts = [df.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("max_id"))
             .select(F.lit(name).alias("table_name"), "max_id") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


ID_WATERMARKS_SQL = """
SELECT 'patients' AS table_name, coalesce(max(id), 0) AS max_id FROM patients
UNION ALL SELECT 'appointments', coalesce(max(id), 0) FROM appointments
UNION ALL SELECT 'holters', coalesce(max(id), 0) FROM holters
UNION ALL SELECT 'service_orders', coalesce(max(id), 0) FROM service_orders
UNION ALL SELECT 'doctors', coalesce(max(id), 0) FROM doctors
UNION ALL SELECT 'doctor_notes', coalesce(max(id), 0) FROM doctor_notes
UNION ALL SELECT 'users', coalesce(max(id), 0) FROM users
UNION ALL SELECT 'audit_log', 0
"""


def _dupes(df: DataFrame, table: str, rule: str, keys: list[str], row_key: str) -> DataFrame:
    """Rows sharing a non-NULL key with another row (every such row listed).

    Keys are counted with a partial-aggregated group-by, so a value repeated
    very often is counted by many tasks; only repeated values are joined back.
    """
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    present = df.where(complete)
    repeated = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)
    return (present.join(repeated, keys, "left_semi")
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.col(row_key).cast("string").alias("row_key")))


_VALUE_RULES = {
    "holters": [("duration", lambda: ~F.col("duration_hours").isin(HOLTER_DURATIONS))],
    "service_orders": [("kind", lambda: ~F.col("kind").isin(SERVICE_KINDS))],
    "users": [("role", lambda: ~F.col("role").isin(ROLES))],
}

_UNIQUE_RULES = {
    "patients": [("unique_number", ["anketa_number"])],
    "appointments": [("unique_slot", ["appointment_date", "appointment_time", "doctor"])],
    "doctors": [("unique_name", ["name"])],
    "users": [("unique_username", ["username"])],
}


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, offending row) against the register's declared constraints.

    Row-level rules (missing key, NOT NULL columns, allowed values) are
    evaluated in one scan per table: each row yields the array of rules it
    breaks, exploded. Key rules count each key with a partial-aggregated
    group-by and join the repeated values back. References are anti-joins
    against distinct user ids.
    """
    parts = []
    for table, df in tables.items():
        key = "token" if table == "sessions" else "id"
        broken = [F.when(F.col(key).isNull(), F.lit("pk"))]
        broken += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(table, [])]
        broken += [F.when(cond(), F.lit(rule)) for rule, cond in _VALUE_RULES.get(table, [])]
        parts.append(df.select(F.lit(table).alias("table_name"),
                               F.explode(F.filter(F.array(*broken), lambda r: r.isNotNull())).alias("rule"),
                               F.col(key).cast("string").alias("row_key")))
        parts.append(_dupes(df, table, "pk", [key], key))
        for rule, keys in _UNIQUE_RULES.get(table, []):
            parts.append(_dupes(df, table, rule, keys, "id"))
    user_ids = tables["users"].select(F.col("id").alias("_uid")).where(F.col("_uid").isNotNull()).distinct()
    notes = tables["doctor_notes"].where(F.col("created_by").isNotNull())
    parts.append(notes.join(user_ids, notes["created_by"] == user_ids["_uid"], "left_anti").select(
        F.lit("doctor_notes").alias("table_name"), F.lit("fk_created_by").alias("rule"),
        F.col("id").cast("string").alias("row_key")))
    sessions = tables["sessions"]
    parts.append(sessions.join(user_ids, sessions["user_id"] == user_ids["_uid"], "left_anti").select(
        F.lit("sessions").alias("table_name"), F.lit("fk_user").alias("rule"),
        F.col("token").cast("string").alias("row_key")))
    return reduce(DataFrame.unionByName, parts)


CHECK_CONSTRAINTS_SQL = """
WITH
pk AS (
  SELECT 'patients' AS t, CAST(id AS VARCHAR) AS k, count(*) OVER (PARTITION BY id) AS n FROM patients
  UNION ALL SELECT 'appointments', CAST(id AS VARCHAR), count(*) OVER (PARTITION BY id) FROM appointments
  UNION ALL SELECT 'holters', CAST(id AS VARCHAR), count(*) OVER (PARTITION BY id) FROM holters
  UNION ALL SELECT 'service_orders', CAST(id AS VARCHAR), count(*) OVER (PARTITION BY id) FROM service_orders
  UNION ALL SELECT 'doctors', CAST(id AS VARCHAR), count(*) OVER (PARTITION BY id) FROM doctors
  UNION ALL SELECT 'doctor_notes', CAST(id AS VARCHAR), count(*) OVER (PARTITION BY id) FROM doctor_notes
  UNION ALL SELECT 'users', CAST(id AS VARCHAR), count(*) OVER (PARTITION BY id) FROM users
  UNION ALL SELECT 'sessions', token, count(*) OVER (PARTITION BY token) FROM sessions)
SELECT t AS table_name, 'pk' AS rule, k AS row_key FROM pk WHERE k IS NULL OR n > 1
UNION ALL
SELECT 'patients', 'unique_number', CAST(id AS VARCHAR) FROM (
  SELECT id, count(*) OVER (PARTITION BY anketa_number) AS n FROM patients WHERE anketa_number IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'appointments', 'unique_slot', CAST(id AS VARCHAR) FROM (
  SELECT id, count(*) OVER (PARTITION BY appointment_date, appointment_time, doctor) AS n FROM appointments
  WHERE appointment_date IS NOT NULL AND appointment_time IS NOT NULL AND doctor IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'doctors', 'unique_name', CAST(id AS VARCHAR) FROM (
  SELECT id, count(*) OVER (PARTITION BY name) AS n FROM doctors WHERE name IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'users', 'unique_username', CAST(id AS VARCHAR) FROM (
  SELECT id, count(*) OVER (PARTITION BY username) AS n FROM users WHERE username IS NOT NULL) WHERE n > 1
UNION ALL SELECT 'holters', 'duration', CAST(id AS VARCHAR) FROM holters WHERE duration_hours NOT IN (24, 48, 72)
UNION ALL SELECT 'service_orders', 'kind', CAST(id AS VARCHAR) FROM service_orders WHERE kind NOT IN ('general', 'lab')
UNION ALL SELECT 'users', 'role', CAST(id AS VARCHAR) FROM users WHERE role NOT IN ('admin', 'manager', 'staff', 'doctor')
UNION ALL SELECT 'doctor_notes', 'fk_created_by', CAST(id AS VARCHAR) FROM doctor_notes
  WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'sessions', 'fk_user', token FROM sessions
  WHERE user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) OR user_id IS NULL
""" + "".join(
    f"UNION ALL SELECT '{t}', 'not_null:{c}', CAST({'token' if t == 'sessions' else 'id'} AS VARCHAR) "
    f"FROM {t} WHERE {c} IS NULL\n"
    for t, cols in NOT_NULL.items() for c in cols)
