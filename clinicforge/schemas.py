"""Declared schemas of the register's tables.

Reading with a declared schema skips inference and pins the types every job
relies on: ids and prices are ``long`` so sums stay exact, dates are ``date``
and stored instants are ``timestamp_ntz`` holding UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(), "BOOLEAN": T.BooleanType(),
    "DOUBLE": T.DoubleType(),
}


def _schema(ddl: str) -> T.StructType:
    """A flat schema from ``name TYPE, ...`` text (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_ITEM = T.StructType([T.StructField("category", T.StringType()), T.StructField("name", T.StringType()),
                      T.StructField("price", T.LongType()), T.StructField("label", T.StringType())])


_STAMPS = "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        "id BIGINT, anketa_number STRING, visit_date DATE, branch STRING, first_name STRING, "
        "last_name STRING, father_name STRING, birth_date DATE, passport STRING, phone STRING, "
        f"email STRING, status STRING, payment STRING, notes STRING, {_STAMPS}"
    ),
    "appointments": _schema(
        "id BIGINT, appointment_date DATE, appointment_time STRING, branch STRING, doctor STRING, "
        "anketa_number STRING, patient_name STRING, passport STRING, phone STRING, status STRING, "
        f"notes STRING, {_STAMPS}"
    ),
    "holters": _schema(
        "id BIGINT, anketa_number STRING, patient_name STRING, phone STRING, branch STRING, "
        "provided_date DATE, provided_time STRING, duration_hours INT, return_at TIMESTAMP_NTZ, "
        "provided_status STRING, return_status STRING, actual_return STRING, notes STRING, "
        f"{_STAMPS}"
    ),
    "service_orders": _schema(
        "id BIGINT, anketa_number STRING, kind STRING, branch STRING, doctor STRING, category STRING, "
        f"service_name STRING, price BIGINT, status STRING, notes STRING, {_STAMPS}"
    ),
    "doctor_notes": _schema(
        "id BIGINT, anketa_number STRING, doctor STRING, note_type STRING, complaints STRING, "
        f"diagnosis STRING, prescription STRING, notes STRING, created_by BIGINT, {_STAMPS}"
    ),
    "doctors": _schema("id BIGINT, name STRING, specialty STRING, active INT"),
    "users": _schema(
        "id BIGINT, username STRING, password_hash STRING, role STRING, branch STRING, "
        "doctor_name STRING, active INT, created_at TIMESTAMP_NTZ"
    ),
    "sessions": _schema("token STRING, user_id BIGINT, expires_at TIMESTAMP_NTZ"),
    "audit_log": _schema(
        "id BIGINT, user_id BIGINT, action STRING, entity STRING, entity_id STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "activity": _schema("token STRING, at TIMESTAMP_NTZ, path STRING"),
    "requests": _schema(
        "request_id BIGINT, user_id BIGINT, received_at TIMESTAMP_NTZ, entity STRING, body STRING"
    ),
    "linked_requests": _schema(
        "request_id BIGINT, user_id BIGINT, received_at TIMESTAMP_NTZ, entity STRING, body STRING"
    ),
    "service_catalog": T.StructType([T.StructField("kind", T.StringType()),
                                      T.StructField("items", T.ArrayType(_ITEM))]),
    "legacy_bundle": _schema("line_no BIGINT, table_name STRING, payload STRING"),
}

# Columns declared NOT NULL in the register's DDL.
NOT_NULL: dict[str, list[str]] = {
    "patients": ["id", "anketa_number", "visit_date", "branch", "first_name", "last_name",
                 "created_at", "updated_at"],
    "appointments": ["id", "appointment_date", "appointment_time", "branch", "doctor", "status",
                     "created_at", "updated_at"],
    "holters": ["id", "anketa_number", "provided_date", "provided_time", "duration_hours",
                "return_at", "created_at", "updated_at"],
    "service_orders": ["id", "anketa_number", "kind", "service_name", "price", "created_at",
                       "updated_at"],
    "doctors": ["id", "name", "active"],
    "doctor_notes": ["id", "anketa_number", "doctor", "note_type", "created_at", "updated_at"],
    "users": ["id", "username", "password_hash", "role", "active", "created_at"],
    "sessions": ["token", "user_id", "expires_at"],
}
