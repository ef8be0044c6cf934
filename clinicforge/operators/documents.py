"""Printable documents and who may open them.

Notes and loans are joined to patients (one row per number) and doctors by
exact keys. Access pairs are produced with equi-joins on a scope: all documents
for administrators, else a doctor or a branch. A scope that holds a large share of
all documents is spread over many keys, and each account looks at all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicforge.functions.text import empty_to_null, html_escape, is_blank, join_name
from clinicforge.operators.requests import field, field_text, requests_of

_ALL = "*"
#: Keys that the documents of one scope are spread over.
SPREAD = 64


def _display_name(prefix: str = "") -> Column:
    name = join_name(F.col(f"{prefix}first_name"), F.col(f"{prefix}last_name"), F.col(f"{prefix}father_name"))
    return empty_to_null(name)


def note_documents(notes: DataFrame, patients: DataFrame, doctors: DataFrame) -> DataFrame:
    """Print content of every clinical note, sections escaped."""
    p = patients.select(F.col("anketa_number").alias("_num"), F.col("first_name").alias("p_first_name"),
                        F.col("last_name").alias("p_last_name"), F.col("father_name").alias("p_father_name"))
    d = doctors.select(F.col("name").alias("_dname"), F.col("specialty").alias("_spec"))
    joined = (notes.join(p, notes["anketa_number"] == p["_num"], "left")
              .join(d, notes["doctor"] == d["_dname"], "left"))
    return joined.select(
        "id",
        F.coalesce(_display_name("p_"), F.col("anketa_number")).alias("display_name"),
        F.coalesce(empty_to_null(F.col("_spec")), F.lit("doctor")).alias("specialty"),
        F.substr(F.col("created_at").cast("string"), F.lit(1), F.lit(16)).alias("written"),
        F.when(F.col("note_type") == "diagnosis", F.lit("prescription")).otherwise(F.col("note_type")).alias("third_title"),
        html_escape(F.col("complaints")).alias("complaints"),
        html_escape(F.col("diagnosis")).alias("diagnosis"),
        html_escape(F.col("prescription")).alias("third_body"),
        html_escape(F.col("notes")).alias("notes"))


def _esc_sql(col: str) -> str:
    return (f"replace(replace(replace(replace(replace(coalesce({col}, ''), '&', '&amp;'), '<', '&lt;'), "
            f"'>', '&gt;'), '\"', '&quot;'), '''', '&#x27;')")


NOTE_DOCUMENTS_SQL = f"""
SELECT n.id,
       coalesce(nullif(concat_ws(' ', nullif(p.first_name, ''), nullif(p.last_name, ''), nullif(p.father_name, '')), ''),
                n.anketa_number) AS display_name,
       coalesce(nullif(d.specialty, ''), 'doctor') AS specialty,
       strftime(n.created_at, '%Y-%m-%d %H:%M') AS written,
       CASE WHEN n.note_type = 'diagnosis' THEN 'prescription' ELSE n.note_type END AS third_title,
       {_esc_sql('n.complaints')} AS complaints, {_esc_sql('n.diagnosis')} AS diagnosis,
       {_esc_sql('n.prescription')} AS third_body, {_esc_sql('n.notes')} AS notes
FROM doctor_notes n LEFT JOIN patients p ON p.anketa_number = n.anketa_number
LEFT JOIN doctors d ON d.name = n.doctor
"""


def holter_documents(holters: DataFrame, patients: DataFrame) -> DataFrame:
    """Print content of every loan, the name taken from the loan, the patient or the number."""
    p = patients.select(F.col("anketa_number").alias("_num"), F.col("first_name").alias("p_first_name"),
                        F.col("last_name").alias("p_last_name"), F.col("father_name").alias("p_father_name"),
                        F.col("phone").alias("_pphone"))
    joined = holters.join(p, holters["anketa_number"] == p["_num"], "left")
    return joined.select(
        "id",
        F.coalesce(empty_to_null(F.col("patient_name")), _display_name("p_"), F.col("anketa_number")).alias("display_name"),
        F.when(~is_blank(F.col("phone")), F.col("phone"))
        .when(~is_blank(F.col("_pphone")), F.col("_pphone")).otherwise(F.lit("")).alias("phone"),
        "provided_date", "provided_time", "duration_hours", "return_at")


HOLTER_DOCUMENTS_SQL = """
SELECT h.id,
       coalesce(nullif(h.patient_name, ''),
                nullif(concat_ws(' ', nullif(p.first_name, ''), nullif(p.last_name, ''), nullif(p.father_name, '')), ''),
                h.anketa_number) AS display_name,
       CASE WHEN trim(coalesce(h.phone, '')) <> '' THEN h.phone
            WHEN trim(coalesce(p.phone, '')) <> '' THEN p.phone ELSE '' END AS phone,
       h.provided_date, h.provided_time, h.duration_hours, h.return_at
FROM holters h LEFT JOIN patients p ON p.anketa_number = h.anketa_number
"""


def acting_doctor(role: Column, doctor_name: Column, username: Column) -> Column:
    """Doctor name an account acts as: doctors fall back to their username; linked managers keep theirs."""
    named = F.when(doctor_name.isNotNull() & (doctor_name != ""), doctor_name)
    return (F.when(role == "doctor", F.coalesce(named, username))
            .when(role == "manager", F.when(~is_blank(doctor_name), doctor_name)))


def _in_scope(documents: DataFrame, viewers: DataFrame) -> DataFrame:
    """(user_id, doc_id) for every document whose ``scope`` is that of the account; a NULL scope is nobody's."""
    spread = documents.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
    everywhere = viewers.where(F.col("scope").isNotNull()).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return spread.join(everywhere, ["scope", "part"]).select("user_id", "doc_id")


def visible_documents(users: DataFrame, notes: DataFrame, holters: DataFrame, patients: DataFrame,
                      appointments: DataFrame, services: DataFrame) -> DataFrame:
    """Every (account, document) pair the access rules allow, for notes and loans."""
    active = users.where(F.col("active") == 1)
    doc_name = F.when(F.col("role") == "doctor",
                      F.when(~is_blank(F.col("doctor_name")), F.col("doctor_name")).otherwise(F.col("username")))
    viewers = active.select(F.col("id").alias("user_id"), "role", "branch", doc_name.alias("acting"))

    admins = viewers.where(F.col("role") == "admin").select("user_id", F.lit(_ALL).alias("scope"))

    def for_admins(documents: DataFrame) -> DataFrame:
        return _in_scope(documents.select(F.col("id").alias("doc_id"), F.lit(_ALL).alias("scope")), admins)

    # Notes: all for admins, for doctors those under their acting name.
    note_pairs = for_admins(notes).unionByName(_in_scope(
        notes.select(F.col("id").alias("doc_id"), F.col("doctor").alias("scope")),
        viewers.where(F.col("role") == "doctor").select("user_id", F.col("acting").alias("scope")))).withColumn("doc_kind", F.lit("note"))

    # Loans: all for admins, those of their branch (NULL equals NULL) for managers and staff,
    # for doctors those of registered patients in their care.
    has_doctor = F.col("doctor").isNotNull() & (F.col("doctor") != "")
    contacts = (appointments.where(has_doctor).select("doctor", "anketa_number")
                .unionByName(services.where(has_doctor).select("doctor", "anketa_number"))
                .distinct())
    registered = patients.select("anketa_number").distinct()
    care = contacts.join(registered, "anketa_number", "left_semi")
    loans = holters.select(F.col("id").alias("doc_id"), "anketa_number", "branch")
    branch_key = F.concat(F.lit("b:"), F.coalesce(F.col("branch"), F.lit("\u0000")))
    by_scope = for_admins(holters).unionByName(_in_scope(
        loans.select("doc_id", branch_key.alias("scope")),
        viewers.where(F.col("role").isin("manager", "staff")).select("user_id", branch_key.alias("scope"))))
    doctor_viewers = viewers.where(F.col("role") == "doctor").select("user_id", F.col("acting").alias("doctor"))
    by_care = (loans.join(care, "anketa_number", "inner").join(doctor_viewers, "doctor", "inner")
               .select("user_id", "doc_id").distinct())
    return (note_pairs.unionByName(by_scope.unionByName(by_care).withColumn("doc_kind", F.lit("holter")))
            .select("user_id", "doc_kind", "doc_id"))


VISIBLE_DOCUMENTS_SQL = """
WITH v AS (SELECT id AS user_id, role, branch,
                  CASE WHEN role = 'doctor' THEN CASE WHEN trim(coalesce(doctor_name, '')) <> '' THEN doctor_name
                                                      ELSE username END END AS acting
           FROM users WHERE active = 1),
care AS (SELECT DISTINCT doctor, anketa_number FROM (
           SELECT doctor, anketa_number FROM appointments UNION ALL SELECT doctor, anketa_number FROM service_orders)
         WHERE doctor IS NOT NULL AND doctor <> '' AND anketa_number IN (SELECT anketa_number FROM patients))
SELECT v.user_id, 'note' AS doc_kind, n.id AS doc_id FROM v JOIN doctor_notes n
  ON v.role = 'admin' OR (v.role = 'doctor' AND n.doctor = v.acting)
UNION ALL
SELECT DISTINCT v.user_id, 'holter', h.id FROM v JOIN holters h
  ON v.role = 'admin' OR (v.role IN ('manager', 'staff') AND h.branch IS NOT DISTINCT FROM v.branch)
  OR (v.role = 'doctor' AND EXISTS (SELECT 1 FROM care c WHERE c.doctor = v.acting AND c.anketa_number = h.anketa_number))
"""


def enrich_from_patients(requests: DataFrame, patients: DataFrame, force: bool = False) -> DataFrame:
    """Autofill booking requests from the register where the name is blank (or always with ``force``)."""
    reqs = (requests_of(requests, "appointment").where("body_ok")
            .select("request_id", field_text("anketa_number").alias("anketa_number"),
                    field("patient_name").alias("b_name"), field("passport").alias("b_passport"),
                    field("phone").alias("b_phone"), field("branch").alias("b_branch")))
    p = patients.select(F.col("anketa_number").alias("_num"), "first_name", "last_name", "father_name",
                        F.col("passport").alias("p_passport"), F.col("phone").alias("p_phone"),
                        F.col("branch").alias("p_branch"))
    joined = reqs.join(p, reqs["anketa_number"] == p["_num"], "left")
    matched = F.col("_num").isNotNull()
    fill = matched & (F.lit(force) | is_blank(F.col("b_name")))
    blank_skip = lambda c: F.when(~is_blank(c), c)
    name = F.concat_ws(" ", blank_skip(F.col("first_name")), blank_skip(F.col("last_name")),
                       blank_skip(F.col("father_name")))
    return joined.select(
        "request_id", "anketa_number", matched.alias("matched"),
        F.when(fill, name).otherwise(F.col("b_name")).alias("patient_name"),
        F.when(fill, F.coalesce(F.col("p_passport"), F.lit(""))).otherwise(F.col("b_passport")).alias("passport"),
        F.when(fill, F.coalesce(F.col("p_phone"), F.lit(""))).otherwise(F.col("b_phone")).alias("phone"),
        F.when(fill & ~is_blank(F.col("p_branch")), F.col("p_branch")).otherwise(F.col("b_branch")).alias("branch"))


ENRICH_FROM_PATIENTS_SQL = r"""
WITH q AS (SELECT request_id, arg_min(body, received_at) AS b FROM requests WHERE entity = 'appointment' GROUP BY 1),
r AS (SELECT request_id, regexp_replace(b->>'$.anketa_number', '^\s+|\s+$', '', 'g') AS number, b->>'$.patient_name' AS name,
             b->>'$.passport' AS passport, b->>'$.phone' AS phone, b->>'$.branch' AS branch
      FROM q WHERE json_valid(b) AND json_type(b) = 'OBJECT'),
j AS (SELECT r.*, p.id IS NOT NULL AS matched, p.id IS NOT NULL AND trim(coalesce(r.name, '')) = '' AS fill,
             concat_ws(' ', CASE WHEN trim(p.first_name) <> '' THEN p.first_name END, CASE WHEN trim(p.last_name) <> '' THEN p.last_name END, CASE WHEN trim(p.father_name) <> '' THEN p.father_name END) AS full_name,
             p.passport AS p_passport, p.phone AS p_phone, p.branch AS p_branch
      FROM r LEFT JOIN patients p ON p.anketa_number = r.number)
SELECT request_id, number AS anketa_number, matched, CASE WHEN fill THEN full_name ELSE name END AS patient_name,
       CASE WHEN fill THEN coalesce(p_passport, '') ELSE passport END AS passport, CASE WHEN fill THEN coalesce(p_phone, '') ELSE phone END AS phone,
       CASE WHEN fill AND trim(coalesce(p_branch, '')) <> '' THEN p_branch ELSE branch END AS branch
FROM j
"""
