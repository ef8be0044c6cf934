"""Intake of write requests: validate, number and de-conflict, in arrival order.

Each job takes the request log and the current tables and returns an
``IntakeResult``: one outcome per request (accepted, or the first failed
check), the rows to append with their new ids, and audit entries. Checks
that depend only on the request are column expressions. Checks that depend
on earlier requests are expressed so they stay parallel:

* new ids use chunked prefix scans (no whole-table window);
* username uniqueness keeps the first request per value;
* competing bookings are settled in rounds of minima, first come, first served.

Registrations, whose numbers depend on each other, and logs of requests of several kinds are
settled by ``clinicforge.operators.linked``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicforge.config import (BRANCHES, DELETABLE_TABLES, HOLTER_DURATIONS, NOTE_TYPES, RESULT_NOTE_TYPES,
                                ROLES, SERVICE_KINDS)
from clinicforge.functions.dates import at_minute, hhmm, parse_date, time_minute
from clinicforge.functions.hours import is_open
from clinicforge.functions.sequence import assign_ids, request_chunk
from clinicforge.functions.text import is_blank, phone_ok, strip
from clinicforge.operators.requests import field, field_text, field_type, has_field, requests_of
from clinicforge.session import stored

BRANCH_NAMES = [b for b, _ in BRANCHES]


@dataclass
class IntakeResult:
    """Outcome per request, rows to append (with new ids) and audit entries.

    ``audit`` is numbered after the stored audit log; ``audit_rows`` are the
    same entries before numbering, for callers that number several jobs'
    entries together.
    """
    outcomes: DataFrame
    rows: DataFrame | None = None
    audit: DataFrame | None = None
    audit_rows: DataFrame | None = None


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose failure condition holds, else NULL."""
    out = F.lit(None).cast("string")
    for reason, failed in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def settle(df: DataFrame) -> DataFrame:
    """Cut lineage after validation: the judged requests feed several branches
    (outcomes, numbering, rows, audit), and a reliable checkpoint in the
    session's checkpoint folder computes them once instead of per branch."""
    return df.checkpoint(eager=True)


def with_submitter(reqs: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select(F.col("id").alias("user_id"), F.col("role").alias("u_role"),
                     F.col("branch").alias("u_branch"), F.col("active").alias("u_active"),
                     F.col("username").alias("u_username"), F.col("doctor_name").alias("u_doctor_name"))
    return reqs.join(u, "user_id", "left")


def _active(role: str) -> Column:
    """Whether the submitter is an active account of ``role``; an unknown submitter is not."""
    return F.coalesce((F.col("u_active") == 1) & (F.col("u_role") == role), F.lit(False))


def may_write(branch: Column) -> Column:
    """Active admins write anywhere; active staff only in their own branch."""
    return _active("admin") | (_active("staff") & F.coalesce(F.col("u_branch") == branch, F.lit(False)))


def _max_id(df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))


def _audit(rows: DataFrame, table: str, action: str = "create") -> DataFrame:
    return rows.select(F.col("user_id"), F.lit(action).alias("action"), F.lit(table).alias("entity"),
                       F.col("entity_id"), F.col("received_at").alias("created_at"), "request_id")


def _number_audit(audit: DataFrame, audit_log: DataFrame | None) -> DataFrame:
    base = _max_id(audit_log) if audit_log is not None else audit.sparkSession.range(1).select(F.lit(0).alias("_base"))
    numbered = assign_ids(audit.crossJoin(base), [F.col("request_id")], request_chunk(F.col("request_id")),
                          F.col("_base"), "id")
    return numbered.select("id", "user_id", "action", "entity", "entity_id", "created_at")


# ---------------------------------------------------------------- patients

PATIENT_TEXT = ["anketa_number", "visit_date", "branch", "first_name", "last_name", "father_name", "birth_date",
                "passport", "phone", "email", "status", "payment", "notes"]


def patient_form(reqs: DataFrame) -> tuple[DataFrame, Column]:
    """Registrations with their fields, and the first check that fails before the number is looked at."""
    reqs = reqs.select("*", *[field_text(c).alias(f"f_{c}") for c in PATIENT_TEXT])
    return reqs, first_failure([
        ("bad_json", ~F.col("body_ok")),
        ("unknown_branch", ~F.col("f_branch").isin(BRANCH_NAMES) | F.col("f_branch").isNull()),
        ("forbidden", ~may_write(F.col("f_branch"))),
        ("missing_field", is_blank(F.col("f_visit_date")) | is_blank(F.col("f_first_name")) | is_blank(F.col("f_last_name"))),
        ("bad_date", parse_date(F.col("f_visit_date")).isNull()),
        ("bad_birth_date", ~is_blank(F.col("f_birth_date")) & parse_date(F.col("f_birth_date")).isNull()),
        ("bad_phone", ~phone_ok(F.col("f_phone"))),
    ])


def patient_rows(numbered: DataFrame) -> DataFrame:
    """Rows for ``patients`` from accepted registrations with their new ``id`` and ``_number``."""
    status = F.when(is_blank(F.col("f_status")), F.lit("new")).otherwise(F.col("f_status"))
    return numbered.select(
        "id", F.col("_number").alias("anketa_number"), parse_date(F.col("f_visit_date")).alias("visit_date"),
        F.col("f_branch").alias("branch"), F.col("f_first_name").alias("first_name"), F.col("f_last_name").alias("last_name"),
        F.col("f_father_name").alias("father_name"), parse_date(F.col("f_birth_date")).alias("birth_date"),
        F.col("f_passport").alias("passport"), F.col("f_phone").alias("phone"), F.col("f_email").alias("email"),
        status.alias("status"), F.col("f_payment").alias("payment"), F.col("f_notes").alias("notes"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))


# ------------------------------------------------------------ appointments

def _doctor_list() -> Column:
    listed = field("doctors", "array<string>")
    raw = F.when(F.coalesce(F.size(listed), F.lit(0)) > 0, listed).otherwise(F.array(field("doctor")))
    return F.array_distinct(F.filter(F.transform(raw, lambda d: strip(d)), lambda d: d.isNotNull() & (d != "")))


def booking_form(reqs: DataFrame) -> tuple[DataFrame, Column]:
    """Booking requests with their fields, and the first check that fails before other bookings are looked at."""
    reqs = reqs.select("*", field_text("appointment_date").alias("f_date"),
                       field_text("appointment_time").alias("f_time"), field_text("branch").alias("f_branch"),
                       field_text("phone").alias("f_phone"), _doctor_list().alias("_doctors"),
                       field_text("status").alias("f_status"), field_text("anketa_number").alias("f_number"),
                       field_text("patient_name").alias("f_patient_name"), field_text("passport").alias("f_passport"),
                       field_text("notes").alias("f_notes"))
    day = parse_date(F.col("f_date"))
    minute = time_minute(F.col("f_time"))
    reqs = reqs.withColumn("_day", day).withColumn("_minute", minute) \
        .withColumn("_time", F.when(F.col("_minute").isNotNull(), hhmm(F.col("_minute"))))
    return reqs, first_failure([
        ("bad_json", ~F.col("body_ok")),
        ("bad_date", F.col("_day").isNull()),
        ("bad_time", F.col("_minute").isNull()),
        ("bad_phone", ~phone_ok(F.col("f_phone"), plus_alone=True)),
        ("missing_field", is_blank(F.col("f_branch")) | (F.size("_doctors") == 0)),
        ("forbidden", ~may_write(F.col("f_branch"))),
        ("closed", ~is_open(F.col("f_branch"), F.col("_day"), F.col("_minute"))),
    ])


def booking_rows(numbered: DataFrame) -> DataFrame:
    """Rows for ``appointments`` from accepted bookings, one for each ``doctor``, with their new ``id``."""
    return numbered.select(
        "id", F.col("_day").alias("appointment_date"), F.col("_time").alias("appointment_time"),
        F.col("f_branch").alias("branch"), "doctor", F.col("f_number").alias("anketa_number"),
        F.col("f_patient_name").alias("patient_name"), F.col("f_passport").alias("passport"),
        F.col("f_phone").alias("phone"),
        F.when(is_blank(F.col("f_status")), F.lit("scheduled")).otherwise(F.col("f_status")).alias("status"),
        F.col("f_notes").alias("notes"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))


def first_come(wishes: DataFrame, item: list[str]) -> DataFrame:
    """Requests that get all items that they wish for; a request that misses one leaves the others free.

    ``wishes`` has a row for each request and item. In each round a request wins if it is the earliest for all its
    items, and those that wanted one of them too are out. Only requests that wait for another one that waits
    itself go on to the next round, so there are few, and no item's requests are ever gathered in one place.
    """
    waiting, winners = stored(wishes, "wishes"), []
    while not waiting.isEmpty():
        firsts = waiting.join(waiting.groupBy(*item).agg(F.min("request_id").alias("_first")), item)
        won = stored(firsts.groupBy("request_id").agg(F.bool_and(F.col("request_id") == F.col("_first")).alias("_all")).where("_all").select("request_id"), "winners")
        taken = waiting.join(won, "request_id", "left_semi").select(*item)
        out = waiting.join(taken, item, "left_semi").select("request_id").distinct()
        waiting = stored(waiting.join(out, "request_id", "left_anti"), "wishes")
        winners.append(won)
    return reduce(DataFrame.union, winners) if winners else waiting.select("request_id")


def book_appointments(requests: DataFrame, appointments: DataFrame, users: DataFrame,
                      audit_log: DataFrame | None = None, issued: DataFrame | None = None) -> IntakeResult:
    """Validate bookings, check hours and slot conflicts first come first served, per doctor row.

    Stored bookings block a request through an equi-join on (date, time, doctor); among the others the
    first come, first served (``first_come``). New ids follow the highest one in ``issued``, which holds deleted
    rows too; without it, the highest one in ``appointments``.
    """
    reqs, pre = booking_form(with_submitter(requests_of(requests, "appointment"), users))
    judged = settle(reqs.withColumn("reason", pre).drop("body_json"))
    valid = judged.where(F.col("reason").isNull())

    wanted = valid.select("request_id", "_day", "_time", F.explode("_doctors").alias("_doctor"))
    stored = appointments.select(F.col("appointment_date").alias("_day"), F.col("appointment_time").alias("_time"),
                                 F.col("doctor").alias("_doctor")).distinct()
    blocked = wanted.join(stored, ["_day", "_time", "_doctor"], "left_semi").select("request_id").distinct()
    open_reqs = valid.join(blocked, "request_id", "left_anti")
    winners = first_come(open_reqs.select("request_id", F.col("_day"), "_time", F.explode("_doctors").alias("_doctor")),
                         ["_day", "_time", "_doctor"]).withColumn("_won", F.lit(True))
    decided = (judged.join(winners, "request_id", "left")
               .withColumn("reason", F.when(F.col("reason").isNull() & F.col("_won").isNull(), F.lit("conflict"))
                           .otherwise(F.col("reason"))))
    accepted = decided.where(F.col("reason").isNull()).select(
        "*", F.posexplode("_doctors").alias("_pos", "doctor"))
    chunk = request_chunk(F.col("request_id"))
    numbered = assign_ids(accepted.crossJoin(_max_id(appointments if issued is None else issued)), [F.col("request_id"), F.col("_pos")], chunk,
                          F.col("_base"), "id")
    rejected = decided.where(F.col("reason").isNotNull())
    outcomes = (numbered.select("request_id", "doctor", F.lit(True).alias("accepted"),
                                F.lit(None).cast("string").alias("reason"),
                                F.col("_day").alias("appointment_date"), F.col("_time").alias("appointment_time"))
                .unionByName(rejected.select("request_id", F.lit(None).cast("string").alias("doctor"),
                                             F.lit(False).alias("accepted"), "reason",
                                             F.col("_day").alias("appointment_date"),
                                             F.col("_time").alias("appointment_time"))))
    per_request = (numbered.groupBy("request_id", "user_id", "received_at")
                   .agg(F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("entity_id")))
    audit_rows = _audit(per_request, "appointments")
    return IntakeResult(outcomes, booking_rows(numbered), _number_audit(audit_rows, audit_log), audit_rows)


# ----------------------------------------------------------------- holters

def _json_integer(name: str) -> Column:
    t = field_type(name)
    return (t == "BIGINT") | (t == "INT") | (t == "SMALLINT") | (t == "TINYINT")


def _due() -> Column:
    return at_minute(F.col("_day"), F.col("_minute")) + F.make_dt_interval(F.lit(0), F.col("_duration"))


def loan_form(reqs: DataFrame) -> tuple[DataFrame, Column]:
    """Loan requests with their fields, and the first check that fails."""
    present = has_field("duration_hours") & (field_type("duration_hours") != "VOID")
    text = field_text("duration_hours")
    is_int = _json_integer("duration_hours") | ((field_type("duration_hours") == "STRING") & text.rlike("^[0-9]+$"))
    duration = F.when(~present, F.lit(24)).otherwise(text.try_cast("int"))
    reqs = reqs.select("*", field_text("branch").alias("f_branch"),
                       parse_date(field("provided_date")).alias("_day"),
                       time_minute(field("provided_time")).alias("_minute"),
                       field_text("phone").alias("f_phone"), duration.alias("_duration"),
                       present.alias("_present"), is_int.alias("_is_int"),
                       *[field_text(c).alias(f"f_{c}") for c in ["anketa_number", "patient_name", "provided_status",
                                                                  "return_status", "actual_return", "notes"]])
    return reqs, first_failure([
        ("bad_json", ~F.col("body_ok")),
        ("unknown_branch", ~F.col("f_branch").isin(BRANCH_NAMES) | F.col("f_branch").isNull()),
        ("forbidden", ~may_write(F.col("f_branch"))),
        ("bad_date", F.col("_day").isNull()),
        ("bad_time", F.col("_minute").isNull()),
        ("not_integer", F.col("_present") & ~F.col("_is_int")),
        ("bad_phone", ~phone_ok(F.col("f_phone"), plus_alone=True)),
        ("bad_duration", ~F.coalesce(F.col("_duration").isin(HOLTER_DURATIONS), F.lit(False))),
    ])


def loan_rows(numbered: DataFrame) -> DataFrame:
    """Rows for ``holters`` from accepted loans with their new ``id``."""
    return numbered.select(
        "id", F.col("f_anketa_number").alias("anketa_number"), F.col("f_patient_name").alias("patient_name"),
        F.col("f_phone").alias("phone"), F.col("f_branch").alias("branch"), F.col("_day").alias("provided_date"),
        hhmm(F.col("_minute")).alias("provided_time"), F.col("_duration").cast("int").alias("duration_hours"),
        _due().alias("return_at"), F.col("f_provided_status").alias("provided_status"),
        F.col("f_return_status").alias("return_status"), F.col("f_actual_return").alias("actual_return"),
        F.col("f_notes").alias("notes"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))


def issue_holters(requests: DataFrame, users: DataFrame, holters: DataFrame | None = None,
                  audit_log: DataFrame | None = None) -> IntakeResult:
    """Validate loan requests, compute the due time and prepare accepted loans."""
    reqs, reason = loan_form(with_submitter(requests_of(requests, "holter"), users))
    judged = settle(reqs.withColumn("reason", reason).drop("body_json"))
    ok = F.col("reason").isNull()
    outcomes = judged.select(
        "request_id", ok.alias("accepted"), "reason",
        F.when(ok, F.col("_day")).alias("provided_date"),
        F.when(ok, hhmm(F.col("_minute"))).alias("provided_time"),
        F.when(ok, F.col("_duration")).cast("int").alias("duration_hours"),
        F.when(ok, _due()).alias("return_at"))
    accepted = judged.where(ok)
    base = _max_id(holters) if holters is not None else accepted.sparkSession.range(1).select(F.lit(0).alias("_base"))
    numbered = assign_ids(accepted.crossJoin(base), [F.col("request_id")], request_chunk(F.col("request_id")),
                          F.col("_base"), "id")
    audit_rows = _audit(numbered.withColumn("entity_id", F.col("id").cast("string")), "holters")
    return IntakeResult(outcomes, loan_rows(numbered), _number_audit(audit_rows, audit_log), audit_rows)


# ----------------------------------------------------------- service orders

def _line_fields(elem: Column) -> Column:
    def g(name, t="string"):
        return F.try_variant_get(elem, f"$.{name}", t)
    ptype = F.schema_of_variant(F.try_variant_get(elem, "$.price", "variant"))
    return F.struct(strip(g("category")).alias("category"), strip(g("service_name")).alias("service_name"),
                    strip(g("doctor")).alias("doctor"), strip(g("price")).alias("price_text"),
                    ptype.alias("price_type"))


def _price() -> Column:
    text = F.col("_line.price_text")
    return F.when(text.isNull() | (text == ""), F.lit(0)).otherwise(text.try_cast("long")).cast("long")


def order_form(reqs: DataFrame) -> tuple[DataFrame, Column]:
    """Service orders with their fields and kept ``_lines``, and the first check that fails."""
    listed = F.try_variant_get(F.col("body_json"), "$.services", "array<variant>")
    flat = F.array(F.struct(strip(field("category")).alias("category"),
                            strip(field("service_name")).alias("service_name"),
                            strip(field("doctor")).alias("doctor"), strip(field("price")).alias("price_text"),
                            field_type("price").alias("price_type")))
    lines = F.when(has_field("services"), F.transform(listed, _line_fields)).otherwise(flat)
    indexed = F.transform(lines, lambda x, i: x.withField("line_no", i))
    kept = F.filter(indexed, lambda x: x["service_name"].isNotNull() & (x["service_name"] != ""))

    def int_type(t: Column) -> Column:
        return (t == "BIGINT") | (t == "INT")

    def price_ok(x: Column) -> Column:
        return (x["price_text"].isNull() | (x["price_text"] == "") | int_type(x["price_type"])
                | ((x["price_type"] == "STRING") & x["price_text"].rlike(r"^[+-]?[0-9]+$")
                   & x["price_text"].try_cast("long").isNotNull()))

    reqs = reqs.select("*", field_text("kind").alias("f_kind"), field_text("branch").alias("f_branch"),
                       field_text("anketa_number").alias("f_number"), F.coalesce(kept, F.array()).alias("_lines"),
                       field_text("status").alias("f_status"), field_text("notes").alias("f_notes"))
    return reqs, first_failure([
        ("bad_json", ~F.col("body_ok")),
        ("bad_kind", ~F.col("f_kind").isin(SERVICE_KINDS) | F.col("f_kind").isNull()),
        ("unknown_branch", ~F.col("f_branch").isin(BRANCH_NAMES) | F.col("f_branch").isNull()),
        ("forbidden", ~may_write(F.col("f_branch"))),
        ("missing_patient", is_blank(F.col("f_number"))),
        ("missing_doctor", F.exists("_lines", lambda x: x["doctor"].isNull() | (x["doctor"] == ""))),
        ("bad_price", F.exists("_lines", lambda x: ~price_ok(x))),
        ("no_lines", F.size("_lines") == 0),
    ])


def order_rows(numbered: DataFrame) -> DataFrame:
    """Rows for ``service_orders`` from accepted orders, one for each kept ``_line``, with their new ``id``."""
    return numbered.select(
        "id", F.col("f_number").alias("anketa_number"), F.col("f_kind").alias("kind"),
        F.col("f_branch").alias("branch"), F.col("_line.doctor").alias("doctor"),
        F.col("_line.category").alias("category"), F.col("_line.service_name").alias("service_name"),
        _price().alias("price"), F.col("f_status").alias("status"), F.col("f_notes").alias("notes"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))


def order_services(requests: DataFrame, users: DataFrame, services: DataFrame | None = None,
                   audit_log: DataFrame | None = None) -> IntakeResult:
    """Validate service orders, split them into priced lines, all or nothing per request."""
    reqs, reason = order_form(with_submitter(requests_of(requests, "service_order"), users))
    judged = settle(reqs.withColumn("reason", reason).drop("body_json"))
    accepted = judged.where(F.col("reason").isNull()).select("*", F.explode("_lines").alias("_line"))
    accepted = accepted.withColumn("_price", _price())
    base = _max_id(services) if services is not None else accepted.sparkSession.range(1).select(F.lit(0).alias("_base"))
    numbered = assign_ids(accepted.crossJoin(base), [F.col("request_id"), F.col("_line.line_no")],
                          request_chunk(F.col("request_id")), F.col("_base"), "id")
    outcomes = (numbered.select("request_id", F.col("_line.line_no").cast("int").alias("line_no"),
                                F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
                                F.col("_line.service_name").alias("service_name"),
                                F.col("_line.doctor").alias("doctor"), F.col("_price").alias("price"))
                .unionByName(judged.where(F.col("reason").isNotNull()).select(
                    "request_id", F.lit(None).cast("int").alias("line_no"), F.lit(False).alias("accepted"),
                    "reason", F.lit(None).cast("string").alias("service_name"),
                    F.lit(None).cast("string").alias("doctor"), F.lit(None).cast("long").alias("price"))))
    per_request = (numbered.groupBy("request_id", "user_id", "received_at")
                   .agg(F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("entity_id")))
    audit_rows = _audit(per_request, "service_orders")
    return IntakeResult(outcomes, order_rows(numbered), _number_audit(audit_rows, audit_log), audit_rows)


# ------------------------------------------------------------------- notes

def _author() -> Column:
    return F.when(~is_blank(F.col("u_doctor_name")), F.col("u_doctor_name")).otherwise(F.col("u_username"))


def note_form(reqs: DataFrame) -> tuple[DataFrame, Column]:
    """Notes with their fields, and the first check that fails before the patient is looked up."""
    note_type = F.when(is_blank(field("note_type")), F.lit("diagnosis")).otherwise(field_text("note_type"))
    reqs = reqs.select("*", note_type.alias("_type"), field_text("anketa_number").alias("f_number"),
                       is_blank(field("diagnosis")).alias("_no_diagnosis"),
                       (is_blank(field("prescription")) & is_blank(field("notes"))).alias("_no_result"),
                       *[field_text(c).alias(f"f_{c}") for c in ["complaints", "diagnosis", "prescription", "notes"]])
    return reqs, first_failure([
        ("bad_json", ~F.col("body_ok")),
        ("forbidden", ~_active("doctor")),
        ("bad_type", ~F.col("_type").isin(NOTE_TYPES)),
        ("missing_patient", is_blank(F.col("f_number"))),
        ("missing_diagnosis", F.col("_no_diagnosis")),
        ("missing_result", F.col("_type").isin(RESULT_NOTE_TYPES) & F.col("_no_result")),
    ])


def note_rows(numbered: DataFrame) -> DataFrame:
    """Rows for ``doctor_notes`` from accepted notes with their new ``id`` and their author's account."""
    return numbered.select(
        "id", F.col("f_number").alias("anketa_number"), _author().alias("doctor"), F.col("_type").alias("note_type"),
        F.col("f_complaints").alias("complaints"), F.col("f_diagnosis").alias("diagnosis"),
        F.col("f_prescription").alias("prescription"), F.col("f_notes").alias("notes"),
        F.col("user_id").alias("created_by"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))


def write_doctor_notes(requests: DataFrame, patients: DataFrame, users: DataFrame,
                       notes: DataFrame | None = None, audit_log: DataFrame | None = None) -> IntakeResult:
    """Validate clinical notes by doctors; author and doctor name come from the account."""
    reqs, reason = note_form(with_submitter(requests_of(requests, "note"), users))
    known = patients.select(F.col("anketa_number").alias("f_number")).distinct().withColumn("_known", F.lit(True))
    reqs = reqs.join(known, "f_number", "left")
    reason = F.coalesce(reason, F.when(F.col("_known").isNull(), F.lit("unknown_patient")))
    judged = settle(reqs.withColumn("reason", reason).drop("body_json"))
    ok = F.col("reason").isNull()
    outcomes = judged.select("request_id", ok.alias("accepted"), "reason", F.col("f_number").alias("anketa_number"),
                             F.when(ok, F.col("_type")).alias("note_type"), F.when(ok, _author()).alias("doctor"),
                             F.when(ok, F.col("user_id")).alias("created_by"))
    accepted = judged.where(ok)
    base = _max_id(notes) if notes is not None else accepted.sparkSession.range(1).select(F.lit(0).alias("_base"))
    numbered = assign_ids(accepted.crossJoin(base), [F.col("request_id")], request_chunk(F.col("request_id")),
                          F.col("_base"), "id")
    audit_rows = _audit(numbered.withColumn("entity_id", F.col("id").cast("string")), "doctor_notes")
    return IntakeResult(outcomes, note_rows(numbered), _number_audit(audit_rows, audit_log), audit_rows)


# ------------------------------------------------------------------- users

def account_links() -> tuple[Column, Column]:
    """Branch and doctor name that an account of its role may keep."""
    return (F.when(F.col("_role") == "staff", F.col("f_branch")),
            F.when(F.col("_role").isin("doctor", "manager") & ~is_blank(F.col("f_doctor_name")), F.col("f_doctor_name")))


def account_form(reqs: DataFrame) -> tuple[DataFrame, Column]:
    """Account requests with their fields, and the first check that fails before the name is looked up."""
    role = F.when(is_blank(field("role")), F.lit("staff")).otherwise(field_text("role"))
    reqs = reqs.select("*", field_text("username").alias("f_username"), role.alias("_role"),
                       field_text("branch").alias("f_branch"), field_text("doctor_name").alias("f_doctor_name"))
    return reqs, first_failure([
        ("bad_json", ~F.col("body_ok")),
        ("forbidden", ~_active("admin")),
        ("missing_username", is_blank(F.col("f_username"))),
        ("bad_role", ~F.col("_role").isin(ROLES)),
        ("missing_branch", (F.col("_role") == "staff") & is_blank(F.col("f_branch"))),
        ("missing_doctor_name", (F.col("_role") == "doctor") & is_blank(F.col("f_doctor_name"))),
    ])


def account_rows(numbered: DataFrame) -> DataFrame:
    """Rows for ``users`` from accepted accounts with their new ``id``."""
    branch, doctor_name = account_links()
    return numbered.select("id", F.col("f_username").alias("username"),
                           F.lit("").alias("password_hash"), F.col("_role").alias("role"), branch.alias("branch"),
                           doctor_name.alias("doctor_name"), F.lit(1).alias("active"),
                           F.col("received_at").alias("created_at"))


def create_users(requests: DataFrame, users: DataFrame, audit_log: DataFrame | None = None,
                 issued: DataFrame | None = None) -> IntakeResult:
    """Validate account creation by admins; the first request for a free username wins.

    ``issued`` as in ``book_appointments``.
    """
    reqs, pre = account_form(with_submitter(requests_of(requests, "user"), users))
    judged = settle(reqs.withColumn("reason", pre).drop("body_json"))
    names = users.select(F.col("username").alias("f_username")).distinct().withColumn("_stored", F.lit(True))
    valid = judged.where(F.col("reason").isNull())
    firsts = valid.groupBy("f_username").agg(F.min("request_id").alias("_first_request"))
    late = (valid.join(names, "f_username", "left").join(firsts, "f_username", "left")
            .select("request_id", F.when(F.col("_stored").isNotNull()
                                         | (F.col("request_id") != F.col("_first_request")),
                                         F.lit("username_taken")).alias("_late")))
    decided = judged.join(late, "request_id", "left").withColumn("reason", F.coalesce("reason", "_late"))
    ok = F.col("reason").isNull()
    branch, doctor_name = account_links()
    outcomes = decided.select("request_id", ok.alias("accepted"), "reason", F.col("f_username").alias("username"),
                              F.when(ok, F.col("_role")).alias("role"), F.when(ok, branch).alias("branch"),
                              F.when(ok, doctor_name).alias("doctor_name"))
    accepted = decided.where(ok)
    numbered = assign_ids(accepted.crossJoin(_max_id(users if issued is None else issued)), [F.col("request_id")],
                          request_chunk(F.col("request_id")), F.col("_base"), "id")
    audit_rows = _audit(numbered.withColumn("entity_id", F.col("id").cast("string")), "users")
    return IntakeResult(outcomes, account_rows(numbered), _number_audit(audit_rows, audit_log), audit_rows)


# --------------------------------------------------------------- deletions

def apply_deletions(requests: DataFrame, users: DataFrame, tables: dict[str, DataFrame],
                    notes: DataFrame, sessions: DataFrame, audit_log: DataFrame | None = None
                    ) -> tuple[IntakeResult, dict[str, DataFrame]]:
    """Judge delete requests and return outcomes with the next version of each table.

    A row is deleted by the first request allowed to delete it; later
    requests for it find it gone. That is a minimum per (table, id) over the
    allowed requests, so no request needs to see another's result.
    """
    reqs = with_submitter(requests_of(requests, "delete"), users)
    reqs = reqs.select("*", field_text("entity").alias("f_table"), field("entity_id", "bigint").alias("f_id"))
    # Written first, so that Spark knows how few ids are asked for and need not shuffle the tables.
    reqs = stored(reqs.drop("body_json"), "deletions-asked")

    def asked(name: str) -> DataFrame:
        return reqs.where(F.col("f_table") == name).select("f_id").distinct()

    stacked = reduce(DataFrame.unionByName, [
        df.select(F.col("id").alias("f_id"), F.col("branch").alias("_row_branch")).join(asked(name), "f_id", "left_semi")
        .withColumn("f_table", F.lit(name)) for name, df in tables.items() if name in DELETABLE_TABLES])
    stacked = stacked.withColumn("_exists", F.lit(True))
    authors = (notes.select(F.col("created_by").alias("f_id")).join(asked("users"), "f_id", "left_semi").distinct()
               .withColumn("f_table", F.lit("users")).withColumn("_author", F.lit(True)))
    reqs = reqs.join(stacked, ["f_table", "f_id"], "left").join(authors, ["f_table", "f_id"], "left")
    admin = _active("admin")
    early = first_failure([
        ("bad_json", ~F.col("body_ok")),
        ("unknown_table", ~F.col("f_table").isin(DELETABLE_TABLES) | F.col("f_table").isNull()),
        ("forbidden", (F.col("f_table") == "users") & ~admin),
        ("self", (F.col("f_table") == "users") & admin & (F.col("f_id") == F.col("user_id"))),
        ("not_found", F.col("_exists").isNull()),
    ])
    late = first_failure([
        ("forbidden", ~admin & ~F.col("_row_branch").eqNullSafe(F.col("u_branch"))),
        ("authored_notes", (F.col("f_table") == "users") & F.col("_author").isNotNull()),
    ])
    judged = settle(reqs.withColumn("_early", early).withColumn("_own", late))
    winners = (judged.where(F.col("_early").isNull() & F.col("_own").isNull())
               .groupBy("f_table", "f_id").agg(F.min("request_id").alias("_winner")))
    judged = (judged.join(winners, ["f_table", "f_id"], "left")
              .withColumn("_first_ok", F.when(F.col("_early").isNull(), F.col("_winner"))))
    reason = (F.when(F.col("_early").isNotNull(), F.col("_early"))
              .when(F.col("request_id") > F.col("_first_ok"), F.lit("not_found"))
              .otherwise(F.col("_own")))
    decided = stored(judged.withColumn("reason", reason), "deletions-decided")
    ok = F.col("reason").isNull()
    outcomes = decided.select("request_id", F.col("f_table").alias("entity"), F.col("f_id").alias("entity_id"),
                              ok.alias("deleted"), "reason")
    gone = decided.where(ok).select("f_table", "f_id", "user_id", "received_at", "request_id")
    next_tables = {}
    for name, df in tables.items():
        ids = gone.where(F.col("f_table") == name).select(F.col("f_id").alias("id"))
        next_tables[name] = df.join(ids, "id", "left_anti")
    dropped_users = gone.where(F.col("f_table") == "users").select(F.col("f_id").alias("user_id"))
    next_tables["sessions"] = sessions.join(dropped_users, "user_id", "left_anti")
    audit_rows = gone.select("user_id", F.lit("delete").alias("action"), F.col("f_table").alias("entity"),
                             F.col("f_id").cast("string").alias("entity_id"),
                             F.col("received_at").alias("created_at"), "request_id")
    return IntakeResult(outcomes, None, _number_audit(audit_rows, audit_log), audit_rows), next_tables


WRITE_ENTITIES = ["patient", "appointment", "holter", "service_order", "note", "user", "delete"]
