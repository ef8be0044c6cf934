"""Accounts, sessions and role-scoped views.

Scoped counts are reduced to one row per branch value before meeting the
accounts, so each account costs a lookup, not a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicforge.config import ROLES, SESSION_IDLE_MINUTES
from clinicforge.operators.documents import acting_doctor
from clinicforge.operators.requests import field, field_text, requests_of


def active_doctors(doctors: DataFrame) -> DataFrame:
    """Active doctors offered for booking, by name (binary order)."""
    return doctors.where(F.col("active") == 1).select("id", "name", "specialty").orderBy("name", "id")


ACTIVE_DOCTORS_SQL = "SELECT id, name, specialty FROM doctors WHERE active = 1 ORDER BY name, id"


def user_directory(users: DataFrame) -> DataFrame:
    """Public account columns with the acting doctor name; no password data."""
    return users.select("id", "username", "role", "branch", "active",
                        acting_doctor(F.col("role"), F.col("doctor_name"), F.col("username")).alias("acting_doctor"))


USER_DIRECTORY_SQL = """
SELECT id, username, role, branch, active,
       CASE WHEN role = 'doctor' THEN coalesce(nullif(doctor_name, ''), username)
            WHEN role = 'manager' THEN CASE WHEN trim(coalesce(doctor_name, '')) <> '' THEN doctor_name END END AS acting_doctor
FROM users
"""


def active_sessions(sessions: DataFrame, users: DataFrame, now) -> DataFrame:
    """Sessions still valid at ``now`` whose account is active."""
    u = users.where(F.col("active") == 1).select(F.col("id").alias("user_id"), "username", "role")
    return (sessions.where(F.col("expires_at") > F.lit(now)).join(u, "user_id", "inner")
            .select("token", "user_id", "username", "role", "expires_at"))


ACTIVE_SESSIONS_SQL = """
SELECT s.token, s.user_id, u.username, u.role, s.expires_at
FROM sessions s JOIN users u ON u.id = s.user_id
WHERE u.active = 1 AND s.expires_at > TIMESTAMP '2024-01-17 00:00:00'
"""


def visible_row_counts(users: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each branch-scoped table that each active account's list views can show.

    Staff with a branch see rows of exactly that branch; everyone else
    (admins, managers, doctors, staff without a branch) sees all rows.
    """
    counts = None
    for name, df in tables.items():
        c = df.groupBy("branch").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    totals = counts.groupBy("table_name").agg(F.sum("n").alias("all_n"))
    viewers = users.where(F.col("active") == 1).select(
        F.col("id").alias("user_id"),
        F.when((F.col("role") == "staff") & F.col("branch").isNotNull(), F.col("branch")).alias("scope"))
    per_table = viewers.crossJoin(F.broadcast(totals))
    scoped = counts.select(F.col("table_name").alias("_t"), F.col("branch").alias("_b"), "n")
    joined = per_table.join(scoped, (per_table["table_name"] == scoped["_t"])
                            & (per_table["scope"] == scoped["_b"]), "left")
    return joined.select("user_id", "table_name",
                         F.when(F.col("scope").isNull(), F.col("all_n"))
                         .otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("visible_rows"))


VISIBLE_ROW_COUNTS_SQL = """
WITH v AS (SELECT id AS user_id, CASE WHEN role = 'staff' THEN branch END AS scope FROM users WHERE active = 1),
t AS (SELECT 'patients' AS table_name, branch FROM patients UNION ALL SELECT 'appointments', branch FROM appointments
      UNION ALL SELECT 'holters', branch FROM holters UNION ALL SELECT 'service_orders', branch FROM service_orders),
names AS (SELECT * FROM (VALUES ('patients'), ('appointments'), ('holters'), ('service_orders')) x(table_name))
SELECT v.user_id, names.table_name,
       (SELECT count(*) FROM t WHERE t.table_name = names.table_name AND (v.scope IS NULL OR t.branch = v.scope)) AS visible_rows
FROM v, names
"""


def latest_records(tables: dict[str, DataFrame], limit: int = 500) -> DataFrame:
    """The newest ``limit`` rows by id of each table, ranked, with their branch.

    Each table is cut to its top rows with a top-k sort before ranking, so
    the single-partition ranking window only ever sees ``limit`` rows.
    """
    out = None
    for name, df in tables.items():
        top = df.select("id", "branch").orderBy(F.desc("id")).limit(limit)
        ranked = top.select(F.lit(name).alias("table_name"), "id",
                            F.row_number().over(Window.orderBy(F.desc("id"))).cast("int").alias("rank"), "branch")
        out = ranked if out is None else out.unionByName(ranked)
    return out


LATEST_RECORDS_SQL = """
SELECT table_name, id, CAST(rank AS INTEGER) AS rank, branch FROM (
  SELECT 'patients' AS table_name, id, branch, row_number() OVER (ORDER BY id DESC) AS rank FROM patients
  UNION ALL SELECT 'appointments', id, branch, row_number() OVER (ORDER BY id DESC) FROM appointments
  UNION ALL SELECT 'holters', id, branch, row_number() OVER (ORDER BY id DESC) FROM holters
  UNION ALL SELECT 'service_orders', id, branch, row_number() OVER (ORDER BY id DESC) FROM service_orders)
WHERE rank <= 500
"""


def find_patients(requests: DataFrame, patients: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve logged record-number lookups; admins find any patient, staff their own branch."""
    finds = (requests_of(requests, "find").where("body_ok")
             .select("request_id", "user_id", field_text("anketa_number").alias("number")))
    u = users.where(F.col("active") == 1).select(F.col("id").alias("user_id"), "role",
                                                 F.col("branch").alias("_ubranch"))
    p = patients.select(F.col("id").alias("patient_id"), "anketa_number", "branch")
    joined = finds.join(u, "user_id", "inner").join(p, F.col("number") == p["anketa_number"], "inner")
    allowed = (F.col("role") == "admin") | ((F.col("role") == "staff") & (F.col("branch") == F.col("_ubranch")))
    return joined.where(allowed).select("request_id", "patient_id", "anketa_number", "branch")


FIND_PATIENTS_SQL = r"""
WITH q AS (SELECT request_id, arg_min({'u': user_id, 'b': body}, received_at) AS r FROM requests WHERE entity = 'find' GROUP BY 1),
n AS (SELECT request_id, r.u AS user_id, regexp_replace(r.b->>'$.anketa_number', '^\s+|\s+$', '', 'g') AS number FROM q WHERE json_valid(r.b))
SELECT n.request_id, p.id AS patient_id, p.anketa_number, p.branch
FROM n JOIN users u ON u.id = n.user_id AND u.active = 1 JOIN patients p ON p.anketa_number = n.number
WHERE u.role = 'admin' OR (u.role = 'staff' AND u.branch = p.branch)
"""


def activity_buckets(activity: DataFrame, idle_minutes: int = SESSION_IDLE_MINUTES) -> DataFrame:
    """Per (token, idle-length bucket): first and last time and the number of distinct times.

    Inside one bucket consecutive times are always less than the idle limit
    apart, so a session can only end between buckets. Partial aggregation
    summarises a hot token in every task before the shuffle. Times are wall-clock
    times: no session time zone moves them.
    """
    minute = F.unix_date(F.to_date("at")).cast("long") * 1440 + F.hour("at") * 60 + F.minute("at")
    bucket = F.floor(minute / F.lit(idle_minutes))
    return (activity.where(F.col("at").isNotNull())
            .groupBy("token", bucket.alias("bucket"))
            .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"),
                 F.count_distinct("at").alias("n")))


def lifetimes_from_buckets(buckets: DataFrame, idle_minutes: int = SESSION_IDLE_MINUTES) -> DataFrame:
    """Apply the idle rule over a token's buckets in time order (bounded by its time span)."""
    w = Window.partitionBy("token").orderBy("bucket")
    gap = F.col("first_at") - F.lag("last_at").over(w)
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(idle_minutes))
    flagged = buckets.withColumn("_break", F.when(gap >= limit, 1).otherwise(0))
    flagged = flagged.withColumn("_broken", F.sum("_break").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    kept = flagged.where(F.col("_broken") == 0)
    return (kept.groupBy("token")
            .agg(F.min("first_at").alias("login_at"), F.max("last_at").alias("last_at"),
                 F.sum("n").cast("long").alias("accepted"))
            .withColumn("expires_at", F.col("last_at") + limit))


def session_lifetimes(activity: DataFrame, idle_minutes: int = SESSION_IDLE_MINUTES) -> DataFrame:
    """Per token: login, last accepted time, accepted count and expiry under the idle rule.

    The earliest distinct time is the login; later times are accepted while
    each is less than ``idle_minutes`` after the previous accepted one, and
    the first longer gap ends the session for good. The ordered scan runs
    over per-bucket summaries, not raw rows, so a token with a huge share of
    all activity is still summarised by many tasks.
    """
    return lifetimes_from_buckets(activity_buckets(activity, idle_minutes), idle_minutes)


SESSION_LIFETIMES_SQL = """
WITH d AS (SELECT DISTINCT token, "at" AS t FROM activity WHERE "at" IS NOT NULL),
g AS (SELECT token, t, CASE WHEN t - lag(t) OVER (PARTITION BY token ORDER BY t) >= INTERVAL 15 MINUTE THEN 1 ELSE 0 END AS brk FROM d),
c AS (SELECT token, t, sum(brk) OVER (PARTITION BY token ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS broken FROM g)
SELECT token, min(t) AS login_at, max(t) AS last_at, count(*) AS accepted, max(t) + INTERVAL 15 MINUTE AS expires_at
FROM c WHERE broken = 0 GROUP BY token
"""


def revoke_sessions(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions left after logout and revocation requests, each judged against the input."""
    rv = (requests_of(requests, "revoke").where("body_ok")
          .select(field("token").alias("token"), field("user_id", "bigint").alias("uid"),
                  field("scope").alias("scope")))
    by_token = rv.where(F.col("uid").isNull() & F.col("token").isNotNull()).select("token").distinct()
    all_of = rv.where(F.col("uid").isNotNull() & (F.col("scope") == "all")).select(F.col("uid").alias("user_id")).distinct()
    others = (rv.where(F.col("uid").isNotNull() & (F.col("scope") == "others") & F.col("token").isNotNull())
              .select(F.col("uid").alias("_ouid"), F.col("token").alias("_keep")))
    out = sessions.join(by_token, "token", "left_anti").join(all_of, "user_id", "left_anti")
    return out.join(others, (out["user_id"] == others["_ouid"]) & (out["token"] != others["_keep"]), "left_anti")


def apply_role_changes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Next version of users after role changes; the latest change per username wins."""
    changes = (requests_of(requests, "role_change").where("body_ok")
               .select("request_id", field("username").alias("username"), field("role").alias("new_role"))
               .where(F.col("new_role").isin(ROLES)))
    latest = changes.groupBy("username").agg(F.max_by("new_role", "request_id").alias("new_role"))
    joined = users.join(latest, "username", "left")
    changed = F.col("new_role").isNotNull()
    role = F.when(changed, F.col("new_role")).otherwise(F.col("role"))
    return joined.select(
        "id", "username", "password_hash", role.alias("role"),
        F.when(changed & (role != "staff"), F.lit(None)).otherwise(F.col("branch")).alias("branch"),
        F.when(changed & ~role.isin("doctor", "manager"), F.lit(None)).otherwise(F.col("doctor_name")).alias("doctor_name"),
        "active", "created_at")


def scope_rows(df: DataFrame, role: str | None, user_branch: str | None, requested_branch: str | None = None,
               strict: bool = False) -> DataFrame:
    """Rows of a branch-scoped table that one viewer's list views show.

    Admins and managers see the requested branch, or everything when none (or
    an unknown one) is requested; other roles see their own branch. A viewer
    without a branch sees everything, as the register's views do; with
    ``strict`` such a viewer sees nothing instead. Tables without a branch
    column pass through.
    """
    from clinicforge.config import BRANCHES, MANAGEMENT_ROLES
    if "branch" not in df.columns:
        return df
    if role in MANAGEMENT_ROLES:
        names = [b for b, _ in BRANCHES]
        return df.where(F.col("branch") == requested_branch) if requested_branch in names else df
    if user_branch is None:
        return df.limit(0) if strict else df
    return df.where(F.col("branch") == F.lit(user_branch))
