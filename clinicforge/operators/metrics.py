"""Counts, revenue and trend figures for dashboards and summaries.

Every figure is an aggregate over whole tables. Filters compare typed columns
with literals so Parquet statistics can skip row groups, and several figures
over one table share one scan through conditional aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicforge.config import BRANCHES, MANAGEMENT_ROLES
from clinicforge.functions.dates import service_day
from clinicforge.functions.text import is_blank
from clinicforge.session import stored


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def _money(expr, name: str):
    return F.coalesce(F.sum(expr), F.lit(0)).cast("long").alias(name)


def entity_totals(patients: DataFrame, appointments: DataFrame, services: DataFrame,
                  holters: DataFrame) -> DataFrame:
    """Row counts of the four fact tables, orphans and duplicates included."""
    return (patients.agg(_count("patients"))
            .crossJoin(appointments.agg(_count("appointments")))
            .crossJoin(services.agg(_count("services")))
            .crossJoin(holters.agg(_count("holters"))))


ENTITY_TOTALS_SQL = """
SELECT (SELECT count(*) FROM patients) AS patients,
       (SELECT count(*) FROM appointments) AS appointments,
       (SELECT count(*) FROM service_orders) AS services,
       (SELECT count(*) FROM holters) AS holters
"""


def today_counts(patients: DataFrame, appointments: DataFrame, as_of) -> DataFrame:
    """Visits and appointments dated on the reporting day."""
    day = F.lit(_d(as_of))
    return (patients.where(F.col("visit_date") == day).agg(_count("visits"))
            .crossJoin(appointments.where(F.col("appointment_date") == day).agg(_count("appointments"))))


TODAY_COUNTS_SQL = """
SELECT (SELECT count(*) FROM patients WHERE visit_date = DATE '2024-01-17') AS visits,
       (SELECT count(*) FROM appointments WHERE appointment_date = DATE '2024-01-17') AS appointments
"""


def revenue_totals(services: DataFrame, as_of) -> DataFrame:
    """All-time revenue and revenue from the first of the reporting month on (no upper bound)."""
    month_start = _d(as_of).replace(day=1)
    since = F.col("created_at") >= F.lit(dt.datetime.combine(month_start, dt.time()))
    return services.agg(_money(F.col("price"), "total_revenue"),
                        _money(F.when(since, F.col("price")), "month_revenue"))


REVENUE_TOTALS_SQL = """
SELECT CAST(coalesce(sum(price), 0) AS BIGINT) AS total_revenue,
       CAST(coalesce(sum(price) FILTER (WHERE CAST(created_at AS DATE) >= DATE '2024-01-01'), 0) AS BIGINT)
         AS month_revenue
FROM service_orders
"""


def revenue_by_kind(services: DataFrame) -> DataFrame:
    """Line count and revenue per service kind."""
    return (services.groupBy("kind")
            .agg(_count("lines"), F.sum("price").cast("long").alias("revenue"))
            .orderBy("kind"))


REVENUE_BY_KIND_SQL = """
SELECT kind, count(*) AS lines, CAST(sum(price) AS BIGINT) AS revenue
FROM service_orders GROUP BY kind ORDER BY kind
"""


def appointments_by_status(appointments: DataFrame) -> DataFrame:
    """Appointments per status, largest first, ties by status."""
    return (appointments.groupBy("status").agg(_count("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first("status")))


APPOINTMENTS_BY_STATUS_SQL = """
SELECT status, count(*) AS count FROM appointments GROUP BY status
ORDER BY count DESC, status ASC NULLS FIRST
"""


def status_by_doctor(appointments: DataFrame) -> DataFrame:
    """Appointments per (doctor, status) pair."""
    return appointments.groupBy("doctor", "status").agg(_count("count"))


STATUS_BY_DOCTOR_SQL = """
SELECT doctor, status, count(*) AS count FROM appointments GROUP BY doctor, status
"""


def branches_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BRANCHES, "branch string, prefix string")


def branch_scorecard(spark: SparkSession, patients: DataFrame, appointments: DataFrame,
                     services: DataFrame, with_revenue: bool = True) -> DataFrame:
    """Patients, appointments and revenue per configured branch, zero-filled.

    Rows of other branch values count nowhere; the filter reaches the scans.
    Without revenue (non-management viewers) the service scan is left out.
    """
    names = [b for b, _ in BRANCHES]
    p = patients.where(F.col("branch").isin(names)).groupBy("branch").agg(_count("patients"))
    a = appointments.where(F.col("branch").isin(names)).groupBy("branch").agg(_count("appointments"))
    out = branches_frame(spark).select("branch").join(p, "branch", "left").join(a, "branch", "left")
    if with_revenue:
        r = (services.where(F.col("branch").isin(names)).groupBy("branch")
             .agg(F.sum("price").cast("long").alias("revenue")))
        out = out.join(r, "branch", "left")
    else:
        out = out.withColumn("revenue", F.lit(None).cast("long"))
    return out.select("branch",
                      F.coalesce("patients", F.lit(0)).cast("long").alias("patients"),
                      F.coalesce("appointments", F.lit(0)).cast("long").alias("appointments"),
                      F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"))


BRANCH_SCORECARD_SQL = """
WITH b(branch) AS (VALUES ('Terrace'), ('Northgate'))
SELECT b.branch,
       (SELECT count(*) FROM patients p WHERE p.branch = b.branch) AS patients,
       (SELECT count(*) FROM appointments a WHERE a.branch = b.branch) AS appointments,
       (SELECT CAST(coalesce(sum(price), 0) AS BIGINT) FROM service_orders s WHERE s.branch = b.branch) AS revenue
FROM b
"""


def doctor_workload(appointments: DataFrame, as_of, limit: int | None = 8) -> DataFrame:
    """Doctors with most appointments from ``as_of`` to ``as_of + 7`` days inclusive."""
    start = _d(as_of)
    end = start + dt.timedelta(days=7)
    out = (appointments.where(F.col("appointment_date").between(F.lit(start), F.lit(end)))
           .groupBy("doctor").agg(_count("appointments"))
           .orderBy(F.desc("appointments"), F.asc_nulls_first("doctor")))
    return out.limit(limit) if limit is not None else out


DOCTOR_WORKLOAD_SQL = """
SELECT doctor, count(*) AS appointments FROM appointments
WHERE appointment_date BETWEEN DATE '2024-01-17' AND DATE '2024-01-24'
GROUP BY doctor ORDER BY appointments DESC, doctor ASC NULLS FIRST LIMIT 8
"""


def _days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def daily_trend(spark: SparkSession, patients: DataFrame, appointments: DataFrame,
                services: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Visits, appointments and revenue for each of the ``days`` days ending at ``as_of``."""
    last = _d(as_of)
    first = last - dt.timedelta(days=days - 1)
    v = (patients.where(F.col("visit_date").between(F.lit(first), F.lit(last)))
         .groupBy(F.col("visit_date").alias("day")).agg(_count("visits")))
    a = (appointments.where(F.col("appointment_date").between(F.lit(first), F.lit(last)))
         .groupBy(F.col("appointment_date").alias("day")).agg(_count("appointments")))
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    r = (services.where((F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(hi)))
         .groupBy(service_day(F.col("created_at")).alias("day"))
         .agg(F.sum("price").cast("long").alias("revenue")))
    return (_days(spark, first, last).join(v, "day", "left").join(a, "day", "left")
            .join(r, "day", "left")
            .select("day",
                    F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
                    F.coalesce("appointments", F.lit(0)).cast("long").alias("appointments"),
                    F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"))
            .orderBy("day"))


DAILY_TREND_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2024-01-04', DATE '2024-01-17', INTERVAL 1 DAY) t(x))
SELECT d.day,
       (SELECT count(*) FROM patients p WHERE p.visit_date = d.day) AS visits,
       (SELECT count(*) FROM appointments a WHERE a.appointment_date = d.day) AS appointments,
       (SELECT CAST(coalesce(sum(price), 0) AS BIGINT) FROM service_orders s
         WHERE CAST(s.created_at AS DATE) = d.day) AS revenue
FROM d ORDER BY d.day
"""


def trend_bar_scale(trend: DataFrame, bar_floor: float = 5.0) -> DataFrame:
    """Percent-of-maximum scaling of a daily trend for line and bar charts.

    Visits and appointments share one maximum (at least 1) and no floor;
    revenue bars are scaled to their own maximum and floored at ``bar_floor``.
    The trend is a handful of rows, so one unpartitioned window is cheap.
    """
    w = Window.partitionBy()
    m = F.greatest(F.lit(1), F.max(F.greatest("visits", "appointments")).over(w)).cast("double")
    r = F.greatest(F.lit(1), F.max("revenue").over(w)).cast("double")
    return trend.select(
        "day",
        (F.lit(100.0) * F.col("visits") / m).alias("visits_pct"),
        (F.lit(100.0) * F.col("appointments") / m).alias("appointments_pct"),
        F.greatest(F.lit(bar_floor), F.lit(100.0) * F.col("revenue") / r).alias("revenue_pct"),
    )


TREND_BAR_SCALE_SQL = """
WITH t AS (""" + DAILY_TREND_SQL.replace("ORDER BY d.day", "") + """),
m AS (SELECT greatest(1, max(greatest(visits, appointments))) AS m, greatest(1, max(revenue)) AS r FROM t)
SELECT day, 100.0 * visits / m AS visits_pct, 100.0 * appointments / m AS appointments_pct,
       greatest(5.0, 100.0 * revenue / r) AS revenue_pct
FROM t, m
"""


def upcoming_holters(holters: DataFrame, as_of, limit: int | None = 8) -> DataFrame:
    """Loans due on or after ``as_of``, soonest first, returned or not."""
    since = dt.datetime.combine(_d(as_of), dt.time())
    out = (holters.where(F.col("return_at") >= F.lit(since))
           .select("id", "anketa_number", "return_at", "return_status")
           .orderBy("return_at", "id"))
    return out.limit(limit) if limit is not None else out


UPCOMING_HOLTERS_SQL = """
SELECT id, anketa_number, return_at, return_status FROM holters
WHERE CAST(return_at AS DATE) >= DATE '2024-01-17' ORDER BY return_at, id LIMIT 8
"""


def recent_appointments(appointments: DataFrame, limit: int | None = 8) -> DataFrame:
    """Latest appointments by date, time (as text) and id, future bookings included."""
    out = (appointments.select("id", "appointment_date", "appointment_time", "doctor", "status")
           .orderBy(F.desc("appointment_date"), F.desc("appointment_time"), F.desc("id")))
    return out.limit(limit) if limit is not None else out


RECENT_APPOINTMENTS_SQL = """
SELECT id, appointment_date, appointment_time, doctor, status FROM appointments
ORDER BY appointment_date DESC, appointment_time DESC, id DESC LIMIT 8
"""


def _collect_rows(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Fold a small, bounded result into one array column, kept in ``order``."""
    cols = df.columns
    return df.agg(F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                       F.struct(*cols).alias("_row"))))
                  .alias("_items")).select(F.transform("_items", lambda x: x["_row"]).alias(name))


def dashboard(spark: SparkSession, patients: DataFrame, appointments: DataFrame,
              services: DataFrame, holters: DataFrame, as_of, list_limit: int = 8) -> DataFrame:
    """Management dashboard as one nested row.

    Each fact table is reduced once to a small per-(branch, day[, kind or
    status]) aggregate, which is written to the checkpoint folder; totals, today's
    counts, revenue, the status mix, the scorecard and the trend are all read from there. Only the busiest doctors,
    upcoming loans and recent bookings need their own (filtered or top-k)
    scans. Every part is bounded, so nesting them costs nothing at any size.
    """
    day = _d(as_of)
    month_start = day.replace(day=1)
    first = day - dt.timedelta(days=13)
    names = [b for b, _ in BRANCHES]
    svc = stored(services.groupBy("kind", "branch", service_day(F.col("created_at")).alias("day"))
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue")), "daily-services")
    appt = stored(appointments.groupBy("status", "branch", F.col("appointment_date").alias("day"))
                  .agg(F.count(F.lit(1)).alias("n")), "daily-appointments")
    pat = stored(patients.groupBy("branch", F.col("visit_date").alias("day")).agg(F.count(F.lit(1)).alias("n")), "daily-visits")

    def total(col, cond=None, name=None):
        value = F.col(col) if cond is None else F.when(cond, F.col(col))
        return F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name or col)

    figures = (pat.agg(total("n", name="patients"),
                       total("n", F.col("day") == F.lit(day), "today_visits"))
               .crossJoin(appt.agg(total("n", name="appointments"),
                                   total("n", F.col("day") == F.lit(day), "today_appointments")))
               .crossJoin(svc.agg(total("lines", name="services"), total("revenue", name="total_revenue"),
                                  total("revenue", F.col("day") >= F.lit(month_start), "month_revenue")))
               .crossJoin(holters.agg(_count("holters")))
               .select(F.struct("patients", "appointments", "services", "holters").alias("totals"),
                       F.struct(F.col("today_visits").alias("visits"),
                                F.col("today_appointments").alias("appointments")).alias("today"),
                       F.struct("total_revenue", "month_revenue").alias("revenue")))
    by_kind = svc.groupBy("kind").agg(F.sum("lines").cast("long").alias("lines"),
                                      F.sum("revenue").cast("long").alias("revenue"))
    by_status = appt.groupBy("status").agg(F.sum("n").cast("long").alias("count"))
    branches = spark.createDataFrame([(b,) for b in names], "branch string")
    scorecard = (branches
                 .join(pat.where(F.col("branch").isin(names)).groupBy("branch").agg(F.sum("n").alias("patients")),
                       "branch", "left")
                 .join(appt.where(F.col("branch").isin(names)).groupBy("branch")
                       .agg(F.sum("n").alias("appointments")), "branch", "left")
                 .join(svc.where(F.col("branch").isin(names)).groupBy("branch")
                       .agg(F.sum("revenue").alias("revenue")), "branch", "left")
                 .select("branch", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                     for c in ["patients", "appointments", "revenue"]]))
    window = F.col("day").between(F.lit(first), F.lit(day))
    trend = (_days(spark, first, day)
             .join(pat.where(window).groupBy("day").agg(F.sum("n").alias("visits")), "day", "left")
             .join(appt.where(window).groupBy("day").agg(F.sum("n").alias("appointments")), "day", "left")
             .join(svc.where(window).groupBy("day").agg(F.sum("revenue").alias("revenue")), "day", "left")
             .select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ["visits", "appointments", "revenue"]]))
    parts = [
        figures,
        _collect_rows(by_kind, "revenue_by_kind", ["kind"]),
        _collect_rows(by_status.withColumn("_neg", -F.col("count")), "appointments_by_status", ["_neg", "status"]),
        _collect_rows(scorecard, "branch_scorecard", ["branch"]),
        _collect_rows(doctor_workload(appointments, day, list_limit)
                      .withColumn("_neg", -F.col("appointments")), "doctor_workload", ["_neg", "doctor"]),
        _collect_rows(trend, "daily_trend", ["day"]),
        _collect_rows(upcoming_holters(holters, day, list_limit), "upcoming_holters", ["return_at", "id"]),
        _collect_rows(recent_appointments(appointments, list_limit)
                      .withColumn("_k", F.struct(F.col("appointment_date"), F.col("appointment_time"),
                                                 F.col("id"))),
                      "recent_appointments", ["_k"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.crossJoin(part)
    return out.select(
        F.lit(day).alias("as_of"), "totals", "today", "revenue", "revenue_by_kind",
        F.transform("appointments_by_status", lambda x: x.dropFields("_neg")).alias("appointments_by_status"),
        "branch_scorecard",
        F.transform("doctor_workload", lambda x: x.dropFields("_neg")).alias("doctor_workload"),
        "daily_trend", "upcoming_holters",
        F.reverse(F.transform("recent_appointments", lambda x: x.dropFields("_k"))).alias("recent_appointments"),
    )


def _branch_counts(df: DataFrame, today_col: str | None, as_of, prefix: str) -> DataFrame:
    aggs = [_count(prefix)]
    if today_col:
        aggs.append(F.count_if(F.col(today_col) == F.lit(_d(as_of))).alias(f"today_{prefix}"))
    return df.groupBy("branch").agg(*aggs)


def role_summary(users: DataFrame, patients: DataFrame, appointments: DataFrame,
                 services: DataFrame, holters: DataFrame, as_of) -> DataFrame:
    """Summary counts each active account may see in its branch scope.

    Staff with a branch see that branch; every other account sees all rows.
    Figures are first reduced to one row per branch value (a handful), so the
    per-account step is a small equi-join, not a scan per account. Month
    revenue is shown to management only.
    """
    day = _d(as_of)
    month_start = dt.datetime.combine(day.replace(day=1), dt.time())
    p = _branch_counts(patients, "visit_date", day, "patients").withColumnRenamed("today_patients", "today_visits")
    a = _branch_counts(appointments, "appointment_date", day, "appointments")
    s = services.groupBy("branch").agg(
        _count("services"),
        _money(F.when(F.col("created_at") >= F.lit(month_start), F.col("price")), "month_revenue"))
    h = _branch_counts(holters, None, day, "holters")
    figures = ["patients", "today_visits", "appointments", "today_appointments", "services",
               "month_revenue", "holters"]
    stacked = (p.unionByName(a, allowMissingColumns=True)
               .unionByName(s, allowMissingColumns=True)
               .unionByName(h, allowMissingColumns=True))
    per_branch = stacked.groupBy("branch").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in figures])
    totals = per_branch.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"all_{c}") for c in figures])

    active = users.where(F.col("active") == 1)
    scoped = (F.col("role") == "staff") & ~is_blank(F.col("branch"))
    viewers = active.select(F.col("id").alias("user_id"), "role",
                            F.when(scoped, F.col("branch")).alias("scope_branch"))
    joined = (viewers.join(per_branch, viewers["scope_branch"] == per_branch["branch"], "left")
              .crossJoin(totals))
    money = F.col("role").isin(MANAGEMENT_ROLES)
    out = [F.col("user_id"), F.col("role")]
    for c in ["patients", "appointments", "services", "holters", "today_visits", "today_appointments",
              "month_revenue"]:
        value = F.when(F.col("scope_branch").isNotNull(), F.coalesce(F.col(c), F.lit(0))).otherwise(F.col(f"all_{c}"))
        if c == "month_revenue":
            value = F.when(money, value)
        out.append(value.cast("long").alias(c))
    return joined.select(*out)


ROLE_SUMMARY_SQL = """
WITH v AS (
  SELECT id AS user_id, role,
         CASE WHEN role = 'staff' AND branch IS NOT NULL AND trim(branch) <> '' THEN branch END AS sb
  FROM users WHERE active = 1)
SELECT v.user_id, v.role,
  (SELECT count(*) FROM patients p WHERE v.sb IS NULL OR p.branch = v.sb) AS patients,
  (SELECT count(*) FROM appointments a WHERE v.sb IS NULL OR a.branch = v.sb) AS appointments,
  (SELECT count(*) FROM service_orders s WHERE v.sb IS NULL OR s.branch = v.sb) AS services,
  (SELECT count(*) FROM holters h WHERE v.sb IS NULL OR h.branch = v.sb) AS holters,
  (SELECT count(*) FROM patients p WHERE (v.sb IS NULL OR p.branch = v.sb) AND p.visit_date = DATE '2024-01-17') AS today_visits,
  (SELECT count(*) FROM appointments a WHERE (v.sb IS NULL OR a.branch = v.sb) AND a.appointment_date = DATE '2024-01-17') AS today_appointments,
  CASE WHEN v.role IN ('admin', 'manager') THEN
    (SELECT CAST(coalesce(sum(price), 0) AS BIGINT) FROM service_orders s
      WHERE (v.sb IS NULL OR s.branch = v.sb) AND CAST(s.created_at AS DATE) >= DATE '2024-01-01') END AS month_revenue
FROM v
"""


def unpaid_visits(patients: DataFrame, services: DataFrame) -> DataFrame:
    """Unpaid registrations per branch and month, with all that their record numbers were ever charged."""
    charged = services.groupBy("anketa_number").agg(F.sum("price").alias("charged"))
    return (patients.where(F.col("payment") == "unpaid").select("anketa_number", "branch", F.trunc("visit_date", "month").alias("month"))
            .join(charged, "anketa_number", "left").groupBy("branch", "month")
            .agg(F.count(F.lit(1)).alias("visits"), F.coalesce(F.sum("charged"), F.lit(0)).cast("long").alias("amount")))


UNPAID_VISITS_SQL = """
SELECT branch, date_trunc('month', visit_date)::DATE AS month, count(*) AS visits,
       sum(coalesce((SELECT sum(price) FROM service_orders s WHERE s.anketa_number = p.anketa_number), 0))::BIGINT AS amount
FROM patients p WHERE payment = 'unpaid' GROUP BY ALL
"""
