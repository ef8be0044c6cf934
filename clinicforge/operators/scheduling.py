"""Availability grids, opening-hours review and loan occupancy.

The calendar grid is generated per doctor with ``explode`` of a fixed slot
list (32 slots a day), never by joining tables against each other, and
bookings are matched to cells with one equi-join on (doctor, day, slot).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicforge.config import BRANCHES, SLOT_MINUTES, SLOTS
from clinicforge.functions.dates import at_minute, service_day, time_minute
from clinicforge.functions.hours import is_open


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _slot_array() -> Column:
    return F.array(*[F.struct(F.lit(s).alias("slot"), F.lit(m).alias("minute"))
                     for s, m in zip(SLOTS, SLOT_MINUTES)])


def week_calendar(doctors: DataFrame, appointments: DataFrame, start, branch: str = "Terrace",
                  days: int = 7) -> DataFrame:
    """Per doctor, ``days`` days from ``start`` by the 32 daily slots.

    A cell is ``closed`` when the branch is shut at that minute, else ``busy``
    when an appointment of that doctor (exact name) has that date and time
    text equal to the slot, whatever its branch or status, else ``free``.
    The matching appointment id is attached, closed cells included.
    """
    first = _d(start)
    last = first + dt.timedelta(days=days - 1)
    grid = (doctors.select(F.col("id").alias("doctor_id"), F.col("name").alias("doctor"),
                           F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
            .select("doctor_id", "doctor", "day", F.inline(_slot_array())))
    booked = (appointments.where(F.col("appointment_date").between(F.lit(first), F.lit(last))
                                 & F.col("appointment_time").isin(SLOTS))
              .select(F.col("doctor").alias("_doctor"), F.col("appointment_date").alias("_day"),
                      F.col("appointment_time").alias("_slot"), F.col("id").alias("appointment_id")))
    cells = grid.join(booked, (grid["doctor"] == booked["_doctor"]) & (grid["day"] == booked["_day"])
                      & (grid["slot"] == booked["_slot"]), "left")
    state = (F.when(~is_open(F.lit(branch), F.col("day"), F.col("minute")), F.lit("closed"))
             .when(F.col("appointment_id").isNotNull(), F.lit("busy")).otherwise(F.lit("free")))
    return cells.select("doctor_id", "day", "slot", state.alias("state"), "appointment_id")


def calendar_day_counts(calendar: DataFrame) -> DataFrame:
    """Free, busy and closed cells per doctor and day of a calendar grid."""
    return calendar.groupBy("doctor_id", "day").agg(
        F.count_if(F.col("state") == "free").alias("free"),
        F.count_if(F.col("state") == "busy").alias("busy"),
        F.count_if(F.col("state") == "closed").alias("closed"))


def _slots_sql_values() -> str:
    return ", ".join(f"('{s}', {m})" for s, m in zip(SLOTS, SLOT_MINUTES))


WEEK_CALENDAR_SQL = f"""
WITH slots(slot, minute) AS (VALUES {_slots_sql_values()}),
days AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2024-01-15', DATE '2024-01-21', INTERVAL 1 DAY) t(x)),
g AS (SELECT d.id AS doctor_id, d.name, days.day, slots.slot, slots.minute,
             CASE WHEN isodow(days.day) <= 5 THEN slots.minute >= 480 AND slots.minute < 1200
                  ELSE slots.minute >= 600 AND slots.minute < 1080 END AS open
      FROM doctors d, days, slots)
SELECT g.doctor_id, g.day, g.slot,
       CASE WHEN NOT g.open THEN 'closed' WHEN a.id IS NOT NULL THEN 'busy' ELSE 'free' END AS state,
       a.id AS appointment_id
FROM g LEFT JOIN appointments a
  ON a.doctor = g.name AND a.appointment_date = g.day AND a.appointment_time = g.slot
"""

CALENDAR_DAY_COUNTS_SQL = f"""
WITH c AS ({WEEK_CALENDAR_SQL})
SELECT doctor_id, day, count(*) FILTER (WHERE state = 'free') AS free,
       count(*) FILTER (WHERE state = 'busy') AS busy, count(*) FILTER (WHERE state = 'closed') AS closed
FROM c GROUP BY doctor_id, day
"""


def _closed_slots_per_weekday(branch: str) -> list[int]:
    """Closed cells of each weekday (Monday = 0) under the configured hours."""
    from clinicforge.config import HOURS
    out = []
    for wd in range(7):
        spans = [(o, c) for b, d, o, c in HOURS if b == branch and d == wd]
        out.append(sum(1 for m in SLOT_MINUTES if not any(o <= m < c for o, c in spans)))
    return out


def slot_utilization(doctors: DataFrame, appointments: DataFrame, first_week, last_week,
                     branch: str = "Terrace") -> DataFrame:
    """Weekly free, busy and closed cell counts for every doctor over many weeks.

    Equivalent to running the weekly grid for every week, but without
    materialising 224 cells per doctor and week: closed cells per week follow
    from the configuration, busy cells are counted from the bookings that sit
    on an open slot, and free cells are the rest.
    """
    first, last = _d(first_week), _d(last_week)
    closed_per_week = sum(_closed_slots_per_weekday(branch))
    span_end = last + dt.timedelta(days=6)
    busy = (appointments
            .where(F.col("appointment_date").between(F.lit(first), F.lit(span_end))
                   & F.col("appointment_time").isin(SLOTS))
            .where(is_open(F.lit(branch), F.col("appointment_date"), time_minute(F.col("appointment_time"))))
            .groupBy(F.col("doctor"), F.date_trunc("week", F.col("appointment_date")).cast("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("busy")))
    grid = doctors.select(F.col("id").alias("doctor_id"), F.col("name").alias("doctor"),
                          F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS")))
                          .alias("week_start"))
    total = 7 * len(SLOTS)
    return (grid.join(busy, ["doctor", "week_start"], "left")
            .select("doctor_id", "week_start",
                    (F.lit(total - closed_per_week) - F.coalesce("busy", F.lit(0))).cast("long").alias("free"),
                    F.coalesce("busy", F.lit(0)).cast("long").alias("busy"),
                    F.lit(closed_per_week).cast("long").alias("closed")))


SLOT_UTILIZATION_SQL = f"""
WITH slots(slot, minute) AS (VALUES {_slots_sql_values()}),
weeks AS (SELECT CAST(x AS DATE) AS week_start FROM generate_series(DATE '2023-06-26', DATE '2024-03-25', INTERVAL 7 DAY) t(x)),
offs(o) AS (VALUES (0), (1), (2), (3), (4), (5), (6)),
g AS (SELECT d.id AS doctor_id, d.name, w.week_start, w.week_start + o.o AS day, s.slot, s.minute,
             CASE WHEN isodow(w.week_start + o.o) <= 5 THEN s.minute >= 480 AND s.minute < 1200
                  ELSE s.minute >= 600 AND s.minute < 1080 END AS open
      FROM doctors d, weeks w, offs o, slots s)
SELECT g.doctor_id, g.week_start,
       count(*) FILTER (WHERE g.open AND a.id IS NULL) AS free,
       count(*) FILTER (WHERE g.open AND a.id IS NOT NULL) AS busy,
       count(*) FILTER (WHERE NOT g.open) AS closed
FROM g LEFT JOIN appointments a ON a.doctor = g.name AND a.appointment_date = g.day AND a.appointment_time = g.slot
GROUP BY g.doctor_id, g.week_start
"""


def off_hours_bookings(appointments: DataFrame) -> DataFrame:
    """Stored appointments whose start minute falls outside their branch's hours."""
    minute = time_minute(F.col("appointment_time"))
    return (appointments.where(~is_open(F.col("branch"), F.col("appointment_date"), minute))
            .select("id", "branch", "appointment_date", "appointment_time", "doctor"))


def _minute_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{1,2}}:[0-9]{{1,2}}') "
            f"AND CAST(split_part(trim({col}), ':', 1) AS INT) <= 23 "
            f"AND CAST(split_part(trim({col}), ':', 2) AS INT) <= 59 "
            f"THEN CAST(split_part(trim({col}), ':', 1) AS INT) * 60 + CAST(split_part(trim({col}), ':', 2) AS INT) END")


OFF_HOURS_BOOKINGS_SQL = f"""
WITH a AS (SELECT *, {_minute_sql('appointment_time')} AS m, isodow(appointment_date) AS dow FROM appointments)
SELECT id, branch, appointment_date, appointment_time, doctor FROM a
WHERE NOT coalesce(
  (branch = 'Terrace' AND dow <= 5 AND m >= 480 AND m < 1200) OR
  (branch = 'Terrace' AND dow >= 6 AND m >= 600 AND m < 1080) OR
  (branch = 'Northgate' AND dow <= 5 AND m >= 480 AND m < 1200) OR
  (branch = 'Northgate' AND dow = 6 AND m >= 540 AND m < 1080), false)
"""


def holters_out_by_day(holters: DataFrame, first_day, last_day) -> DataFrame:
    """Loans out on each day per branch value, from hand-out until ``return_at`` (end exclusive).

    Each loan expands to the few days it spans (a loan lasts at most three
    days), clipped to the reporting span, then counts are aggregated.
    """
    lo, hi = _d(first_day), _d(last_day)
    start = at_minute(F.col("provided_date"), time_minute(F.col("provided_time")))
    end = F.col("return_at")
    spans = (holters.select("branch", start.alias("_start"), end.alias("_end"))
             .where(F.col("_end") > F.col("_start"))
             .select("branch",
                     F.greatest(F.to_date("_start"), F.lit(lo)).alias("_from"),
                     F.least(F.to_date(F.col("_end") - F.expr("INTERVAL 1 MICROSECOND")), F.lit(hi)).alias("_to"))
             .where(F.col("_from") <= F.col("_to")))
    return (spans.select("branch", F.explode(F.sequence("_from", "_to")).alias("day"))
            .groupBy("branch", "day").agg(F.count(F.lit(1)).alias("loans_out")))


HOLTERS_OUT_BY_DAY_SQL = f"""
WITH h AS (SELECT branch, CAST(provided_date AS TIMESTAMP) + to_minutes(coalesce({_minute_sql('provided_time')}, 0)) AS s,
                  return_at AS e FROM holters),
d AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2023-07-01', DATE '2024-04-03', INTERVAL 1 DAY) t(x))
SELECT h.branch, d.day, count(*) AS loans_out
FROM h JOIN d ON h.s < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY AND h.e > CAST(d.day AS TIMESTAMP) AND h.e > h.s
GROUP BY h.branch, d.day
"""


def daily_branch_metrics(spark: SparkSession, patients: DataFrame, appointments: DataFrame,
                         services: DataFrame, first_day, last_day) -> DataFrame:
    """Visits, appointments and revenue per configured branch and day, zero-filled.

    The filtered fact tables are aggregated per (branch, day) and stacked
    into one small table before meeting the generated branch-by-day grid.
    """
    lo, hi = _d(first_day), _d(last_day)
    names = [b for b, _ in BRANCHES]
    v = (patients.where(F.col("branch").isin(names) & F.col("visit_date").between(F.lit(lo), F.lit(hi)))
         .groupBy("branch", F.col("visit_date").alias("day")).agg(F.count(F.lit(1)).alias("visits")))
    a = (appointments.where(F.col("branch").isin(names)
                            & F.col("appointment_date").between(F.lit(lo), F.lit(hi)))
         .groupBy("branch", F.col("appointment_date").alias("day"))
         .agg(F.count(F.lit(1)).alias("appointments")))
    r = (services.where(F.col("branch").isin(names)
                        & (F.col("created_at") >= F.lit(dt.datetime.combine(lo, dt.time())))
                        & (F.col("created_at") < F.lit(dt.datetime.combine(hi + dt.timedelta(days=1), dt.time()))))
         .groupBy("branch", service_day(F.col("created_at")).alias("day"))
         .agg(F.sum("price").alias("revenue")))
    figures = (v.unionByName(a, allowMissingColumns=True).unionByName(r, allowMissingColumns=True)
               .groupBy("branch", "day")
               .agg(F.sum("visits").alias("visits"), F.sum("appointments").alias("appointments"),
                    F.sum("revenue").alias("revenue")))
    grid = (spark.createDataFrame([(b,) for b in names], "branch string")
            .select("branch", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day")))
    return (grid.join(figures, ["branch", "day"], "left")
            .select("branch", "day",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["visits", "appointments", "revenue"]]))


DAILY_BRANCH_METRICS_SQL = """
WITH b(branch) AS (VALUES ('Terrace'), ('Northgate')),
d AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2023-07-01', DATE '2024-03-31', INTERVAL 1 DAY) t(x)),
v AS (SELECT branch, visit_date AS day, count(*) AS n FROM patients GROUP BY ALL),
a AS (SELECT branch, appointment_date AS day, count(*) AS n FROM appointments GROUP BY ALL),
r AS (SELECT branch, CAST(created_at AS DATE) AS day, sum(price) AS n FROM service_orders GROUP BY ALL)
SELECT b.branch, d.day, coalesce(v.n, 0) AS visits, coalesce(a.n, 0) AS appointments,
       CAST(coalesce(r.n, 0) AS BIGINT) AS revenue
FROM b CROSS JOIN d
LEFT JOIN v ON v.branch = b.branch AND v.day = d.day
LEFT JOIN a ON a.branch = b.branch AND a.day = d.day
LEFT JOIN r ON r.branch = b.branch AND r.day = d.day
"""


def monthly_doctor_revenue(services: DataFrame) -> DataFrame:
    """Lines and revenue per doctor value (NULL and '' apart) and calendar month."""
    return (services.groupBy("doctor", F.trunc(service_day(F.col("created_at")), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").cast("long").alias("revenue")))


MONTHLY_DOCTOR_REVENUE_SQL = """
SELECT doctor, CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month,
       count(*) AS lines, CAST(sum(price) AS BIGINT) AS revenue
FROM service_orders GROUP BY ALL
"""


def overdue_holters(holters: DataFrame, as_of) -> DataFrame:
    """Loans due before the reporting day and not returned, with whole days overdue.

    A loan counts as returned when its return status is ``returned`` or its
    ``actual_return`` flag is ``yes``.
    """
    day = _d(as_of)
    returned = (F.coalesce(F.col("return_status"), F.lit("")) == "returned") | \
        (F.coalesce(F.col("actual_return"), F.lit("")) == "yes")
    return (holters.where((F.col("return_at") < F.lit(dt.datetime.combine(day, dt.time()))) & ~returned)
            .select("id", "branch", "anketa_number", "return_at",
                    F.datediff(F.lit(day), F.to_date("return_at")).alias("days_overdue")))


OVERDUE_HOLTERS_SQL = """
SELECT id, branch, anketa_number, return_at, CAST(DATE '2024-01-17' - CAST(return_at AS DATE) AS INTEGER) AS days_overdue
FROM holters
WHERE return_at < TIMESTAMP '2024-01-17 00:00:00'
  AND coalesce(return_status, '') <> 'returned' AND coalesce(actual_return, '') <> 'yes'
"""
