"""Lists for review: double entries, lines a doctor may not order, how booked doctors are, and whole histories of persons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicforge.config import BRANCHES, SLOTS
from clinicforge.functions.dates import service_day, time_minute
from clinicforge.functions.hours import is_open
from clinicforge.functions.sequence import prefix_scan
from clinicforge.operators.catalog import items_by_rule, specialty_rule
from clinicforge.operators.identity import identity_clusters

ALIKE = ["anketa_number", "kind", "branch", "doctor", "category", "service_name", "price"]


def _close_together(lines: DataFrame, seconds: int) -> DataFrame:
    """The lines that share a hash of ``alike`` with another one typed within ``seconds``, and a few more.

    Times are counted in steps as long as that, so two such lines lie in the same step or in neighbouring ones. Only
    hashes and steps are shuffled to find them; most lines are alone and need not be put in order.
    """
    at = F.col("created_at")
    second = F.unix_date(F.to_date(at)).cast("long") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    marked = lines.withColumns({"_hash": F.xxhash64("alike"), "_step": F.floor(second / F.lit(max(seconds, 1)))})
    steps = marked.groupBy("_hash", "_step").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("_hash").orderBy("_step")
    gap = F.least(F.col("_step") - F.lag("_step").over(w), F.lead("_step").over(w) - F.col("_step"))
    close = steps.withColumn("gap", gap).where("n > 1 OR gap = 1").select("_hash", "_step")
    return marked.join(close, ["_hash", "_step"], "left_semi").select(*lines.columns)


def repeated_service_lines(services: DataFrame, seconds: int = 60) -> DataFrame:
    """Lines typed again within ``seconds`` of an alike one, each with the line that began the run.

    The time of the line before and the start of the run are carried on as running maxima from day to day, so
    lines that are typed very often never stand in one task together.
    """
    lines = _close_together(services.select(F.struct(*ALIKE).alias("alike"), "id", "created_at", "price"), seconds)
    order, day = [F.col("created_at"), F.col("id")], F.to_date("created_at")
    lines = prefix_scan(lines, ["alike"], order, day, maxes={"before": F.col("created_at")}, before=True)
    near = F.col("created_at") <= F.col("before") + F.make_dt_interval(secs=F.lit(seconds))
    lines = lines.withColumn("repeats", F.coalesce(near, F.lit(False)))
    first = F.when(~F.col("repeats"), F.struct("created_at", "id"))
    return prefix_scan(lines, ["alike"], order, day, maxes={"first": first}).where("repeats").select("id", F.col("first.id").alias("original_id"), "price")


REPEATED_SERVICE_LINES_SQL = """
WITH a AS (SELECT *, lag(created_at) OVER w AS prev FROM service_orders
           WINDOW w AS (PARTITION BY anketa_number, kind, branch, doctor, category, service_name, price ORDER BY created_at, id)),
b AS (SELECT *, coalesce(created_at <= prev + INTERVAL 60 SECOND, false) AS again FROM a),
c AS (SELECT *, last_value(CASE WHEN NOT again THEN id END IGNORE NULLS) OVER (
        PARTITION BY anketa_number, kind, branch, doctor, category, service_name, price ORDER BY created_at, id) AS original_id FROM b)
SELECT id, original_id, price FROM c WHERE again
"""


def ineligible_service_lines(services: DataFrame, doctors: DataFrame, items: DataFrame) -> DataFrame:
    """Stored lines of catalog items that the doctor's specialty does not allow."""
    allowed = (items_by_rule(items).where("name IS NOT NULL AND category IS NOT NULL")
               .groupBy("kind", "category", F.col("name").alias("service_name")).agg(F.collect_set("rule").alias("rules")))
    rules = doctors.select(F.col("name").alias("doctor"), specialty_rule(F.col("specialty")).alias("rule")).where("rule > 0")
    return (services.select("id", "kind", "category", "doctor", "service_name", "price").join(F.broadcast(allowed), ["kind", "category", "service_name"])
            .join(rules, "doctor").where(~F.array_contains("rules", F.col("rule"))).select("id", "doctor", "service_name", "price"))


def doctor_utilization(doctors: DataFrame, appointments: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """Share of the week's open slots that each doctor has booked; a slot is open when any branch is."""
    def any_open(day, minute):
        found = F.lit(False)
        for branch, _ in BRANCHES:
            found = found | is_open(F.lit(branch), day, minute)
        return found

    spark = doctors.sparkSession
    week = spark.createDataFrame([(first_week + dt.timedelta(days=d), s) for d in range(7) for s in SLOTS], "day date, slot string")
    open_slots = week.where(any_open(F.col("day"), time_minute(F.col("slot")))).count()
    booked = (appointments.where(F.col("appointment_date").between(F.lit(first_week), F.lit(last_week + dt.timedelta(days=6))) & F.col("appointment_time").isin(SLOTS))
              .where(any_open(F.col("appointment_date"), time_minute(F.col("appointment_time"))))
              .select("doctor", "appointment_date", "appointment_time").distinct()
              .groupBy("doctor", F.date_trunc("week", "appointment_date").cast("date").alias("week_start")).agg(F.count(F.lit(1)).alias("booked")))
    weeks = doctors.select(F.col("id").alias("doctor_id"), F.col("name").alias("doctor"),
                           F.explode(F.sequence(F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    n = F.coalesce("booked", F.lit(0)).cast("long")
    return weeks.join(booked, ["doctor", "week_start"], "left").select(
        "doctor_id", "week_start", F.lit(open_slots).cast("long").alias("open_slots"), n.alias("booked_slots"), (n / F.lit(open_slots)).alias("share"))


DOCTOR_UTILIZATION_SQL = f"""
WITH weeks AS (SELECT CAST(x AS DATE) AS week_start FROM generate_series(DATE '2023-06-26', DATE '2024-03-25', INTERVAL 7 DAY) t(x)),
b AS (SELECT doctor, CAST(date_trunc('week', appointment_date) AS DATE) AS week_start, count(DISTINCT (appointment_date, appointment_time)) AS n
      FROM appointments WHERE appointment_time IN ({", ".join(f"'{s}'" for s in SLOTS)})
        AND (isodow(appointment_date) <= 5 OR (appointment_time < '18:00' AND (appointment_time >= '10:00'
             OR (isodow(appointment_date) = 6 AND appointment_time >= '09:00')))) GROUP BY ALL)
SELECT d.id AS doctor_id, w.week_start, 194 AS open_slots, coalesce(b.n, 0) AS booked_slots, coalesce(b.n, 0) / 194 AS share
FROM doctors d CROSS JOIN weeks w LEFT JOIN b ON b.doctor = d.name AND b.week_start = w.week_start
"""


def person_histories(patients: DataFrame, appointments: DataFrame, services: DataFrame) -> DataFrame:
    """One row per person with all registrations, bookings and services.

    Facts are added up per record number first. A bridge of each person's distinct numbers then counts every fact
    once per person, even where registrations or persons share a number.
    """
    people = patients.select(F.col("id").alias("patient_id"), "anketa_number", "visit_date").join(
        identity_clusters(patients).select("patient_id", F.col("cluster_id").alias("person_id")), "patient_id")
    who = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("registrations"), F.sort_array(F.collect_set("anketa_number")).alias("record_numbers"),
                                          F.min("visit_date").alias("first_visit"), F.max("visit_date").alias("last_visit"))
    bridge = people.where("anketa_number <> ''").select("person_id", "anketa_number").distinct()
    booked = appointments.groupBy("anketa_number").agg(F.count(F.lit(1)).alias("appointments"))
    served = services.groupBy("anketa_number").agg(F.count(F.lit(1)).alias("service_lines"), F.sum("price").alias("service_total"),
                                                   F.max(service_day(F.col("created_at"))).alias("last_service"))
    sums = ["appointments", "service_lines", "service_total"]
    facts = (bridge.join(booked, "anketa_number", "left").join(served, "anketa_number", "left").groupBy("person_id")
             .agg(*[F.sum(c).alias(c) for c in sums], F.max("last_service").alias("last_service")))
    return who.join(facts, "person_id", "left").select("person_id", "registrations", "record_numbers", "first_visit", "last_visit",
                                                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in sums], "last_service")
