"""Calendar, opening-hours and per-day activity jobs over a register folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicforge.operators import scheduling as sch
from clinicforge.plans.defaults import (CALENDAR_WEEK, LOAN_SPAN_LAST, SPAN_FIRST, SPAN_LAST,
                                        WEEKS_FIRST, WEEKS_LAST)
from clinicforge.sources.tables import read_table


def week_calendar(spark: SparkSession, root: str) -> DataFrame:
    return sch.week_calendar(read_table(spark, root, "doctors"), read_table(spark, root, "appointments"),
                             CALENDAR_WEEK, "Terrace")


def calendar_day_counts(spark: SparkSession, root: str) -> DataFrame:
    return sch.calendar_day_counts(week_calendar(spark, root))


def slot_utilization(spark: SparkSession, root: str) -> DataFrame:
    return sch.slot_utilization(read_table(spark, root, "doctors"), read_table(spark, root, "appointments"),
                                WEEKS_FIRST, WEEKS_LAST, "Terrace")


def off_hours_bookings(spark: SparkSession, root: str) -> DataFrame:
    return sch.off_hours_bookings(read_table(spark, root, "appointments"))


def holters_out_by_day(spark: SparkSession, root: str) -> DataFrame:
    return sch.holters_out_by_day(read_table(spark, root, "holters"), SPAN_FIRST, LOAN_SPAN_LAST)


def daily_branch_metrics(spark: SparkSession, root: str) -> DataFrame:
    return sch.daily_branch_metrics(spark, read_table(spark, root, "patients"),
                                    read_table(spark, root, "appointments"),
                                    read_table(spark, root, "service_orders"), SPAN_FIRST, SPAN_LAST)


def monthly_doctor_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sch.monthly_doctor_revenue(read_table(spark, root, "service_orders"))


def overdue_holters(spark: SparkSession, root: str) -> DataFrame:
    from clinicforge.plans.defaults import AS_OF
    return sch.overdue_holters(read_table(spark, root, "holters"), AS_OF)
