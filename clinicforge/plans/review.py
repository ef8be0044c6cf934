"""Start pages, searches by doctors, cohorts by month and lists for review over a register folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicforge.operators import panels, review
from clinicforge.plans.defaults import AS_OF, SPAN_FIRST, SPAN_LAST, WEEKS_FIRST, WEEKS_LAST
from clinicforge.sources.catalog import load_service_catalog
from clinicforge.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def summary_panels(spark: SparkSession, root: str) -> DataFrame:
    return panels.summary_panels(*_t(spark, root, "users", "patients", "appointments", "service_orders", "holters"), AS_OF)


def search_doctor_panel(spark: SparkSession, root: str) -> DataFrame:
    return panels.search_doctor_panel(*_t(spark, root, "requests", "users", "patients", "appointments", "service_orders"))


def patient_mix(spark: SparkSession, root: str) -> DataFrame:
    return panels.patient_mix(spark, *_t(spark, root, "patients", "service_orders"), SPAN_FIRST, SPAN_LAST)


def repeated_service_lines(spark: SparkSession, root: str) -> DataFrame:
    return review.repeated_service_lines(*_t(spark, root, "service_orders"))


def ineligible_service_lines(spark: SparkSession, root: str) -> DataFrame:
    return review.ineligible_service_lines(*_t(spark, root, "service_orders", "doctors"), load_service_catalog(*_t(spark, root, "service_catalog")))


def doctor_utilization(spark: SparkSession, root: str) -> DataFrame:
    return review.doctor_utilization(*_t(spark, root, "doctors", "appointments"), WEEKS_FIRST, WEEKS_LAST)


def person_histories(spark: SparkSession, root: str) -> DataFrame:
    return review.person_histories(*_t(spark, root, "patients", "appointments", "service_orders"))
