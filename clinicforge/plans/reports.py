"""Dashboard, summary and patient report jobs over a register folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicforge.operators import metrics, patients as pt
from clinicforge.plans.defaults import AS_OF, REPORT_END, REPORT_START
from clinicforge.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def entity_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.entity_totals(_t(spark, root, "patients"), _t(spark, root, "appointments"),
                                 _t(spark, root, "service_orders"), _t(spark, root, "holters"))


def today_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.today_counts(_t(spark, root, "patients"), _t(spark, root, "appointments"), AS_OF)


def revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_totals(_t(spark, root, "service_orders"), AS_OF)


def revenue_by_kind(spark: SparkSession, root: str) -> DataFrame:
    return metrics.revenue_by_kind(_t(spark, root, "service_orders"))


def appointments_by_status(spark: SparkSession, root: str) -> DataFrame:
    return metrics.appointments_by_status(_t(spark, root, "appointments"))


def status_by_doctor(spark: SparkSession, root: str) -> DataFrame:
    return metrics.status_by_doctor(_t(spark, root, "appointments"))


def branch_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return metrics.branch_scorecard(spark, _t(spark, root, "patients"), _t(spark, root, "appointments"),
                                    _t(spark, root, "service_orders"))


def doctor_workload(spark: SparkSession, root: str) -> DataFrame:
    return metrics.doctor_workload(_t(spark, root, "appointments"), AS_OF)


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_trend(spark, _t(spark, root, "patients"), _t(spark, root, "appointments"),
                               _t(spark, root, "service_orders"), AS_OF)


def trend_bar_scale(spark: SparkSession, root: str) -> DataFrame:
    return metrics.trend_bar_scale(daily_trend(spark, root))


def upcoming_holters(spark: SparkSession, root: str) -> DataFrame:
    return metrics.upcoming_holters(_t(spark, root, "holters"), AS_OF)


def recent_appointments(spark: SparkSession, root: str) -> DataFrame:
    return metrics.recent_appointments(_t(spark, root, "appointments"))


def dashboard(spark: SparkSession, root: str) -> DataFrame:
    return metrics.dashboard(spark, _t(spark, root, "patients"), _t(spark, root, "appointments"),
                             _t(spark, root, "service_orders"), _t(spark, root, "holters"), AS_OF)


def role_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.role_summary(_t(spark, root, "users"), _t(spark, root, "patients"),
                                _t(spark, root, "appointments"), _t(spark, root, "service_orders"),
                                _t(spark, root, "holters"), AS_OF)


def patient_report(spark: SparkSession, root: str) -> DataFrame:
    return pt.patient_report(_t(spark, root, "patients"), _t(spark, root, "service_orders"),
                             date_type="service", start=REPORT_START, end=REPORT_END, limit=500)


def patient_cohort(spark: SparkSession, root: str) -> DataFrame:
    return pt.patient_cohort(_t(spark, root, "patients"), _t(spark, root, "service_orders"),
                             REPORT_START, REPORT_END, cohort="existing", limit=500)


def patient_profiles(spark: SparkSession, root: str) -> DataFrame:
    return pt.patient_profiles(_t(spark, root, "patients"), _t(spark, root, "appointments"),
                               _t(spark, root, "service_orders"), _t(spark, root, "holters"),
                               _t(spark, root, "doctor_notes"))


def doctor_patients(spark: SparkSession, root: str) -> DataFrame:
    return pt.doctor_patients(_t(spark, root, "patients"), _t(spark, root, "appointments"),
                              _t(spark, root, "service_orders"))


def care_relationships(spark: SparkSession, root: str) -> DataFrame:
    return pt.care_relationships(_t(spark, root, "patients"), _t(spark, root, "appointments"),
                                 _t(spark, root, "service_orders"))


def doctor_charts(spark: SparkSession, root: str) -> DataFrame:
    return pt.doctor_charts(_t(spark, root, "patients"), _t(spark, root, "appointments"),
                            _t(spark, root, "service_orders"), _t(spark, root, "doctor_notes"),
                            _t(spark, root, "holters"))


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    return pt.patient_timeline(_t(spark, root, "patients"), _t(spark, root, "appointments"),
                               _t(spark, root, "service_orders"), _t(spark, root, "holters"),
                               _t(spark, root, "doctor_notes"))


def next_record_numbers(spark: SparkSession, root: str) -> DataFrame:
    return pt.next_record_numbers(spark, _t(spark, root, "patients"))


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    from clinicforge.operators.identity import identity_clusters
    return identity_clusters(_t(spark, root, "patients"))


def no_show_risk(spark: SparkSession, root: str) -> DataFrame:
    from clinicforge.operators.risk import no_show_risk as score
    return score(_t(spark, root, "appointments"), _t(spark, root, "service_orders"), AS_OF)


def unpaid_visits(spark: SparkSession, root: str) -> DataFrame:
    return metrics.unpaid_visits(read_table(spark, root, "patients"), read_table(spark, root, "service_orders"))
