"""Plans stay inside the JVM: no Python UDF evaluation anywhere in the read-only jobs."""

import pytest

from clinicforge.plans import catalog, reports, schedule, search, views
from tests.conftest import data_root

JOBS = [getattr(module, name) for module, names in [
    (reports, ["dashboard", "role_summary", "patient_report", "patient_cohort", "patient_profiles",
               "doctor_patients", "doctor_charts", "patient_timeline", "care_relationships", "next_record_numbers"]),
    (schedule, ["week_calendar", "slot_utilization", "off_hours_bookings", "holters_out_by_day",
                "daily_branch_metrics", "overdue_holters"]),
    (catalog, ["eligible_services", "search_catalog", "basket_totals", "category_coverage", "off_catalog_prices"]),
    (views, ["note_documents", "visible_documents", "enrich_from_patients", "visible_row_counts",
             "latest_records", "session_lifetimes", "orphan_references", "check_constraints"]),
    (search, ["search_patients", "lookup_patients"]),
] for name in names]


@pytest.mark.parametrize("job", JOBS, ids=[j.__module__.split(".")[-1] + "." + j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, job):
    plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
