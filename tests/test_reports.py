"""Reports compared with independently written DuckDB SQL over the same tables."""

import pytest

from clinicforge.operators import metrics
from clinicforge.plans import reports
from clinicforge.sources.tables import read_table
from tests.helpers import assert_same


def test_dashboard_agrees_with_its_parts(spark, sf01):
    rows = reports.dashboard(spark, sf01).collect()
    assert len(rows) == 1
    row = rows[0]
    totals = reports.entity_totals(spark, sf01).collect()[0]
    assert row["totals"].asDict() == totals.asDict()
    today = reports.today_counts(spark, sf01).collect()[0]
    assert (row["today"]["visits"], row["today"]["appointments"]) == (today["visits"], today["appointments"])
    revenue = reports.revenue_totals(spark, sf01).collect()[0]
    assert row["revenue"].asDict() == revenue.asDict()
    assert [r.asDict() for r in row["daily_trend"]] == [r.asDict() for r in reports.daily_trend(spark, sf01).collect()]
    assert sorted(tuple(r) for r in row["branch_scorecard"]) == \
        sorted(tuple(r) for r in reports.branch_scorecard(spark, sf01).collect())
    assert [r.asDict() for r in row["appointments_by_status"]] == \
        [r.asDict() for r in reports.appointments_by_status(spark, sf01).collect()]
    assert [r.asDict() for r in row["revenue_by_kind"]] == \
        [r.asDict() for r in reports.revenue_by_kind(spark, sf01).collect()]
    assert [r["doctor"] for r in row["doctor_workload"]] == \
        [r["doctor"] for r in reports.doctor_workload(spark, sf01).collect()]
    assert [r["id"] for r in row["recent_appointments"]] == \
        [r["id"] for r in reports.recent_appointments(spark, sf01).collect()]
    assert [r["id"] for r in row["upcoming_holters"]] == \
        [r["id"] for r in reports.upcoming_holters(spark, sf01).collect()]


def test_unpaid_visits(spark, sf001):
    assert_same(reports.unpaid_visits(spark, sf001), metrics.UNPAID_VISITS_SQL, sf001)
