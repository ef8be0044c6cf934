"""Calendar and per-day jobs compared with DuckDB SQL, plus hand-derived cases."""

import datetime as dt

import pytest

from clinicforge.operators import scheduling as sch
from clinicforge.plans import schedule
from clinicforge.schemas import TABLE_SCHEMAS
from tests.conftest import data_root
from tests.helpers import assert_same

CASES = [
    (schedule.week_calendar, sch.WEEK_CALENDAR_SQL),
    (schedule.calendar_day_counts, sch.CALENDAR_DAY_COUNTS_SQL),
    (schedule.slot_utilization, sch.SLOT_UTILIZATION_SQL),
    (schedule.off_hours_bookings, sch.OFF_HOURS_BOOKINGS_SQL),
    (schedule.holters_out_by_day, sch.HOLTERS_OUT_BY_DAY_SQL),
    (schedule.daily_branch_metrics, sch.DAILY_BRANCH_METRICS_SQL),
    (schedule.monthly_doctor_revenue, sch.MONTHLY_DOCTOR_REVENUE_SQL),
    (schedule.overdue_holters, sch.OVERDUE_HOLTERS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_schedule_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same(job(spark, root), sql, root)


def _appointments(spark, rows):
    full = []
    for i, (day, time, branch, doctor) in enumerate(rows, start=1):
        full.append((i, day, time, branch, doctor, "", None, None, None, "scheduled", None,
                     dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(full, TABLE_SCHEMAS["appointments"])


def test_empty_week_free_counts(spark):
    doctors = spark.createDataFrame([(1, "A", None, 1)], TABLE_SCHEMAS["doctors"])
    cal = sch.week_calendar(doctors, _appointments(spark, []), dt.date(2024, 1, 15), "Terrace")
    counts = {r["day"]: r["free"] for r in sch.calendar_day_counts(cal).collect()}
    assert counts[dt.date(2024, 1, 15)] == 32 and counts[dt.date(2024, 1, 20)] == 16
    cal_n = sch.week_calendar(doctors, _appointments(spark, []), dt.date(2024, 1, 15), "Northgate")
    counts_n = {r["day"]: r["free"] for r in sch.calendar_day_counts(cal_n).collect()}
    assert counts_n[dt.date(2024, 1, 20)] == 18 and counts_n[dt.date(2024, 1, 21)] == 0


def test_off_slot_booking_in_no_cell(spark):
    doctors = spark.createDataFrame([(1, "A", None, 1)], TABLE_SCHEMAS["doctors"])
    appts = _appointments(spark, [(dt.date(2024, 1, 15), "09:10", "Terrace", "A"),
                                  (dt.date(2024, 1, 15), "09:00", "Northgate", "A")])
    cal = sch.week_calendar(doctors, appts, dt.date(2024, 1, 15), "Terrace")
    busy = [(r["slot"], r["appointment_id"]) for r in cal.where("state = 'busy'").collect()]
    assert busy == [("09:00", 2)]


def test_opening_hours_edges(spark):
    appts = _appointments(spark, [
        (dt.date(2024, 1, 15), "08:00", "Terrace", "A"),   # Monday, open
        (dt.date(2024, 1, 15), "19:59", "Terrace", "A"),   # open
        (dt.date(2024, 1, 15), "20:00", "Terrace", "A"),   # closed
        (dt.date(2024, 1, 20), "09:30", "Terrace", "A"),   # Saturday at Terrace, closed
        (dt.date(2024, 1, 20), "09:30", "Northgate", "A"),  # open
        (dt.date(2024, 1, 21), "12:00", "Northgate", "A"),  # Sunday at Northgate, closed
        (dt.date(2024, 1, 15), "9:5", "Harbor", "A"),       # unknown branch, closed
        (dt.date(2024, 1, 15), "25:00", "Terrace", "A"),    # unreadable, closed
    ])
    closed = sorted(r["id"] for r in sch.off_hours_bookings(appts).collect())
    assert closed == [3, 4, 6, 7, 8]
