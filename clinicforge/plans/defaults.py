"""Default reporting parameters of the register's standard jobs."""

import datetime as dt

AS_OF = dt.date(2024, 1, 17)
REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2024, 1, 17)
CALENDAR_WEEK = dt.date(2024, 1, 15)
NOW = dt.datetime(2024, 1, 17, 0, 0, 0)
SPAN_FIRST = dt.date(2023, 7, 1)
SPAN_LAST = dt.date(2024, 3, 31)
LOAN_SPAN_LAST = dt.date(2024, 4, 3)
WEEKS_FIRST = dt.date(2023, 6, 26)
WEEKS_LAST = dt.date(2024, 3, 25)
