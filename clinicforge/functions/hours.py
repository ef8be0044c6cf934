"""Opening-hours test as a plain expression over the configured hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicforge.config import HOURS


def is_open(branch: Column, day: Column, minute: Column, hours=None) -> Column:
    """Whether the branch is open at that minute of that day.

    Start inclusive, end exclusive; unknown branches and unreadable minutes
    are closed. The hours table is small configuration, so it is compiled into
    one CASE-free boolean expression rather than joined.
    """
    rows = HOURS if hours is None else hours
    wd = F.weekday(day)
    cond = F.lit(False)
    for b, d, open_m, close_m in rows:
        cond = cond | ((branch == b) & (wd == d) & (minute >= open_m) & (minute < close_m))
    return F.coalesce(cond, F.lit(False))
