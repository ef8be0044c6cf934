"""Date and time-of-day expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicforge.functions.text import strip


def parse_date(col: Column) -> Column:
    """A real year-month-day date (unpadded month and day allowed), else NULL."""
    s = strip(col)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(s, "yyyy-M-d"))


_HM = r"^([0-9]{1,2}):([0-9]{1,2})$"


def time_minute(col: Column) -> Column:
    """Minute of the day of an ``H:M`` text (hour 0-23, minute 0-59, unpadded allowed), else NULL."""
    s = strip(col)
    hour = F.regexp_extract(s, _HM, 1).try_cast("int")
    minute = F.regexp_extract(s, _HM, 2).try_cast("int")
    ok = s.rlike(_HM) & (hour <= 23) & (minute <= 59)
    return F.when(ok, hour * 60 + minute)


def hhmm(minute: Column) -> Column:
    """``HH:MM`` text of a minute of the day."""
    return F.format_string("%02d:%02d", F.floor(minute / 60).cast("int"), (minute % 60).cast("int"))


def at_minute(day: Column, minute: Column) -> Column:
    """Wall-clock timestamp of a date plus a minute of the day (midnight when NULL)."""
    base = F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"))
    return base + F.make_dt_interval(F.lit(0), F.lit(0), F.coalesce(minute, F.lit(0)).cast("int"))


def service_day(created_at: Column) -> Column:
    """The day of a service line: the date of its ``created_at``."""
    return F.to_date(created_at)


def weekday(day: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(day)
