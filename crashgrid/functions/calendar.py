"""Calendar helpers computed from the value itself, never through the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first, as the weekday reports print them.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(c) -> Column:
    """The calendar date of a TIMESTAMP_NTZ (or DATE)."""
    return F.to_date(_as_col(c))


def weekday_number(c) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(calendar_date(c)) + 1).cast("int")


def weekday_name(c, padded: bool = False) -> Column:
    """English day name; ``padded`` right-pads it with blanks to nine characters."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    name = F.element_at(names, weekday_number(c))
    return F.rpad(name, 9, " ") if padded else name


def month_start(c) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(calendar_date(c), "month")


def wall_seconds(c) -> Column:
    """Whole seconds from 1970 to a TIMESTAMP_NTZ, as a clock without summer time would count them."""
    c = _as_col(c)
    return F.unix_date(F.to_date(c)).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal holding exactly the given wall-clock time.

    ``F.lit`` of a Python datetime makes a zoned timestamp, and casting it to
    TIMESTAMP_NTZ applies the session zone; going through text does not.
    Accepts a datetime, a date (midnight) or ``yyyy-MM-dd[ HH:mm:ss]`` text.
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
