"""Parsers for the delivered text.

Two families:

* strict parsers, used at landing, turn text into a typed value and make the
  whole Spark job fail on NULL, blank or unreadable text, so a bad export
  lands nothing;
* lenient coercions, used by cleaning, turn anything unreadable into zero.

All of them are built from regular expressions and ``try_*`` builtins so the
result is the same whether or not the session runs in ANSI mode, and none of
them depends on the session time zone: timestamps are assembled from their
parts as ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute:second AM|PM, 12-hour clock.
US_TIMESTAMP = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (0?[1-9]|1[0-2]):(\d{1,2}):(\d{1,2}) ([AaPp][Mm])\z"
# year-month-dayThour:minute:second, no fraction and no zone.
ISO_TIMESTAMP = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\z"
# An optional sign followed by digits only.
WHOLE_NUMBER = r"^[+-]?\d+\z"
# Plain decimal text: optional sign, digits with an optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def us_timestamp_or_null(c) -> Column:
    """``M/d/yyyy h:m:s AM`` text as TIMESTAMP_NTZ; NULL when unreadable.

    The hour must be 1 to 12; 12 AM is midnight and 12 PM is noon.  An
    impossible calendar date such as 02/30 gives NULL.  The text is put into
    ISO order and cast, with half a day added or taken off for the 12-hour clock.
    """
    c = _as_col(c)
    ts = F.regexp_replace(c, US_TIMESTAMP, "$3-$1-$2 $4:$5:$6").try_cast("timestamp_ntz")
    pm, twelve = F.upper(F.right(c, F.lit(2))) == F.lit("PM"), c.contains(" 12:")
    half_day = F.make_dt_interval(hours=F.lit(12))
    return F.when(c.rlike(US_TIMESTAMP), F.when(pm & ~twelve, ts + half_day).when(~pm & twelve, ts - half_day).otherwise(ts))


def iso_timestamp_or_null(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text as TIMESTAMP_NTZ; NULL when unreadable."""
    c = _as_col(c)
    return F.when(c.rlike(ISO_TIMESTAMP), c.try_cast("timestamp_ntz"))


def int_or_null(c) -> Column:
    """Whole-number text as BIGINT; NULL for anything else ('30.0' included)."""
    c = _as_col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("bigint"))


def _strict(value: Column, raw: Column, what: str) -> Column:
    message = F.concat(F.lit(f"cannot parse {what}: "), F.coalesce(raw, F.lit("NULL")))
    return F.coalesce(value, F.raise_error(message))


def parse_us_timestamp(c, what: str = "timestamp") -> Column:
    """Strict form of :func:`us_timestamp_or_null`: the job fails on bad text."""
    c = _as_col(c)
    return _strict(us_timestamp_or_null(c), c, what).cast("timestamp_ntz")


def parse_iso_timestamp(c, what: str = "timestamp") -> Column:
    """Strict form of :func:`iso_timestamp_or_null`: the job fails on bad text."""
    c = _as_col(c)
    return _strict(iso_timestamp_or_null(c), c, what).cast("timestamp_ntz")


def strict_int(c, what: str = "whole number") -> Column:
    """Strict form of :func:`int_or_null`: the job fails on bad text."""
    c = _as_col(c)
    return _strict(int_or_null(c), c, what).cast("bigint")


def is_plain_decimal(c) -> Column:
    """True when the text is a plain decimal number."""
    return F.coalesce(_as_col(c).rlike(PLAIN_DECIMAL), F.lit(False))


def float_or_zero(c) -> Column:
    """Plain decimal text as DOUBLE; 0.0 for NULL, blank, words, NaN or overflow."""
    c = _as_col(c)
    value = F.when(is_plain_decimal(c), c.try_cast("double"))
    finite = value.isNotNull() & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(0.0))


def int_or_zero(c) -> Column:
    """Plain decimal text truncated toward zero as BIGINT; 0 for anything else.

    Whole numbers are read as such: a DOUBLE would round those beyond 2^53.
    """
    return F.coalesce(int_or_null(c), float_or_zero(c).try_cast("bigint"), F.lit(0).cast("bigint"))
