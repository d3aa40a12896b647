"""Column expressions: strict parsers, lenient coercions, calendar helpers,
label normalisation and the planar point-in-polygon test."""

from crashgrid.functions.parsing import (
    parse_us_timestamp,
    parse_iso_timestamp,
    strict_int,
    us_timestamp_or_null,
    iso_timestamp_or_null,
    int_or_null,
    float_or_zero,
    int_or_zero,
    is_plain_decimal,
)
from crashgrid.functions.calendar import (
    calendar_date,
    weekday_number,
    weekday_name,
    month_start,
    ntz_literal,
)
from crashgrid.functions.text import canonical_label, strip_text, street_key
from crashgrid.functions.geometry import contains_point, on_any_edge, crossing_count

__all__ = [
    "parse_us_timestamp",
    "parse_iso_timestamp",
    "strict_int",
    "us_timestamp_or_null",
    "iso_timestamp_or_null",
    "int_or_null",
    "float_or_zero",
    "int_or_zero",
    "is_plain_decimal",
    "calendar_date",
    "weekday_number",
    "weekday_name",
    "month_start",
    "ntz_literal",
    "canonical_label",
    "strip_text",
    "street_key",
    "contains_point",
    "on_any_edge",
    "crossing_count",
]
