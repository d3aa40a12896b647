"""Label and street-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing blanks from a label."""
    return F.trim(_as_col(c))


def canonical_label(c) -> Column:
    """Collapse inner white space, strip the ends and upper-case; NULL becomes ''."""
    c = F.coalesce(_as_col(c), F.lit(""))
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | $", ""))


def street_key(c) -> Column:
    """Street name compared without outer white space and without case."""
    return F.upper(F.regexp_replace(F.coalesce(_as_col(c), F.lit("")), r"(?U)^\s+|\s+$", ""))
