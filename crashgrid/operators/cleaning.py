"""Column-level cleaning: drop, rename, prefix, cast and coerce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.functions.calendar import ntz_literal
from crashgrid.functions.parsing import float_or_zero, int_or_zero


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns; names that are absent are ignored."""
    present = {c.lower() for c in df.columns}
    return df.drop(*[n for n in names if n.lower() in present])


def uppercase_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Upper-case every column name except those in ``exclude``."""
    return df.toDF(*[c if c in exclude else c.upper() for c in df.columns])


def prefix_shared_columns(
    left: DataFrame, right: DataFrame, left_prefix: str, right_prefix: str,
    exclude: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Prefix the names both sides share (compared without case) on each side."""
    rnames = {c.lower() for c in right.columns}
    shared = [c for c in left.columns if c.lower() in rnames and c not in exclude]
    shared_lower = {c.lower() for c in shared}
    left = left.withColumnsRenamed({c: f"{left_prefix}{c}" for c in shared})
    right = right.withColumnsRenamed(
        {c: f"{right_prefix}{c}" for c in right.columns if c.lower() in shared_lower}
    )
    return left, right


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns by a name-to-type map; a missing column is an error."""
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"columns to cast are missing: {missing}")
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def coerce_int_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Coerce text columns to whole numbers, 0 when unreadable; absent names skipped."""
    present = [n for n in names if n in df.columns]
    return df.withColumns({n: int_or_zero(F.col(n)) for n in present})


def coerce_float_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Coerce text columns to doubles, 0.0 when unreadable; absent names skipped."""
    present = [n for n in names if n in df.columns]
    return df.withColumns({n: float_or_zero(F.col(n)) for n in present})


def since(df: DataFrame, ts_col: str, start) -> DataFrame:
    """Rows at or after ``start`` (inclusive, wall-clock)."""
    return df.where(F.col(ts_col) >= ntz_literal(start))


def select_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select columns under new names: ``{"place": "CRASH_PLACE"}``; a source may repeat."""
    return df.select(*[F.col(src).alias(name) for name, src in aliases.items()])


def where_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows with no NULL in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def where_in(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly (case and blanks matter)."""
    return df.where(F.col(col).isin(list(values)))


def where_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.where(F.col(col) == F.lit(value))
