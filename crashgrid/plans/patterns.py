"""Combinations of conditions under which something happens more often than any part of them explains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parts(columns: Sequence[str]) -> Column:
    """The labels of ``columns`` and all ways to leave some of them open, as distinct structs."""
    kept = range(1, 1 << len(columns))
    return F.array_distinct(F.array(*[
        F.struct(*[(F.col(c) if mask >> i & 1 else F.lit("")).alias(c) for i, c in enumerate(columns)]) for mask in kept]))


def telling_patterns(df: DataFrame, columns: Sequence[str], happened: Column, share: float = 0.01) -> DataFrame:
    """Patterns of labels whose rate of ``happened`` is above that of all rows and of every part of the pattern.

    A pattern fixes the labels of some ``columns`` and leaves the others open, which hold ''.  A blank label
    belongs to no pattern.  Only patterns that cover at least ``share`` of all rows count.  One row per pattern:
    the columns, ``rows``, ``hits``, ``rate`` and ``lift``, its rate over that of all rows.

    Rows are counted once per distinct combination of labels before these are taken apart, and at most
    1 / share patterns per choice of columns remain to be compared with their parts.
    """
    columns = list(columns)
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"), F.sum(happened.cast("bigint")).alias("hits")).checkpoint()
    all_rows, all_hits = counted.agg(F.sum("rows"), F.sum("hits")).first()
    if not all_hits:
        return counted.limit(0).withColumns({"rate": F.lit(0.0), "lift": F.lit(0.0)})
    # A blank label and an open column look alike: both say nothing about the column.
    pieces = counted.select(F.explode(_parts(columns)).alias("p"), "rows", "hits")
    any_label = F.lit(False)
    for c in columns:
        any_label = any_label | (F.col(c) != "")
    found = pieces.select("p.*", "rows", "hits").groupBy(*columns).agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))
    found = found.where(any_label & (F.col("rows") >= all_rows * share)).checkpoint()
    # Rates are compared as whole numbers, crosswise, so that equal ones are equal.
    above_all = F.col("hits") * F.lit(all_rows) > F.lit(all_hits) * F.col("rows")
    own = F.struct(*columns)
    part = found.select(own.alias("part"), F.col("rows").alias("part_rows"), F.col("hits").alias("part_hits"))
    parts = found.where(above_all).select(own.alias("own"), "rows", "hits", F.explode(_parts(columns)).alias("part"))
    beaten = parts.join(part, "part").where((F.col("part") != F.col("own")) & (F.col("hits") * F.col("part_rows") <= F.col("part_hits") * F.col("rows")))
    kept = found.where(above_all).join(beaten.select("own.*").distinct(), columns, "left_anti")
    rate = F.col("hits") / F.col("rows")
    return kept.select(*columns, "rows", "hits", rate.alias("rate"), (rate / (all_hits / all_rows)).alias("lift"))
