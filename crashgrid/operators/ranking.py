"""Top-k and top-n-per-group with deterministic tie handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[Column | str]) -> DataFrame:
    """At most ``k`` rows by descending ``measure``; ties resolved by ``tie_break``.

    Planned as a single take-ordered step: each task keeps its own best k and
    only those meet in the final step.
    """
    order = [F.col(measure).desc()] + [F.col(c) if isinstance(c, str) else c for c in tie_break]
    return df.orderBy(*order).limit(k)


def rank_top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[Column | str],
               rank_col: str = "rank") -> DataFrame:
    """:func:`top_k` with its 1-based position as ``rank_col``.

    The k rows are numbered over a window with no partition, which holds at
    most k rows because the limit runs first.
    """
    order = [F.col(measure).desc()] + [F.col(c) if isinstance(c, str) else c for c in tie_break]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, group: Sequence[str] | str, measure: str, n: int) -> DataFrame:
    """Rows whose ``rank()`` by descending ``measure`` within ``group`` is at most n.

    Ties share a rank, so a group can return more than n rows.  Spark plans
    the filter on the rank as a per-group limit ahead of the shuffle.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= n).drop("_rank")
