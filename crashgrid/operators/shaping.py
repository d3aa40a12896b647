"""Chart datasets: shares, value ranges, flow-chart links and tree-map totals.

All inputs here are already aggregated report rows, so their windows span a
handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(df: DataFrame, value: str, within: Sequence[str] = (), out: str = "percent") -> DataFrame:
    """Each row's percentage of the total of ``value`` over rows with equal ``within``."""
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(F.col(value)).over(w)
    return df.withColumn(out, F.try_divide(F.col(value).cast("double") * 100.0, total.cast("double")))


def value_range(df: DataFrame, col: str, pad: float = 0, low: str = "low", high: str = "high") -> DataFrame:
    """One row: the minimum minus ``pad`` and the maximum plus ``pad``."""
    lo, hi = F.min(col), F.max(col)
    if pad:
        lo, hi = lo - F.lit(pad), hi + F.lit(pad)
    return df.agg(lo.alias(low), hi.alias(high))


def distinct_labels(df: DataFrame, cols: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Distinct values of ``cols`` taken column after column, rows in ``order``.

    Returns ``position, label``: the zero-based index of each label's first
    appearance in that sequence; NULL is a label.  The rows are numbered
    with one window (the input is a small report), then the first appearance
    of each label is found by a grouped minimum.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = df.withColumn("_row", F.row_number().over(Window.orderBy(*order_cols)) - 1)
    seq = None
    for i, c in enumerate(cols):
        part = numbered.select(F.col(c).cast("string").alias("label"),
                               (F.lit(i) * F.lit(1 << 40) + F.col("_row")).alias("_seq"))
        seq = part if seq is None else seq.unionByName(part)
    firsts = seq.groupBy("label").agg(F.min("_seq").alias("_seq"))
    out = firsts.withColumn("position", (F.row_number().over(Window.orderBy("_seq")) - 1).cast("bigint"))
    return out.select("position", "label")


def flow_links(df: DataFrame, source: str, target: str, value: str,
               order: Sequence[Column | str]) -> DataFrame:
    """Weighted links ``source_id, source, target_id, target, value`` over one
    shared id space of source and target labels (see :func:`distinct_labels`)."""
    labels = distinct_labels(df, [source, target], order)
    src = labels.select(F.col("position").alias("source_id"), F.col("label").alias("_sl"))
    tgt = labels.select(F.col("position").alias("target_id"), F.col("label").alias("_tl"))
    links = df.select(F.col(source).alias("source"), F.col(target).alias("target"),
                      F.col(value).cast("bigint").alias("value"))
    links = links.join(F.broadcast(src), links["source"].eqNullSafe(src["_sl"]), "left")
    links = links.join(F.broadcast(tgt), links["target"].eqNullSafe(tgt["_tl"]), "left")
    return links.select("source_id", "source", "target_id", "target", "value")


def hierarchy_totals(df: DataFrame, parent: str, child: str, value: str) -> DataFrame:
    """Leaves (level 2) and one subtotal per parent (level 1), no grand total.

    A parent's ``weighted_value`` is the value-weighted mean of its children,
    ``sum(v * v) / sum(v)``; a leaf's is its own value.
    """
    v = F.col(value).cast("double")
    rolled = df.rollup(parent, child).agg(
        F.sum(value).cast("bigint").alias("value"),
        F.try_divide(F.sum(v * v), F.sum(v)).alias("weighted_value"),
        F.grouping_id().alias("_gid"),
    )
    return rolled.where(F.col("_gid") < 3).select(
        parent, child,
        F.when(F.col("_gid") == 0, F.lit(2)).otherwise(F.lit(1)).cast("int").alias("level"),
        "value",
        F.when(F.col("_gid") == 0, F.col("value").cast("double")).otherwise(F.col("weighted_value")).alias("weighted_value"),
    )
