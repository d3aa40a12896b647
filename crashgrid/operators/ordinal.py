"""Position of a row within its group, and the day-and-position pairing.

A plain ``row_number()`` over ``Window.partitionBy(key)`` sorts a whole group
in one task, so the busiest key sets the pace, and a key holding a third of
the data holds a third of the data in one task.  :func:`ordinal_within`
numbers rows without that limit by cutting each key into *chunks* with a
function of the order columns that never decreases along the order (for
example ``src_pos div 65536``, or the page a camera row came on):

1. rows are numbered inside each ``(key, chunk)`` with a window - a chunk
   is bounded in size, so no task holds more than one chunk's worth of a
   key;
2. a small table with one row per ``(key, chunk)`` carries the chunk's row
   count, and a running sum over it gives the number of rows of the same key
   in earlier chunks;
3. that offset is joined back and added.

Everything is a pure function of the data, so task retries and re-executed
stages give the same numbers.  The offset table has one row per
``(key, chunk)``; adaptive execution broadcasts it when its measured size
allows, and otherwise joins it by a shuffle on the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordinal_within(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    out: str = "ordinal",
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``out``: the zero-based position of each row within ``key`` by ``order_by``.

    ``chunk`` must not decrease along ``order_by`` within a key; it bounds
    how many rows one window task sorts.  Without it the key is one chunk.
    ``order_by`` should identify a row within its key.
    """
    order_by = list(order_by)
    chunk = F.lit(0) if chunk is None else chunk
    # A NULL-safe stand-in for the key: window, size table and join all use
    # the same three plain columns, so the numbered rows keep the hash
    # partitioning of the window and are not shuffled again for the join.
    data = df.withColumns({
        "_kk": F.coalesce(F.col(key).cast("string"), F.lit("")),
        "_kn": F.col(key).isNull(),
        "_chunk": chunk,
    })
    group = ["_kk", "_kn", "_chunk"]
    numbered = data.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group).orderBy(*order_by)) - 1
    )
    sizes = data.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("_kk", "_kn").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    joined = numbered.join(offsets, group)
    ordinal = (F.col("_local") + F.col("_before")).cast("int")
    return joined.withColumn(out, ordinal).drop(*group, "_local", "_before").select(*df.columns, out)


def pair_by_ordinal(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_order: Sequence[str],
    right_order: Sequence[str],
    how: str = "left",
    ordinal: str = "pair_no",
    keep_ordinal: bool = False,
    left_chunk: Column | None = None,
    right_chunk: Column | None = None,
) -> DataFrame:
    """Pair the n-th row of each key on the left with the n-th on the right.

    ``how='left'`` keeps one row per left row (surplus right rows vanish);
    ``how='full'`` also keeps unpaired right rows.  The two sides must not
    share column names other than ``key``.
    """
    lo = ordinal_within(left, key, left_order, ordinal, left_chunk)
    ro = ordinal_within(right, key, right_order, ordinal, right_chunk)
    if how == "left":
        out = lo.join(ro, [key, ordinal], "left")
    elif how in ("full", "full_outer", "outer"):
        out = lo.join(ro, [key, ordinal], "full_outer")
    else:
        raise ValueError(f"unsupported pairing: {how}")
    return out if keep_ordinal else out.drop(ordinal)
