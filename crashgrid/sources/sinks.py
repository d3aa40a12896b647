"""Sinks: append, keyed insert, replace, month layout and keyed merge.

Tables are Parquet folders.  Every write is one distributed Spark job whose
output is committed only when all tasks succeed.  Tables that are only added to
are plain folders.  Whatever replaces stored rows writes a new version beside
them (see :mod:`crashgrid.sources.versions`; read such tables with
``read_table``), so a job that fails or is stopped leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashgrid.functions.calendar import month_start, ntz_literal
from crashgrid.session import table_exists
from crashgrid.sources.versions import (
    complete_versions, current_folder, folders, is_stored, read_table, stored_bytes, write_version,
)


def append_rows(df: DataFrame, path: str) -> None:
    """Append every row, with no key: running it twice stores every row twice."""
    df.write.mode("append").parquet(path)


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order_by``.

    ``min`` over a struct led by the order columns picks the whole first row
    with a partial (map-side) aggregation, so a key repeated many times is
    combined before the shuffle instead of being sorted in one task.
    """
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c).alias(f"_v_{c}") for c in others])
    agg = df.groupBy(*key).agg(F.min(packed).alias("_first"))
    return agg.select(*key, *[F.col(f"_first._v_{c}").alias(c) for c in others]).select(*df.columns)


def last_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c).alias(f"_v_{c}") for c in others])
    agg = df.groupBy(*key).agg(F.max(packed).alias("_last"))
    return agg.select(*key, *[F.col(f"_last._v_{c}").alias(c) for c in others]).select(*df.columns)


def insert_new(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Insert rows whose key is not stored yet; return the rows inserted.

    Stored rows win over the batch, and within the batch the first row by
    ``order_by`` wins.  Rows with a NULL key are never inserted.  Running the
    same batch again inserts nothing.
    """
    key = list(key)
    candidates = batch
    for k in key:
        candidates = candidates.where(F.col(k).isNotNull())
    firsts = first_per_key(candidates, key, order_by)
    if table_exists(spark, path):
        stored = spark.read.parquet(path).select(*key)
        firsts = firsts.join(stored, key, "left_anti")
    firsts.write.mode("append").parquet(path)
    return firsts


def insert_earliest(spark: SparkSession, batch: DataFrame, path: str, key: Sequence[str], order_by: Sequence[str]) -> None:
    """Like :func:`insert_new`, but an earlier row by ``order_by`` replaces a stored later one.

    So a table ends the same whichever part of its input was stored first.  New keys are added to the
    current version; a replacement writes a new one.  Read the table with ``read_table``.
    """
    key = list(key)
    firsts = first_per_key(batch.dropna(subset=key), key, order_by)
    if not is_stored(spark, path):
        write_version(spark, path, firsts.write.parquet)
        return
    firsts = firsts.checkpoint()
    stored = read_table(spark, path)
    at = F.struct(*order_by)
    met = stored.select(*key, at.alias("_stored")).join(firsts.select(*key, at.alias("_sent")), key)
    if not met.where(F.col("_sent") < F.col("_stored")).isEmpty():
        write_version(spark, path, first_per_key(stored.unionByName(firsts), key, order_by).write.parquet)
        return
    firsts.join(stored.select(*key), key, "left_anti").write.mode("append").parquet(current_folder(spark, path))


def rejected_duplicates(
    batch: DataFrame, key: Sequence[str], order_by: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """The rows :func:`insert_new` skips: later copies of a key, NULL keys,
    and keys already stored."""
    key = list(key)
    keyed = batch.dropna(subset=key)
    # Rows without a key are all rejected, so they need no place in an order.
    no_key = F.greatest(*[F.col(k).isNull() for k in key], F.lit(False))
    ranked = keyed.withColumn("_n", F.row_number().over(Window.partitionBy(*key).orderBy(*order_by)))
    rejected = ranked.where(F.col("_n") > 1).drop("_n").unionByName(batch.where(no_key))
    if stored is not None:
        again = ranked.where(F.col("_n") == 1).join(stored.select(*key).distinct(), key, "left_semi")
        rejected = rejected.unionByName(again.drop("_n"))
    return rejected


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a table with new contents; ``read_table`` finds the old ones until all are written.

    ``df`` may read the table that it replaces.
    """
    write_version(df.sparkSession, path, df.write.parquet)


def write_by_month(df: DataFrame, path: str, ts_col: str, month_col: str = "month_start",
                   partitions: int | None = None) -> DataFrame:
    """Lay a table out in one folder per calendar month of ``ts_col``.

    Rows are range-partitioned on (month, time, hash of the row): a busy month,
    or a single busy moment, is cut into several tasks instead of landing in
    one, and every file holds one stretch of time within one month.  A read with a lower bound on both ``ts_col``
    and the month column skips whole folders, and Parquet row-group
    statistics on ``ts_col`` skip the rest.  Read the table with ``read_table``.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = df.withColumn(month_col, month_start(F.col(ts_col)))
    dealt = laid.repartitionByRange(partitions, F.col(month_col), F.col(ts_col), F.xxhash64(*df.columns))
    write_version(df.sparkSession, path, dealt.sortWithinPartitions(month_col, ts_col).write.partitionBy(month_col).parquet)
    return laid


def month_bounds_filter(ts_col: str, start, end=None, month_col: str = "month_start") -> Column:
    """Filter on a month-laid-out table that also prunes month folders."""
    cond = (F.col(ts_col) >= ntz_literal(start)) & (
        F.col(month_col) >= F.trunc(F.to_date(ntz_literal(start)), "month")
    )
    if end is not None:
        cond = cond & (F.col(ts_col) < ntz_literal(end)) & (
            F.col(month_col) <= F.to_date(ntz_literal(end) - F.expr("INTERVAL '0.000001' SECOND"))
        )
    return cond


#: A merged table gets twice the buckets when they hold more than this on average.
BUCKET_BYTES = 128 * 1024 * 1024


def _buckets(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """How many buckets a merged table has, and the folder that holds each one's rows now.

    A version holds the buckets that its merge touched, so the newest folder of each counts.  A table
    stored in another way is one bucket that belongs to no number.
    """
    number, held = 0, {}
    for version in complete_versions(spark, path):
        layouts = [name for name in folders(spark, version) if name.startswith("buckets=")]
        if not layouts:
            number, held = 0, {-1: version}
        for layout in layouts:
            if (now := int(layout.partition("=")[2])) != number:
                number, held = now, {}
            held |= {int(b.partition("=")[2]): f"{version}/{layout}/{b}" for b in folders(spark, f"{version}/{layout}")}
    if not held and table_exists(spark, path):
        held = {-1: path}
    return number, held


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`merge_latest` keeps at ``path``."""
    _, held = _buckets(spark, path)
    return spark.read.parquet(*(held.values() or [path]))


def merge_latest(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key: Sequence[str],
    order_by: Sequence[str],
    count_col: str = "versions",
    buckets: int | None = None,
) -> None:
    """Merge a batch into a keyed table; the last row by ``order_by`` wins.

    Rows are kept in hash buckets of the key.  Only buckets that the batch touches are read and
    written anew, into a version of their own, so a merge that fails or stops changes nothing.
    ``count_col`` counts how many rows each key has received; a row at or below the stored position
    was merged before and does not count again.  The number of buckets doubles as the table grows, or
    is ``buckets``; when it changes, the whole table is written anew.  Read the table with
    :func:`read_merged`.
    """
    key = list(key)
    number, held = _buckets(spark, path)
    wanted = buckets or max(number, 16)
    if buckets is None:
        while sum(stored_bytes(spark, folder) for folder in held.values()) > wanted * BUCKET_BYTES:
            wanted *= 2
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(wanted)).cast("int")
    incoming = batch.withColumn(count_col, F.lit(1).cast("bigint"))
    if held:
        if wanted == number:
            # At most one short row per bucket.
            touched = [r[0] for r in batch.select(bucket).distinct().collect()]
            held = {b: folder for b, folder in held.items() if b in touched}
        if held:
            stored = spark.read.parquet(*held.values())
            seen = stored.select(*key, F.struct(*order_by).alias("_seen"))
            merged_before = F.coalesce(F.struct(*order_by) <= F.col("_seen"), F.lit(False))
            incoming = incoming.join(seen, key, "left").withColumn(
                count_col, F.when(merged_before, 0).otherwise(1).cast("bigint")).drop("_seen")
            incoming = stored.select(*incoming.columns).unionByName(incoming)
    others = [c for c in batch.columns if c not in key]
    packed = F.struct(*order_by, *[F.col(c).alias(f"_v_{c}") for c in others])
    merged = incoming.groupBy(*key).agg(F.max(packed).alias("_last"), F.sum(count_col).alias(count_col)).select(
        *key, *[F.col(f"_last._v_{c}").alias(c) for c in others], count_col, bucket.alias("bucket"))
    laid = merged.repartition("bucket").write.partitionBy("bucket")
    write_version(spark, path, lambda folder: laid.parquet(f"{folder}/buckets={wanted}"))
