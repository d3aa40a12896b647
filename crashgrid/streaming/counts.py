"""Running counts kept current as crash lines and camera pages stream in.

Each batch is counted on its own and written to its own folder, and the counts of all batches are
added up when they are read.  So a batch writes in proportion to its size, a batch that runs again
after a stop replaces what it wrote before, and no state has to be kept for every crash ever seen.
For cameras the counts are changes: a re-sent row takes back the row that it replaces, also from
another day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.functions.calendar import calendar_date, weekday_name, weekday_number
from crashgrid.functions.parsing import float_or_zero, int_or_zero, iso_timestamp_or_null, us_timestamp_or_null
from crashgrid.operators.spatial import AreaIndex, tag_area
from crashgrid.sources.readers import VIOLATION_FIELDS, unwrap_pages
from crashgrid.sources.sinks import last_per_key
from crashgrid.streaming.common import feed, read_batches, run_until_caught_up, write_batch


def _count_batches(lines: DataFrame, table: str, checkpoint: str, count: Callable[[DataFrame], DataFrame]) -> None:
    """Count the stream ``lines`` batch by batch.

    A batch holds every column of its stream, read or not, so ``lines`` should have only those that ``count`` needs.
    """
    run_until_caught_up(lines, lambda batch, batch_id: write_batch(count(batch), table, batch_id), checkpoint)


def daily_crash_counts_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                              files_per_batch: int = 1) -> None:
    """Count lines per day and crash record, batch by batch; see :func:`daily_counts`.

    Lines without a readable date belong to no day.
    """
    day = calendar_date(us_timestamp_or_null(F.col("CRASH_DATE"))).alias("crash_day")
    lines = feed(spark, source_dir, files_per_batch).select(day, "CRASH_RECORD_ID")
    _count_batches(lines, table, checkpoint, lambda batch: batch.where(F.col("crash_day").isNotNull()).groupBy(
        "crash_day", "CRASH_RECORD_ID").agg(F.count(F.lit(1)).alias("lines")))


def daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """Lines and distinct crash records per day over all batches so far."""
    return spark.read.parquet(table).groupBy("crash_day").agg(
        F.sum("lines").alias("lines"), F.count_distinct("CRASH_RECORD_ID").alias("crashes"))


def hourly_windows_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                          files_per_batch: int = 1) -> None:
    """Count crash lines per one-hour window of wall-clock time; see :func:`hourly_windows`."""
    lines = feed(spark, source_dir, files_per_batch).select(us_timestamp_or_null(F.col("CRASH_DATE")).alias("ts"))

    def count(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("ts").isNotNull()).groupBy(F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("lines")).select(
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"), "lines")

    _count_batches(lines, table, checkpoint, count)


def hourly_windows(spark: SparkSession, table: str) -> DataFrame:
    """Crash lines per one-hour window over all batches so far."""
    return spark.read.parquet(table).groupBy("window_start", "window_end").agg(F.sum("lines").alias("lines"))


def area_counts_stream(spark: SparkSession, source_dir: str, index: AreaIndex, table: str, checkpoint: str,
                       files_per_batch: int = 1) -> None:
    """Count lines per area and crash record, batch by batch; see :func:`area_counts`."""
    lines = feed(spark, source_dir, files_per_batch).select(
        float_or_zero("LONGITUDE").alias("lon"), float_or_zero("LATITUDE").alias("lat"), "CRASH_RECORD_ID")

    def count(batch: DataFrame) -> DataFrame:
        return tag_area(batch, index, "lon", "lat", "CRASH_PLACE").groupBy("CRASH_PLACE", "CRASH_RECORD_ID").agg(
            F.count(F.lit(1)).alias("lines"))

    _count_batches(lines, table, checkpoint, count)


def area_counts(spark: SparkSession, table: str) -> DataFrame:
    """Lines and distinct crash records per area over all batches so far."""
    return spark.read.parquet(table).groupBy("CRASH_PLACE").agg(
        F.sum("lines").alias("lines"), F.count_distinct("CRASH_RECORD_ID").alias("crashes"))


def violation_changes_stream(spark: SparkSession, source_dir: str, rows: str, changes: str, checkpoint: str,
                             files_per_batch: int = 1) -> None:
    """Record how each batch of pages changes the counts per camera and day.

    ``rows`` keeps the last row of each ``row_id`` in every batch.  A row counts when no earlier
    batch holds a later one, and then takes back the row that it replaces.  Rows without a
    ``row_id`` or a readable date change nothing.
    """
    at = F.struct("page_id", "item")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sent = unwrap_pages(batch.select("page_id", "data"), VIOLATION_FIELDS).select(
            "row_id", "page_id", "item", "camera_id",
            calendar_date(iso_timestamp_or_null(F.col("violation_date"))).alias("violation_day"),
            int_or_zero("violations").alias("violations"),
        ).where(F.col("row_id").isNotNull() & F.col("violation_day").isNotNull())
        write_batch(last_per_key(sent, ["row_id"], ["page_id", "item"]), rows, batch_id)
        now = spark.read.parquet(f"{rows}/batch_id={batch_id}").withColumn("_sign", F.lit(1))
        earlier = read_batches(spark, rows, before=batch_id)
        if not earlier.isEmpty():
            earlier = last_per_key(earlier.drop("batch_id").join(now.select("row_id"), "row_id", "left_semi"),
                                   ["row_id"], ["page_id", "item"])
            met = now.select("row_id", at.alias("_now")).join(earlier.select("row_id", at.alias("_then")), "row_id")
            stale = met.where(F.col("_then") >= F.col("_now")).select("row_id").distinct()
            now = now.unionByName(earlier.withColumn("_sign", F.lit(-1))).join(stale, "row_id", "left_anti")
        write_batch(now.groupBy("camera_id", "violation_day").agg(
            F.sum("_sign").alias("rows"), F.sum(F.col("_sign") * F.col("violations")).alias("violations")), changes, batch_id)

    run_until_caught_up(feed(spark, source_dir, files_per_batch), handle, checkpoint)


def camera_day_totals(spark: SparkSession, changes: str) -> DataFrame:
    """Current rows and recorded violations per camera and day; emptied camera-days are gone."""
    return spark.read.parquet(changes).groupBy("camera_id", "violation_day").agg(
        F.sum("rows").alias("rows"), F.sum("violations").alias("violations")).where(F.col("rows") > 0)


def violation_weekday_counts(spark: SparkSession, changes: str) -> DataFrame:
    """Current camera rows and recorded violations per day of the week."""
    return spark.read.parquet(changes).groupBy(
        weekday_name("violation_day").alias("weekday"), weekday_number("violation_day").alias("weekday_no")
    ).agg(F.sum("rows").alias("camera_rows"), F.sum("violations").alias("violations")).where(F.col("camera_rows") > 0)
