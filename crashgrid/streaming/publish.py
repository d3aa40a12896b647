"""Keep the published table current while both feeds stream in.

Each crash batch and each page batch is landed (bad rows quarantined, first
delivery of a row_id kept), then every calendar day the batch touched is
re-paired from all rows landed so far and its partition of the published
table is replaced (dynamic partition overwrite on ``DATE_R``).  The last
re-pair of a day happens after its last row arrived, so once both feeds have
streamed the table equals the batch build, in any interleaving and with any
batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid import settings
from crashgrid.functions.calendar import calendar_date, month_start, ntz_literal
from crashgrid.functions.parsing import iso_timestamp_or_null
from crashgrid.operators.spatial import AreaIndex
from crashgrid.plans.pipeline import build_datatable
from crashgrid.session import table_exists
from crashgrid.sources.readers import VIOLATION_FIELDS, unwrap_pages
from crashgrid.sources.sinks import first_per_key
from crashgrid.streaming.common import drop_stored_keys, feed, read_batches, run_until_caught_up, write_batch
from crashgrid.streaming.landing import type_crash_lines_lenient


class StreamingPublisher:
    """Tables of one streaming publication under ``base``."""

    def __init__(self, spark: SparkSession, base: str, index: AreaIndex, start=settings.DEFAULT_CUTOFF):
        self.spark = spark
        self.index = index
        self.start = start
        self.crashes = f"{base}/{settings.CRASH_TABLE}"
        self.violations = f"{base}/{settings.VIOLATION_TABLE}"
        self.quarantine = f"{base}/quarantine"
        self.datatable = f"{base}/{settings.DATATABLE}"
        self.base = base

    def _repair(self, days: DataFrame) -> None:
        days = days.where(F.col("DATE_R") >= F.to_date(ntz_literal(self.start))).distinct()
        days = days.checkpoint()
        if days.isEmpty() or not table_exists(self.spark, self.crashes):
            return
        # The months of the touched days: a short list, bounded by the calendar,
        # that prunes the month folders of both landing tables.
        months = [r[0] for r in days.select(F.trunc("DATE_R", "month")).distinct().collect()]
        crashes = self.spark.read.parquet(self.crashes).where(F.col("month_start").isin(months))
        crashes = crashes.drop("batch_id", "month_start")
        crashes = crashes.join(days, calendar_date("CRASH_DATE") == days["DATE_R"], "left_semi")
        if table_exists(self.spark, self.violations):
            violations = self.spark.read.parquet(self.violations).where(F.col("month_start").isin(months))
            violations = violations.drop("batch_id", "month_start")
        else:
            violations = self.spark.createDataFrame([], _violation_schema())
        violations = violations.join(days, calendar_date("violation_date") == days["DATE_R"], "left_semi")
        # Brought together by day, as every task that has rows of a day writes a file for it.
        rows = build_datatable(crashes, violations, self.index, self.start).hint("rebalance", "DATE_R")
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("DATE_R")
            .parquet(self.datatable)
        )

    def crash_batch(self, batch: DataFrame, batch_id: int) -> None:
        typed = type_crash_lines_lenient(batch).checkpoint()
        good = typed.where("_valid").drop("_valid").withColumn("month_start", month_start("CRASH_DATE"))
        write_batch(good, self.crashes, batch_id, partition_by="month_start")
        write_batch(typed.where(~F.col("_valid")).select("src_pos"), self.quarantine + "/crashes", batch_id)
        self._repair(typed.where("_valid").select(calendar_date("CRASH_DATE").alias("DATE_R")))

    def page_batch(self, batch: DataFrame, batch_id: int) -> None:
        cand = unwrap_pages(batch.select("page_id", "data"), VIOLATION_FIELDS)
        cand = cand.withColumn("_date", iso_timestamp_or_null(F.col("violation_date")))
        good = cand.where(F.col("row_id").isNotNull() & F.col("_date").isNotNull()).withColumn(
            "violation_date", F.col("_date")).drop("_date")
        firsts = first_per_key(good, ["row_id"], ["page_id", "item"])
        stored = read_batches(self.spark, self.violations, before=batch_id)
        firsts = drop_stored_keys(firsts.checkpoint(), stored, "row_id")
        firsts = firsts.withColumn("month_start", month_start("violation_date")).checkpoint()
        write_batch(firsts, self.violations, batch_id, partition_by="month_start")
        write_batch(cand.where(F.col("row_id").isNull() | F.col("_date").isNull()).select("page_id", "item"),
                    self.quarantine + "/violations", batch_id)
        self._repair(firsts.select(calendar_date("violation_date").alias("DATE_R")))

    def run_crashes(self, source_dir: str, files_per_batch: int = 1) -> None:
        run_until_caught_up(feed(self.spark, source_dir, files_per_batch), self.crash_batch,
                            f"{self.base}/_progress/crashes")

    def run_pages(self, source_dir: str, files_per_batch: int = 1) -> None:
        run_until_caught_up(feed(self.spark, source_dir, files_per_batch), self.page_batch,
                            f"{self.base}/_progress/pages")

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.datatable)


def _violation_schema() -> str:
    fields = ", ".join(f"{c} string" for c in VIOLATION_FIELDS if c not in ("row_id", "violation_date"))
    return f"row_id string, page_id bigint, item int, {fields}, violation_date timestamp_ntz"
