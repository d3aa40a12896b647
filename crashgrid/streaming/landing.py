"""Streaming landing of crash lines and camera pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.functions.parsing import int_or_null, iso_timestamp_or_null, us_timestamp_or_null
from crashgrid.sources.readers import VIOLATION_FIELDS, unwrap_pages
from crashgrid.sources.sinks import first_per_key
from crashgrid.streaming.common import drop_stored_keys, feed, read_batches, run_until_caught_up, write_batch

CRASH_TIMESTAMPS = ("CRASH_DATE", "DATE_POLICE_NOTIFIED")


#: How the columns that must be readable are parsed.
_PARSED = {**dict.fromkeys(CRASH_TIMESTAMPS, us_timestamp_or_null), "POSTED_SPEED_LIMIT": int_or_null}


def type_crash_lines_lenient(raw: DataFrame) -> DataFrame:
    """Typed crash lines plus ``_valid``: unreadable values become NULL
    instead of failing, so a stream can quarantine them."""
    typed = {}
    for c, t in raw.dtypes:
        if c in _PARSED:
            typed[c] = _PARSED[c](F.col(c))
        elif c != "src_pos" and t == "string":
            typed[c] = F.coalesce(F.col(c), F.lit(""))
    out = raw.withColumns(typed)
    valid = F.lit(True)
    for c in _PARSED:
        if c in raw.columns:
            valid = valid & F.col(c).isNotNull()
    return out.withColumn("_valid", valid)


def unreadable_lines(raw: DataFrame) -> DataFrame:
    """The raw lines that ``type_crash_lines_lenient`` marks as not valid."""
    unread = F.lit(False)
    for c, parse in _PARSED.items():
        if c in raw.columns:
            unread = unread | parse(F.col(c)).isNull()
    return raw.where(unread)


def land_crash_stream(spark: SparkSession, source_dir: str, landing: str, quarantine: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Land delivered crash lines; unreadable lines go to the quarantine with their raw text."""
    raw_schema = spark.read.parquet(source_dir).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = type_crash_lines_lenient(batch)
        write_batch(typed.where("_valid").drop("_valid"), landing, batch_id)
        bad = unreadable_lines(batch)
        write_batch(bad.select(*[F.col(f.name) for f in raw_schema.fields]), quarantine, batch_id)

    run_until_caught_up(feed(spark, source_dir, files_per_batch), handle, checkpoint, None)


def land_page_stream(spark: SparkSession, source_dir: str, landing: str, quarantine: str, checkpoint: str,
                     files_per_batch: int = 1) -> None:
    """Land delivered camera pages, keeping the first delivery of each row_id
    across all batches; NULL row_ids and unreadable dates are quarantined."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        cand = unwrap_pages(batch.select("page_id", "data"), VIOLATION_FIELDS)
        cand = cand.withColumn("_date", iso_timestamp_or_null(F.col("violation_date")))
        bad = cand.where(F.col("row_id").isNull() | F.col("_date").isNull())
        good = cand.where(F.col("row_id").isNotNull() & F.col("_date").isNotNull()).withColumn(
            "violation_date", F.col("_date")).drop("_date")
        firsts = first_per_key(good, ["row_id"], ["page_id", "item"])
        stored = read_batches(spark, landing, before=batch_id)
        firsts = drop_stored_keys(firsts.checkpoint(), stored, "row_id")
        write_batch(firsts, landing, batch_id)
        write_batch(bad.drop("_date"), quarantine, batch_id)

    run_until_caught_up(feed(spark, source_dir, files_per_batch), handle, checkpoint, None)


def landed(spark: SparkSession, table: str) -> DataFrame:
    """A streamed landing table without its batch column."""
    return spark.read.parquet(table).drop("batch_id")
