"""Landing the two exports.

* Crash lines are typed (two timestamps and the speed limit) and appended
  with no key, as the export is delivered; every other field stays text with
  NULL turned into ``''``.  One bad value fails the write job, which then
  commits nothing.
* Camera pages are unwrapped into named candidates, their date typed, and
  each ``row_id`` is stored once: the first candidate by ``(page_id, item)``
  wins, whatever was landed before.  A bad date anywhere fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.functions.parsing import parse_iso_timestamp, parse_us_timestamp, strict_int
from crashgrid.sources.readers import VIOLATION_FIELDS, read_crash_export, read_violation_pages, unwrap_pages
from crashgrid.sources.sinks import append_rows, insert_earliest, insert_new
from crashgrid.sources.versions import is_stored, read_table

CRASH_TIMESTAMPS = ("CRASH_DATE", "DATE_POLICE_NOTIFIED")
CRASH_WHOLE_NUMBERS = ("POSTED_SPEED_LIMIT",)
VIOLATION_ORDER = ("page_id", "item")


def type_crash_lines(raw: DataFrame) -> DataFrame:
    """Typed crash lines: strict timestamps and speed limit, other text with NULL as ''."""
    typed = {}
    for c in raw.columns:
        if c in CRASH_TIMESTAMPS:
            typed[c] = parse_us_timestamp(F.col(c), c)
        elif c in CRASH_WHOLE_NUMBERS:
            typed[c] = strict_int(F.col(c), c)
        elif c != "src_pos" and dict(raw.dtypes)[c] == "string":
            typed[c] = F.coalesce(F.col(c), F.lit(""))
    return raw.withColumns(typed)


def land_crashes(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Append the typed crash lines to the landing table at ``path``; return the table."""
    append_rows(type_crash_lines(raw), path)
    return spark.read.parquet(path)


def violation_candidates(pages: DataFrame, strict: bool = True) -> DataFrame:
    """Named camera rows with ``page_id`` and ``item``; ``violation_date`` typed.

    With ``strict`` a NULL or unreadable date fails the job.
    """
    rows = unwrap_pages(pages.select("page_id", "data"), VIOLATION_FIELDS)
    if strict:
        rows = rows.withColumn("violation_date", parse_iso_timestamp(F.col("violation_date"), "violation_date"))
    return rows.select("row_id", "page_id", "item", *[c for c in VIOLATION_FIELDS if c != "row_id"])


def land_violations(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Land the first candidate of each ``row_id``; return the table.

    Landing the same pages again, or restarting after a stop, ends in the same table.

    Every candidate's date is checked, including candidates without a
    row_id: the filter that drops those evaluates the strict date first, so
    the optimizer cannot move the row_id test ahead of it.
    """
    cand = violation_candidates(pages)
    keyed = cand.where(F.when(F.col("violation_date").isNotNull(), F.col("row_id").isNotNull()))
    insert_earliest(spark, keyed, path, ["row_id"], list(VIOLATION_ORDER))
    return read_table(spark, path)


def next_position(spark: SparkSession, table: str, column: str) -> int:
    """The first free delivery position after those stored in ``table``."""
    if not is_stored(spark, table):
        return 0
    last = read_table(spark, table).agg(F.max(column)).first()[0]
    return 0 if last is None else last + 1


def crashes_for(spark: SparkSession, source: str, table: str, multi_line: bool = True) -> DataFrame:
    """The crash lines of ``source``; raw files are numbered on from the lines in ``table``."""
    return read_crash_export(spark, source, next_position(spark, table, "src_pos"), multi_line)


def pages_for(spark: SparkSession, source: str, table: str) -> DataFrame:
    """The camera pages of ``source``; raw files are numbered on from the pages in ``table``."""
    return read_violation_pages(spark, source, next_position(spark, table, "page_id"))


def ingest_crashes(spark: SparkSession, path: str, table: str, key: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read a crash export (CSV or Parquet) and land it in ``table``.

    Without ``key`` every run appends all lines; with ``key`` (for example
    ``CRASH_RECORD_ID``) only keys not stored yet are inserted, the earliest
    delivered line winning, so a rerun adds nothing.  Set ``multi_line`` to
    false when no quoted value holds a line break: a large CSV file is then
    read by many tasks instead of one.
    """
    raw = crashes_for(spark, path, table, multi_line)
    if key is None:
        return land_crashes(spark, raw, table)
    insert_new(spark, type_crash_lines(raw), table, [key], ["src_pos"])
    return spark.read.parquet(table)


def ingest_violations(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read camera export pages (JSON envelopes or Parquet pages) and land
    each row_id once in ``table``, the first delivery winning."""
    return land_violations(spark, pages_for(spark, path, table), table)
