"""Landing variants, data checks and corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid import settings
from crashgrid.functions.calendar import calendar_date, weekday_name, weekday_number
from crashgrid.functions.parsing import float_or_zero, int_or_zero, parse_us_timestamp
from crashgrid.functions.text import canonical_label, street_key
from crashgrid.jobs import context as ctx
from crashgrid.jobs.core import tag_crash_areas, tag_violation_areas
from crashgrid.operators.cleaning import since
from crashgrid.operators.ranking import rank_top_k
from crashgrid.operators.spatial import tag_area
from crashgrid.plans import checks as C
from crashgrid.plans.landing import type_crash_lines, violation_candidates
from crashgrid.sources.readers import VIOLATION_FIELDS, unwrap_pages
from crashgrid.sources.sinks import append_rows, insert_new, merge_latest, month_bounds_filter, read_merged, write_by_month
from crashgrid.sources.versions import read_table


def rerun_crash_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the crash export twice with no key, as the project does: every
    line ends up stored twice, tagged with the run that stored it."""
    path = ctx.fresh_warehouse(spark, "rerun_crashes", data_dir) + "/" + settings.CRASH_TABLE
    typed = type_crash_lines(ctx.crash_lines(spark, data_dir))
    for run in (1, 2):
        append_rows(typed.withColumn("run", F.lit(run).cast("int")), path)
    return spark.read.parquet(path).select("src_pos", "run", "CRASH_RECORD_ID", "CRASH_DATE")


def land_crashes_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed crash landing: the earliest line of each CRASH_RECORD_ID wins and
    a rerun adds nothing."""
    path = ctx.fresh_warehouse(spark, "unique_crashes", data_dir) + "/" + settings.CRASH_TABLE
    typed = type_crash_lines(ctx.crash_lines(spark, data_dir))
    insert_new(spark, typed, path, ["CRASH_RECORD_ID"], ["src_pos"])
    return spark.read.parquet(path).select("CRASH_RECORD_ID", "src_pos", "CRASH_DATE")


def quarantine_duplicate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The camera candidates keyed landing rejects, written to the quarantine table."""
    path = ctx.fresh_warehouse(spark, "quarantine", data_dir) + "/violation_quarantine"
    C.quarantine_duplicates(ctx.pages(spark, data_dir)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def reconcile_landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows beside stored rows for both feeds after one landing run."""
    pages = ctx.pages(spark, data_dir)
    inner_rows = pages.select(F.explode("data").alias("r"))
    return C.reconcile_counts([
        ("traffic_crashes", ctx.crash_lines(spark, data_dir), ctx.landed_crashes(spark, data_dir)),
        ("violations", inner_rows, ctx.landed_violations(spark, data_dir)),
    ])


def crash_date_bounds(spark: SparkSession, data_dir: str, start=settings.DEFAULT_CUTOFF) -> DataFrame:
    """Oldest and newest landed record of each feed on or after ``start``."""
    crashes = since(ctx.landed_crashes(spark, data_dir), "CRASH_DATE", start)
    violations = since(ctx.landed_violations(spark, data_dir), "violation_date", start)
    return C.oldest_and_newest(crashes, "CRASH_DATE", "CRASH_RECORD_ID", ["src_pos"], "crashes").unionByName(
        C.oldest_and_newest(violations, "violation_date", "row_id", ["page_id", "item"], "violations")
    )


def invalid_crash_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash lines and fields whose text would make strict landing fail."""
    return C.invalid_crash_lines(ctx.crash_lines(spark, data_dir))


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows without usable coordinates, rows tagged, rows outside every area."""
    def summary(df: DataFrame, feed: str, place: str) -> DataFrame:
        zero = (F.col("longitude") == 0) | (F.col("latitude") == 0)
        return df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.sum(F.when(zero, 1).otherwise(0)).cast("bigint").alias("zero_coordinate_rows"),
            F.sum(F.when(F.col(place).isNotNull(), 1).otherwise(0)).cast("bigint").alias("tagged_rows"),
            F.sum(F.when(~zero & F.col(place).isNull(), 1).otherwise(0)).cast("bigint").alias("outside_rows"),
        ).select(F.lit(feed).alias("feed"), "*")

    return summary(tag_crash_areas(spark, data_dir), "crashes", "CRASH_PLACE").unionByName(
        summary(tag_violation_areas(spark, data_dir), "violations", "VIOLATION_PLACE")
    )


def datatable_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and Spark type names of the published table, as stored."""
    schema = ctx.datatable(spark, data_dir).schema
    names = [f.name for f in schema.fields]
    if len({n.lower() for n in names}) != len(names):
        raise ValueError(f"published table repeats a column name: {names}")
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")


def upsert_crashes_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per crash record: the last delivered line wins."""
    path = ctx.fresh_warehouse(spark, "crashes_current", data_dir) + "/crashes_current"
    # DATE_POLICE_NOTIFIED is kept so its strict parse is not pruned away:
    # an unreadable value must fail the merge as it fails landing.
    typed = type_crash_lines(ctx.crash_lines(spark, data_dir)).select(
        "CRASH_RECORD_ID", "src_pos", "CRASH_DATE", "DATE_POLICE_NOTIFIED", "POSTED_SPEED_LIMIT",
        "INJURIES_TOTAL", "DAMAGE", "REPORT_TYPE",
    )
    merge_latest(spark, typed, path, ["CRASH_RECORD_ID"], ["src_pos"])
    return read_merged(spark, path).select(
        "CRASH_RECORD_ID", "src_pos", "CRASH_DATE", "POSTED_SPEED_LIMIT", "INJURIES_TOTAL", "DAMAGE",
        "REPORT_TYPE", "versions",
    )


def crash_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """For crash ids delivered more than once: lines, positions, changed columns."""
    return C.correction_log(ctx.crash_lines(spark, data_dir))


def upsert_violations_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera landing where a later re-send of a row_id replaces the stored row."""
    path = ctx.fresh_warehouse(spark, "violations_current", data_dir) + "/violations_current"
    cand = violation_candidates(ctx.pages(spark, data_dir))
    # The strict date is evaluated for every candidate before rows without a row_id are dropped.
    cand = cand.where(F.when(F.col("violation_date").isNotNull(), F.col("row_id").isNotNull())).select(
        "row_id", "page_id", "item", "camera_id", "violation_date", "violations", "address"
    )
    merge_latest(spark, cand, path, ["row_id"], ["page_id", "item"])
    return read_merged(spark, path).select(
        "row_id", "page_id", "item", "camera_id", "violation_date", "violations", "address", "versions"
    )


def late_crash_lines(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Crash lines delivered after a line describing a crash more than ``days`` newer."""
    lines = ctx.crash_lines(spark, data_dir).select(
        "src_pos", "CRASH_RECORD_ID", parse_us_timestamp(F.col("CRASH_DATE"), "CRASH_DATE").alias("CRASH_DATE")
    )
    return C.late_lines(lines, "CRASH_DATE", "src_pos", days).where("late").select(
        "src_pos", "CRASH_RECORD_ID", "CRASH_DATE", "high_mark", "days_late"
    )


def late_violation_rows(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Landed camera rows whose page was fetched more than ``days`` after their date."""
    fetched = ctx.pages(spark, data_dir).select("page_id", "fetched_at")
    rows = ctx.landed_violations(spark, data_dir).select("row_id", "page_id", "camera_id", "violation_date")
    j = rows.join(fetched, "page_id")
    late = F.col("fetched_at").cast("timestamp_ntz") > F.col("violation_date") + F.make_dt_interval(F.lit(days))
    gap = F.col("fetched_at").cast("timestamp_ntz") - F.col("violation_date")
    return j.where(late).select(
        "row_id", "page_id", "camera_id", "violation_date",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        F.extract(F.lit("DAY"), gap).cast("bigint").alias("days_late"),
    )


def camera_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and summed violations per camera and day over landed camera rows."""
    v = ctx.landed_violations(spark, data_dir)
    return v.groupBy("camera_id", calendar_date("violation_date").alias("violation_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(int_or_zero(F.col("violations"))).cast("bigint").alias("violations"),
    )


LABEL_COLUMNS = ("WEATHER_CONDITION", "ROAD_DEFECT", "TRAFFIC_CONTROL_DEVICE", "LIGHTING_CONDITION",
                 "ROADWAY_SURFACE_COND")


def normalize_crash_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per raw label of five category columns, with its canonical form."""
    lines = ctx.crash_lines(spark, data_dir)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit("")).alias("raw_label"))
        for c in LABEL_COLUMNS
    ]))
    counted = lines.select(pairs.alias("p")).groupBy("p.column_name", "p.raw_label").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return counted.select("column_name", "raw_label", canonical_label(F.col("raw_label")).alias("canonical"), "lines")


def top_crash_streets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The streets with the most distinct crashes, names trimmed and upper-cased."""
    lines = ctx.crash_lines(spark, data_dir).select(
        street_key(F.col("STREET_NAME")).alias("street"), "CRASH_RECORD_ID"
    ).where(F.col("street") != "")
    per_street = lines.groupBy("street").agg(F.count_distinct("CRASH_RECORD_ID").alias("crashes"))
    return rank_top_k(per_street, "crashes", k, [F.col("street").asc()]).select("rank", "street", "crashes")


def trial_load_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untyped camera rows appended to a trial table with no key."""
    path = ctx.fresh_warehouse(spark, "trial_load", data_dir) + "/violations_trial"
    append_rows(unwrap_pages(ctx.pages(spark, data_dir).select("page_id", "data"), VIOLATION_FIELDS), path)
    return spark.read.parquet(path)


def write_crashes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash landing table laid out by crash month."""
    path = ctx.fresh_warehouse(spark, "crashes_by_month", data_dir) + "/" + settings.CRASH_TABLE
    write_by_month(ctx.landed_crashes(spark, data_dir), path, "CRASH_DATE")
    return read_table(spark, path)


def write_violations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The camera landing table laid out by month of violation date."""
    path = ctx.fresh_warehouse(spark, "violations_by_month", data_dir) + "/" + settings.VIOLATION_TABLE
    write_by_month(ctx.landed_violations(spark, data_dir), path, "violation_date")
    return read_table(spark, path)


def crashes_in_range(by_month: DataFrame, start, end) -> DataFrame:
    """Lines and distinct crashes per day in ``[start, end)`` of a month-laid-out table."""
    return (
        by_month.where(month_bounds_filter("CRASH_DATE", start, end))
        .groupBy(calendar_date("CRASH_DATE").alias("crash_day"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("CRASH_RECORD_ID").alias("crashes"))
    )


def crashes_in_date_range(spark: SparkSession, data_dir: str,
                          start=dt.datetime(2024, 1, 1), end=dt.datetime(2024, 4, 1)) -> DataFrame:
    """Read landed crashes of a date range from the month layout, counting per day."""
    return crashes_in_range(ctx.crashes_by_month(spark, data_dir), start, end)


def duplicate_camera_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera and date pairs delivered under more than one row_id."""
    v = ctx.landed_violations(spark, data_dir).where(F.col("camera_id").isNotNull())
    grouped = v.groupBy("camera_id", calendar_date("violation_date").alias("violation_day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct("row_id", "violations"))).alias("_rows"),
    ).where(F.col("_n") >= 2)
    return grouped.select(
        "camera_id", "violation_day",
        F.transform("_rows", lambda r: r["row_id"]).alias("row_ids"),
        F.transform("_rows", lambda r: r["violations"]).alias("counts"),
    )


def _landed_since(spark, data_dir, start=settings.DEFAULT_CUTOFF) -> DataFrame:
    return since(ctx.landed_violations(spark, data_dir), "violation_date", start)


def top_violation_cameras(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The cameras with the most recorded violations since the cutoff."""
    v = _landed_since(spark, data_dir).where(F.col("camera_id").isNotNull())
    per_camera = v.groupBy("camera_id").agg(
        F.sum(int_or_zero(F.col("violations"))).cast("bigint").alias("violations"),
        F.count_distinct(calendar_date("violation_date")).alias("days"),
    )
    return rank_top_k(per_camera, "violations", k, [F.col("camera_id").asc()]).select(
        "rank", "camera_id", "violations", "days"
    )


def violations_by_weekday_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera rows and recorded violations per weekday over all landed rows since the cutoff."""
    v = _landed_since(spark, data_dir)
    return v.groupBy(
        weekday_name("violation_date").alias("weekday"), weekday_number("violation_date").alias("weekday_no")
    ).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(int_or_zero(F.col("violations"))).cast("bigint").alias("total_violations"),
    )


def area_crash_violation_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: crashes of the published table beside all landed camera rows since the cutoff."""
    crashes = ctx.datatable(spark, data_dir).groupBy(F.col("CRASH_PLACE").alias("place")).agg(
        F.count(F.lit(1)).alias("crashes")
    )
    v = _landed_since(spark, data_dir).select(
        float_or_zero(F.col("longitude")).alias("lon"), float_or_zero(F.col("latitude")).alias("lat"),
        int_or_zero(F.col("violations")).alias("n"),
    )
    tagged = tag_area(v, ctx.area_index(spark, data_dir), "lon", "lat", "place")
    cams = tagged.groupBy("place").agg(
        F.count(F.lit(1)).alias("camera_rows"), F.sum("n").cast("bigint").alias("violations")
    )
    j = crashes.join(cams, crashes["place"].eqNullSafe(cams["place"]), "full_outer")
    return j.select(
        F.coalesce(crashes["place"], cams["place"]).alias("place"),
        F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"),
        F.coalesce("camera_rows", F.lit(0)).cast("bigint").alias("camera_rows"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    )




def area_monthly_crashes_and_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and calendar month since the cutoff: crashes of the published
    table beside all landed camera rows and their recorded violations, so
    enforcement and crashes can be followed together over time."""
    crashes = ctx.datatable(spark, data_dir).groupBy(
        F.col("CRASH_PLACE").alias("place"), F.trunc(F.to_date("CRASH_DATE"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("crashes"))
    v = _landed_since(spark, data_dir).select(
        float_or_zero(F.col("longitude")).alias("lon"), float_or_zero(F.col("latitude")).alias("lat"),
        int_or_zero(F.col("violations")).alias("n"), F.trunc(F.to_date("violation_date"), "month").alias("month"),
    )
    cams = tag_area(v, ctx.area_index(spark, data_dir), "lon", "lat", "place").groupBy("place", "month").agg(
        F.count(F.lit(1)).alias("camera_rows"), F.sum("n").cast("bigint").alias("violations"))
    on = crashes["place"].eqNullSafe(cams["place"]) & (crashes["month"] == cams["month"])
    j = crashes.join(cams, on, "full_outer")
    return j.select(
        F.coalesce(crashes["place"], cams["place"]).alias("place"),
        F.coalesce(crashes["month"], cams["month"]).alias("month"),
        F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"),
        F.coalesce("camera_rows", F.lit(0)).cast("bigint").alias("camera_rows"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    )


def crash_number_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash lines whose cleaned hour, weekday, month or injury total contradicts
    the same line's date or injury classes."""
    at = parse_us_timestamp("CRASH_DATE", "CRASH_DATE")
    injured = sum((int_or_zero(c) for c in (
        "INJURIES_INCAPACITATING", "INJURIES_NON_INCAPACITATING", "INJURIES_REPORTED_NOT_EVIDENT")),
        int_or_zero("INJURIES_FATAL"))
    expected = {
        "CRASH_HOUR": F.hour("_at"), "CRASH_DAY_OF_WEEK": F.dayofweek("_at"), "CRASH_MONTH": F.month("_at"),
        "INJURIES_TOTAL": injured,
    }
    fields = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("delivered"), int_or_zero(name).alias("cleaned"),
                 value.cast("bigint").alias("expected"))
        for name, value in expected.items()])
    lines = ctx.crash_lines(spark, data_dir).withColumn("_at", at)
    return lines.select("src_pos", F.inline(fields)).where(F.col("cleaned") != F.col("expected"))


def profile_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, distinct values and the most frequent value of every column of both exports."""
    lines = ctx.crash_lines(spark, data_dir).drop("src_pos")
    rows = unwrap_pages(ctx.pages(spark, data_dir).select("page_id", "data"), VIOLATION_FIELDS)
    return C.profile_columns(lines, "crashes").unionByName(
        C.profile_columns(rows.select(*VIOLATION_FIELDS), "violations"))
