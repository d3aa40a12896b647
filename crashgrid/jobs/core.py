"""Landing, cleaning, tagging, pairing and publishing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid import settings
from crashgrid.functions.calendar import calendar_date
from crashgrid.jobs import context as ctx
from crashgrid.operators.cleaning import since
from crashgrid.operators.ordinal import ordinal_within
from crashgrid.operators.spatial import tag_area
from crashgrid.plans.landing import land_crashes, land_violations
from crashgrid.plans.pipeline import clean_crashes, crash_chunk, violation_chunk
from crashgrid.functions.parsing import float_or_zero, int_or_zero
from crashgrid.sources.versions import read_table


def land_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed crash export to a fresh crash landing table."""
    path = ctx.fresh_warehouse(spark, "land_crashes", data_dir) + "/" + settings.CRASH_TABLE
    return land_crashes(spark, ctx.crash_lines(spark, data_dir), path)


def land_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap camera pages and land each row_id once into a fresh landing
    table; the rejected candidates go to the quarantine table beside it."""
    from crashgrid.plans.checks import quarantine_duplicates

    base = ctx.fresh_warehouse(spark, "land_violations", data_dir)
    pages = ctx.pages(spark, data_dir)
    landed = land_violations(spark, pages, f"{base}/{settings.VIOLATION_TABLE}")
    quarantine_duplicates(pages).write.mode("append").parquet(f"{base}/violation_quarantine")
    return landed


def publish_datatable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both feeds, build the datatable and replace the published table."""
    index = ctx.area_index(spark, data_dir)
    out = ctx.publish_with_index(spark, data_dir, ctx.fresh_warehouse(spark, "publish", data_dir), index)
    ctx.remember(spark, data_dir, out)
    return read_table(spark, out.datatable)


def tag_crash_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crash line with the community area containing its point."""
    lines = ctx.crash_lines(spark, data_dir).select(
        "src_pos",
        float_or_zero(F.col("LONGITUDE")).alias("longitude"),
        float_or_zero(F.col("LATITUDE")).alias("latitude"),
    )
    return tag_area(lines, ctx.area_index(spark, data_dir), "longitude", "latitude", "CRASH_PLACE")


def tag_violation_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed camera row with the community area containing the camera."""
    rows = ctx.landed_violations(spark, data_dir).select(
        "row_id",
        float_or_zero(F.col("longitude")).alias("longitude"),
        float_or_zero(F.col("latitude")).alias("latitude"),
    )
    return tag_area(rows, ctx.area_index(spark, data_dir), "longitude", "latitude", "VIOLATION_PLACE")


def clean_crash_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash counts, calendar parts and coordinates coerced, zero when unreadable."""
    c = clean_crashes(ctx.crash_lines(spark, data_dir))
    return c.select("src_pos", "INJURIES_TOTAL", "CRASH_HOUR", "CRASH_DAY_OF_WEEK", "CRASH_MONTH",
                    "LATITUDE", "LONGITUDE")


def clean_violation_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera counts and coordinates coerced, with the published names."""
    v = ctx.landed_violations(spark, data_dir)
    return v.select(
        "row_id",
        int_or_zero(F.col("violations")).alias("VIOLATIONS"),
        float_or_zero(F.col("latitude")).alias("VIOLATION_LATITUDE"),
        float_or_zero(F.col("longitude")).alias("VIOLATION_LONGITUDE"),
    )


def load_community_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area layer with its shape checked: parts, holes, vertices, closed rings."""
    a = ctx.areas(spark, data_dir)
    rings = F.flatten(F.col("geometry"))
    closed_ring = lambda r: (F.size(r) >= 4) & (F.get(r, 0) == F.get(r, F.size(r) - 1))
    return a.select(
        "area_pos", "community",
        F.size("geometry").cast("int").alias("parts"),
        F.aggregate(F.col("geometry"), F.lit(0), lambda acc, p: acc + F.greatest(F.size(p) - 1, F.lit(0))).cast("int").alias("holes"),
        F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r)).cast("int").alias("vertices"),
        F.forall(rings, closed_ring).alias("closed"),
    )


def dated_sides(spark: SparkSession, data_dir: str, start=settings.DEFAULT_CUTOFF, violation_columns=()):
    """Order columns and calendar day of both landed feeds since ``start``, with further camera columns."""
    crashes = since(ctx.landed_crashes(spark, data_dir), "CRASH_DATE", start).select(
        "src_pos", calendar_date("CRASH_DATE").alias("DATE_R")
    )
    violations = since(ctx.landed_violations(spark, data_dir), "violation_date", start).select(
        "row_id", "page_id", "item", calendar_date("violation_date").alias("DATE_R"), *violation_columns
    )
    return crashes, violations


def pair_crashes_with_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crash since the cutoff with the camera row of the same day and position."""
    c, v = dated_sides(spark, data_dir)
    c = ordinal_within(c, "DATE_R", ["src_pos"], "pair_no", crash_chunk())
    v = ordinal_within(v, "DATE_R", ["page_id", "item"], "pair_no", violation_chunk()).select("DATE_R", "pair_no", "row_id")
    return c.join(v, ["DATE_R", "pair_no"], "left").select("src_pos", "DATE_R", "pair_no", "row_id")


def pair_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-and-position pairing that also keeps camera rows without a crash."""
    c, v = dated_sides(spark, data_dir)
    c = ordinal_within(c, "DATE_R", ["src_pos"], "pair_no", crash_chunk())
    v = ordinal_within(v, "DATE_R", ["page_id", "item"], "pair_no", violation_chunk()).select("DATE_R", "pair_no", "row_id")
    return c.join(v, ["DATE_R", "pair_no"], "full_outer").select("DATE_R", "pair_no", "src_pos", "row_id")


def daily_pairing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: crashes, camera rows, and how many pair up."""
    c, v = dated_sides(spark, data_dir)
    cc = c.groupBy("DATE_R").agg(F.count(F.lit(1)).alias("crashes"))
    vc = v.groupBy("DATE_R").agg(F.count(F.lit(1)).alias("violation_rows"))
    j = cc.join(vc, "DATE_R", "full_outer").fillna(0, ["crashes", "violation_rows"])
    paired = F.least("crashes", "violation_rows")
    return j.select(
        "DATE_R",
        F.col("crashes").cast("bigint"),
        F.col("violation_rows").cast("bigint"),
        paired.cast("bigint").alias("paired"),
        (F.col("crashes") - paired).cast("bigint").alias("unpaired_crashes"),
        (F.col("violation_rows") - paired).cast("bigint").alias("unpaired_violations"),
    )


def surplus_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera rows since the cutoff that the day-and-position pairing leaves
    out of the published table, because their day has fewer crashes than
    camera rows; with the camera, count and position, so the loss can be
    audited."""
    c, v = dated_sides(spark, data_dir, violation_columns=("camera_id", "violations"))
    per_day = c.groupBy("DATE_R").agg(F.count(F.lit(1)).alias("_crashes"))
    v = ordinal_within(v, "DATE_R", ["page_id", "item"], "pair_no", violation_chunk())
    lost = v.join(per_day, "DATE_R", "left").where(F.col("pair_no") >= F.coalesce("_crashes", F.lit(0)))
    return lost.select("row_id", "DATE_R", "pair_no", "camera_id", int_or_zero("violations").alias("violations"))
