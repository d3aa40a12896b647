"""From landed rows to the published ``datatable``.

The plan is one lazy DataFrame: cutoff (pushed into the Parquet scan),
column drop, numeric coercion, area tagging of both feeds, renaming, and the
day-and-position pairing of crashes with camera rows.  One row per crash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid import settings
from crashgrid.functions.calendar import calendar_date
from crashgrid.operators.cleaning import (
    cast_columns,
    coerce_float_columns,
    coerce_int_columns,
    drop_columns,
    prefix_shared_columns,
    select_columns,
    since,
    uppercase_columns,
)
from crashgrid.operators.ordinal import pair_by_ordinal
from crashgrid.operators.spatial import AreaIndex, tag_area
from crashgrid.plans.landing import crashes_for, land_crashes, land_violations, pages_for, violation_candidates
from crashgrid.sources.readers import read_areas
from crashgrid.sources.sinks import replace_table

# Crash columns the published table leaves out, in the project's order.
CRASH_DROP = (
    "CRASH_DATE_EST_I", "LANE_CNT", "REPORT_TYPE", "INTERSECTION_RELATED_I", "NOT_RIGHT_OF_WAY_I",
    "DATE_POLICE_NOTIFIED", "STREET_NO", "STREET_DIRECTION", "STREET_NAME", "BEAT_OF_OCCURRENCE",
    "PHOTOS_TAKEN_I", "STATEMENTS_TAKEN_I", "DOORING_I", "WORK_ZONE_I", "WORK_ZONE_TYPE", "_id",
    "WORKERS_PRESENT_I", "NUM_UNITS", "INJURIES_FATAL", "INJURIES_INCAPACITATING",
    "INJURIES_NON_INCAPACITATING", "INJURIES_REPORTED_NOT_EVIDENT", "EC_CONTRIBUTORY_CAUSE",
    "INJURIES_NO_INDICATION", "INJURIES_UNKNOWN", "LOCATION",
)
# Camera fields the published table leaves out.
VIOLATION_DROP = (
    "row_id", "guid", "meta1", "created_at", "meta2", "_id", "updated_at", "meta3", "meta4",
    "x_coordinate", "y_coordinate", "location",
)
# Crash fields coerced to whole numbers (0 when unreadable) and to doubles (0.0).
CRASH_INTS = ("INJURIES_TOTAL", "CRASH_HOUR", "CRASH_DAY_OF_WEEK", "CRASH_MONTH")
CRASH_FLOATS = ("LATITUDE", "LONGITUDE")
VIOLATION_INTS = ("violations",)
VIOLATION_FLOATS = ("latitude", "longitude")

# Types that readers of the published table rely on.
PUBLISHED_TYPES = {
    "CRASH_DATE": "timestamp_ntz", "POSTED_SPEED_LIMIT": "bigint", "CRASH_LATITUDE": "double", "CRASH_LONGITUDE": "double",
    "VIOLATION_DATE": "timestamp_ntz", "VIOLATIONS": "bigint", "VIOLATION_LATITUDE": "double", "VIOLATION_LONGITUDE": "double",
}

CRASH_ORDER = ("src_pos",)
VIOLATION_ORDER = ("page_id", "item")
# Chunks that bound how many rows of one day a single task numbers:
# runs of 65536 delivery positions for crashes, one page for camera rows.
CRASH_CHUNK_ROWS = 1 << 16


def crash_chunk():
    return F.floor(F.col("src_pos") / CRASH_CHUNK_ROWS)


def violation_chunk():
    return F.col("page_id")
HELPERS = ("src_pos", "page_id", "item")


def clean_crashes(crashes: DataFrame) -> DataFrame:
    """Drop the unused crash columns and coerce counts and coordinates."""
    c = drop_columns(crashes, CRASH_DROP)
    c = coerce_int_columns(c, CRASH_INTS)
    return coerce_float_columns(c, CRASH_FLOATS)


def clean_violations(violations: DataFrame) -> DataFrame:
    """Drop the unused camera fields and coerce the count and coordinates."""
    v = drop_columns(violations, VIOLATION_DROP)
    v = coerce_int_columns(v, VIOLATION_INTS)
    return coerce_float_columns(v, VIOLATION_FLOATS)


def tagged_crashes(crashes: DataFrame, index: AreaIndex) -> DataFrame:
    return tag_area(clean_crashes(crashes), index, "LONGITUDE", "LATITUDE", "CRASH_PLACE")


def tagged_violations(violations: DataFrame, index: AreaIndex) -> DataFrame:
    return tag_area(clean_violations(violations), index, "longitude", "latitude", "VIOLATION_PLACE")


def prepared_sides(crashes: DataFrame, violations: DataFrame, index: AreaIndex,
                   start=settings.DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Both feeds after cutoff, cleaning, tagging, renaming and dating."""
    c = tagged_crashes(since(crashes, "CRASH_DATE", start), index)
    v = tagged_violations(since(violations, "violation_date", start), index)
    v = uppercase_columns(v, exclude=HELPERS)
    c, v = prefix_shared_columns(c, v, "CRASH_", "VIOLATION_", exclude=HELPERS)
    c = c.withColumn("DATE_R", calendar_date("CRASH_DATE"))
    v = v.withColumn("DATE_R", calendar_date("VIOLATION_DATE"))
    return c, v


def build_datatable(crashes: DataFrame, violations: DataFrame, index: AreaIndex,
                    start=settings.DEFAULT_CUTOFF) -> DataFrame:
    """The published table: one row per crash since ``start``, paired by day."""
    c, v = prepared_sides(crashes, violations, index, start)
    paired = pair_by_ordinal(c, v, "DATE_R", CRASH_ORDER, VIOLATION_ORDER, how="left",
                             left_chunk=crash_chunk(), right_chunk=violation_chunk())
    crash_cols = [x for x in c.columns if x not in HELPERS and x != "DATE_R"]
    viol_cols = [x for x in v.columns if x not in HELPERS and x != "DATE_R"]
    return select_columns(cast_columns(paired, PUBLISHED_TYPES), {c: c for c in [*crash_cols, "DATE_R", *viol_cols]})


@dataclass
class Published:
    """Where one publishing run left its tables."""

    warehouse: str
    crashes: str
    violations: str
    datatable: str


def publish(
    spark: SparkSession,
    crash_source: str,
    pages_source: str,
    areas_source: str,
    warehouse: str,
    start=settings.DEFAULT_CUTOFF,
    cell_size: float | None = None,
    index: AreaIndex | None = None,
) -> Published:
    """Raw exports to the published table: land both feeds, build, replace.

    Publishing a further delivery into the same ``warehouse`` adds it to the landed tables and
    replaces the published one.  ``index`` reuses an area index built earlier for the same layer.
    """
    out = Published(
        warehouse,
        f"{warehouse}/{settings.CRASH_TABLE}",
        f"{warehouse}/{settings.VIOLATION_TABLE}",
        f"{warehouse}/{settings.DATATABLE}",
    )
    # An unreadable date in either feed fails the run before anything is
    # committed: camera dates are parsed once ahead, crash lines land first.
    pages = pages_for(spark, pages_source, out.violations)
    violation_candidates(pages).select("violation_date").write.format("noop").mode("overwrite").save()
    crashes = land_crashes(spark, crashes_for(spark, crash_source, out.crashes), out.crashes)
    violations = land_violations(spark, pages, out.violations)
    if index is None:
        areas = read_areas(spark, areas_source)
        index = AreaIndex(areas) if cell_size is None else AreaIndex(areas, cell_size)
    replace_table(build_datatable(crashes, violations, index, start), out.datatable)
    return out
