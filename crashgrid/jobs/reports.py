"""Report jobs over the published datatable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.jobs import context as ctx
from crashgrid.plans import reports as R
from crashgrid.sources.versions import read_table


def top_crash_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five areas with the most crashes since the cutoff."""
    return R.top_crash_places(ctx.datatable(spark, data_dir))


def top_violation_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five areas with the most paired camera rows."""
    return R.top_violation_places(ctx.datatable(spark, data_dir))


def top_violation_places_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five areas whose paired camera rows record the most violations."""
    return R.top_violation_places(ctx.datatable(spark, data_dir), weight="VIOLATIONS")


def crashes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per day of the week."""
    return R.crashes_by_weekday(ctx.datatable(spark, data_dir))


def padded_weekday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per day of the week with nine-character padded day names."""
    return R.crashes_by_weekday(ctx.datatable(spark, data_dir), padded=True)


def violations_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired camera rows per day of the week."""
    return R.violations_by_weekday(ctx.datatable(spark, data_dir))


def road_defect_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-five areas per road defect, ties kept."""
    return R.road_defect_hotspots(ctx.datatable(spark, data_dir))


def defect_place_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node labels of the defect flow chart in order of first appearance."""
    return R.defect_place_labels(R.road_defect_hotspots(ctx.datatable(spark, data_dir)))


def defect_place_flow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted defect-to-area links of the flow chart."""
    return R.defect_place_flow_links(R.road_defect_hotspots(ctx.datatable(spark, data_dir)))


def weather_crashes_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain and snow crashes per area."""
    return R.weather_crashes_by_place(ctx.datatable(spark, data_dir))


def weather_place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain and snow crashes per area plus a subtotal per condition."""
    return R.weather_place_hierarchy(R.weather_crashes_by_place(ctx.datatable(spark, data_dir)))


def uncontrolled_crash_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top areas for crashes with no traffic control."""
    return R.uncontrolled_crash_places(ctx.datatable(spark, data_dir))


def uncontrolled_place_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top uncontrolled-crash areas with their share of those areas' total."""
    return R.uncontrolled_place_shares(R.uncontrolled_crash_places(ctx.datatable(spark, data_dir)))


def uncontrolled_count_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour-scale range of the uncontrolled-crash chart."""
    return R.uncontrolled_count_range(R.uncontrolled_crash_places(ctx.datatable(spark, data_dir)))


def speed_limit_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean posted speed limit per day of the week."""
    return R.speed_limit_by_weekday(ctx.datatable(spark, data_dir))


def speed_limit_axis_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis range of the speed-limit chart."""
    return R.speed_limit_axis_range(R.speed_limit_by_weekday(ctx.datatable(spark, data_dir)))


def weekday_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and paired camera-row weekday distributions as percentages."""
    t = ctx.datatable(spark, data_dir)
    return R.weekday_shares(R.crashes_by_weekday(t), R.violations_by_weekday(t))


def weekday_crash_violation_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and paired camera rows side by side per weekday."""
    t = ctx.datatable(spark, data_dir)
    return R.weekday_crash_violation_compare(R.crashes_by_weekday(t), R.violations_by_weekday(t))


def monthly_area_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per area and month with the month-on-month change."""
    return R.monthly_area_crash_trend(ctx.datatable(spark, data_dir))


def hit_and_run_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hit-and-run crashes per area."""
    return R.hit_and_run_share_by_area(ctx.datatable(spark, data_dir))


def hourly_crash_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes by weekday and hour."""
    return R.hourly_crash_profile(ctx.datatable(spark, data_dir))


def crash_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and injuries per severity class and crash type."""
    return R.crash_severity_mix(ctx.datatable(spark, data_dir))


def injury_rate_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury rate per weather and lighting condition pair."""
    return R.injury_rate_by_conditions(ctx.datatable(spark, data_dir))


def areas_without_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas where no crash since the cutoff was located."""
    return R.areas_without_crashes(ctx.areas(spark, data_dir), ctx.datatable(spark, data_dir))


def report_sheet_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight standing reports over one published table, as one sheet in display order."""
    return R.report_sheet(ctx.datatable(spark, data_dir))


def run_all_reports(spark: SparkSession, data_dir: str, concurrency: int = 8) -> DataFrame:
    """Publish once, write every report and chart dataset, and list them with
    their row counts.

    The reports are independent small jobs over one table, so they are
    submitted together from a few threads and Spark schedules their tasks
    side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    done = ctx.published(spark, data_dir)
    t = read_table(spark, done.datatable)
    reports = R.run_all(t, ctx.areas(spark, data_dir))
    paths = {name: f"{done.warehouse}/reports/{name}" for name in reports}

    def write(name: str) -> None:
        reports[name].repartition(1).write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        list(pool.map(write, reports))
    listing = None
    for name, path in paths.items():
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
        )
        listing = row if listing is None else listing.unionByName(row)
    return listing


# A question an analyst may ask of the published table.
DEFAULT_ADHOC_SQL = """
SELECT CRASH_PLACE,
       COUNT(*) AS crashes,
       SUM(INJURIES_TOTAL) AS injuries,
       COUNT(CAMERA_ID) AS paired_camera_rows
FROM datatable
GROUP BY CRASH_PLACE
"""


def run_sql(t: DataFrame, statement: str, view: str = "datatable") -> DataFrame:
    """Run an analyst's SQL statement with the published table as ``view``."""
    t.createOrReplaceTempView(view)
    return t.sparkSession.sql(statement)


def adhoc_datatable_sql(spark: SparkSession, data_dir: str, statement: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run an analyst's own SQL statement against the published datatable."""
    return run_sql(ctx.datatable(spark, data_dir), statement)
