"""Reports and chart datasets over the published ``datatable``.

Each function takes the table as a DataFrame ``t`` and returns a small
DataFrame.  Aggregations run as partial aggregates before the shuffle, so a
hot area or day is combined on the map side; top-k runs as a take-ordered
step and top-n-per-group as a per-group limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashgrid import settings
from crashgrid.functions.calendar import month_start, weekday_name, weekday_number
from crashgrid.functions.text import strip_text
from crashgrid.operators.cleaning import where_equals, where_in, where_not_null
from crashgrid.operators.ranking import top_k, top_per_group
from crashgrid.operators.shaping import (
    distinct_labels,
    flow_links,
    hierarchy_totals,
    share_of_total,
    value_range,
)


def _count_top(t: DataFrame, group: str, k: int, name: str, alias: str,
               weight: str | None = None) -> DataFrame:
    measure = F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0))
    agg = where_not_null(t, group).groupBy(F.col(group).alias(alias)).agg(
        measure.cast("bigint").alias(name)
    )
    return top_k(agg, name, k, [F.col(alias).asc()])


def top_crash_places(t: DataFrame, k: int = 5) -> DataFrame:
    """Areas with the most crashes; NULL area excluded; ties by name."""
    return _count_top(t, "CRASH_PLACE", k, "total_crashes", "place")


def top_violation_places(t: DataFrame, k: int = 5, weight: str | None = None) -> DataFrame:
    """Areas with the most paired camera rows (or, with ``weight='VIOLATIONS'``,
    the largest sum of recorded violations); NULL area excluded."""
    return _count_top(t, "VIOLATION_PLACE", k, "total_violations", "place", weight)


def _by_weekday(t: DataFrame, ts: str, name: str, padded: bool = False) -> DataFrame:
    return (
        t.where(F.col(ts).isNotNull())
        .groupBy(weekday_name(ts, padded).alias("weekday"), weekday_number(ts).alias("weekday_no"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def crashes_by_weekday(t: DataFrame, padded: bool = False) -> DataFrame:
    """Crashes per day of the week of CRASH_DATE, Monday = 1."""
    return _by_weekday(t, "CRASH_DATE", "total_crashes", padded)


def violations_by_weekday(t: DataFrame) -> DataFrame:
    """Paired camera rows per day of the week of VIOLATION_DATE."""
    return _by_weekday(t, "VIOLATION_DATE", "total_violations")


def road_defect_hotspots(t: DataFrame, defects: Sequence[str] = settings.DEFAULT_DEFECTS,
                         n: int = 5) -> DataFrame:
    """Per defect, the areas ranked in the top n by crashes, ties kept, NULL area competing."""
    agg = (
        where_in(t, "ROAD_DEFECT", defects)
        .groupBy("ROAD_DEFECT", "CRASH_PLACE")
        .agg(F.count(F.lit(1)).alias("total_crashes"))
    )
    return top_per_group(agg, "ROAD_DEFECT", "total_crashes", n)


def weather_crashes_by_place(t: DataFrame, conditions: Sequence[str] = settings.DEFAULT_WEATHER) -> DataFrame:
    """Crashes per weather condition and area, NULL area excluded, no limit."""
    return (
        where_not_null(where_in(t, "WEATHER_CONDITION", conditions), "CRASH_PLACE")
        .groupBy("WEATHER_CONDITION", "CRASH_PLACE")
        .agg(F.count(F.lit(1)).alias("total_crashes"))
    )


def uncontrolled_crash_places(t: DataFrame, k: int = 5, label: str = settings.NO_CONTROLS) -> DataFrame:
    """Top areas for crashes with no traffic control; NULL area competes and sorts last on ties."""
    agg = (
        where_equals(t, "TRAFFIC_CONTROL_DEVICE", label)
        .groupBy("CRASH_PLACE")
        .agg(F.count(F.lit(1)).alias("total_crashes"))
    )
    return top_k(agg, "total_crashes", k, [F.col("CRASH_PLACE").asc_nulls_last()])


def speed_limit_by_weekday(t: DataFrame) -> DataFrame:
    """Mean posted speed limit per day of the week."""
    return (
        t.where(F.col("CRASH_DATE").isNotNull())
        .groupBy(weekday_name("CRASH_DATE").alias("weekday"), weekday_number("CRASH_DATE").alias("weekday_no"))
        .agg(F.avg(F.col("POSTED_SPEED_LIMIT").cast("double")).alias("avg_speed_limit"))
    )


def hotspot_order() -> list:
    """Row order of the defect hotspots used to number flow-chart nodes."""
    return [F.col("ROAD_DEFECT").asc(), F.col("total_crashes").desc(), F.col("CRASH_PLACE").asc_nulls_last()]


def defect_place_labels(hotspots: DataFrame) -> DataFrame:
    """Distinct flow-chart node labels (defects, then areas) by first appearance."""
    return distinct_labels(hotspots, ["ROAD_DEFECT", "CRASH_PLACE"], hotspot_order())


def defect_place_flow_links(hotspots: DataFrame) -> DataFrame:
    """Weighted defect-to-area links over one shared node id space."""
    return flow_links(hotspots, "ROAD_DEFECT", "CRASH_PLACE", "total_crashes", hotspot_order())


def weather_place_hierarchy(weather: DataFrame) -> DataFrame:
    """Leaves plus one subtotal per weather condition, for a tree map."""
    return hierarchy_totals(weather, "WEATHER_CONDITION", "CRASH_PLACE", "total_crashes").select(
        "WEATHER_CONDITION", "CRASH_PLACE", "level", "value", "weighted_value"
    )


def weekday_shares(crashes_wd: DataFrame, violations_wd: DataFrame) -> DataFrame:
    """Both weekday distributions as percentages, each series summing to 100."""
    both = crashes_wd.select(
        F.lit("crashes").alias("series"), strip_text("weekday").alias("weekday"), "weekday_no",
        F.col("total_crashes").alias("total"),
    ).unionByName(
        violations_wd.select(
            F.lit("violations").alias("series"), strip_text("weekday").alias("weekday"), "weekday_no",
            F.col("total_violations").alias("total"),
        )
    )
    return share_of_total(both, "total", ["series"])


def uncontrolled_place_shares(top: DataFrame) -> DataFrame:
    """The top uncontrolled-crash areas with their share of those areas' total."""
    return share_of_total(top, "total_crashes")


def speed_limit_axis_range(speed: DataFrame, pad: float = 5.0) -> DataFrame:
    """Lowest and highest weekday mean speed limit, widened by ``pad``."""
    return value_range(speed, "avg_speed_limit", pad).select(
        F.col("low").cast("double"), F.col("high").cast("double")
    )


def uncontrolled_count_range(top: DataFrame) -> DataFrame:
    """Smallest and largest count among the top uncontrolled-crash areas."""
    return value_range(top, "total_crashes").select(F.col("low").cast("bigint"), F.col("high").cast("bigint"))


def weekday_crash_violation_compare(crashes_wd: DataFrame, violations_wd: DataFrame) -> DataFrame:
    """Crashes and paired camera rows side by side per weekday."""
    c = crashes_wd.select(strip_text("weekday").alias("weekday"), "weekday_no", "total_crashes")
    v = violations_wd.select(strip_text("weekday").alias("weekday"), "weekday_no", "total_violations")
    j = c.join(v, ["weekday", "weekday_no"], "full_outer")
    return j.select(
        "weekday", "weekday_no",
        F.coalesce("total_crashes", F.lit(0)).cast("bigint").alias("total_crashes"),
        F.coalesce("total_violations", F.lit(0)).cast("bigint").alias("total_violations"),
    ).withColumn(
        "violations_per_crash",
        F.when(F.col("total_crashes") == 0, F.lit(None).cast("double")).otherwise(
            F.col("total_violations").cast("double") / F.col("total_crashes").cast("double")
        ),
    )


def monthly_area_crash_trend(t: DataFrame) -> DataFrame:
    """Crashes per area and month, with the change from the area's previous month."""
    agg = (
        t.where(F.col("CRASH_PLACE").isNotNull())
        .groupBy("CRASH_PLACE", month_start("CRASH_DATE").alias("month"))
        .agg(F.count(F.lit(1)).alias("crashes"))
    )
    w = Window.partitionBy("CRASH_PLACE").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = F.lag("crashes").over(w)
    change = F.when(prev_month == F.add_months(F.col("month"), -1), F.col("crashes") - prev)
    return agg.withColumn("change", change.cast("bigint"))


def hit_and_run_share_by_area(t: DataFrame) -> DataFrame:
    """Share of crashes flagged hit-and-run ('Y') per area, NULL area included."""
    return (
        t.groupBy("CRASH_PLACE")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.sum(F.when(F.col("HIT_AND_RUN_I") == "Y", 1).otherwise(0)).cast("bigint").alias("hit_and_run"),
        )
        .withColumn("share", F.col("hit_and_run").cast("double") / F.col("crashes").cast("double"))
    )


def hourly_crash_profile(t: DataFrame) -> DataFrame:
    """Crashes by weekday and hour of CRASH_DATE itself."""
    return (
        t.where(F.col("CRASH_DATE").isNotNull())
        .groupBy(weekday_number("CRASH_DATE").alias("weekday_no"), F.hour("CRASH_DATE").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("crashes"))
    )


def crash_severity_mix(t: DataFrame) -> DataFrame:
    """Crashes and injuries per most severe injury class and crash type."""
    return t.groupBy("MOST_SEVERE_INJURY", "CRASH_TYPE").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.coalesce(F.sum("INJURIES_TOTAL"), F.lit(0)).cast("bigint").alias("injuries"),
    )


def injury_rate_by_conditions(t: DataFrame) -> DataFrame:
    """Share of crashes with any injury per weather and lighting condition pair."""
    return (
        t.groupBy("WEATHER_CONDITION", "LIGHTING_CONDITION")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.sum(F.when(F.col("INJURIES_TOTAL") > 0, 1).otherwise(0)).cast("bigint").alias("injury_crashes"),
        )
        .withColumn("injury_rate", F.col("injury_crashes").cast("double") / F.col("crashes").cast("double"))
    )


def areas_without_crashes(areas: DataFrame, t: DataFrame) -> DataFrame:
    """Areas whose name never occurs as CRASH_PLACE."""
    places = t.where(F.col("CRASH_PLACE").isNotNull()).select(F.col("CRASH_PLACE").alias("community")).distinct()
    return areas.select("area_pos", "community").join(places, "community", "left_anti").select("area_pos", "community")


def report_sheet(t: DataFrame) -> DataFrame:
    """The eight standing reports as one sheet, each numbered by ``position`` in display order.

    Weekdays run from Monday to Sunday; other reports by category, then largest value, then label
    with NULL last.  A report holds at most a few rows per area, so one window task numbers it.
    """
    parts = {
        "top_crash_places": (top_crash_places(t), None, "place", "total_crashes"),
        "top_violation_places": (top_violation_places(t), None, "place", "total_violations"),
        "crashes_by_weekday": (crashes_by_weekday(t), None, "weekday", "total_crashes"),
        "violations_by_weekday": (violations_by_weekday(t), None, "weekday", "total_violations"),
        "road_defect_hotspots": (road_defect_hotspots(t), "ROAD_DEFECT", "CRASH_PLACE", "total_crashes"),
        "weather_crashes_by_place": (weather_crashes_by_place(t), "WEATHER_CONDITION", "CRASH_PLACE", "total_crashes"),
        "uncontrolled_crash_places": (uncontrolled_crash_places(t), None, "CRASH_PLACE", "total_crashes"),
        "speed_limit_by_weekday": (speed_limit_by_weekday(t), None, "weekday", "avg_speed_limit"),
    }
    sheet = None
    for name, (rows, category, label, value) in parts.items():
        day = F.col("weekday_no") if "weekday_no" in rows.columns else F.lit(0)
        part = rows.select(
            F.lit(name).alias("report"), day.alias("_day"),
            (F.col(category) if category else F.lit(None).cast("string")).alias("category"),
            F.col(label).alias("label"), F.col(value).cast("double").alias("value"))
        sheet = part if sheet is None else sheet.unionByName(part)
    shown = Window.partitionBy("report").orderBy("_day", "category", F.col("value").desc(), F.col("label").asc_nulls_last())
    return sheet.withColumn("position", F.row_number().over(shown)).select(
        "report", "position", "category", "label", "value").orderBy("report", "position")


def run_all(t: DataFrame, areas: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every report and chart dataset from one table, sharing the derived reports."""
    crashes_wd = crashes_by_weekday(t)
    violations_wd = violations_by_weekday(t)
    hotspots = road_defect_hotspots(t)
    weather = weather_crashes_by_place(t)
    uncontrolled = uncontrolled_crash_places(t)
    speed = speed_limit_by_weekday(t)
    out = {
        "top_crash_places": top_crash_places(t),
        "top_violation_places": top_violation_places(t),
        "top_violation_places_weighted": top_violation_places(t, weight="VIOLATIONS"),
        "crashes_by_weekday": crashes_wd,
        "violations_by_weekday": violations_wd,
        "padded_weekday_labels": crashes_by_weekday(t, padded=True),
        "road_defect_hotspots": hotspots,
        "defect_place_labels": defect_place_labels(hotspots),
        "defect_place_flow_links": defect_place_flow_links(hotspots),
        "weather_crashes_by_place": weather,
        "weather_place_hierarchy": weather_place_hierarchy(weather),
        "uncontrolled_crash_places": uncontrolled,
        "uncontrolled_place_shares": uncontrolled_place_shares(uncontrolled),
        "uncontrolled_count_range": uncontrolled_count_range(uncontrolled),
        "speed_limit_by_weekday": speed,
        "speed_limit_axis_range": speed_limit_axis_range(speed),
        "weekday_shares": weekday_shares(crashes_wd, violations_wd),
        "weekday_crash_violation_compare": weekday_crash_violation_compare(crashes_wd, violations_wd),
        "monthly_area_crash_trend": monthly_area_crash_trend(t),
        "hit_and_run_share_by_area": hit_and_run_share_by_area(t),
        "hourly_crash_profile": hourly_crash_profile(t),
        "crash_severity_mix": crash_severity_mix(t),
        "injury_rate_by_conditions": injury_rate_by_conditions(t),
    }
    if areas is not None:
        out["areas_without_crashes"] = areas_without_crashes(areas, t)
    return out
