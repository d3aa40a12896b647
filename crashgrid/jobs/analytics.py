"""Approximate reports, sampling, hotspots and learned models as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.functions.calendar import calendar_date
from crashgrid.functions.parsing import float_or_zero, parse_us_timestamp
from crashgrid.functions.text import street_key
from crashgrid.jobs import context as ctx
from crashgrid.jobs.checks import camera_day_totals
from crashgrid.operators.spatial import tag_area
from crashgrid.plans import analytics as A


def approx_distinct_cameras_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cameras with landed rows per area."""
    rows = ctx.landed_violations(spark, data_dir).select(
        "camera_id", float_or_zero("longitude").alias("lon"), float_or_zero("latitude").alias("lat"))
    tagged = tag_area(rows, ctx.area_index(spark, data_dir), "lon", "lat", "VIOLATION_PLACE")
    return A.distinct_per_group(tagged, "VIOLATION_PLACE", "camera_id", "cameras")


def approx_speed_limit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile speed limit per weekday."""
    return A.weekday_quantiles(ctx.datatable(spark, data_dir), "CRASH_DATE", "POSTED_SPEED_LIMIT")


def approx_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets carrying at least one percent of all crash lines."""
    streets = ctx.crash_lines(spark, data_dir).select(street_key(F.col("STREET_NAME")).alias("street"))
    return A.frequent_values(streets, "street", 0.01)


def approx_daily_distinct_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct crash records per day."""
    lines = ctx.crash_lines(spark, data_dir).select(
        calendar_date(parse_us_timestamp(F.col("CRASH_DATE"), "CRASH_DATE")).alias("crash_day"), "CRASH_RECORD_ID")
    # This kind of sketch starts small, which suits many days with few crashes each.
    return lines.groupBy("crash_day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("CRASH_RECORD_ID", 15)).alias("crashes"))


def sampled_area_crash_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's share of crashes estimated from a one-percent sample."""
    return A.sampled_share(ctx.datatable(spark, data_dir), "CRASH_PLACE", 0.01)


def _located_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = ctx.crash_lines(spark, data_dir).select(
        float_or_zero(F.col("LONGITUDE")).alias("lon"), float_or_zero(F.col("LATITUDE")).alias("lat"))
    return lines.where((F.col("lon") != 0) & (F.col("lat") != 0))


def crash_grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of dense 0.005-degree cells and their sizes."""
    return A.hotspots(_located_lines(spark, data_dir), "lon", "lat", 0.005, 200)


def crash_point_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k-means clusters of crash positions: centre and number of lines."""
    return A.location_clusters(_located_lines(spark, data_dir), "lon", "lat", k)


def injury_crash_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an injury classifier on crash conditions; report held-out metrics."""
    _, metrics = A.injury_model(ctx.datatable(spark, data_dir))
    return metrics


def daily_crash_forecast(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Forecast crashes per day for the next ``horizon`` days, with the model's
    mean absolute error on the last four weeks held out beside that of the
    history mean."""
    daily = ctx.landed_crashes(spark, data_dir).groupBy(calendar_date("CRASH_DATE").alias("crash_day")).agg(
        F.count_distinct("CRASH_RECORD_ID").alias("crashes"))
    pred, check = A.daily_forecast(daily, horizon)
    c = check.first()
    # Two figures from the held-out days, carried on every forecast row.
    return pred.withColumn("holdout_model_mae", F.lit(c["model_mae"]).cast("double")).withColumn(
        "holdout_mean_baseline_mae", F.lit(c["mean_baseline_mae"]).cast("double"))


def camera_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera-days whose violation count is far from that camera's usual count."""
    totals = camera_day_totals(spark, data_dir).where(F.col("camera_id").isNotNull())
    return A.robust_anomalies(totals, "camera_id", "violations").select(
        "camera_id", "violation_day", "violations", "median", "mad", "score")
