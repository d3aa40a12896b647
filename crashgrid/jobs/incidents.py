"""What crash records tell about each other: repeats, bursts, and the conditions under which people are hurt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid import settings
from crashgrid.functions.calendar import calendar_date, month_start
from crashgrid.functions.parsing import parse_us_timestamp
from crashgrid.functions.text import canonical_label, street_key
from crashgrid.jobs import context as ctx
from crashgrid.jobs.checks import LABEL_COLUMNS
from crashgrid.operators.timing import runs
from crashgrid.plans.lighting import contradicted_lighting
from crashgrid.plans.linkage import close_pairs, score_pairs
from crashgrid.plans.patterns import telling_patterns
from crashgrid.sources.sinks import replace_table
from crashgrid.sources.versions import read_table

#: Fields that two reports of one crash would share.
COMPARED = ("STREET_NAME", "STREET_NO", "FIRST_CRASH_TYPE", "TRAFFICWAY_TYPE", "NUM_UNITS", "PRIM_CONTRIBUTORY_CAUSE")


def probable_repeat_crashes(spark: SparkSession, data_dir: str, enough: float = 10) -> DataFrame:
    """Pairs of crash records close in place and time, scored by how much their fields agree."""
    records = ctx.current_crashes(spark, data_dir, "LONGITUDE", "LATITUDE", *COMPARED)
    records = ctx.located(records, "LONGITUDE", "LATITUDE", "CRASH_RECORD_ID", "CRASH_DATE", *[canonical_label(c).alias(c) for c in COMPARED])
    path = ctx.fresh_warehouse(spark, "repeat_crashes", data_dir) + "/records"
    records.write.parquet(path)
    records = spark.read.parquet(path)
    pairs = close_pairs(records.where(F.col("lon").isNotNull()), "CRASH_RECORD_ID", "CRASH_DATE", "lon", "lat", 200, 3600)
    return score_pairs(pairs, records, "CRASH_RECORD_ID", COMPARED).withColumn("probable", F.col("score") >= enough)


def crash_bursts_by_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of crashes on one street, each less than six hours after the one before."""
    crashes = ctx.current_crashes(spark, data_dir, "STREET_NAME").select(street_key("STREET_NAME").alias("street"), "CRASH_DATE")
    found = runs(crashes.where(F.col("street") != ""), "street", "CRASH_DATE", "6 HOURS")
    return found.where(F.col("events") > 1).select(
        "street", F.col("run_start").alias("burst_start"), F.col("run_end").alias("burst_end"), F.col("events").alias("crashes"))


def lighting_against_sun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash lines whose recorded lighting contradicts where the sun stood, to find wrong times and labels."""
    lines = ctx.located(ctx.landed_crashes(spark, data_dir), "LONGITUDE", "LATITUDE", "src_pos", "CRASH_RECORD_ID", "CRASH_DATE",
                        canonical_label("LIGHTING_CONDITION").alias("lighting"))
    return contradicted_lighting(lines, "lighting", "CRASH_DATE", "lon", "lat", settings.TIME_ZONE).select(
        "src_pos", "CRASH_RECORD_ID", "CRASH_DATE", "lighting", F.round("sun_elevation", 1).alias("sun_elevation"), "sun_rising")


def injury_condition_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of conditions under which crashes injure people more often than any part explains."""
    t = ctx.datatable(spark, data_dir).select(*[canonical_label(c).alias(c) for c in LABEL_COLUMNS], "INJURIES_TOTAL")
    return telling_patterns(t, LABEL_COLUMNS, F.col("INJURIES_TOTAL") > 0).withColumnsRenamed(
        {"rows": "crashes", "hits": "injury_crashes", "rate": "injury_rate"})


def store_daily_crash_sketches(spark: SparkSession, data_dir: str, path: str, precision: int = 15) -> None:
    """Store one small summary of the crash ids of each day, which can be combined with others.

    A summary starts small and grows to 32 kB at most; estimates from it are off by about 0.6%.
    """
    lines = ctx.crash_lines(spark, data_dir).select(calendar_date(parse_us_timestamp("CRASH_DATE", "CRASH_DATE")).alias("day"), "CRASH_RECORD_ID")
    replace_table(lines.groupBy("day").agg(F.hll_sketch_agg("CRASH_RECORD_ID", precision).alias("crash_ids")), path)


def monthly_crashes(days: DataFrame) -> DataFrame:
    """Distinct crashes of each month, from the summaries of its days."""
    return days.groupBy(month_start("day").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.hll_sketch_estimate(F.hll_union_agg("crash_ids")).alias("crashes"))


def monthly_distinct_crashes_from_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes per month, combined from stored daily summaries."""
    path = ctx.fresh_warehouse(spark, "daily_sketches", data_dir) + "/daily_crash_sketches"
    store_daily_crash_sketches(spark, data_dir, path)
    return monthly_crashes(read_table(spark, path))
