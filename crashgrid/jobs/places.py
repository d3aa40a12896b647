"""Follow-up reports per community area."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashgrid import settings
from crashgrid.functions.calendar import calendar_date, month_start, ntz_literal
from crashgrid.functions.parsing import float_or_zero, int_or_zero
from crashgrid.functions.surface import multipolygon_km2
from crashgrid.functions.text import street_key
from crashgrid.jobs import context as ctx
from crashgrid.jobs.core import dated_sides
from crashgrid.operators.cleaning import since
from crashgrid.operators.ordinal import ordinal_within
from crashgrid.operators.spatial import tag_area
from crashgrid.plans.clustering_tests import autocorrelation, emerging_clusters, neighbouring_areas
from crashgrid.plans.landing import type_crash_lines
from crashgrid.plans.pipeline import violation_chunk
from crashgrid.sources.versions import read_table, write_version


def area_violation_rows_unpaired_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the share of camera rows since the cutoff that no crash is paired with.

    The n-th camera row of a day has a crash exactly when the day has more than n crashes.
    """
    crashes, rows = dated_sides(spark, data_dir, violation_columns=("longitude", "latitude"))
    per_day = crashes.groupBy("DATE_R").agg(F.count(F.lit(1)).alias("_crashes"))
    rows = rows.withColumns({c: float_or_zero(c) for c in ("longitude", "latitude")})
    rows = ordinal_within(rows, "DATE_R", ["page_id", "item"], "pair_no", violation_chunk())
    tagged = tag_area(rows, ctx.area_index(spark, data_dir), "longitude", "latitude", "VIOLATION_PLACE")
    unpaired = F.col("pair_no") >= F.coalesce("_crashes", F.lit(0))
    return tagged.join(per_day, "DATE_R", "left").groupBy("VIOLATION_PLACE").agg(
        F.count(F.lit(1)).alias("camera_rows"), F.count_if(unpaired).alias("unpaired_rows"),
    ).withColumn("unpaired_share", F.col("unpaired_rows") / F.col("camera_rows"))


def crash_street_area_hotspots(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per area, the ``k`` streets with the most distinct crashes since the cutoff, ties by name."""
    lines = since(ctx.landed_crashes(spark, data_dir), "CRASH_DATE", settings.DEFAULT_CUTOFF).select(
        "CRASH_RECORD_ID", street_key("STREET_NAME").alias("street"),
        float_or_zero("LONGITUDE").alias("lon"), float_or_zero("LATITUDE").alias("lat"),
    ).where(F.col("street") != "")
    tagged = tag_area(lines, ctx.area_index(spark, data_dir), "lon", "lat", "CRASH_PLACE")
    counts = tagged.where(F.col("CRASH_PLACE").isNotNull()).groupBy("CRASH_PLACE", "street").agg(
        F.count_distinct("CRASH_RECORD_ID").alias("crashes"))
    best = Window.partitionBy("CRASH_PLACE").orderBy(F.col("crashes").desc(), "street")
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "CRASH_PLACE", "rank", "street", "crashes")


def monthly_correlation(monthly: DataFrame, start) -> DataFrame:
    """Per place, how its monthly ``crashes`` and ``violations`` move together.

    ``monthly`` has ``place, month, crashes, violations``.  The months run from ``start`` to the
    latest one of any place, NULL places included; a month without rows counts as 0.  The
    correlation is NULL when either series is constant.
    """
    first = month_start(ntz_literal(start))
    last = monthly.select(F.max("month")).scalar()
    places = monthly.where(F.col("place").isNotNull()).select("place").distinct()
    grid = places.select("place", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = grid.join(monthly, ["place", "month"], "left").fillna(0, ["crashes", "violations"])
    varies = (F.min("crashes") < F.max("crashes")) & (F.min("violations") < F.max("violations"))
    return full.groupBy("place").agg(
        F.count_distinct("month").cast("int").alias("months"),
        F.sum("crashes").alias("crashes"), F.sum("violations").alias("violations"),
        F.when(varies, F.try_divide(F.covar_pop("crashes", "violations"),
                                    F.stddev_pop("crashes") * F.stddev_pop("violations"))).alias("correlation"),
    )


def area_crash_violation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the correlation of monthly crashes and monthly recorded violations since the cutoff."""
    start = settings.DEFAULT_CUTOFF
    crashes = ctx.datatable(spark, data_dir).select(
        F.col("CRASH_PLACE").alias("place"), month_start("CRASH_DATE").alias("month"),
        F.lit(1).cast("bigint").alias("crashes"), F.lit(0).cast("bigint").alias("violations"))
    rows = since(ctx.landed_violations(spark, data_dir), "violation_date", start).select(
        float_or_zero("longitude").alias("lon"), float_or_zero("latitude").alias("lat"),
        month_start("violation_date").alias("month"), F.lit(0).cast("bigint").alias("crashes"),
        int_or_zero("violations").alias("violations"))
    tagged = tag_area(rows, ctx.area_index(spark, data_dir), "lon", "lat", "place").drop("lon", "lat")
    monthly = crashes.unionByName(tagged).groupBy("place", "month").agg(
        F.sum("crashes").alias("crashes"), F.sum("violations").alias("violations"))
    return monthly_correlation(monthly, start)


def crash_density_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes since the cutoff per square kilometre of each community area."""
    surface = ctx.areas(spark, data_dir).groupBy("community").agg(
        F.sum(multipolygon_km2(F.col("geometry"))).alias("square_km"))
    crashes = ctx.datatable(spark, data_dir).groupBy(F.col("CRASH_PLACE").alias("community")).agg(
        F.count(F.lit(1)).alias("crashes"))
    return surface.join(crashes, "community", "left").fillna(0, ["crashes"]).withColumn(
        "crashes_per_km2", F.try_divide("crashes", "square_km"))


def area_crash_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether areas with many crashes since the cutoff lie next to each other more than chance would have it."""
    counts = crash_density_by_area(spark, data_dir).select("community", "crashes")
    return autocorrelation(counts, neighbouring_areas(ctx.areas(spark, data_dir)), "community", "crashes")


def emerging_crash_clusters(spark: SparkSession, data_dir: str, cell: float = 0.005) -> DataFrame:
    """Places with more crashes in the latest weeks than their own history and the city's explain."""
    crashes = ctx.located(ctx.current_crashes(spark, data_dir, "LONGITUDE", "LATITUDE"), "LONGITUDE", "LATITUDE", calendar_date("CRASH_DATE").alias("day"))
    return emerging_clusters(crashes.where(F.col("lon").isNotNull()).select(
        F.floor(F.col("lon") / cell).alias("cell_x"), F.floor(F.col("lat") / cell).alias("cell_y"), "day"))


def place_by_address(lines: DataFrame, evidence: DataFrame) -> DataFrame:
    """The likely ``place`` of each of ``lines``, from placed crashes on its block or else in its beat.

    Both tables have the address columns of the crash export; ``evidence`` has a ``place``.  A block is a
    hundred house numbers of one street and direction.  Adds ``place``, ``matched_on``, ``agreeing`` and ``evidence``.
    """
    digits = F.trim("STREET_NO")
    block = F.when((street_key("STREET_NAME") != "") & digits.rlike("^[0-9]+$"), F.concat_ws(
        "|", street_key("STREET_DIRECTION"), F.floor(digits.try_cast("decimal(38,0)") / 100).cast("string"), street_key("STREET_NAME")))
    beat = F.nullif(street_key("BEAT_OF_OCCURRENCE"), F.lit(""))
    keys = F.array_compact(F.array(F.struct(F.lit("block").alias("kind"), block.alias("at")), F.struct(F.lit("beat").alias("kind"), beat.alias("at"))))
    counted = evidence.select("place", F.inline(keys)).where(F.col("at").isNotNull()).groupBy("kind", "at", "place").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("kind", "at").agg(
        F.min(F.struct((-F.col("n")).alias("less"), "place")).alias("top"), F.sum("n").alias("n"))
    found = lambda kind: best.where(F.col("kind") == kind).select(F.col("at").alias(f"_{kind}"), F.struct(
        F.col("top.place").alias("place"), F.lit(kind).alias("matched_on"), (-F.col("top.less")).alias("agreeing"), F.col("n").alias("evidence")).alias(f"_by_{kind}"))
    asked = lines.withColumns({"_block": block, "_beat": beat})
    matched = asked.join(found("block"), "_block", "left").join(found("beat"), "_beat", "left").withColumn("_by", F.coalesce("_by_block", "_by_beat"))
    return matched.select(*lines.columns, "_by.place", "_by.matched_on", *[
        F.coalesce(f"_by.{c}", F.lit(0)).cast("bigint").alias(c) for c in ("agreeing", "evidence")])


ADDRESS = ("STREET_DIRECTION", "STREET_NAME", "STREET_NO", "BEAT_OF_OCCURRENCE")


def place_crashes_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely area of each crash line since the cutoff that came without coordinates."""
    known = ctx.located(ctx.current_crashes(spark, data_dir, "LONGITUDE", "LATITUDE", *ADDRESS), "LONGITUDE", "LATITUDE", *ADDRESS)
    evidence = tag_area(known, ctx.area_index(spark, data_dir), "lon", "lat", "place").where(F.col("place").isNotNull())
    typed = type_crash_lines(ctx.crash_lines(spark, data_dir).select("src_pos", "CRASH_DATE", "LONGITUDE", "LATITUDE", *ADDRESS))
    lines = ctx.located(since(typed, "CRASH_DATE", settings.DEFAULT_CUTOFF), "LONGITUDE", "LATITUDE", "src_pos", *ADDRESS)
    return place_by_address(lines.where(F.col("lon").isNull()).drop("lon", "lat"), evidence).select(
        "src_pos", "place", "matched_on", "agreeing", "evidence")


def map_tiles(crashes: DataFrame, first: int = 8, last: int = 18) -> DataFrame:
    """Crashes and crashes with injuries per web-map tile and zoom level from ``first`` to ``last``.

    ``crashes`` has ``lon``, ``lat`` and ``injured``.  They are counted once on the last level, whose tiles are
    then added up for the others.  Positions that web maps cannot show are left out.
    """
    north = F.radians("lat")
    across = F.floor(2**last * (F.col("lon") + 180) / 360)
    down = F.floor(2**last * (1 - F.asinh(F.tan(north)) / math.pi) / 2)
    shown = crashes.where((F.abs("lat") <= 85.05) & (F.abs("lon") <= 180))
    finest = shown.groupBy(across.alias("x"), down.alias("y")).agg(
        F.count(F.lit(1)).alias("crashes"), F.sum(F.col("injured").cast("bigint")).alias("injury_crashes"))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(first), F.lit(last))))
    at = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), last - F.col("zoom")))
    return levels.groupBy("zoom", at("x").alias("tile_x"), at("y").alias("tile_y")).agg(
        F.sum("crashes").alias("crashes"), F.sum("injury_crashes").alias("injury_crashes"))


def crash_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash counts since the cutoff per web-map tile, stored with one folder per zoom level."""
    crashes = since(ctx.current_crashes(spark, data_dir, "LONGITUDE", "LATITUDE", "INJURIES_TOTAL"), "CRASH_DATE", settings.DEFAULT_CUTOFF)
    placed = ctx.located(crashes, "LONGITUDE", "LATITUDE", (int_or_zero("INJURIES_TOTAL") > 0).alias("injured"))
    path = ctx.fresh_warehouse(spark, "map_tiles", data_dir) + "/crash_tiles"
    write_version(spark, path, map_tiles(placed.where(F.col("lon").isNotNull())).repartition("zoom").write.partitionBy("zoom").parquet)
    return read_table(spark, path).select("zoom", "tile_x", "tile_y", "crashes", "injury_crashes")
