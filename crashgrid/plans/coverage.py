"""Choose sites that together lie near as many points as possible."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgrid.operators.proximity import EARTH_RADIUS_M, distance_m


def _sites_near(points: DataFrame, size: float, metres: float) -> DataFrame:
    """Points per site: the centres ``cell_x, cell_y`` of all cells of ``size`` degrees at most ``metres`` from a point."""
    tall = math.degrees(metres / EARTH_RADIUS_M) * 1.000001
    edge = F.least(F.abs("lat") + tall, F.lit(89.9))
    wide = F.degrees(F.asin(F.least(F.sin(F.radians(F.lit(tall))) / F.cos(F.radians(edge)), F.lit(1.0))))
    cells = lambda at, reach: F.explode(F.sequence(F.floor((at - reach) / size), F.floor((at + reach) / size)))
    met = points.withColumn("cell_x", cells(F.col("lon"), wide)).withColumn("cell_y", cells(F.col("lat"), F.lit(tall)))
    near = distance_m(F.col("lon"), F.col("lat"), _centre("cell_x", size), _centre("cell_y", size)) <= metres
    return met.where(near).groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"))


def _centre(cell, size: float) -> Column:
    return (F.col(cell) + 0.5) * size


def best_sites(points: DataFrame, k: int = 20, size: float = 0.002, metres: float = 500) -> DataFrame:
    """Up to ``k`` cell centres, each with the most points within ``metres`` that no earlier one covers.

    ``points`` has ``lon`` and ``lat``.  Ties go to the smallest ``cell_x``, then ``cell_y``; the choice stops when
    every point is covered.  One row per site: ``rank``, ``cell_x``, ``cell_y``, ``longitude``, ``latitude``, ``points``
    (newly covered) and ``covered_share`` (of all points, up to this rank).

    Points per site are counted once.  After each choice only the points that it covers are looked at again, to take
    them off the sites that they also lie near.
    """
    tall = math.degrees(metres / EARTH_RADIUS_M) * 1.000001
    points = points.select("lon", "lat").checkpoint()
    total, open_points = points.count(), points
    counts, chosen = _sites_near(points, size, metres).checkpoint(), []
    while len(chosen) < k:
        best = counts.where("n > 0").orderBy(F.desc("n"), "cell_x", "cell_y").limit(1).collect()
        if not best:
            break
        chosen.append(best[0])
        at = [F.lit((c + 0.5) * size) for c in best[0][:2]]
        # Latitudes alone rule out most points, which then need no distance to any of the sites chosen so far.
        covered = (F.abs(F.col("lat") - at[1]) <= tall) & (distance_m(F.col("lon"), F.col("lat"), *at) <= metres)
        gone = _sites_near(open_points.where(covered), size, metres).withColumnRenamed("n", "_gone")
        counts = counts.join(gone, ["cell_x", "cell_y"], "left").select(
            "cell_x", "cell_y", (F.col("n") - F.coalesce("_gone", F.lit(0))).alias("n")).checkpoint()
        open_points = open_points.where(~covered)
    rows, so_far = [], 0
    for rank, (x, y, n) in enumerate(chosen, 1):
        so_far += n
        rows.append((rank, x, y, (x + 0.5) * size, (y + 0.5) * size, n, so_far / total))
    return points.sparkSession.createDataFrame(
        rows, "rank int, cell_x bigint, cell_y bigint, longitude double, latitude double, points bigint, covered_share double")
