"""Check recorded lighting conditions against the sun."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.functions.sun import sun_place

#: For each recorded condition, the lowest and highest sun, in degrees, under which someone may call it that.
#: Six degrees below the horizon it is dark without lamps; rounded times and cloudy skies get as much again.
SUN_RANGES = {
    "DAYLIGHT": (-6, 90),
    "DAWN": (-12, 6),
    "DUSK": (-12, 6),
    "DARKNESS": (-90, 0),
    "DARKNESS, LIGHTED ROAD": (-90, 0),
}


def contradicted_lighting(lines: DataFrame, label: str, at: str, lon: str, lat: str, zone: str) -> DataFrame:
    """The ``lines`` whose recorded lighting cannot be right, with ``sun_elevation`` and ``sun_rising``.

    Dawn needs a rising sun, and dusk a sinking one.  Other labels, and lines without a time or a position,
    contradict nothing.  Each line is judged on its own, so nothing is shuffled.
    """
    elevation, rising = F.col("_sun.elevation"), F.col("_sun.rising")
    fits = F.lit(True)
    for name, (low, high) in SUN_RANGES.items():
        fits = F.when(F.col(label) == name, elevation.between(low, high)).otherwise(fits)
    turned = ((F.col(label) == "DAWN") & ~rising) | ((F.col(label) == "DUSK") & rising)
    placed = lines.withColumn("_sun", sun_place(at, lon, lat, zone))
    return placed.where(~fits | turned).withColumns({"sun_elevation": elevation, "sun_rising": rising}).drop("_sun")
