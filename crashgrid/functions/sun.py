"""Where the sun stands, from the time and place alone.

The formulas are the almanac's short ones for the sun's apparent place; between 1950 and 2050 they are
right to about a hundredth of a degree, without the air's refraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashgrid.functions.calendar import wall_seconds

#: Days from 1970 to noon of 1 January 2000, from which the formulas count.
_EPOCH = 10957.5


def _sin(degrees: Column) -> Column:
    return F.sin(F.radians(degrees))


def _cos(degrees: Column) -> Column:
    return F.cos(F.radians(degrees))


def sun_place(at: Column | str, lon: Column | str, lat: Column | str, zone: str) -> Column:
    """A struct of the sun's ``elevation`` over the horizon in degrees, and whether it is ``rising``.

    ``at`` is the clock time (TIMESTAMP_NTZ) in the time zone ``zone``; the session's own zone plays no part.
    """
    lon, lat, at = (F.col(c) if isinstance(c, str) else c for c in (lon, lat, at))
    days = wall_seconds(F.convert_timezone(F.lit(zone), F.lit("UTC"), at)) / 86400 - _EPOCH
    anomaly = 357.528 + 0.9856003 * days
    longitude = 280.460 + 0.9856474 * days + 1.915 * _sin(anomaly) + 0.020 * _sin(2 * anomaly)
    tilt = 23.439 - 0.0000004 * days
    ascension = F.degrees(F.atan2(_cos(tilt) * _sin(longitude), _cos(longitude)))
    declination = F.degrees(F.asin(_sin(tilt) * _sin(longitude)))
    since_noon = 280.46062 + 360.98564737 * days + lon - ascension
    height = _sin(lat) * _sin(declination) + _cos(lat) * _cos(declination) * _cos(since_noon)
    return F.struct(F.degrees(F.asin(height)).alias("elevation"), (_sin(since_noon) < 0).alias("rising"))
