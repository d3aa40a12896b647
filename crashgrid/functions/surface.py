"""Surface of polygons on a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _ring_km2(ring: Column) -> Column:
    """Area enclosed by a ring of [longitude, latitude] vertices, whichever way it runs.

    Adds up, edge by edge, the signed area between the edge's great circle and the equator.
    """
    def below(i: Column) -> Column:
        a, b = F.get(ring, i), F.get(ring, (i + 1) % F.size(ring))
        lat1, lat2 = F.radians(F.get(a, 1)), F.radians(F.get(b, 1))
        turn = F.tan(F.radians(F.get(b, 0) - F.get(a, 0)) / 2)
        return 2 * F.atan(turn * F.sin((lat1 + lat2) / 2) / F.cos((lat1 - lat2) / 2))

    edges = F.when(F.size(ring) > 0, F.sequence(F.lit(0), F.size(ring) - 1)).otherwise(F.array().cast("array<int>"))
    return F.abs(F.aggregate(edges, F.lit(0.0), lambda total, i: total + below(i))) * EARTH_RADIUS_KM**2


def multipolygon_km2(geometry: Column) -> Column:
    """Square kilometres of all parts together; a part's rings after the first are holes."""
    def part(rings: Column) -> Column:
        areas = F.transform(rings, _ring_km2)
        return 2 * F.coalesce(F.get(areas, 0), F.lit(0.0)) - F.aggregate(areas, F.lit(0.0), lambda t, a: t + a)

    return F.aggregate(geometry, F.lit(0.0), lambda total, rings: total + part(rings))
