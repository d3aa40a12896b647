"""Planar point-in-polygon test over an array of edges.

An edge is a struct ``(x1, y1, x2, y2)``; ``x`` is longitude and ``y``
latitude.  A point is inside a polygon when it lies on no edge and a ray
cast towards +x crosses an odd number of edges.  Holes and extra parts are
just more edges, so parity over all rings of all parts handles them; points
on an edge or vertex are outside.  The crossing test is written without
division: an edge with ``(y1 > y) != (y2 > y)`` is crossed when
``((x1 - x) * (y2 - y1) + (y - y1) * (x2 - x1)) * (y2 - y1) > 0``, which
also counts a ray through a vertex exactly once.

These are array higher-order functions, evaluated inside the JVM; callers
keep the edge arrays short (see :mod:`crashgrid.operators.spatial`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_any_edge(edges, x, y) -> Column:
    """True when the point lies on one of the edges (vertices included)."""
    edges, x, y = _as_col(edges), _as_col(x), _as_col(y)

    def on_edge(e):
        cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
        return (
            (cross == 0)
            & (x >= F.least(e["x1"], e["x2"]))
            & (x <= F.greatest(e["x1"], e["x2"]))
            & (y >= F.least(e["y1"], e["y2"]))
            & (y <= F.greatest(e["y1"], e["y2"]))
        )

    return F.exists(edges, on_edge)


def crossing_count(edges, x, y) -> Column:
    """Number of edges crossed by the ray from the point towards +x."""
    edges, x, y = _as_col(edges), _as_col(x), _as_col(y)

    def crossed(e):
        straddles = (e["y1"] > y) != (e["y2"] > y)
        dy = e["y2"] - e["y1"]
        side = ((e["x1"] - x) * dy + (y - e["y1"]) * (e["x2"] - e["x1"])) * dy
        return straddles & (side > 0)

    return F.size(F.filter(edges, crossed))


def contains_point(edges, x, y) -> Column:
    """True when the polygon given by its edges strictly contains the point."""
    return (~on_any_edge(edges, x, y)) & (crossing_count(edges, x, y) % 2 == 1)
