"""Point-in-polygon tagging as a grid-keyed equi-join.

Spark has no spatial predicate, and a bare containment condition would plan
as a nested loop over points and polygons.  Instead the area layer is turned
into a *cell table* keyed by ``(cx, cy) = floor((x, y) / cell_size)``:

* an *interior* cell, touched by no edge of any area, has one answer for
  every point in it, decided once at build time from its centre;
* a *boundary* cell lists its candidate areas in ``area_pos`` order, each
  with only the edges that a ray from a point of that cell towards +x can
  meet (edges overlapping the cell's latitude band and reaching east of the
  cell's west side).

Tagging is then a left equi-join of the points with the cell table on the
cell key.  Each point meets at most one cell row, so the row count never
changes and no pair of point and polygon is ever materialised.  Most points
land in interior cells and are answered by the hash lookup alone; points in
boundary cells run the edge test of :mod:`crashgrid.functions.geometry` over
a short array.

The cell table depends only on the area layer and the cell size.  Its size is
measured when it is built; it is broadcast when it fits under the limit, so
points are never shuffled, and otherwise joined by a shuffle on the cell key,
where adaptive execution splits a hot cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgrid.functions.geometry import contains_point

DEFAULT_CELL_SIZE = 0.005
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def area_edges(areas: DataFrame) -> DataFrame:
    """One row per polygon edge: ``area_pos, community, x1, y1, x2, y2``.

    Every ring of every part contributes its edges; an unclosed ring is closed.
    """
    parts = areas.select("area_pos", "community", F.explode("geometry").alias("part"))
    rings = parts.select("area_pos", "community", F.explode("part").alias("ring"))
    first = F.get(F.col("ring"), 0)
    last = F.get(F.col("ring"), F.size("ring") - 1)
    closed = F.when(first == last, F.col("ring")).otherwise(F.concat(F.col("ring"), F.array(first)))
    rings = rings.where(F.size("ring") >= 2).withColumn("ring", closed)
    edge = F.transform(
        F.sequence(F.lit(0), F.size("ring") - 2),
        lambda i: F.struct(
            F.get(F.get(F.col("ring"), i), 0).alias("x1"),
            F.get(F.get(F.col("ring"), i), 1).alias("y1"),
            F.get(F.get(F.col("ring"), i + 1), 0).alias("x2"),
            F.get(F.get(F.col("ring"), i + 1), 1).alias("y2"),
        ),
    )
    return rings.select("area_pos", "community", F.explode(edge).alias("e")).select(
        "area_pos", "community", "e.x1", "e.y1", "e.x2", "e.y2"
    )


def _cell_range(lo: Column, hi: Column, size: float, eps: float) -> Column:
    return F.sequence(F.floor((lo - eps) / size), F.floor((hi + eps) / size))


class AreaIndex:
    """The cell table of an area layer, built once and reused for every tagging."""

    def __init__(
        self,
        areas: DataFrame,
        cell_size: float = DEFAULT_CELL_SIZE,
        broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    ):
        self.cell_size = float(cell_size)
        s = self.cell_size
        eps = s * 1e-6
        edges = area_edges(areas).select(
            "area_pos",
            "community",
            F.struct("x1", "y1", "x2", "y2").alias("edge"),
            F.least("x1", "x2").alias("ex0"),
            F.greatest("x1", "x2").alias("ex1"),
            F.least("y1", "y2").alias("ey0"),
            F.greatest("y1", "y2").alias("ey1"),
        ).cache()
        boxes = edges.groupBy("area_pos", "community").agg(
            F.min("ex0").alias("bx0"), F.max("ex1").alias("bx1"),
            F.min("ey0").alias("by0"), F.max("ey1").alias("by1"),
        )
        # Cells covered by each area's bounding box.
        area_cells = boxes.select(
            "area_pos", "community",
            F.explode(_cell_range(F.col("bx0"), F.col("bx1"), s, eps)).alias("cx"),
            "by0", "by1",
        ).select(
            "area_pos", "community", "cx",
            F.explode(_cell_range(F.col("by0"), F.col("by1"), s, eps)).alias("cy"),
        )
        # Each edge, once per latitude band (cell row) it overlaps.
        edge_rows = edges.select(
            "area_pos", "edge", "ex1",
            F.explode(_cell_range(F.col("ey0"), F.col("ey1"), s, eps)).alias("cy"),
        )
        # Per cell and candidate area: the edges a ray towards +x can meet.
        cell_edges = (
            area_cells.join(edge_rows, ["area_pos", "cy"])
            .where(F.col("ex1") >= F.col("cx") * s - eps)
            .groupBy("cx", "cy", "area_pos", "community")
            .agg(F.collect_list("edge").alias("edges"))
        )
        # Cells whose closed square any edge's bounding box touches.
        boundary = (
            edges.select(
                F.explode(_cell_range(F.col("ex0"), F.col("ex1"), s, eps)).alias("cx"),
                "ey0", "ey1",
            )
            .select("cx", F.explode(_cell_range(F.col("ey0"), F.col("ey1"), s, eps)).alias("cy"))
            .distinct()
            .withColumn("boundary", F.lit(True))
        )
        marked = cell_edges.join(boundary, ["cx", "cy"], "left").fillna(False, ["boundary"]).cache()
        centre_x = F.col("cx") * s + s / 2
        centre_y = F.col("cy") * s + s / 2
        interior = (
            marked.where(~F.col("boundary"))
            .where(contains_point(F.col("edges"), centre_x, centre_y))
            .groupBy("cx", "cy")
            .agg(F.min(F.struct("area_pos", "community")).alias("first"))
            .select("cx", "cy", F.col("first.community").alias("fixed_place"),
                    F.lit(None).cast("array<struct<area_pos:int,community:string,edges:array<struct<x1:double,y1:double,x2:double,y2:double>>>>").alias("cands"))
        )
        edge_cells = (
            marked.where(F.col("boundary"))
            .groupBy("cx", "cy")
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("area_pos").cast("int").alias("area_pos"), "community", "edges"))).alias("cands"))
            .select("cx", "cy", F.lit(None).cast("string").alias("fixed_place"), "cands")
        )
        self.cells = interior.unionByName(edge_cells).cache()
        self._parts = (edges, marked)
        stats = self.cells.agg(
            F.count("*").alias("n"),
            F.coalesce(F.sum(F.aggregate("cands", F.lit(0), lambda acc, c: acc + F.size(c["edges"]))), F.lit(0)).alias("e"),
        ).first()
        self.cell_rows = int(stats["n"])
        self.edge_entries = int(stats["e"])
        # Generous estimate of the broadcast size: key, label and cands per
        # cell, 32 bytes per stored edge.
        self.estimated_bytes = self.cell_rows * 96 + self.edge_entries * 48
        self.broadcastable = self.estimated_bytes <= broadcast_limit
        # The cell table is cached; the tables it was built from are not needed.
        for part in self._parts:
            part.unpersist()
        del self._parts

    def lookup_table(self) -> DataFrame:
        table = self.cells.select(
            F.col("cx").alias("_cell_x"), F.col("cy").alias("_cell_y"),
            F.col("fixed_place").alias("_cell_place"), F.col("cands").alias("_cell_cands"),
        )
        return F.broadcast(table) if self.broadcastable else table


def tag_area(df: DataFrame, index: AreaIndex, lon: str, lat: str, out: str) -> DataFrame:
    """Add ``out``: the community of the lowest-``area_pos`` area strictly
    containing ``(lon, lat)``; NULL when none does or either coordinate is 0
    or missing.  The row count is unchanged."""
    s = index.cell_size
    x, y = F.col(lon), F.col(lat)
    usable = x.isNotNull() & y.isNotNull() & (x != 0) & (y != 0) & ~F.isnan(x) & ~F.isnan(y)
    pts = df.withColumn("_px", F.when(usable, F.floor(x / s))).withColumn(
        "_py", F.when(usable, F.floor(y / s))
    )
    table = index.lookup_table()
    joined = pts.join(
        table, (F.col("_px") == F.col("_cell_x")) & (F.col("_py") == F.col("_cell_y")), "left"
    )
    hit = F.filter(F.col("_cell_cands"), lambda c: contains_point(c["edges"], x, y))
    place = F.coalesce(F.col("_cell_place"), F.get(hit, 0)["community"])
    return joined.withColumn(out, place).drop(
        "_px", "_py", "_cell_x", "_cell_y", "_cell_place", "_cell_cands"
    )
