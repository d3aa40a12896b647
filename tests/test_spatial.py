"""Area tagging against hand-made polygons: edges, vertices, holes, notches,
overlaps, multipart areas, zero coordinates and the cell size."""

import pytest

from crashgrid.operators.spatial import AreaIndex, tag_area

GEOM = "array<array<array<array<double>>>>"


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def areas_df(spark):
    rows = [
        # area 0: a U-shaped (concave) polygon with a notch between x 1..2, y 1..3
        (0, "U", [[[[0.0, 0.0], [3.0, 0.0], [3.0, 3.0], [2.0, 3.0], [2.0, 1.0], [1.0, 1.0], [1.0, 3.0],
                    [0.0, 3.0], [0.0, 0.0]]]]),
        # area 1: a square with a square hole, overlapping area 0 on x 2.5..3
        (1, "HOLE", [[square(2.5, 0.0, 6.0, 3.0), square(4.0, 1.0, 5.0, 2.0)]]),
        # area 2: two parts, the second far away
        (2, "MULTI", [[square(10.0, 10.0, 11.0, 11.0)], [square(20.0, 20.0, 21.0, 21.0)]]),
    ]
    return spark.createDataFrame(rows, f"area_pos int, community string, geometry {GEOM}")


CASES = [
    (0.5, 0.5, "U"),        # inside
    (1.5, 2.0, None),       # in the notch
    (1.5, 0.5, "U"),        # below the notch
    (0.0, 1.0, None),       # on an edge -> zero coordinate anyway
    (3.0, 0.5, "HOLE"),     # on the edge of U but inside HOLE
    (2.75, 0.5, "U"),       # in both: earlier area wins
    (1.0, 2.0, None),       # on the notch's edge
    (2.0, 1.0, None),       # on a vertex
    (4.5, 1.5, None),       # in the hole
    (4.0, 1.5, None),       # on the hole's edge
    (3.5, 1.5, "HOLE"),
    (20.5, 20.5, "MULTI"),  # second part
    (10.5, 10.5, "MULTI"),
    (15.0, 15.0, None),     # between parts
    (0.5, 0.0, None),       # zero latitude
    (6.0, 3.0, None),       # outer vertex
    (-1.0, -1.0, None),     # outside everything
]


@pytest.mark.parametrize("cell", [0.005, 0.37, 1.0, 7.0])
def test_tagging_edge_cases(spark, cell):
    pts = spark.createDataFrame([(i, x, y) for i, (x, y, _) in enumerate(CASES)], "id int, x double, y double")
    index = AreaIndex(areas_df(spark), cell_size=cell)
    got = {r.id: r.place for r in tag_area(pts, index, "x", "y", "place").collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(CASES)}


def test_row_count_and_nulls_kept(spark):
    rows = [(1, None, None), (2, 0.5, 0.5), (2, 0.5, 0.5), (3, float("nan"), 1.0)]
    pts = spark.createDataFrame(rows, "id int, x double, y double")
    out = tag_area(pts, AreaIndex(areas_df(spark)), "x", "y", "place").collect()
    assert len(out) == 4
    assert sorted((r.id, r.place) for r in out) == [(1, None), (2, "U"), (2, "U"), (3, None)]


def test_no_python_and_no_cartesian_in_plan(spark):
    pts = spark.createDataFrame([(0.5, 0.5)], "x double, y double")
    plan = tag_area(pts, AreaIndex(areas_df(spark)), "x", "y", "p")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_large_layer_is_not_broadcast(spark):
    pts = spark.createDataFrame([(i * 0.01, 0.5) for i in range(300)], "x double, y double")
    small = AreaIndex(areas_df(spark), cell_size=0.05, broadcast_limit=1)
    big = AreaIndex(areas_df(spark), cell_size=0.05)
    assert not small.broadcastable and big.broadcastable
    a = sorted((r.x, r.p) for r in tag_area(pts, small, "x", "y", "p").collect())
    b = sorted((r.x, r.p) for r in tag_area(pts, big, "x", "y", "p").collect())
    assert a == b
