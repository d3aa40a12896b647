"""Properties that hold for any input, checked on generated rows."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashgrid.operators import AreaIndex, pair_by_ordinal, share_of_total, tag_area
from crashgrid.sources.readers import read_areas

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

days = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=6)


@SLOW
@given(days)
def test_pairing_keeps_each_crash_and_pairs_the_smaller_side(spark, plan):
    start = dt.date(2023, 1, 1)
    crashes, cams, pos = [], [], 0
    for d, c, v in plan:
        day = start + dt.timedelta(days=d)
        for _ in range(c):
            crashes.append((day, pos))
            pos += 1
        for i in range(v):
            cams.append((day, pos, i, f"r{pos}-{i}"))
        pos += 1
    per_day = {}
    for d, c, v in plan:
        a, b = per_day.get(d, (0, 0))
        per_day[d] = (a + c, b + v)
    left = spark.createDataFrame(crashes, "DATE_R date, src_pos long")
    right = spark.createDataFrame(cams, "DATE_R date, page_id long, item int, row_id string")
    out = pair_by_ordinal(left, right, "DATE_R", ["src_pos"], ["page_id", "item"]).collect()
    assert len(out) == len(crashes)
    assert sum(1 for r in out if r.row_id is not None) == sum(min(c, v) for c, v in per_day.values())
    assert len({r.row_id for r in out if r.row_id is not None}) == sum(min(c, v) for c, v in per_day.values())


@SLOW
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(1, 1000)), min_size=1, max_size=12))
def test_shares_sum_to_100(spark, rows):
    df = spark.createDataFrame(rows, "s string, v long")
    totals = {}
    for r in share_of_total(df, "v", ["s"]).collect():
        totals[r.s] = totals.get(r.s, 0.0) + r.percent
    assert all(abs(t - 100.0) < 1e-9 for t in totals.values())


_INDEXES = {}


def _index(spark, data_root, size):
    key = (id(spark), size)
    if key not in _INDEXES:
        areas = read_areas(spark, os.path.join(data_root, "sf0.001", "community_areas.parquet"))
        _INDEXES[key] = AreaIndex(areas, cell_size=size)
    return _INDEXES[key]


coords = st.tuples(st.floats(-87.95, -87.47, allow_nan=False), st.floats(41.63, 42.03, allow_nan=False))


@SLOW
@given(st.lists(coords, min_size=1, max_size=40), st.integers(1, 9))
def test_tagging_does_not_depend_on_cell_size_or_partitions(spark, data_root, points, parts):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "id int, x double, y double")
    a = {r.id: r.p for r in tag_area(df.repartition(parts), _index(spark, data_root, 0.005), "x", "y", "p").collect()}
    b = {r.id: r.p for r in tag_area(df, _index(spark, data_root, 0.037), "x", "y", "p").collect()}
    assert a == b and len(a) == len(points)
