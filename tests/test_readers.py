import json
import os

from crashgrid.operators.spatial import AreaIndex, tag_area
from crashgrid.sources import (
    read_areas,
    read_json_records,
    read_positional_json,
    rejected_duplicates,
    unwrap_pages,
)


def test_json_envelopes_become_pages_in_file_order(spark, scratch):
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    # Made-up camera rows: one short, one with an extra item, one re-sent key.
    pages = {
        "page-000.json": {"data": [["r1", "g"] + [None] * 8 + ["2023-01-02T00:00:00", "4"],
                                   ["r2"] + [None] * 16 + ["extra"]]},
        "page-001.json": {"data": [["r1"] + [None] * 9 + ["2023-01-05T00:00:00", "9"]]},
    }
    for name, body in pages.items():
        with open(os.path.join(folder, name), "w") as f:
            json.dump(body, f, indent=2)
    df = read_positional_json(spark, folder)
    got = sorted((r.page_id, len(r.data)) for r in df.collect())
    assert got == [(0, 2), (1, 1)]
    rows = unwrap_pages(df).orderBy("page_id", "item").collect()
    assert [(r.page_id, r.item, r.row_id, r.violations) for r in rows] == [
        (0, 0, "r1", "4"), (0, 1, "r2", None), (1, 0, "r1", "9")]
    assert rows[1].location is None
    rejected = rejected_duplicates(unwrap_pages(df), ["row_id"], ["page_id", "item"]).collect()
    assert [(r.page_id, r.item) for r in rejected] == [(1, 0)]


def test_json_records(spark, scratch):
    path = os.path.join(scratch, "records.json")
    with open(path, "w") as f:
        json.dump([{"a": 1, "b": "x"}, {"a": 2}], f)
    rows = sorted((r.a, r.b) for r in read_json_records(spark, path).collect())
    assert rows == [(1, "x"), (2, None)]


def test_geojson_areas(spark, scratch):
    path = os.path.join(scratch, "areas.geojson")
    square = [[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]
    far = [[[10.0, 10.0], [11.0, 10.0], [11.0, 11.0], [10.0, 11.0], [10.0, 10.0]]]
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"community": "A"}, "geometry": {"type": "Polygon", "coordinates": [square]}},
        {"type": "Feature", "properties": {"community": "B"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[square], far]}},
    ]}
    with open(path, "w") as f:
        json.dump(doc, f)
    areas = read_areas(spark, path)
    got = sorted((r.area_pos, r.community, len(r.geometry)) for r in areas.collect())
    assert got == [(0, "A", 1), (1, "B", 2)]
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 10.5, 10.5), (3, 5.0, 5.0)], "id int, x double, y double")
    tagged = {r.id: r.p for r in tag_area(pts, AreaIndex(areas), "x", "y", "p").collect()}
    assert tagged == {1: "A", 2: "B", 3: None}
