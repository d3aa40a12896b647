"""The sun's place against printed tables, and lighting labels judged by it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashgrid.functions.sun import sun_place
from crashgrid.jobs.incidents import lighting_against_sun
from crashgrid.plans.lighting import SUN_RANGES, contradicted_lighting

ZONE = "America/Chicago"
LON, LAT = -87.63, 41.88


def table(spark, rows):
    lines = spark.createDataFrame(rows, "at string, label string, lon double, lat double")
    return lines.withColumn("at", F.col("at").cast("timestamp_ntz"))


@pytest.mark.parametrize("at, elevation", [
    ("2023-06-21 12:52:00", 71.56),  # noon on the longest day: 90 - 41.88 + 23.44
    ("2023-12-21 11:49:00", 24.68),  # noon on the shortest day
    ("2023-06-21 20:29:00", -0.83),  # printed times of sunset and sunrise
    ("2023-01-01 07:18:00", -0.83),
])
def test_elevation_equals_printed_tables(spark, at, elevation):
    before = spark.conf.get("spark.sql.session.timeZone")
    found = set()
    for session_zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            sun = table(spark, [(at, "", LON, LAT)]).select(sun_place("at", "lon", "lat", ZONE).alias("s")).first().s
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
        found.add(sun.elevation)
    assert len(found) == 1
    assert found.pop() == pytest.approx(elevation, abs=0.35)


def test_only_impossible_labels_are_reported(spark):
    day, night, dawn, dusk = (dt.datetime(2023, 3, 20, *t).isoformat(" ") for t in ((13, 0), (1, 0), (6, 50), (19, 10)))
    right = [(day, "DAYLIGHT"), (night, "DARKNESS"), (night, "DARKNESS, LIGHTED ROAD"), (dawn, "DAWN"), (dusk, "DUSK"), (dawn, "DAYLIGHT"),
             (night, "UNKNOWN"), (day, None), (day, ""), (None, "DARKNESS")]
    wrong = [(night, "DAYLIGHT"), (day, "DARKNESS"), (day, "DARKNESS, LIGHTED ROAD"), (dusk, "DAWN"), (dawn, "DUSK"), (day, "DUSK")]
    rows = [(*r, LON, LAT) for r in right + wrong] + [(night, "DAYLIGHT", None, None)]
    got = contradicted_lighting(table(spark, rows), "label", "at", "lon", "lat", ZONE)
    assert got.columns == ["at", "label", "lon", "lat", "sun_elevation", "sun_rising"]
    assert sorted((str(r["at"]), r.label) for r in got.collect()) == sorted(wrong)
    assert got.where("label = 'DAWN' and sun_rising").isEmpty()


def test_reported_lines_stand_out_by_the_clock(spark, data_root):
    lines = lighting_against_sun(spark, f"{data_root}/sf0.001").collect()
    assert lines
    for r in lines:
        night = r.CRASH_DATE.hour >= 16 or r.CRASH_DATE.hour <= 6
        assert r.lighting in SUN_RANGES
        assert r.lighting != "DAYLIGHT" or night
        assert not r.lighting.startswith("DARKNESS") or 4 <= r.CRASH_DATE.hour <= 20
