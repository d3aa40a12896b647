"""Crashes matched with camera rows as both stream in; all rows are made up."""

import datetime as dt
import os

from crashgrid.operators.spatial import AreaIndex
from crashgrid.streaming.matching import CrashCameraMatcher

START = dt.datetime(2023, 1, 1)
CRASH = "src_pos long, CRASH_DATE timestamp_ntz, DATE_POLICE_NOTIFIED timestamp_ntz, LONGITUDE string, LATITUDE string"
CAMERA = "row_id string, violation_date timestamp_ntz, fetched_at timestamp_ntz, violations string, longitude string, latitude string"


def test_each_crash_is_sent_once_over_restarts(spark, scratch):
    square = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]
    index = AreaIndex(spark.createDataFrame([(0, "A", square)], "area_pos int, community string, geometry array<array<array<array<double>>>>"), 0.5)
    at = lambda days: START + dt.timedelta(days=days)
    where = lambda i: ("0.3", "0.4") if i % 5 else ("7.0", "7.0")
    # Known in this order; every ninth crash and every seventh camera row is later than its feed allows.
    crashes = [(i, at(i * 2 - (8 if i % 9 == 0 else 7)), at(i * 2), *where(i)) for i in range(60)]
    rows = [(f"r{i}", at(i - (91 if i % 7 == 0 else i % 5)), at(i), str(i), *where(i + 1)) for i in range(120)]
    matcher = CrashCameraMatcher(spark, os.path.join(scratch, "crashes"), os.path.join(scratch, "cameras"), scratch, index)
    sent = []
    for part in range(2):
        for path, table, schema in ((matcher.crashes, crashes, CRASH), (matcher.cameras, rows, CAMERA)):
            half = len(table) // 2
            spark.createDataFrame(table[part * half : part * half + half], schema).coalesce(1).write.mode("append").parquet(path)
        matcher.run()
        sent.append(matcher.matched().count())
    matcher.finish()
    wanted = []
    for i, when, known, lon, _ in crashes:
        if known - when <= dt.timedelta(days=7):
            met = [int(n) for _, d, f, n, x, _ in rows if lon == x == "0.3" and d.date() == when.date() and f - d <= dt.timedelta(days=90)]
            wanted.append((i, "A" if lon == "0.3" else None, when.date(), len(met), sum(met)))
    got = sorted(map(tuple, matcher.matched().collect()))
    assert got == wanted and any(w[3] for w in wanted)
    assert sent[0] <= sent[1] < len(wanted)  # the last crashes wait for the end of the feeds
    assert {r.src_pos for r in spark.read.parquet(f"{scratch}/late_crashes").collect()} == set(range(0, 60, 9))
    assert {r.row_id for r in spark.read.parquet(f"{scratch}/late_camera_rows").collect()} == {f"r{i}" for i in range(0, 120, 7)}
