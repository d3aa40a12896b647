"""Running counts and splits of both feeds; all rows are made up."""

import datetime as dt
import os

from crashgrid.operators.spatial import AreaIndex
from crashgrid.streaming import counts, quarantine


def page(spark, folder, number, rows):
    data = [[row_id] + [None] * 8 + [camera, f"2023-01-{day:02d}T00:00:00", count] for row_id, camera, day, count in rows]
    spark.createDataFrame([(number, data)], "page_id bigint, data array<array<string>>").coalesce(1).write.mode(
        "append").parquet(folder)


def test_resent_rows_move_their_counts(spark, scratch):
    feed, table = os.path.join(scratch, "feed"), os.path.join(scratch, "changes")
    run = lambda: counts.violation_changes_stream(
        spark, feed, os.path.join(scratch, "rows"), table, os.path.join(scratch, "progress"))
    totals = lambda: sorted((r.camera_id, r.violation_day.day, r.rows, r.violations)
                            for r in counts.camera_day_totals(spark, table).collect())
    page(spark, feed, 1, [("a", "c1", 2, "5"), ("b", "c1", 3, "7"), (None, "c1", 2, "9")])
    run()
    assert totals() == [("c1", 2, 1, 5), ("c1", 3, 1, 7)]
    # Row a moves from Monday to Tuesday with another count, which empties the camera's Monday.
    page(spark, feed, 2, [("a", "c1", 3, "6")])
    run()
    assert totals() == [("c1", 3, 2, 13)]
    # A page of nothing but re-sends, and one that arrives late and holds an older row.
    page(spark, feed, 3, [("a", "c1", 3, "6"), ("b", "c1", 3, "7")])
    run()
    page(spark, feed, 0, [("a", "c1", 9, "100")])
    run()
    assert totals() == [("c1", 3, 2, 13)]
    week = counts.violation_weekday_counts(spark, table).collect()
    assert [(r.weekday, r.weekday_no, r.camera_rows, r.violations) for r in week] == [("Tuesday", 2, 2, 13)]


def crash_feed(spark, folder):
    """Three lines, of which the last is ten days late, with a text that no count needs."""
    rows = [(0, "a", "01/01/2023 10:05:00 AM", "0.3"), (1, "b", "01/12/2023 10:50:00 PM", "0.3"), (2, "a", "01/02/2023 10:59:59 PM", "7")]
    spark.createDataFrame([(*r, "0.4", "unread") for r in rows],
                          "src_pos long, CRASH_RECORD_ID string, CRASH_DATE string, LONGITUDE string, LATITUDE string, STREET_NAME string"
                          ).coalesce(1).write.parquet(folder)
    return folder


def batch_columns(module, monkeypatch):
    """Record the columns of every stream that ``module`` runs; a batch holds them all."""
    seen, run = [], module.run_until_caught_up
    monkeypatch.setattr(module, "run_until_caught_up", lambda stream, *rest: (seen.append(stream.columns), run(stream, *rest)))
    return seen


def test_hourly_batches_hold_only_the_time(spark, scratch, monkeypatch):
    seen = batch_columns(counts, monkeypatch)
    counts.hourly_windows_stream(spark, crash_feed(spark, f"{scratch}/feed"), f"{scratch}/table", f"{scratch}/progress")
    got = sorted((r.window_start, r.window_end - r.window_start, r.lines) for r in counts.hourly_windows(spark, f"{scratch}/table").collect())
    assert got == [(dt.datetime(2023, 1, d, h), dt.timedelta(hours=1), 1) for d, h in ((1, 10), (2, 22), (12, 22))]
    assert seen == [["ts"]]


def test_area_batches_hold_only_place_and_record(spark, scratch, monkeypatch):
    seen = batch_columns(counts, monkeypatch)
    square = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]
    index = AreaIndex(spark.createDataFrame([(0, "A", square)], "area_pos int, community string, geometry array<array<array<array<double>>>>"), 0.5)
    counts.area_counts_stream(spark, crash_feed(spark, f"{scratch}/feed"), index, f"{scratch}/table", f"{scratch}/progress")
    assert {tuple(r) for r in counts.area_counts(spark, f"{scratch}/table").collect()} == {("A", 2, 2), (None, 1, 1)}
    assert seen == [["lon", "lat", "CRASH_RECORD_ID"]]


def test_daily_batches_hold_only_day_and_record(spark, scratch, monkeypatch):
    seen = batch_columns(counts, monkeypatch)
    counts.daily_crash_counts_stream(spark, crash_feed(spark, f"{scratch}/feed"), f"{scratch}/table", f"{scratch}/progress")
    assert {tuple(r) for r in counts.daily_counts(spark, f"{scratch}/table").collect()} == {(dt.date(2023, 1, d), 1, 1) for d in (1, 2, 12)}
    assert seen == [["crash_day", "CRASH_RECORD_ID"]]


def test_late_split_batches_hold_only_what_is_kept(spark, scratch, monkeypatch):
    seen = batch_columns(quarantine, monkeypatch)
    quarantine.late_quarantine_stream(spark, crash_feed(spark, f"{scratch}/feed"), *[f"{scratch}/{t}" for t in ("on_time", "late", "marks", "progress")])
    assert [r.src_pos for r in spark.read.parquet(f"{scratch}/late").collect()] == [2]
    assert {r.src_pos for r in spark.read.parquet(f"{scratch}/on_time").collect()} == {0, 1}
    assert seen == [["src_pos", "CRASH_RECORD_ID", "CRASH_DATE"]]
