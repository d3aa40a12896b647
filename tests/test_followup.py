"""Reports and checks held against values worked out by hand; all rows are made up."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from crashgrid.functions.surface import multipolygon_km2
from crashgrid.jobs import analytics, checks, core, duckdb_sql, places, reports
from crashgrid.jobs import context as ctx
from crashgrid.plans import analytics as A
from crashgrid.plans.checks import profile_columns
from crashgrid.plans.landing import ingest_crashes, land_violations
from crashgrid.plans.reports import report_sheet
from tests.compare import assert_same


@pytest.fixture
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_surface_of_an_octant_and_a_hole(spark):
    octant = [[0.0, 0.0], [90.0, 0.0], [90.0, 90.0], [0.0, 90.0], [0.0, 0.0]]
    hole = [[10.0, 10.0], [10.0, 11.0], [11.0, 11.0], [11.0, 10.0], [10.0, 10.0]]
    df = spark.createDataFrame([([[octant]],), ([[octant, hole]],), ([[hole], [hole]],)],
                               "g array<array<array<array<double>>>>")
    whole, pierced, twice = [r[0] for r in df.select(multipolygon_km2(F.col("g"))).collect()]
    assert whole == pytest.approx(4 * math.pi * 6371**2 / 8)
    assert whole - pierced == pytest.approx(twice / 2)
    assert twice / 2 == pytest.approx((6371 * math.pi / 180) ** 2 * math.cos(math.radians(10.5)), rel=1e-3)


def test_monthly_correlation(spark):
    month = lambda m: dt.date(2023, m, 1)
    rows = [("up", month(1), 1, 10), ("up", month(3), 3, 30), ("flat", month(1), 2, 1), ("flat", month(2), 2, 5),
            ("flat", month(3), 2, 9), (None, month(3), 7, 7)]
    got = {r.place: (r.months, r.crashes, r.violations, r.correlation) for r in places.monthly_correlation(
        spark.createDataFrame(rows, "place string, month date, crashes bigint, violations bigint"),
        dt.datetime(2023, 1, 1)).collect()}
    assert got["up"][:3] == (3, 4, 40) and got["up"][3] == pytest.approx(1.0)
    assert got["flat"] == (3, 6, 15, None)


def test_profile_columns(spark):
    df = spark.createDataFrame([("b", None), ("a", " "), ("a", " "), ("b", ""), ("A", None)], "x string, y string")
    got = {r.column_name: tuple(r)[2:] for r in profile_columns(df, "f").collect()}
    assert got == {"x": (5, 0, 3, "a", 2), "y": (5, 5, 0, None, 0)}
    assert {tuple(r)[2:] for r in profile_columns(df.limit(0), "f").collect()} == {(0, 0, 0, None, 0)}


def test_profile_of_the_crash_export(spark, data_dir):
    assert_same(checks.profile_export_columns(spark, data_dir).where("feed = 'crashes'"), data_dir,
                duckdb_sql.PROFILE_CRASH_COLUMNS_SQL)


def test_report_sheet_order(spark, data_dir):
    t = ctx.datatable(spark, data_dir)
    sheet = reports.report_sheet_in_order(spark, data_dir).collect()
    by_report = {}
    for r in sheet:
        by_report.setdefault(r.report, []).append(r)
    assert len(by_report) == 8
    assert all([r.position for r in rows] == list(range(1, len(rows) + 1)) for rows in by_report.values())
    assert [r.label for r in by_report["speed_limit_by_weekday"]] == [
        "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    weather = [(r.category, -r.value, r.label) for r in by_report["weather_crashes_by_place"]]
    assert weather == sorted(weather)
    assert report_sheet(t.limit(0)).count() == 0


def test_density_counts_every_located_crash(spark, data_dir):
    got = places.crash_density_by_area(spark, data_dir).collect()
    located = ctx.datatable(spark, data_dir).where("CRASH_PLACE is not null").count()
    assert len(got) == ctx.areas(spark, data_dir).select("community").distinct().count()
    assert sum(r.crashes for r in got) == located
    assert all(r.square_km > 0 and r.crashes_per_km2 == pytest.approx(r.crashes / r.square_km) for r in got)


def test_anomalies_with_mostly_equal_counts(spark):
    rows = [("even", i % 2) for i in range(40)] + [("zeros", 0)] * 99 + [("zeros", 1)] + [("same", 4)] * 9
    got = A.robust_anomalies(spark.createDataFrame(rows, "g string, n int"), "g", "n").collect()
    assert [(r.g, r.n) for r in got] == [("zeros", 1)] and math.isfinite(got[0].score)


def test_injury_model_learns_a_real_signal(spark):
    rows = [(f"id{i}", " Snow" if i % 6 == 0 else "SNOW" if i % 3 == 0 else "clear", 1 if i % 3 == 0 else 0) for i in range(600)]
    t = spark.createDataFrame(rows, "CRASH_RECORD_ID string, WEATHER_CONDITION string, INJURIES_TOTAL int")
    _, metrics = A.injury_model(t, features=("WEATHER_CONDITION",))
    m = metrics.first()
    assert m.area_under_roc > 0.99 and m.accuracy > m.majority_accuracy


def test_clusters_measure_east_and_north_alike(spark):
    # At 60 degrees north a degree east is half as long as one north.
    points = [(x, 60.0 + y) for x in (0.0, 0.1) for y in (0.0, 0.08) for _ in range(20)]
    got = A.location_clusters(spark.createDataFrame(points, "x double, y double"), "x", "y", k=2).collect()
    assert sorted(round(r.center_latitude, 3) for r in got) == [60.0, 60.08]
    assert [round(r.center_longitude, 3) for r in got] == [0.05, 0.05]


def test_published_columns(spark, data_dir):
    got = {r.column_name: r.data_type for r in checks.datatable_schema_check(spark, data_dir).collect()}
    assert len(got) == 33
    assert (got["CRASH_DATE"], got["INJURIES_TOTAL"], got["DATE_R"], got["VIOLATION_LATITUDE"], got["CRASH_PLACE"]) == (
        "timestamp_ntz", "bigint", "date", "double", "string")


def test_earlier_page_replaces_what_a_stopped_run_stored(spark, scratch):
    def pages(*numbers):
        rows = [(n, [["r"] + [None] * 9 + ["2023-01-02T00:00:00", str(n)], [f"only{n}"] + [None] * 9 + ["2023-01-02T00:00:00"]])
                for n in numbers]
        return spark.createDataFrame(rows, "page_id bigint, data array<array<string>>")

    path = os.path.join(scratch, "violations")
    land_violations(spark, pages(2, 3), path)
    for _ in range(2):
        landed = sorted((r.row_id, r.page_id) for r in land_violations(spark, pages(1, 2, 3), path).collect())
        assert landed == [("only1", 1), ("only2", 2), ("only3", 3), ("r", 1)]


def test_csv_lines_keep_delivery_order_over_files_and_runs(spark, scratch):
    head = "CRASH_RECORD_ID,CRASH_DATE,DATE_POLICE_NOTIFIED,POSTED_SPEED_LIMIT,STREET_NAME\n"
    when = "01/02/2023 01:05:00 PM"
    for run, files in enumerate(({"a": "1", "b": "2" * 300}, {"a": "34"})):
        folder = os.path.join(scratch, f"{run}.csv")
        os.makedirs(folder)
        for name, ids in files.items():
            with open(os.path.join(folder, f"{name}.csv"), "w") as f:
                f.write(head + "".join(f'{i},{when},{when},30," O""Neill, St\nRear "\n' for i in ids))
        table = ingest_crashes(spark, folder, os.path.join(scratch, "landed"))
    got = sorted((r.src_pos, r.CRASH_RECORD_ID, r.STREET_NAME) for r in table.collect())
    assert [g[0] for g in got] == list(range(303))
    assert "".join(g[1] for g in got) == "1" + "2" * 300 + "34"
    assert {g[2] for g in got} == {' O"Neill, St\nRear '}


def test_sampled_share_and_cameras_by_area(spark, data_dir):
    shares = analytics.sampled_area_crash_share(spark, data_dir).collect()
    assert sum(r.share for r in shares) == pytest.approx(1.0)
    cameras_of = {}
    rows = ctx.landed_violations(spark, data_dir).select("row_id", "camera_id").join(core.tag_violation_areas(spark, data_dir), "row_id")
    for r in rows.collect():
        cameras_of.setdefault(r.VIOLATION_PLACE, set()).update({r.camera_id} - {None})
    estimated = {r.VIOLATION_PLACE: r.cameras for r in analytics.approx_distinct_cameras_by_area(spark, data_dir).collect()}
    assert estimated.keys() == cameras_of.keys()
    assert all(abs(n - len(cameras_of[place])) <= max(1, 0.05 * len(cameras_of[place])) for place, n in estimated.items())


def test_sampled_shares_of_a_large_table_are_close(spark):
    # 50,000 rows are drawn: a share of a half is off by 0.002 on average.
    table = spark.range(5_000_000).select(F.when(F.col("id") % 2 == 0, "half").when(F.col("id") % 10 == 1, "tenth").otherwise("rest").alias("place"))
    got = {r.place: r.share for r in A.sampled_share(table, "place").collect()}
    assert got == {"half": pytest.approx(0.5, abs=0.01), "tenth": pytest.approx(0.1, abs=0.01), "rest": pytest.approx(0.4, abs=0.01)}


def test_jobs_without_a_test_elsewhere(spark, data_dir):
    lines = ctx.crash_lines(spark, data_dir)
    twice = checks.rerun_crash_landing(spark, data_dir)
    assert {(r["run"], r["count"]) for r in twice.groupBy("run").count().collect()} == {(1, lines.count()), (2, lines.count())}
    trial = checks.trial_load_violation_rows(spark, data_dir)
    assert trial.count() == ctx.pages(spark, data_dir).select(F.explode("data")).count() and dict(trial.dtypes)["violation_date"] == "string"
    for laid, landed, at in ((checks.write_crashes_by_month, ctx.landed_crashes, "CRASH_DATE"), (checks.write_violations_by_month, ctx.landed_violations, "violation_date")):
        table = laid(spark, data_dir)
        assert table.drop("month_start").exceptAll(landed(spark, data_dir).select(*table.drop("month_start").columns)).isEmpty()
        assert table.where(F.trunc(at, "month") != F.col("month_start")).isEmpty() and table.count() == landed(spark, data_dir).count()
    clusters = analytics.crash_point_clusters(spark, data_dir).collect()
    assert len(clusters) == 8 and all(r.lines > 0 for r in clusters)
    forecast = analytics.daily_crash_forecast(spark, data_dir).collect()
    assert len({r.crash_day for r in forecast}) == 28 and forecast[0].holdout_model_mae < 2 * forecast[0].holdout_mean_baseline_mae
