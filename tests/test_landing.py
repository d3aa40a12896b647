import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crashgrid.plans.landing import land_crashes, land_violations
from crashgrid.session import table_exists
from crashgrid.sources.readers import read_csv_text, unwrap_pages
from crashgrid.sources.sinks import (
    append_rows, insert_earliest, insert_new, merge_latest, month_bounds_filter, read_merged, replace_table, write_by_month,
)
from crashgrid.sources.versions import complete_versions, current_folder, read_table

CRASH_SCHEMA = "src_pos long, CRASH_RECORD_ID string, CRASH_DATE string, DATE_POLICE_NOTIFIED string, POSTED_SPEED_LIMIT string, STREET_NAME string"


def crash_rows(spark, rows):
    return spark.createDataFrame(rows, CRASH_SCHEMA)


def test_bad_line_fails_and_lands_nothing(spark, scratch):
    good = (1, "a", "01/02/2023 01:05:00 PM", "01/02/2023 01:15:00 PM", "30", None)
    bad = (2, "b", "02/30/2023 01:00:00 PM", "01/02/2023 01:15:00 PM", "30", "x")
    path = os.path.join(scratch, "crashes")
    with pytest.raises(Exception):
        land_crashes(spark, crash_rows(spark, [good, bad]), path)
    assert not table_exists(spark, path)
    landed = land_crashes(spark, crash_rows(spark, [good]), path).collect()
    assert landed[0].STREET_NAME == "" and landed[0].POSTED_SPEED_LIMIT == 30


def test_append_twice_doubles(spark, scratch):
    df = crash_rows(spark, [(1, "a", "01/02/2023 01:05:00 PM", "01/02/2023 01:15:00 PM", "30", "")])
    path = os.path.join(scratch, "c")
    land_crashes(spark, df, path)
    assert land_crashes(spark, df, path).count() == 2


def test_keyed_insert_is_idempotent_and_first_wins(spark, scratch):
    df = spark.createDataFrame([("k1", 1, "first"), ("k1", 0, "earlier"), ("k2", 5, "x"), (None, 9, "nokey")],
                               "k string, pos long, v string")
    path = os.path.join(scratch, "keyed")
    insert_new(spark, df, path, ["k"], ["pos"])
    insert_new(spark, df, path, ["k"], ["pos"])
    later = spark.createDataFrame([("k1", -5, "late but lower"), ("k3", 1, "new")], "k string, pos long, v string")
    insert_new(spark, later, path, ["k"], ["pos"])
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("k1", "earlier"), ("k2", "x"), ("k3", "new")]


def test_merge_latest_any_batching(spark, scratch):
    rows = [(f"id{i % 7}", i, f"v{i}") for i in range(40)]
    df = spark.createDataFrame(rows, "k string, pos long, v string")
    one = os.path.join(scratch, "one")
    merge_latest(spark, df, one, ["k"], ["pos"])
    many = os.path.join(scratch, "many")
    for lo in range(0, 40, 9):
        merge_latest(spark, df.where((F.col("pos") >= lo) & (F.col("pos") < lo + 9)), many, ["k"], ["pos"])
    merge_latest(spark, df.where(F.col("pos") >= 30), many, ["k"], ["pos"])
    merge_latest(spark, df, one, ["k"], ["pos"])  # the same batch again changes nothing
    a = sorted((r.k, r.pos, r.v) for r in read_merged(spark, one).collect())
    b = sorted((r.k, r.pos, r.v) for r in read_merged(spark, many).collect())
    counted = [sorted((r.k, r.versions) for r in read_merged(spark, p).collect()) for p in (one, many)]
    assert counted[0] == counted[1] == [(f"id{i}", len(range(i, 40, 7))) for i in range(7)]
    assert a == b and len(a) == 7
    assert a[0] == ("id0", 35, "v35")
    versions = {r.k: r.versions for r in read_merged(spark, one).collect()}
    assert versions["id0"] == 6


def test_month_layout_prunes_folders(spark, scratch):
    rows = [(i, dt.datetime(2023, 1 + i % 12, 1 + i % 27, 5, 0)) for i in range(120)]
    df = spark.createDataFrame(rows, "src_pos long, CRASH_DATE timestamp_ntz")
    path = os.path.join(scratch, "by_month")
    write_by_month(df, path, "CRASH_DATE")
    back = read_table(spark, path).where(month_bounds_filter("CRASH_DATE", dt.datetime(2023, 10, 15)))
    assert sorted(r.src_pos for r in back.collect()) == sorted(
        i for i, t in rows if t >= dt.datetime(2023, 10, 15))
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan and "month_start" in plan


def test_cutoff_reaches_the_scan(spark, scratch):
    df = spark.createDataFrame([(1, dt.datetime(2022, 12, 31, 23, 59, 59)), (2, dt.datetime(2023, 1, 1))],
                               "src_pos long, CRASH_DATE timestamp_ntz")
    path = os.path.join(scratch, "t")
    append_rows(df, path)
    from crashgrid.operators.cleaning import since

    q = since(spark.read.parquet(path), "CRASH_DATE", dt.datetime(2023, 1, 1))
    assert [r.src_pos for r in q.collect()] == [2]
    assert "GreaterThanOrEqual(CRASH_DATE" in q._jdf.queryExecution().executedPlan().toString()


def test_violation_landing_names_positions(spark, scratch):
    short = ["r1", None, None, None, None, None, None, None, "addr", "SC1", "2023-01-02T00:00:00", "4", None, None]
    longer = ["r2"] + [None] * 9 + ["2023-01-03T00:00:00", "5", None, None, "41.7", "-87.6", None, "extra"]
    again = ["r1"] + [None] * 9 + ["2023-01-05T00:00:00", "9"] + [None] * 5
    pages = spark.createDataFrame([(0, [short, longer]), (1, [again])], "page_id long, data array<array<string>>")
    rows = unwrap_pages(pages).collect()
    assert rows[0].location is None and rows[1].longitude == "-87.6" and rows[1].location is None
    landed = land_violations(spark, pages, os.path.join(scratch, "v"))
    got = sorted((r.row_id, r.page_id, r.item, r.violations) for r in landed.collect())
    assert got == [("r1", 0, 0, "4"), ("r2", 0, 1, "5")]


def test_csv_source_keeps_text(spark, scratch):
    path = os.path.join(scratch, "crashes.csv")
    with open(path, "w") as f:
        f.write('CRASH_RECORD_ID,STREET_NAME,NOTE\nabc,,"x, ""y"""\n')
    rows = read_csv_text(spark, path).collect()
    assert rows[0].STREET_NAME == "" and rows[0].NOTE == 'x, "y"'


def test_unreadable_table_is_not_a_missing_one(spark, scratch):
    path = os.path.join(scratch, "damaged")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as f:
        f.write("not a Parquet file")  # deliberately corrupted for the test
    batch = spark.createDataFrame([("a", 1)], "k string, pos long")
    for write in (insert_new, merge_latest):
        with pytest.raises(Exception):
            write(spark, batch, path, ["k"], ["pos"])
    assert os.listdir(path) == ["part-0.parquet"]


def test_range_read_opens_only_its_months(spark, scratch):
    path = os.path.join(scratch, "months")
    rows = spark.range(400).select("id", F.expr("TIMESTAMP_NTZ '2023-01-01 00:00:00' + make_dt_interval(id)").alias("at"))
    busy = spark.range(4000).select("id", F.expr("TIMESTAMP_NTZ '2023-02-10 00:00:00'").alias("at"))
    write_by_month(rows.unionByName(busy), path, "at", partitions=8)
    wanted = month_bounds_filter("at", dt.datetime(2023, 1, 1), dt.datetime(2023, 4, 1))
    table = read_table(spark, path)
    assert table.where(wanted).count() == 4090
    # With every time inside the range, only the condition on the month folders is left.
    inside = table.withColumn("at", F.expr("TIMESTAMP_NTZ '2023-02-01 00:00:00'")).where(wanted)
    assert {r[0].month for r in inside.select("month_start").distinct().collect()} == {1, 2, 3}
    assert len([f for f in os.listdir(os.path.join(current_folder(spark, path), "month_start=2023-02-01")) if f.endswith(".parquet")]) > 1


def test_bad_camera_date_commits_nothing(spark, scratch):
    from crashgrid.plans.pipeline import publish

    # Made-up exports; the camera page holds an impossible date.
    crash_path, pages_path = os.path.join(scratch, "c.parquet"), os.path.join(scratch, "p.parquet")
    crash_rows(spark, [(1, "a", "01/02/2023 01:05:00 PM", "01/02/2023 01:15:00 PM", "30", "")]).write.parquet(crash_path)
    spark.createDataFrame([(0, [["r1"] + [None] * 9 + ["2023-02-30T00:00:00", "4"]])],
                          "page_id long, data array<array<string>>").write.parquet(pages_path)
    with pytest.raises(Exception):
        publish(spark, crash_path, pages_path, "unused", os.path.join(scratch, "wh"))
    assert not table_exists(spark, os.path.join(scratch, "wh", "traffic_crashes"))


def test_failed_publication_commits_nothing(spark, scratch):
    from crashgrid.plans.pipeline import publish

    # Made-up export with one impossible date.
    rows = [(1, "a", "01/02/2023 01:05:00 PM", "01/02/2023 01:15:00 PM", "30", ""),
            (2, "b", "02/30/2023 01:00:00 PM", "01/02/2023 01:15:00 PM", "30", "")]
    crash_path = os.path.join(scratch, "crash_reports.parquet")
    crash_rows(spark, rows).write.parquet(crash_path)
    pages_path = os.path.join(scratch, "violation_pages.parquet")
    spark.createDataFrame([(0, [["r1"] + [None] * 9 + ["2023-01-02T00:00:00", "4"]])],
                          "page_id long, data array<array<string>>").write.parquet(pages_path)
    warehouse = os.path.join(scratch, "wh")
    with pytest.raises(Exception):
        publish(spark, crash_path, pages_path, "unused", warehouse)
    for table in ("traffic_crashes", "violations", "datatable"):
        assert not table_exists(spark, os.path.join(warehouse, table))


def test_bad_date_without_row_id_still_fails(spark, scratch):
    # Made-up page: the only bad date sits on a candidate with no row_id.
    good = ["r1"] + [None] * 9 + ["2023-01-02T00:00:00", "4"]
    bad = [None] * 10 + ["2023-02-30T00:00:00", "1"]
    pages = spark.createDataFrame([(0, [good, bad])], "page_id long, data array<array<string>>")
    path = os.path.join(scratch, "v")
    with pytest.raises(Exception):
        land_violations(spark, pages, path)
    assert not table_exists(spark, path)


def test_merge_fails_on_bad_notified_date(spark, scratch, monkeypatch):
    from crashgrid.jobs import checks
    from crashgrid.jobs import context as ctx

    # Made-up lines: the second has an impossible notification date.
    rows = [(1, "a", "01/02/2023 01:05:00 PM", "01/02/2023 01:15:00 PM", "30", ""),
            (2, "a", "01/02/2023 01:05:00 PM", "13/45/2023 01:15:00 PM", "30", "")]
    df = crash_rows(spark, rows).withColumn("INJURIES_TOTAL", F.lit("0")).withColumn(
        "DAMAGE", F.lit("")).withColumn("REPORT_TYPE", F.lit(""))
    monkeypatch.setattr(ctx, "crash_lines", lambda spark, data_dir: df)
    with pytest.raises(Exception):
        checks.upsert_crashes_latest(spark, scratch).collect()


def test_ingest_with_key_is_rerunnable(spark, scratch, data_root):
    from crashgrid.plans.landing import ingest_crashes, ingest_violations

    src = os.path.join(data_root, "sf0.001", "crash_reports.parquet")
    table = os.path.join(scratch, "keyed")
    first = ingest_crashes(spark, src, table, key="CRASH_RECORD_ID").count()
    again = ingest_crashes(spark, src, table, key="CRASH_RECORD_ID").count()
    distinct = spark.read.parquet(src).select("CRASH_RECORD_ID").distinct().count()
    assert first == again == distinct
    appended = os.path.join(scratch, "appended")
    ingest_crashes(spark, src, appended)
    assert ingest_crashes(spark, src, appended).count() == 2 * spark.read.parquet(src).count()
    pages = os.path.join(data_root, "sf0.001", "violation_pages.parquet")
    v = os.path.join(scratch, "v")
    assert ingest_violations(spark, pages, v).count() == ingest_violations(spark, pages, v).count()


def failing(df):
    """``df`` with one more row on which its job fails, after others were written."""
    last = F.when(F.col("pos") < 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("pos"))
    bad = df.limit(1).withColumn("pos", F.lit(-1).cast("long"))
    return df.unionByName(bad).coalesce(1).sortWithinPartitions(F.desc("pos")).withColumn("pos", last.cast("long"))


def keyed(spark, lo, hi, add=0):
    return spark.range(lo, hi).select(F.format_string("k%d", "id").alias("k"), (F.col("id") + add).alias("pos"))


def test_failed_replacement_leaves_the_old_table(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(keyed(spark, 0, 10), path)
    with pytest.raises(Exception):
        replace_table(failing(keyed(spark, 0, 5000)), path)
    assert read_table(spark, path).count() == 10
    # A reader that opened the old version can go on after the replacement, which may itself read it.
    open_reader = read_table(spark, path)
    replace_table(open_reader.where("pos < 4"), path)
    assert read_table(spark, path).count() == 4 and open_reader.count() == 10


def test_stopped_merges_and_more_buckets_keep_every_key_once(spark, scratch):
    path = os.path.join(scratch, "m")
    merge_latest(spark, keyed(spark, 0, 200), path, ["k"], ["pos"], buckets=16)
    with pytest.raises(Exception):
        merge_latest(spark, failing(keyed(spark, 0, 200, 1000)), path, ["k"], ["pos"])
    merge_latest(spark, keyed(spark, 0, 20, 1000), path, ["k"], ["pos"], buckets=64)
    merge_latest(spark, keyed(spark, 7, 8, 2000), path, ["k"], ["pos"])
    got = {r.k: (r.pos, r.versions) for r in read_merged(spark, path).collect()}
    assert read_merged(spark, path).count() == len(got) == 200
    assert got["k7"] == (2007, 3) and got["k19"] == (1019, 2) and got["k20"] == (20, 1)
    touched = os.listdir(os.path.join(complete_versions(spark, path)[-1], "buckets=64"))
    assert len([b for b in touched if b.startswith("bucket=")]) == 1


def test_buckets_double_as_the_table_grows(spark, scratch, monkeypatch):
    from crashgrid.sources import sinks

    path = os.path.join(scratch, "m")
    merge_latest(spark, keyed(spark, 0, 3000), path, ["k"], ["pos"])
    monkeypatch.setattr(sinks, "BUCKET_BYTES", 1000)
    merge_latest(spark, keyed(spark, 0, 1, 5000), path, ["k"], ["pos"])
    (layout,) = [name for name in os.listdir(complete_versions(spark, path)[-1]) if "=" in name]
    assert int(layout.partition("=")[2]) > 16
    assert read_merged(spark, path).count() == 3000


def test_stopped_replacement_of_later_rows_loses_none(spark, scratch, monkeypatch):
    from crashgrid.sources import sinks

    def stop(spark, path, write):
        write(f"{path}/version-000000002")
        raise RuntimeError("stopped before the new version was complete")

    path = os.path.join(scratch, "e")
    insert_earliest(spark, keyed(spark, 0, 50, 100), path, ["k"], ["pos"])
    insert_earliest(spark, keyed(spark, 50, 60, 100), path, ["k"], ["pos"])
    with monkeypatch.context() as m:
        m.setattr(sinks, "write_version", stop)
        with pytest.raises(RuntimeError):
            insert_earliest(spark, keyed(spark, 0, 5), path, ["k"], ["pos"])
    stored = lambda: {r.k: r.pos for r in read_table(spark, path).collect()}
    assert stored() == {f"k{i}": i + 100 for i in range(60)}
    insert_earliest(spark, keyed(spark, 0, 5), path, ["k"], ["pos"])
    assert stored() == {f"k{i}": i + 100 * (i >= 5) for i in range(60)}


def test_large_csv_is_read_by_several_tasks(spark, scratch):
    from crashgrid.plans.landing import ingest_crashes

    when = "01/02/2023 01:05:00 PM"
    folder = os.path.join(scratch, "lines.csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("CRASH_RECORD_ID,CRASH_DATE,DATE_POLICE_NOTIFIED,POSTED_SPEED_LIMIT\n")
        f.writelines(f"{i},{when},{when},30\n" for i in range(20_000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert read_csv_text(spark, folder, multi_line=False).select(F.spark_partition_id()).distinct().count() > 3
        landed = ingest_crashes(spark, folder, os.path.join(scratch, "landed"), multi_line=False)
        assert landed.where("CRASH_RECORD_ID = src_pos").count() == landed.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_range_read_uses_the_stored_month_layout(spark, data_root):
    from crashgrid.jobs import checks, context

    small = os.path.join(data_root, "sf0.001")
    path = context.published(spark, small).crashes + "_by_month"
    wanted = checks.crashes_in_date_range(spark, small).collect()
    assert checks.crashes_in_date_range(spark, small).collect() == wanted
    assert len(complete_versions(spark, path)) == 1
