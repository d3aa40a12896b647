from crashgrid.plans.checks import correction_log, invalid_crash_lines, late_lines


def test_correction_log_brute_force(spark):
    # Made-up crash lines: a verbatim repeat, a corrected copy, a NULL/blank pair and a single line.
    rows = [
        (1, "a", "1", "OVER $1,500", "ON SCENE"),
        (2, "b", "0", "$500", None),
        (3, "a", "1", "OVER $1,500", "ON SCENE"),
        (4, "c", "2", "$500", "ON SCENE"),
        (5, "b", "0", "$500", ""),
        (6, "b", "3", "$500", "AMENDED"),
    ]
    df = spark.createDataFrame(rows, "src_pos long, CRASH_RECORD_ID string, INJURIES_TOTAL string, DAMAGE string, REPORT_TYPE string")
    got = {r.CRASH_RECORD_ID: (r.lines, r.first_pos, r.last_pos, r.distinct_versions, list(r.changed_columns))
           for r in correction_log(df).collect()}
    assert got == {
        "a": (2, 1, 3, 1, []),
        "b": (3, 2, 6, 2, ["INJURIES_TOTAL", "REPORT_TYPE"]),
    }


def test_invalid_lines_lists_each_bad_field(spark):
    # Made-up raw text with broken dates and speed limits.
    rows = [(1, "01/02/2023 01:05:00 PM", "01/02/2023 01:15:00 PM", "30"),
            (2, "13/02/2023 01:05:00 PM", "", "30.0"),
            (3, "01/02/2023 00:05:00 AM", None, "35")]
    df = spark.createDataFrame(rows, "src_pos long, CRASH_DATE string, DATE_POLICE_NOTIFIED string, POSTED_SPEED_LIMIT string")
    got = sorted((r.src_pos, r.field, r.value) for r in invalid_crash_lines(df).collect())
    assert got == [(2, "CRASH_DATE", "13/02/2023 01:05:00 PM"), (2, "DATE_POLICE_NOTIFIED", ""),
                   (2, "POSTED_SPEED_LIMIT", "30.0"), (3, "CRASH_DATE", "01/02/2023 00:05:00 AM"),
                   (3, "DATE_POLICE_NOTIFIED", None)]


def test_late_lines_match_a_running_maximum(spark):
    import datetime as dt
    import random

    rng = random.Random(5)
    base = dt.datetime(2023, 1, 1)
    times = [base + dt.timedelta(hours=i * 3 - (rng.random() < 0.1) * rng.randint(200, 2000)) for i in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "src_pos long, ts timestamp_ntz")
    got = {r.src_pos: r.days_late for r in late_lines(df, "ts", "src_pos", 7, chunk_rows=97).where("late").collect()}
    want, high = {}, None
    for i, t in enumerate(times):
        if high is not None and high - t > dt.timedelta(days=7):
            want[i] = (high - t).days
        high = t if high is None else max(high, t)
    assert got == want


def test_correction_log_on_real_lines(spark, data_root):
    import os

    import pandas as pd

    from crashgrid.jobs import checks

    data_dir = os.path.join(data_root, "odd")
    got = {r.CRASH_RECORD_ID: (r.lines, r.first_pos, r.last_pos, r.distinct_versions, tuple(r.changed_columns))
           for r in checks.crash_correction_log(spark, data_dir).collect()}
    raw = pd.read_parquet(os.path.join(data_dir, "crash_reports.parquet"))
    cols = [c for c in raw.columns if c != "src_pos"]
    norm = raw[cols].fillna("")
    want = {}
    for rid, idx in raw.groupby("CRASH_RECORD_ID").groups.items():
        if len(idx) < 2:
            continue
        part = raw.loc[idx].sort_values("src_pos")
        first, last = norm.loc[part.index[0]], norm.loc[part.index[-1]]
        changed = tuple(sorted((c for c in cols if first[c] != last[c]), key=lambda s: s.encode()))
        versions = len({tuple(norm.loc[i]) for i in part.index})
        want[rid] = (len(idx), int(part.src_pos.iloc[0]), int(part.src_pos.iloc[-1]), versions, changed)
    assert got == want
