import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from crashgrid.jobs import analytics, checks
from crashgrid.jobs import context as ctx
from crashgrid.plans import analytics as A


def test_hotspots_match_brute_force(spark):
    rng = random.Random(3)
    # Made-up cell counts: two touching blobs joined by a corner, one lone cell, sparse noise.
    dense = {(0, 0), (0, 1), (1, 1), (2, 2), (5, 5), (9, 0), (9, 1), (10, 2)}
    pts = []
    for cx, cy in dense:
        pts += [(cx + rng.random() * 0.99, cy + rng.random() * 0.99)] * 3
    pts += [(20.0 + i, 20.5) for i in range(5)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = sorted(tuple(r) for r in A.hotspots(df, "x", "y", 1.0, 3).collect())
    # Union-find over the dense cells.
    parent = {c: c for c in dense}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for a in dense:
        for b in dense:
            if max(abs(a[0] - b[0]), abs(a[1] - b[1])) == 1:
                parent[find(a)] = find(b)
    groups = {}
    for c in dense:
        groups.setdefault(find(c), []).append(c)
    want = sorted((min(g)[0], min(g)[1], len(g), 3 * len(g)) for g in groups.values())
    assert got == want


def test_approx_distinct_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    est = {r.crash_day: r.crashes for r in analytics.approx_daily_distinct_crashes(spark, d).collect()}
    exact = {r.crash_day: r.n for r in ctx.landed_crashes(spark, d).groupBy(
        F.to_date("CRASH_DATE").alias("crash_day")).agg(F.count_distinct("CRASH_RECORD_ID").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= max(3, 0.03 * exact[k]) for k in exact)


def test_quantiles_within_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    t = ctx.datatable(spark, d)
    got = {r.weekday_no: r for r in analytics.approx_speed_limit_quantiles(spark, d).collect()}
    values = {}
    for r in t.select(((F.weekday(F.to_date("CRASH_DATE"))) + 1).alias("w"), "POSTED_SPEED_LIMIT").collect():
        values.setdefault(r.w, []).append(r.POSTED_SPEED_LIMIT)
    for w, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            v = getattr(got[w], name)
            lo = max(0, math.floor((q - 0.01) * n) - 1)
            hi = min(n - 1, math.ceil((q + 0.01) * n))
            assert vals[lo] <= v <= vals[hi]
        assert got[w].rows == n


def test_frequent_streets_are_exact(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r.street: r.lines for r in analytics.approx_frequent_streets(spark, d).collect()}
    lines = ctx.crash_lines(spark, d).select(F.upper(F.trim("STREET_NAME")).alias("s")).collect()
    total = len(lines)
    counts = {}
    for r in lines:
        counts[r.s or ""] = counts.get(r.s or "", 0) + 1
    want = {s: n for s, n in counts.items() if s and n >= 0.01 * total}
    assert got == want


def test_robust_anomalies_flag_the_outlier(spark):
    # Made-up camera-day counts: one camera with a single spike.
    rows = [("A", i, 100 + (i % 5)) for i in range(30)] + [("A", 30, 400), ("B", 0, 7), ("B", 1, 7)]
    df = spark.createDataFrame(rows, "camera_id string, day int, violations long")
    got = [(r.camera_id, r.day) for r in A.robust_anomalies(df, "camera_id", "violations").collect()]
    assert got == [("A", 30)]


def test_forecast_beats_the_mean_on_a_weekly_series(spark):
    # Made-up daily counts with a weekly cycle and a slow trend.
    start = dt.date(2023, 1, 1)
    rows = [(start + dt.timedelta(days=i), 50 + (20 if (i % 7) in (5, 6) else 0) + i // 30) for i in range(400)]
    daily = spark.createDataFrame(rows, "crash_day date, crashes long")
    pred, check = A.daily_forecast(daily, horizon=14)
    c = check.first()
    assert c.model_mae < c.mean_baseline_mae
    assert pred.count() == 14


def test_classifier_reports_held_out_metrics(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    m = analytics.injury_crash_classifier(spark, d).first()
    assert m.test_rows > 0 and m.train_rows > m.test_rows
    assert m.accuracy >= m.majority_accuracy - 0.02


def test_camera_anomalies_come_from_totals(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = analytics.camera_count_anomalies(spark, d)
    totals = checks.camera_day_totals(spark, d)
    assert out.join(totals, ["camera_id", "violation_day"], "left_anti").count() == 0
