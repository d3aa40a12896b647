"""Joins in time, linkage, scans and patterns against plain versions; all rows are made up."""

import datetime as dt
import itertools
import math
import os
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashgrid.functions.calendar import wall_seconds
from crashgrid.jobs import incidents, places
from crashgrid.jobs import context as ctx
from crashgrid.plans import linkage
from crashgrid.plans.change_points import period_starts, steady_periods
from crashgrid.plans.clustering_tests import autocorrelation, emerging_clusters, neighbouring_areas
from crashgrid.plans.coverage import best_sites
from crashgrid.plans.patterns import telling_patterns

DAY = dt.date(2023, 1, 1)
day = lambda n: DAY + dt.timedelta(days=n)


def apart(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def test_close_pairs_in_place_and_time(spark, monkeypatch):
    monkeypatch.setattr(linkage, "BLOCK_ROWS", 7)  # so that busy blocks are cut
    rng = random.Random(4)
    start = dt.datetime(2023, 3, 12, 0, 30)  # clocks in some zones skip an hour on this day
    rows = [(f"{i:03}", start + dt.timedelta(minutes=rng.randrange(300)), -87.6 + rng.gauss(0, 0.003), 41.8 + rng.gauss(0, 0.003),
             rng.choice(["Elm", "Oak", ""]), rng.choice("12")) for i in range(160)]
    df = spark.createDataFrame(rows, "id string, at timestamp_ntz, lon double, lat double, street string, units string")
    pairs = linkage.close_pairs(df, "id", "at", "lon", "lat", 200, 3600)
    assert pairs.schema["b"].dataType.names == ["id", "at", "lon", "lat"]  # other fields are not copied into every block
    got = {(r.id_a, r.id_b): (r.agreeing, r.score) for r in linkage.score_pairs(pairs, df, "id", ["street", "units"]).collect()}
    wanted = {}
    for a, b in itertools.combinations(rows, 2):
        if abs(a[1] - b[1]) <= dt.timedelta(hours=1) and apart(a[2:4], b[2:4]) <= 200:
            same = [i for i in (4, 5) if a[i] == b[i] != ""]
            wanted[a[0], b[0]] = (len(same), sum(-math.log2(sum(r[i] == a[i] for r in rows) / len(rows)) for i in same))
    assert got.keys() == wanted.keys() and len(got) > 50
    assert all(got[p][0] == wanted[p][0] and got[p][1] == pytest.approx(wanted[p][1]) for p in got)


def test_wall_seconds_ignore_summer_time(spark):
    rows = [("2023-03-12 01:59:59",), ("2023-03-12 03:00:00",), ("1970-01-01 00:00:01",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(wall_seconds(F.col("t").cast("timestamp_ntz"))).collect()]
    assert got[1] - got[0] == 3601 and got[2] == 1


def test_division_is_the_cheapest():
    def plain(values, shortest, weight):
        n = len(values)
        if n < 2 * shortest:
            return [0]
        cost = lambda v: sum(abs(x - sorted(v)[(len(v) - 1) // 2]) for x in v)
        penalty = -(-weight * cost(values) // n)
        divisions = []
        for k in range(n // shortest):
            for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
                starts = [0, *cuts]
                if all(b - a >= shortest for a, b in zip(starts, [*cuts, n])):
                    divisions.append((sum(cost(values[a:b]) for a, b in zip(starts, [*cuts, n])) + k * penalty, k, starts))
        return min(divisions)[2]

    rng = np.random.default_rng(0)
    for _ in range(300):
        n, shortest, weight = rng.integers(1, 12), int(rng.integers(1, 4)), int(rng.integers(0, 3))
        values = rng.integers(0, 6, n) + (np.arange(n) > n // 2) * rng.integers(0, 6)
        assert period_starts(values, shortest, weight) == plain(values.tolist(), shortest, weight)


def test_shifts_are_found_and_spikes_are_not(spark):
    rng = np.random.default_rng(5)
    levels = {"shift": [20] * 60 + [45] * 50, "spike": [20] * 60 + [400] + [20] * 49, "short": [1] * 27 + [90] * 28}
    rows = [(c, day(2 * i), int(x + rng.integers(-3, 4))) for c, xs in levels.items() for i, x in enumerate(xs)]
    got = {}
    for r in steady_periods(spark.createDataFrame(rows, "c string, d date, n long"), "c", "d", "n").orderBy("c", "period").collect():
        got.setdefault(r.c, []).append((r.first_day, r.last_day, r.days, r.usual_count))
    assert [g[:3] for g in got["shift"]] == [(day(0), day(118), 60), (day(120), day(218), 50)]
    assert got["shift"][0][3] == statistics.median(n for c, d, n in rows if c == "shift" and d < day(120))
    assert len(got["spike"]) == len(got["short"]) == 1


def test_neighbours_and_autocorrelation(spark):
    # Six squares in a row; two more share nothing with them.
    square = lambda x, y: [[[[x, y], [x + 1.0, y], [x + 1.0, y + 1.0], [x, y + 1.0], [x, y]]]]
    areas = [(f"a{i}", square(float(i), 0.0)) for i in range(6)] + [("far", square(50.0, 9.0)), ("off", square(6.5, 0.0))]
    pairs = neighbouring_areas(spark.createDataFrame(areas, "community string, geometry array<array<array<array<double>>>>"))
    assert sorted(map(tuple, pairs.collect())) == [(f"a{i}", f"a{i + 1}") for i in range(5)]
    x = dict(zip([a for a, _ in areas], [9, 8, 8, 1, 0, 0, 3, 3]))
    counts = spark.createDataFrame(list(x.items()), "community string, n long")
    (row,) = autocorrelation(counts, pairs, "community", "n").collect()
    moran = lambda v: sum((v[i] - 4) * (v[i + 1] - 4) for i in range(5)) * 8 / 5 / sum((u - 4) ** 2 for u in v)
    seen = moran(list(x.values()))
    every = [moran(v) >= seen - 1e-12 for v in itertools.permutations(x.values())]
    assert (row.areas, row.neighbour_pairs) == (8, 5) and row.moran_i == pytest.approx(seen)
    assert row.p_value == pytest.approx(sum(every) / len(every), abs=0.01)
    (flat,) = autocorrelation(counts.withColumn("n", F.lit(2)), pairs, "community", "n").collect()
    assert (flat.moran_i, flat.p_value) == (None, None)


def plain_windows(events, n):
    latest = max(d for *_, d in events)
    out = []
    for side in (1, 3, 5, 7):
        r = side // 2
        for cx, cy in {(x + i, y + j) for x, y, _ in events for i in range(-r, r + 1) for j in range(-r, r + 1)}:
            inside = [d for x, y, d in events if abs(x - cx) <= r and abs(y - cy) <= r]
            for weeks in range(1, 9):
                recent = lambda d: (latest - d).days < 7 * weeks
                c, e = sum(map(recent, inside)), len(inside) * sum(recent(d) for *_, d in events) / n
                if c > e:
                    rest = (n - c) * math.log((n - c) / (n - e)) if c < n else 0
                    out.append((-(c * math.log(c / e) + rest), side, weeks, cx, cy, c, e))
    return sorted(out, key=lambda w: (round(w[0], 9), *w[1:]))


def test_planted_cluster_emerges_and_shuffled_dates_show_none(spark):
    rng = random.Random(6)
    events = [(rng.randrange(9), rng.randrange(9), day(rng.randrange(300))) for _ in range(250)]
    planted = events + [(30 + i % 2, 5, day(290 + i % 9)) for i in range(14)]
    got = emerging_clusters(spark.createDataFrame(planted, "cell_x long, cell_y long, day date"), draws=199).orderBy("rank").collect()
    chosen = []
    for w in plain_windows(planted, len(planted)):
        if len(chosen) < 10 and all(max(abs(w[3] - o[3]), abs(w[4] - o[4])) > w[1] // 2 + o[1] // 2 for o in chosen):
            chosen.append(w)
    assert [(r.side, r.weeks, r.cell_x, r.cell_y, r.crashes) for r in got] == [w[1:6] for w in chosen]
    assert all(r.score == pytest.approx(-w[0]) and r.expected == pytest.approx(w[6]) for r, w in zip(got, chosen))
    assert 30 <= got[0].cell_x <= 31 and got[0].p_value < 0.02
    calm = emerging_clusters(spark.createDataFrame(events, "cell_x long, cell_y long, day date"), draws=199).collect()
    assert min(r.p_value for r in calm) > 0.05
    assert emerging_clusters(spark.createDataFrame([], "cell_x long, cell_y long, day date")).collect() == []


def test_patterns_beat_all_their_parts(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["", "RAIN", "SNOW"]), rng.choice(["DARK", "LIGHT"]), rng.choice(["WET", "DRY", ""])) for _ in range(600)]
    rows = [(*r, rng.random() < 0.1 + 0.5 * (r[0] == "SNOW" and r[1] == "DARK")) for r in rows] + [("ODD", "DARK", "WET", True)] * 5
    got = telling_patterns(spark.createDataFrame(rows, "a string, b string, c string, hit boolean"), ["a", "b", "c"], F.col("hit")).collect()
    matching = lambda p: [r[3] for r in rows if all(w in ("", x) for w, x in zip(p, r))]
    rate = lambda p: statistics.fmean(matching(p))
    labels = [sorted({r[i] for r in rows} | {""}) for i in range(3)]
    wanted = {}
    for p in itertools.product(*labels):
        parts = [q for q in itertools.product(*[{x, ""} for x in p]) if q != p]
        if any(p) and len(matching(p)) >= len(rows) / 100 and all(rate(p) > rate(q) for q in parts):
            wanted[p] = (len(matching(p)), sum(matching(p)))
    assert {(r.a, r.b, r.c): (r.rows, r.hits) for r in got} == wanted and ("SNOW", "DARK", "") in wanted
    assert all(r.lift == pytest.approx(rate((r.a, r.b, r.c)) / rate(("", "", ""))) for r in got)


def test_sites_cover_the_most_open_points(spark):
    rng = random.Random(8)
    points = [(-87.6 + rng.gauss(0, 0.008), 41.8 + rng.gauss(0, 0.008)) for _ in range(120)]
    got = best_sites(spark.createDataFrame(points, "lon double, lat double"), k=4).orderBy("rank").collect()
    cells = {(x, y) for lon, lat in points for x in range(math.floor(lon / 0.002) - 5, math.floor(lon / 0.002) + 6)
             for y in range(math.floor(lat / 0.002) - 5, math.floor(lat / 0.002) + 6)}
    left, covered = list(points), 0
    for r in got:
        near = {c: sum(apart(((c[0] + 0.5) * 0.002, (c[1] + 0.5) * 0.002), p) <= 500 for p in left) for c in cells}
        best = min(cells, key=lambda c: (-near[c], c))
        covered += near[best]
        assert (r.cell_x, r.cell_y, r.points) == (*best, near[best]) and r.covered_share == pytest.approx(covered / len(points))
        left = [p for p in left if apart((r.longitude, r.latitude), p) > 500]
    few = best_sites(spark.createDataFrame(points[:1], "lon double, lat double"))
    assert few.count() == 1 and best_sites(few.limit(0).select(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))).count() == 0


def test_places_by_address(spark):
    address = "STREET_DIRECTION string, STREET_NAME string, STREET_NO string, BEAT_OF_OCCURRENCE string"
    known = [("N", "Elm ", "101", "7", "b"), ("n", "ELM", "199", "7", "b"), ("N", "elm", "150", "7", "a"), ("N", "ELM", "201", "8", "c"),
             ("S", "ELM", "101", "7", "a"), ("N", "", "101", "9", "z"), (None, "OAK", "5", None, "k")]
    asked = [(1, "N", "elm", " 120", "8"), (2, "N", "ELM", "1x", "7 "), (3, "N", "ELM", "999", ""), (4, "", "oak", "7", "7"), (5, "N", "ELM", "300", "7")]
    got = {r.id: tuple(r)[5:] for r in places.place_by_address(
        spark.createDataFrame(asked, f"id int, {address}"), spark.createDataFrame(known, f"{address}, place string")).collect()}
    assert got == {1: ("b", "block", 2, 3), 2: ("a", "beat", 2, 4), 3: (None, None, 0, 0), 4: ("k", "block", 1, 1), 5: ("a", "beat", 2, 4)}


def test_tiles_add_up(spark):
    points = [(-87.6, 41.8, True), (-87.60001, 41.8, False), (0.0, 0.0, False), (179.9, -85.0, True), (5.0, 86.0, True)]
    got = places.map_tiles(spark.createDataFrame(points, "lon double, lat double, injured boolean")).collect()
    for zoom in range(8, 19):
        wanted = {}
        for lon, lat, hurt in points[:4]:
            tile = (math.floor(2**zoom * (lon + 180) / 360), math.floor(2**zoom * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2))
            n = wanted.setdefault(tile, [0, 0])
            n[0], n[1] = n[0] + 1, n[1] + hurt
        assert {(r.tile_x, r.tile_y): [r.crashes, r.injury_crashes] for r in got if r.zoom == zoom} == wanted


@pytest.fixture
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_monthly_counts_from_sketches(spark, data_dir):
    lines = ctx.landed_crashes(spark, data_dir).select(F.trunc("CRASH_DATE", "month").alias("m"), F.to_date("CRASH_DATE").alias("d"), "CRASH_RECORD_ID")
    exact = {r.m: (r.days, r.n) for r in lines.groupBy("m").agg(F.count_distinct("d").alias("days"), F.count_distinct("CRASH_RECORD_ID").alias("n")).collect()}
    got = {r.month: (r.days, r.crashes) for r in incidents.monthly_distinct_crashes_from_sketches(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(got[m][0] == exact[m][0] and abs(got[m][1] - exact[m][1]) <= max(3, 0.03 * exact[m][1]) for m in got)
