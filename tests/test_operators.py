import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from crashgrid.operators import (
    flow_links,
    hierarchy_totals,
    ordinal_within,
    pair_by_ordinal,
    share_of_total,
    top_k,
    top_per_group,
)
from crashgrid.operators.cleaning import cast_columns, drop_columns, prefix_shared_columns, select_columns, uppercase_columns


def test_ordinal_is_the_same_for_any_chunking(spark):
    rng = random.Random(7)
    # A hot key holding a third of the rows, plus a NULL key.
    rows = [(("hot" if i % 3 == 0 else f"k{rng.randint(0, 20)}") if i % 50 else None, i) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, pos long")
    plain = {r.pos: r.n for r in ordinal_within(df, "k", ["pos"], "n").collect()}
    chunked = {r.pos: r.n for r in ordinal_within(df, "k", ["pos"], "n", F.floor(F.col("pos") / 97)).collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        for n, pos in enumerate(sorted(p for k, p in rows if k == key)):
            expected[pos] = n
    assert plain == expected and chunked == expected


def test_pairing_by_day_and_position(spark):
    d1, d2, d3 = dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 1, 3)
    crashes = spark.createDataFrame([(d1, 1), (d1, 2), (d1, 3), (d2, 4)], "DATE_R date, src_pos long")
    cams = spark.createDataFrame([(d1, 0, 5, "a"), (d2, 0, 1, "b"), (d2, 0, 2, "c"), (d2, 1, 0, "d"),
                                  (d3, 0, 0, "e")], "DATE_R date, page_id long, item int, row_id string")
    left = pair_by_ordinal(crashes, cams, "DATE_R", ["src_pos"], ["page_id", "item"], keep_ordinal=True)
    got = sorted((r.src_pos, r.pair_no, r.row_id) for r in left.collect())
    assert got == [(1, 0, "a"), (2, 1, None), (3, 2, None), (4, 0, "b")]
    full = pair_by_ordinal(crashes, cams, "DATE_R", ["src_pos"], ["page_id", "item"], how="full")
    assert full.count() == 7


def test_top_k_and_rank_ties(spark):
    df = spark.createDataFrame([(c, n) for c, n in zip("abcdef", [9, 8, 7, 6, 5, 5])], "g string, n long")
    assert [r.g for r in top_k(df, "n", 5, ["g"]).collect()] == ["a", "b", "c", "d", "e"]
    ranked = top_per_group(df.withColumn("grp", F.lit(1)), "grp", "n", 5)
    assert ranked.count() == 6


def test_shares_and_hierarchy(spark):
    df = spark.createDataFrame([("RAIN", "A", 30), ("RAIN", "B", 10), ("SNOW", "A", 5)], "w string, p string, v long")
    shares = {(r.w, r.p): r.percent for r in share_of_total(df, "v", ["w"]).collect()}
    assert shares[("RAIN", "A")] == 75.0 and shares[("SNOW", "A")] == 100.0
    h = {(r.w, r.p): (r.level, r.value, r.weighted_value) for r in hierarchy_totals(df, "w", "p", "v").collect()}
    assert h[("RAIN", None)] == (1, 40, 25.0)
    assert h[("RAIN", "A")] == (2, 30, 30.0)
    assert len(h) == 5


def test_flow_links_null_target_gets_an_id(spark):
    df = spark.createDataFrame([("RUT", "X", 3), ("RUT", None, 2), ("HOLES", "X", 1)], "d string, p string, n long")
    links = flow_links(df, "d", "p", "n", [F.col("d"), F.col("n").desc(), F.col("p").asc_nulls_last()])
    got = sorted((r.source_id, r.source, r.target_id, r.target, r.value) for r in links.collect())
    assert got == [(0, "HOLES", 2, "X", 1), (1, "RUT", 2, "X", 3), (1, "RUT", 3, None, 2)]


def test_drop_rename_prefix(spark):
    left = spark.createDataFrame([(1, 2.0, 3.0, "s")], "src_pos long, LATITUDE double, LONGITUDE double, SEC_CONTRIBUTORY_CAUSE string")
    left = drop_columns(left, ["EC_CONTRIBUTORY_CAUSE", "NOT_THERE"])
    right = uppercase_columns(spark.createDataFrame([(1.0, 2.0, 0)], "latitude double, longitude double, item int"),
                              exclude=["item"])
    l2, r2 = prefix_shared_columns(left, right, "CRASH_", "VIOLATION_", exclude=["item"])
    assert l2.columns == ["src_pos", "CRASH_LATITUDE", "CRASH_LONGITUDE", "SEC_CONTRIBUTORY_CAUSE"]
    assert r2.columns == ["VIOLATION_LATITUDE", "VIOLATION_LONGITUDE", "item"]


def test_casting_and_selecting(spark):
    df = spark.createDataFrame([("7", 1)], "a string, b int")
    typed = cast_columns(df, {"a": "bigint"})
    assert typed.dtypes == [("a", "bigint"), ("b", "int")]
    with pytest.raises(ValueError):
        cast_columns(df, {"missing": "int"})
    assert select_columns(typed, {"place": "a", "again": "a"}).first().asDict() == {"place": 7, "again": 7}
