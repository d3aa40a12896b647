"""Whether events lie together more than chance would have it: over areas, and over places and weeks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def neighbouring_areas(areas: DataFrame, name: str = "community") -> DataFrame:
    """Pairs ``a`` < ``b`` of areas whose outlines share a vertex with exactly equal coordinates."""
    vertices = areas.select(name, F.explode(F.flatten(F.flatten("geometry"))).alias("v")).distinct()
    other = vertices.withColumnRenamed(name, "b")
    return vertices.withColumnRenamed(name, "a").join(other, "v").where("a < b").select("a", "b").distinct()


def autocorrelation(counts: DataFrame, pairs: DataFrame, name: str, value: str, deals: int = 20_000) -> DataFrame:
    """Moran's I of ``value`` over areas, and how often a random deal of the values reaches it.

    ``counts`` has one row per area, ``pairs`` the neighbours as ``a`` and ``b``.  One row: ``areas``,
    ``neighbour_pairs``, ``moran_i``, ``p_value``.  The last two are NULL without neighbours or when all values
    are equal.  The p-value comes from ``deals`` random deals, which Spark spreads over tasks, so it is off by
    more than 0.01 in hardly any run.

    The area layer is a small table that does not grow with the events, so its counts and pairs pass through
    the driver.
    """
    spark = counts.sparkSession
    rows = counts.select(name, F.col(value).cast("double")).orderBy(name).collect()
    place = {r[0]: i for i, r in enumerate(rows)}
    links = np.array([(place[a], place[b]) for a, b in pairs.select("a", "b").collect()], np.int64).reshape(-1, 2)
    x = np.array([r[1] for r in rows])
    off = x - x.mean() if len(x) else x
    seen, spread = float((off[links[:, 0]] * off[links[:, 1]]).sum()), float((off * off).sum())
    moran = p_value = None
    if len(links) and len(set(x)) > 1:
        # Deals that only swap equal values reach the result, whatever the order of the sum.
        enough = seen - 1e-9 * spread

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                dealt = np.stack([np.random.default_rng([7, int(i)]).permutation(off) for i in batch["id"]])
                yield pd.DataFrame({"hit": ((dealt[:, links[:, 0]] * dealt[:, links[:, 1]]).sum(1) >= enough).astype(float)})

        moran = len(x) / len(links) * seen / spread
        p_value = spark.range(deals).mapInPandas(deal, "hit double").agg(F.avg("hit")).first()[0]
    return spark.createDataFrame([(len(x), len(links), moran, p_value)], "areas int, neighbour_pairs bigint, moran_i double, p_value double")


#: Sides of the squares, in cells.
SIDES = (1, 3, 5, 7)

#: From so many events on, drawing with or without putting back makes no difference.
_MANY = 10**9


def _score(c: Column, e: Column, n: int) -> Column:
    """The log likelihood ratio of ``c`` events where ``e`` of ``n`` are expected; NULL unless there are more."""
    rest = F.when(c < n, (n - c) * F.log((n - c) / (n - e))).otherwise(0.0)
    return F.when(c > e, c * F.log(c / e) + rest)


def _windows(cells: DataFrame, weeks: int) -> DataFrame:
    """Events per square of cells and number of latest weeks: ``side, x, y, weeks, square, crashes``.

    ``cells`` has one row per cell and week of ``n`` events; weeks beyond the latest ``weeks`` are one.
    """
    around = F.array(*[F.struct(F.lit(s).alias("side"), F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                       for s in SIDES for dx in range(-(s // 2), s // 2 + 1) for dy in range(-(s // 2), s // 2 + 1)])
    spread = cells.select("cell_x", "cell_y", "week", "n", F.explode(around).alias("o"))
    recent = [F.sum(F.when(F.col("week") <= w, F.col("n")).otherwise(0)).alias(f"w{w}") for w in range(1, weeks + 1)]
    squares = spread.groupBy(F.col("o.side").alias("side"), (F.col("cell_x") + F.col("o.dx")).alias("x"), (F.col("cell_y") + F.col("o.dy")).alias("y")).agg(
        F.sum("n").alias("square"), *recent)
    lengths = F.array(*[F.struct(F.lit(w).alias("weeks"), F.col(f"w{w}").alias("crashes")) for w in range(1, weeks + 1)])
    return squares.select("side", "x", "y", "square", F.inline(lengths))


def _chance_scores(totals: pd.DataFrame, per_week: list[int], n: int):
    """The best score of any window when the weeks are dealt out to the events at random, for each draw."""
    cells = totals[["cell_x", "cell_y"]].to_numpy(np.int64)
    held = totals["n"].to_numpy(np.int64)
    place = {tuple(c): i for i, c in enumerate(cells.tolist())}
    rows, columns = [], []
    centres: dict = {}
    for side in SIDES:
        r = side // 2
        for (x, y), i in place.items():
            for dx in range(-r, r + 1):
                for dy in range(-r, r + 1):
                    rows.append(centres.setdefault((side, x + dx, y + dy), len(centres)))
                    columns.append(i)
    order = np.argsort(rows, kind="stable")
    members = np.array(columns)[order]
    first = np.searchsorted(np.array(rows)[order], np.arange(len(centres)))
    square = np.add.reduceat(held[members], first)
    in_weeks = np.cumsum(per_week)

    def run(draws: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in draws:
            best = []
            for draw in batch["id"]:
                rng = np.random.default_rng([11, int(draw)])
                left, recent, top = held.copy(), np.zeros_like(held), 0.0
                for week, wanted in enumerate(per_week):
                    if left.sum() < _MANY:
                        drawn = rng.multivariate_hypergeometric(left, wanted, method="marginals")
                    else:
                        drawn = np.minimum(rng.multinomial(wanted, left / left.sum()), left)
                    left, recent = left - drawn, recent + drawn
                    c, e = np.add.reduceat(recent[members], first), square * in_weeks[week] / n
                    more = c > e
                    c, e = c[more].astype(float), e[more]
                    rest = np.where(c < n, (n - c) * np.log(np.maximum(n - c, 1) / (n - e).clip(1e-300)), 0.0)
                    top = max(top, (c * np.log(c / e) + rest).max(initial=0.0))
                best.append(top)
            yield pd.DataFrame({"best": best})

    return run


def emerging_clusters(events: DataFrame, day: str = "day", weeks: int = 8, k: int = 10, draws: int = 999) -> DataFrame:
    """Squares of cells with more events in the latest weeks than their own history and the rest explain.

    ``events`` has ``cell_x``, ``cell_y`` and ``day``.  Windows are squares of 1, 3, 5 or 7 cells a side around any
    cell, during the last 1 to ``weeks`` weeks.  The best ``k`` that share no cell are returned: ``rank``, ``cell_x``,
    ``cell_y``, ``side``, ``weeks``, ``crashes``, ``expected``, ``score`` and ``p_value``, the share of ``draws`` random
    deals of the dates in which some window scores as much.

    Events are counted per cell and week first.  From then on the work depends on the map, not on the number of
    events; the cells' totals, which every random deal needs, are sent to the tasks.
    """
    latest = events.select(F.max(day)).scalar()
    week = F.least(F.floor(F.datediff(latest, F.col(day)) / 7) + 1, F.lit(weeks + 1)).cast("int")
    cells = events.groupBy("cell_x", "cell_y", week.alias("week")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    per_week = {r["week"]: r["n"] for r in cells.groupBy("week").agg(F.sum("n").alias("n")).collect()}
    n = sum(per_week.values())
    latest_weeks = [per_week.get(w, 0) for w in range(1, weeks + 1)]
    in_weeks = F.array(*[F.lit(int(x)) for x in np.cumsum(latest_weeks)])
    expected = F.col("square") * F.get(in_weeks, F.col("weeks") - 1) / F.lit(max(n, 1))
    scored = _windows(cells, weeks).withColumn("expected", expected)
    scored = scored.withColumn("score", _score(F.col("crashes"), F.col("expected"), n)).where(F.col("score").isNotNull()).checkpoint()
    found, open_windows = [], scored
    while len(found) < k:
        best = open_windows.orderBy(F.desc("score"), "side", "weeks", "x", "y").limit(1).collect()
        if not best:
            break
        found.append(best[0])
        reach = F.floor(F.col("side") / 2) + best[0]["side"] // 2
        open_windows = open_windows.where((F.abs(F.col("x") - best[0]["x"]) > reach) | (F.abs(F.col("y") - best[0]["y"]) > reach))
    spark = events.sparkSession
    rows = [(i + 1, r["x"], r["y"], r["side"], r["weeks"], r["crashes"], r["expected"], r["score"]) for i, r in enumerate(found)]
    table = spark.createDataFrame(rows, "rank int, cell_x bigint, cell_y bigint, side int, weeks int, crashes bigint, expected double, score double")
    if not found:
        return table.withColumn("p_value", F.lit(None).cast("double"))
    totals = cells.groupBy("cell_x", "cell_y").agg(F.sum("n").alias("n")).orderBy("cell_x", "cell_y").toPandas()
    chance = spark.range(draws).repartition(64).mapInPandas(_chance_scores(totals, latest_weeks, n), "best double").checkpoint()
    reached = [F.avg((F.col("best") >= r["score"] - 1e-9).cast("double")).alias(str(i + 1)) for i, r in enumerate(found)]
    shares = F.array(*[F.lit(float(x)) for x in chance.agg(*reached).first()])
    return table.withColumn("p_value", F.get(shares, F.col("rank") - 1))
