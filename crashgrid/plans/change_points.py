"""Divide a series of counts into periods of a steady level."""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def period_starts(values: np.ndarray, shortest: int, weight: int) -> list[int]:
    """Where the periods of the cheapest division begin.

    A division costs the absolute differences between entries and their period's median, and for each
    period after the first ``weight`` times the mean absolute difference from the median of all, rounded
    up.  Periods have at least ``shortest`` entries; a series shorter than two of them is one period.  Of
    equally cheap divisions the one with the fewest periods counts, then the one whose first differing
    period starts earliest.

    A period's cost is the least sum of differences from any one level, and the levels to try are the
    values themselves.  So for each level one running minimum over the later starts is enough.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    levels = np.unique(values)
    penalty = -(-weight * int(np.abs(values - np.sort(values)[(n - 1) // 2]).sum()) // n)
    # Costs are scaled so that the number of periods decides between equal ones.
    scale = n + 1
    rest = np.zeros(n + 1, np.int64)
    following = np.full(n + 1, n)
    # Differences of the entries from here on, for each level; kept for as many entries as a period needs.
    beyond = np.zeros(len(levels), np.int64)
    ahead = deque([beyond])
    least, start = np.full(len(levels), np.iinfo(np.int64).max // 2), np.full(len(levels), n)
    for i in range(n - 1, -1, -1):
        beyond = beyond + np.abs(values[i] - levels) * scale
        ahead.append(beyond)
        if n - i < shortest:
            continue
        j = i + shortest
        if j == n or n - j >= shortest:
            then = (0 if j == n else rest[j] + penalty * scale + 1) - ahead[0]
            better = then <= least
            least, start = np.where(better, then, least), np.where(better, j, start)
        ahead.popleft()
        total = beyond + least
        rest[i] = total.min()
        following[i] = start[total == rest[i]].min()
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def steady_periods(series: DataFrame, key: str, day: str, value: str, shortest: int = 28, weight: int = 10) -> DataFrame:
    """Divide each key's series into periods; see :func:`period_starts`.

    ``series`` has one row per ``key`` and ``day``, so one task holds at most as many rows of a key as there
    are days.  One row per period: ``key``, ``period`` (from 1), ``first_day``, ``last_day``, ``days`` (its
    entries) and ``usual_count`` (their median).
    """

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(day, ignore_index=True)
        counts = rows[value].to_numpy(np.int64)
        starts = period_starts(counts, shortest, weight)
        bounds = list(zip(starts, [*starts[1:], len(rows)]))
        return pd.DataFrame({
            key: rows[key].iloc[0], "period": range(1, len(starts) + 1), "first_day": [rows[day].iloc[a] for a, _ in bounds],
            "last_day": [rows[day].iloc[b - 1] for _, b in bounds], "days": [b - a for a, b in bounds],
            "usual_count": [float(np.median(counts[a:b])) for a, b in bounds]})

    of_key = dict(series.dtypes)[key]
    schema = f"`{key}` {of_key}, period int, first_day date, last_day date, days int, usual_count double"
    return series.select(key, day, value).groupBy(key).applyInPandas(divide, schema)
