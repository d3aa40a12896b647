"""Shared inputs of the jobs: raw table paths, the area index and the
published tables of one data folder.

Publishing lands both feeds and writes ``datatable``; jobs that only read
the published table reuse the tables this process already published for the
same inputs instead of landing the exports again.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid import settings
from crashgrid.functions.parsing import float_or_zero
from crashgrid.operators.spatial import AreaIndex
from crashgrid.plans.landing import type_crash_lines
from crashgrid.plans.pipeline import Published, publish
from crashgrid.session import checkpoint_root, input_signature, warehouse_for
from crashgrid.sources.readers import read_areas, read_crash_export, read_violation_pages
from crashgrid.sources.sinks import last_per_key, write_by_month
from crashgrid.sources.versions import is_stored, read_table

RAW_TABLES = ("crash_reports", "violation_pages", "community_areas")

_lock = threading.RLock()
_published: dict[tuple, Published] = {}
_indexes: dict[tuple, AreaIndex] = {}


def raw_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def crash_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_crash_export(spark, raw_path(data_dir, "crash_reports"))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_violation_pages(spark, raw_path(data_dir, "violation_pages"))


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_areas(spark, raw_path(data_dir, "community_areas"))


def area_index(spark: SparkSession, data_dir: str) -> AreaIndex:
    key = (id(spark), input_signature(spark, data_dir, "community_areas"))
    with _lock:
        index = _indexes.get(key)
        if index is None:
            index = AreaIndex(areas(spark, data_dir))
            _indexes[key] = index
        return index


def fresh_warehouse(spark: SparkSession, job: str, data_dir: str) -> str:
    """A folder no earlier run used, for jobs whose result depends on starting empty."""
    return warehouse_for(spark, job, data_dir, fresh=True)


def published(spark: SparkSession, data_dir: str, start=settings.DEFAULT_CUTOFF) -> Published:
    """The tables of one publishing run over ``data_dir``, publishing if needed."""
    key = (checkpoint_root(spark), input_signature(spark, data_dir, *RAW_TABLES), str(start))
    with _lock:
        done = _published.get(key)
        if done is not None and is_stored(spark, done.datatable):
            return done
        target = fresh_warehouse(spark, "publish", data_dir)
        index = area_index(spark, data_dir)
        done = publish_with_index(spark, data_dir, target, index, start)
        _published[key] = done
        return done


def remember(spark: SparkSession, data_dir: str, done: Published, start=settings.DEFAULT_CUTOFF) -> None:
    """Record a completed publication so later jobs over the same inputs reuse it."""
    key = (checkpoint_root(spark), input_signature(spark, data_dir, *RAW_TABLES), str(start))
    with _lock:
        _published[key] = done


def publish_with_index(spark, data_dir, warehouse, index, start=settings.DEFAULT_CUTOFF) -> Published:
    """Publish the raw tables of ``data_dir`` into ``warehouse`` with a prebuilt area index."""
    return publish(
        spark,
        raw_path(data_dir, "crash_reports"),
        raw_path(data_dir, "violation_pages"),
        raw_path(data_dir, "community_areas"),
        warehouse,
        start,
        index=index,
    )


def datatable(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, published(spark, data_dir).datatable)


def landed_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, published(spark, data_dir).crashes)


def landed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, published(spark, data_dir).violations)


def current_crashes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per crash record, its last delivered line: id, ``src_pos``, ``CRASH_DATE`` and ``columns``."""
    typed = type_crash_lines(crash_lines(spark, data_dir).select(
        *dict.fromkeys(["CRASH_RECORD_ID", "src_pos", "CRASH_DATE", *columns])))
    return last_per_key(typed, ["CRASH_RECORD_ID"], ["src_pos"])


def located(df: DataFrame, lon: str, lat: str, *keep) -> DataFrame:
    """``keep`` with the position as ``lon, lat``, both NULL where either is missing or 0.

    The position is unpacked from an array, so that filters and joins on it do not read the texts again each time.
    """
    at = F.array(F.struct(float_or_zero(lon).alias("lon"), float_or_zero(lat).alias("lat")))
    return df.select(*keep, F.inline_outer(F.filter(at, lambda p: (p["lon"] != 0) & (p["lat"] != 0))))


def crashes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed crashes laid out by month, written when first asked for."""
    landed = published(spark, data_dir).crashes
    path = f"{landed}_by_month"
    with _lock:
        if not is_stored(spark, path):
            write_by_month(read_table(spark, landed), path, "CRASH_DATE")
    return read_table(spark, path)


__all__ = [
    "publish", "published", "datatable", "landed_crashes", "landed_violations",
    "crash_lines", "pages", "areas", "area_index", "fresh_warehouse", "raw_path",
]
