"""Stored tables whose contents are replaced while others read them.

Each version of a table is written to a folder of its own, ``<table>/version-<n>``, and counts
once a marker beside its rows says that it is complete.  Readers take the newest complete
version, so a write that fails or is stopped at any point leaves the table as it was, and the
next one simply writes a further version.  One writer at a time is assumed.  Older versions
stay, for readers that still use them, until you delete them.

A plain Parquet folder is a table too: it is what is read until a first version is complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashgrid.session import table_exists

_DONE = "_COMPLETE"
_PREFIX = "version-"


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none when it does not exist."""
    at = _path(spark, path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(at):
        return []
    return sorted(f.getPath().getName() for f in files.listStatus(at) if f.isDirectory())


def stored_bytes(spark: SparkSession, path: str) -> int:
    at = _path(spark, path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(at).getLength()


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions, oldest first."""
    files = _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
    made = [f"{path}/{name}" for name in folders(spark, path) if name.startswith(_PREFIX)]
    return [folder for folder in made if files.exists(_path(spark, f"{folder}/{_DONE}"))]


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder with the rows that readers see now."""
    return (complete_versions(spark, path) or [path])[-1]


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether there is a table to read at ``path``."""
    return table_exists(spark, current_folder(spark, path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's newest complete version."""
    return spark.read.parquet(current_folder(spark, path))


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill the folder of a new version, then make it the current one."""
    taken = [int(name[len(_PREFIX):]) for name in folders(spark, path) if name.startswith(_PREFIX)]
    folder = f"{path}/{_PREFIX}{max(taken, default=0) + 1:09d}"
    write(folder)
    marker = _path(spark, f"{folder}/{_DONE}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker).close()
