"""Running a stream to completion and reading per-batch tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.session import table_exists


def feed(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming read of a delivery folder of Parquet files, oldest files first."""
    schema = spark.read.parquet(source_dir).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                        name: str | None = None) -> None:
    """Process everything delivered so far, batch by batch, then stop.

    Progress is kept under ``checkpoint``; running again resumes after the
    last committed batch.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write a batch's rows to its own folder, replacing an earlier attempt,
    optionally laid out in sub-folders by ``partition_by``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """All committed batch folders of a table (optionally only earlier batches)."""
    if not table_exists(spark, table):
        return None
    df = spark.read.parquet(table)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def drop_stored_keys(batch: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not in ``stored``.

    The stored keys are first cut down to those the batch holds, so the rows
    of the batch are only matched against a table no larger than themselves.
    """
    if stored is None:
        return batch
    seen = stored.select(key).join(batch.select(key).distinct(), key, "left_semi").distinct()
    return batch.join(seen, key, "left_anti")
