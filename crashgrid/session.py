"""Where jobs keep their tables.

Landing tables, quarantines and the published table are written under the
shared folder the cluster names in ``spark.checkpoint.dir``; that folder is
visible to every executor and survives the loss of any one of them.  The
library never invents a machine-local folder: when the setting is missing it
raises and asks the caller to set it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, as configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            # Configured after the context started: point the context at the
            # same folder so DataFrame.checkpoint() writes there too.
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by the "
            "cluster, e.g. spark.sparkContext.setCheckpointDir(<shared path>)"
        )
    return root.rstrip("/")


def warehouse_for(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder for tables derived from ``parts`` under the checkpoint root.

    The same ``parts`` give the same folder, so a job that is run again finds
    what it wrote before.  ``fresh`` gives a folder no earlier call has used.
    """
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    name = f"{digest}-{uuid.uuid4().hex[:12]}" if fresh else digest
    return f"{checkpoint_root(spark)}/crashgrid/{name}"


def input_signature(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Identify the inputs by path, number of files, size and modification time, on any file system Spark reads."""
    parts = [data_dir]
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        held = files.getContentSummary(path)
        parts.append(f"{table}:{held.getFileCount()}:{held.getLength()}:{files.getFileStatus(path).getModificationTime()}")
    return "|".join(parts)


def table_exists(spark: SparkSession, path: str) -> bool:
    """False when nothing is stored at ``path``, or a folder without Parquet files.

    Any other failure to read the table is raised: a table that cannot be read
    must not be taken for a missing one and written anew.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
