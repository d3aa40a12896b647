"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  Its result is written as
Parquet and read again as the next stage's documents.  All stages but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.llm.fertility import keep_fluent
from crashgrid.llm.packing import pack_documents
from crashgrid.llm.queries import vocabulary
from crashgrid.llm.resampling import resample
from crashgrid.llm.secrets import mask_secrets
from crashgrid.llm.simhash import keep_one_of_each
from crashgrid.session import checkpoint_root, warehouse_for


def _as_given(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])


def draw_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents drawn for their likeness to those labelled good."""
    checkpoint_root(spark)
    return _as_given(resample(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))), docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or tokenize unlike their language."""
    return keep_fluent(docs, vocabulary("piece_bpe_32k.model"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _as_given(keep_one_of_each(docs, shingle=3, radius=2), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training sequences, one row per piece."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", draw_by_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, under the session's shared checkpoint folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    target = warehouse_for(spark, "corpus", sf_dir, fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
