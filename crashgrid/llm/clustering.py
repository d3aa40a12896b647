"""Cluster integer vectors around centroids, exactly.

The dot product of every vector with every centroid is kept from round to round.  When a
centroid moves, only the components that changed are multiplied again and added to it, so
later rounds, in which little moves, cost little.  All sums are whole numbers: the result is
the same on any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crashgrid.session import checkpoint_root

#: Components stay below this, so that squared distances of vectors fit in 64 bits.
_LIMIT = 2.0**27

#: After so many rounds the state is written, so that a lost part of it is soon made again.
_WRITTEN_EVERY = 4


def whole_components(vector: str, size: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector that takes no part."""
    x = F.transform(F.col(vector), lambda c: c.cast("double") * scale)
    good = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LIMIT))
    return F.when((F.size(vector) == size) & good, F.transform(x, lambda c: F.floor(c).cast("int")))


def _moved(products: Column, vector: Column, old: np.ndarray, new: np.ndarray) -> Column:
    """The state after the centroids moved: dot products, nearest centroid, squared distance."""
    changes = [(np.flatnonzero(step), step[step != 0]) for step in new - old]
    lengths = (new * new).sum(1)

    @arrow_udf("struct<products:array<long>,cluster:int,distance:long>")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for held, vectors in batches:
            rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), new.shape[1]).astype(np.int64)
            dots = held.flatten().to_numpy(zero_copy_only=False).reshape(len(held), len(new)).copy()
            for k, (at, by) in enumerate(changes):
                if len(at):
                    dots[:, k] += rows[:, at] @ by
            far = lengths - 2 * dots
            nearest = far.argmin(1)  # the smaller number among equals
            distance = far[np.arange(len(rows)), nearest] + (rows * rows).sum(1)
            offsets = pa.array(np.arange(len(rows) + 1) * len(new), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(offsets, pa.array(dots.ravel())), pa.array(nearest, pa.int32()), pa.array(distance)],
                ["products", "cluster", "distance"])

    return run(products, vector)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors averaged and rounded down; one without vectors stays."""
    total = [F.sum(F.get("vector", F.lit(i)).cast("bigint")) for i in range(centroids.shape[1])]
    new = centroids.copy()
    for cluster, n, *sums in state.groupBy("state.cluster").agg(F.count("*"), *total).collect():
        new[cluster] = [s // n for s in sums]
    return new


def cluster_vectors(df: DataFrame, k: int = 8, rounds: int = 10, key: str = "vec_id", vector: str = "embedding", size: int = 64,
                    scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign vectors to ``k`` centroids: ``key``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid``.

    Components become whole numbers, ``floor(scale * x)``.  The first centroids are the vectors whose
    key hashes lowest with ``seed``; each of ``rounds`` rounds assigns every vector to the nearest
    centroid by squared distance (ties: the smaller number) and moves the centroids to the means,
    rounded down.  Then vectors are assigned once more.  Rounds after the centroids came to rest would
    change nothing and are left out.

    Vectors that are null, have another number of components than ``size``, hold a null or non-finite
    one, or one of 2^27 or more after scaling take no part.  With fewer than ``k`` vectors, each starts a
    centroid.  Repeated rows count each; rows without a key start a centroid only when others run out.
    """
    checkpoint_root(df.sparkSession)
    given = df.select(F.col(key).alias("key"), whole_components(vector, size, scale).alias("vector")).where(F.col("vector").isNotNull())
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = given.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    if not first:
        return given.select(F.col("key").alias(key), *[F.lit(0).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"))], F.col("vector").cast("array<bigint>").alias("centroid"))
    centroids = np.array([r[0] for r in first], np.int64)
    none = F.array_repeat(F.lit(0).cast("bigint"), len(centroids))
    state = given.withColumn("state", _moved(none, F.col("vector"), np.zeros_like(centroids), centroids)).persist(StorageLevel.MEMORY_AND_DISK)
    for done in range(1, rounds + 1):
        new = _means(state, centroids)
        if (new == centroids).all():
            break
        later = state.withColumn("state", _moved(F.col("state.products"), F.col("vector"), centroids, new))
        later = later.checkpoint() if done % _WRITTEN_EVERY == 0 else later.persist(StorageLevel.MEMORY_AND_DISK)
        later.count()
        state.unpersist()
        state, centroids = later, new
    found = state.select("key", "state.cluster", "state.distance").checkpoint()
    state.unpersist()
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    own = F.array(*[F.lit(inertia.get(c, 0)).cast("bigint") for c in range(len(centroids))])
    places = F.array(*[F.array(*[F.lit(int(x)).cast("bigint") for x in c]) for c in centroids])
    return found.select(
        F.col("key").alias(key), "cluster", "distance", F.get(own, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), F.get(places, F.col("cluster")).alias("centroid"))
