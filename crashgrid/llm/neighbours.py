"""Approximate nearest neighbours by cosine, with learned partitions.

A bounded sample of the vectors is joined into a neighbour graph, the graph is halved
again and again into parts of equal size that cut few links, and a small classifier
learns to tell the parts from the vectors.  It sends every vector to its most probable
part and every query to several, as many as held-out sample vectors need to find their
neighbours.  Whatever is routed together is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crashgrid.session import checkpoint_root

#: Vectors that the graph and the classifier are fitted on, at most.
SAMPLE = 8_192

#: Vectors and queries that one task compares.
BLOCK, QUERY_BLOCK = 16_384, 2_048


def usable(vector: str) -> Column:
    """Whether a vector has a direction: neither null nor zero, and all components are finite."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as rows of doubles."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1) if len(flat) else np.zeros((0, 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _graph(rows: np.ndarray, neighbours: int) -> np.ndarray:
    """Each row's nearest other rows."""
    near = np.empty((len(rows), neighbours), np.int64)
    for a in range(0, len(rows), 1024):
        like = rows[a : a + 1024] @ rows.T
        like[np.arange(len(like)), a + np.arange(len(like))] = -2
        near[a : a + 1024] = np.argpartition(-like, neighbours - 1, axis=1)[:, :neighbours]
    return near


def balanced_parts(near: np.ndarray, halvings: int, rng: np.random.Generator) -> np.ndarray:
    """Halve the graph ``halvings`` times at the median of a value smoothed along its links."""
    part = np.zeros(len(near), np.int64)
    for _ in range(halvings):
        same = part[near] == part[:, None]
        value = rng.standard_normal(len(near))
        for _ in range(40):
            value = value + (value[near] * same).sum(1) / np.maximum(same.sum(1), 1)
            value -= (np.bincount(part, value) / np.bincount(part))[part]
            value /= np.abs(value).max() + 1e-12
        order = np.lexsort((value, part))
        size = np.bincount(part)
        place = np.empty(len(near), np.int64)
        place[order] = np.arange(len(near)) - np.repeat(np.cumsum(size) - size, size)
        part = 2 * part + (place >= size[part] // 2)
    return part


@dataclass(frozen=True)
class Router:
    """Tells which parts a vector's neighbours are probably in."""

    weights: np.ndarray
    probes: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.hstack([_unit(rows), np.ones((len(rows), 1))]) @ self.weights


def fit_router(sample: np.ndarray, parts: int, recall: float = 0.97, seed: int = 5) -> Router:
    """Partition the sample's graph, learn the parts, and measure how many a query must probe.

    ``parts`` is a power of two.  The number of probes is the least at which the
    held-out sample vectors of every part find ``recall`` of their five nearest.
    """
    rows, rng = _unit(sample), np.random.default_rng(seed)
    if parts < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    near = _graph(rows, 10)
    part = balanced_parts(near, parts.bit_length() - 1, rng)
    wanted = np.eye(parts)[part] + np.eye(parts)[part[near]].mean(1)  # its own part and where its neighbours are
    wanted /= wanted.sum(1, keepdims=True)
    held = rng.random(len(rows)) < 0.2
    x, y = np.hstack([rows, np.ones((len(rows), 1))])[~held], wanted[~held]
    weights, first, second = (np.zeros((x.shape[1], parts)) for _ in range(3))
    for step in range(1, 301):
        logits = x @ weights
        chance = np.exp(logits - logits.max(1, keepdims=True))
        slope = x.T @ (chance / chance.sum(1, keepdims=True) - y) / len(x)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights - 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    router = Router(weights, parts)
    scores = router.scores(rows)
    order, home = np.argsort(-scores, axis=1), scores.argmax(1)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(parts)[None, :], 1)
    closest = _graph(rows, 5)[held]
    needed = np.take_along_axis(rank[held], home[closest], 1)
    probes = [np.quantile(needed[home[held] == p], recall, method="higher") for p in set(home[held])]
    return Router(weights, int(max(probes, default=parts - 1)) + 1)


def _routes(vector: str, router: Router) -> Column:
    """All parts, most probable first.  Vectors of another size than the router's have a part for each size, below 0."""
    size = len(router.weights) - 1

    @arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch))
            known = pa.array(sizes == size)
            order = iter(np.argsort(-router.scores(_matrix(batch.filter(known))), axis=1, kind="stable") if known.true_count else ())
            yield pa.array([next(order) if n == size else [-n] for n in sizes.tolist()], pa.list_(pa.int32()))

    return run(F.col(vector))


def _nearest_in_block(k: int):
    """The k nearest vectors of one block for each of its queries."""

    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        ids, order = np.unique(items["id"].to_numpy(), return_index=True)
        if queries.num_rows and len(ids):
            rows = _matrix(items["vector"])[order]
            # Of equal vectors only the smallest ids can be among the nearest.
            _, copy_of = np.unique(rows, axis=0, return_inverse=True)
            by_copy = np.argsort(copy_of, kind="stable")
            size = np.bincount(copy_of)
            place = np.empty(len(ids), np.int64)
            place[by_copy] = np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size)
            ids, rows = ids[place <= k], rows[place <= k]
            lengths, units = np.linalg.norm(rows, axis=1), _unit(rows)
            asked, whole = queries["id"].to_numpy(), _matrix(queries["vector"])
            for q, own in zip(asked, whole):
                like = units @ (own / np.linalg.norm(own))
                like[ids == q] = -2
                close = np.flatnonzero(like >= max(-1.5, np.partition(like, -min(k, len(like)))[-min(k, len(like))] - 1e-9))
                exact = (rows[close] * own).sum(1) / (lengths[close] * np.linalg.norm(own))
                best = np.lexsort((ids[close], -exact))[:k]
                out[0] += [q] * len(best)
                out[1] += ids[close][best].tolist()
                out[2] += exact[best].tolist()
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], ["query_id", "id", "score"])

    return run


def nearest_neighbours(queries: DataFrame, items: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5,
                       recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest items found for each query: ``query_id``, ``rank`` (from 1), ``key``, ``score``.

    The score is the cosine in double precision; ties go to the smaller key, and an item
    with the query's key is left out.  All items are indexed; only the router is fitted on
    at most ``SAMPLE`` of them.  The number of parts grows with the root of the number of items,
    up to one for every 64 of the sample.  Vectors without a direction take no part.  Only vectors of
    equal size are compared; those of a rare size form a part of their own.  With fewer than
    ``k`` other items, all are returned.  Repeated items count once.
    """
    checkpoint_root(items.sparkSession)
    good = items.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    sample = good.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"]
    if not len(sample):
        return good.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(key), F.lit(0.0).alias("score")).limit(0)
    sizes = np.bincount([len(v) for v in sample])
    rows = np.array([v.as_py() for v in sample if len(v) == sizes.argmax()], np.float64)
    n = good.count()
    parts = 1 << max(0, min(int(np.log2(max(1, len(rows) / 64))), max(1, round(np.log2(n**0.5 / 8)))))
    router = fit_router(rows, parts, recall)

    placed = good.select("id", "vector", F.get(_routes("vector", router), F.lit(0)).alias("part")).checkpoint()
    counts = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    asked = queries.where(usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    n_asked = asked.count()
    blocks = F.create_map(*[F.lit(x) for p, held in counts.items() for x in (p, -(-held // BLOCK))])
    blocks_of = lambda part: F.try_element_at(blocks, part)
    query_blocks = max(1, -(-n_asked // QUERY_BLOCK))
    # Parts with hardly any vectors are always searched, so that a query never misses its full number.
    few = [p for p in range(parts) if 0 < counts.get(p, 0) <= k]
    large = F.filter("routes", lambda p: F.get(F.array(*[F.lit(counts.get(p, 0) > k) for p in range(parts)]), p))
    searched = F.when(F.get("routes", F.lit(0)) < 0, F.col("routes")).otherwise(
        F.concat(F.slice(large, 1, router.probes), F.array(*[F.lit(p) for p in few]).cast("array<int>")))
    salt = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    routed = (
        asked.select("id", "vector", _routes("vector", router).alias("routes"))
        .select("id", "vector", salt(F.lit(query_blocks)).alias("query_block"), F.explode(searched).alias("part"))
        .select("*", F.explode(F.sequence(F.lit(0), blocks_of(F.col("part")) - 1)).alias("block"))
    )
    dealt = placed.select("*", salt(blocks_of(F.col("part"))).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    by = ["part", "block", "query_block"]
    found = routed.groupBy(*by).cogroup(dealt.groupBy(*by)).applyInArrow(_nearest_in_block(k), "query_id long, id long, score double")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")
