"""Choose the documents that look most like a target collection, by importance resampling.

Two models give the probability of a document's hashed words and word pairs: one of
the target texts, one of the raw collection.  Documents are drawn without replacement in
proportion to the ratio of the two: each log ratio gets Gumbel noise, and the largest
sums win.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crashgrid.llm.words import number_words, sums, text_slices

#: Words and pairs share this many buckets, which bounds the models at any size of input.
BUCKETS = 1 << 16

_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and pairs, text after text, and each text's bounds."""
    words, codes, bounds = number_words(texts, lambda t: t.encode("utf-8", "replace").split())
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))[codes]
    pairs = hashes.copy()
    pairs[1:] = (hashes[:-1] * _PAIR) ^ hashes[1:]
    pairs[bounds[:-1][np.diff(bounds) > 0]] = hashes[bounds[:-1][np.diff(bounds) > 0]]  # the first word has no pair
    both = np.stack([hashes, pairs], 1).ravel() >> np.uint64(40)
    return (both % np.uint64(BUCKETS)).astype(np.int64), 2 * bounds


@dataclass(frozen=True)
class Ratio:
    """The log of target over raw probability for each bucket."""

    logs: np.ndarray

    def weight(self, text: Column | str) -> Column:
        """The mean log ratio over a text's words and pairs; 0 for null, empty and blank texts."""
        logs = self.logs

        @arrow_udf("double")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in text_slices(batch):
                    buckets, bounds = _buckets(texts)
                    yield pa.array(sums(logs[buckets], bounds) / np.maximum(np.diff(bounds), 1), pa.float64())

        # Filters on the weight must not move below it: they would weigh every text again.
        return run.asNondeterministic()(text)


def _labelled(labels: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """Keys of the target documents among ``most`` labelled rows, chosen by a hash of the key; a fifth is ``held_out``."""
    chosen = labels.where(F.col(key).isNotNull()).select(key, label).orderBy(F.xxhash64(key), key).limit(most)
    held_out = F.pmod(F.xxhash64(F.lit("fold"), key), F.lit(5)) == 0
    return chosen.where(F.col(label) == 1).select(F.col(key).alias("__key"), held_out.alias("held_out")).distinct()


def fit_ratio(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
              max_labels: int = 20_000, smoothing: float = 1.0) -> Ratio:
    """Count both models in one pass over ``df``.

    The raw model counts every document.  The target model counts those whose ``label`` is
    1 among ``max_labels`` rows of ``labels``, chosen by a hash of their key, but for a
    fifth that is held out to measure what good documents weigh.
    """
    target = _labelled(labels, key, label, max_labels).where("not held_out")
    marked = df.join(F.broadcast(target), df[key] == F.col("__key"), "left").select(F.col(text).alias("text"), F.col("__key").isNotNull().alias("target"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, wanted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            chosen, at = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool), 0
            for texts in text_slices(batch.column(0)):
                buckets, bounds = _buckets(texts)
                raw += np.bincount(buckets, minlength=BUCKETS)
                own = np.repeat(chosen[at : at + len(texts)], np.diff(bounds))
                wanted += np.bincount(buckets[own], minlength=BUCKETS)
                at += len(texts)
        some = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(raw[some]), pa.array(wanted[some])], ["bucket", "raw", "target"])

    rows = marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n, m in rows:
        raw[bucket], wanted[bucket] = n, m
    if not wanted.any():
        return Ratio(np.zeros(BUCKETS))
    share = lambda n: np.log((n + smoothing) / (n.sum() + smoothing * BUCKETS))
    return Ratio(share(wanted) - share(raw))


def _noisy(weight: Column, key: str, excerpt: float, seed: int) -> Column:
    """The log weight of ``excerpt`` words and pairs, plus Gumbel noise drawn from a hash of the key."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return weight * excerpt - F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, enough: int = 10_000) -> float:
    """The k-th largest number in the one column of ``values``, found by narrowing ranges.

    Only counts per range reach the driver, and at last the distinct numbers of a range that
    holds at most ``enough`` rows or one number.
    """
    (name,) = values.columns
    v = F.col(name)
    while True:
        low, high, n = values.select(F.min(v), F.max(v), F.count(v)).first()
        if n <= enough or low == high:
            seen = 0
            for value, count in values.groupBy(v).count().orderBy(v.desc()).collect():
                seen += count
                if seen >= k:
                    return value
            return low
        width = (high - low) / 1000
        place = F.least(F.floor((v - low) / width), F.lit(999))
        seen = 0
        for part, count in values.groupBy(place.alias("part")).count().orderBy(F.desc("part")).collect():
            if seen + count >= k:
                break
            seen += count
        values, k = values.where(place == part), k - seen


def resample(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
             max_labels: int = 20_000, missed: float = 0.002, excerpt: float = 1_000, seed: int = 11,
             size: int | None = None) -> DataFrame:
    """Draw the sample: the chosen rows of ``df`` with their ``weight``.

    Weights are those of an excerpt of equal length from every document, so that long texts
    have no advantage; the shorter the excerpt, the more the draw is left to chance.  ``size`` rows
    are drawn.  Without it, the sample is as large as the number of documents that weigh at
    least as much as all but a share ``missed`` of the held-out target documents, and all stay
    when there are no such documents.  Rows
    with the same key draw the same noise; ties at the limit all stay.  Without target
    labels nothing tells documents apart, and all stay.  An input column named ``weight``
    is replaced.
    """
    ratio = fit_ratio(df, labels, key, text, label, max_labels)
    weighed = df.drop("weight").withColumn("weight", ratio.weight(F.col(text)))
    if not ratio.logs.any():
        return weighed
    known = weighed.select(F.col(key).alias("__key"), "weight", _noisy(F.col("weight"), key, excerpt, seed).alias("noisy")).checkpoint()
    if size is not None:
        return weighed.where(_noisy(F.col("weight"), key, excerpt, seed) >= kth_largest(known.select("noisy"), size))
    target = _labelled(labels, key, label, max_labels).where("held_out")
    lowest = known.join(F.broadcast(target), "__key").select(F.percentile_approx("weight", missed, 10_000)).first()[0]
    if lowest is None:
        return weighed
    size = known.where(F.col("weight") >= lowest).count()
    limit = kth_largest(known.select("noisy"), size)
    return weighed.where(_noisy(F.col("weight"), key, excerpt, seed) >= limit)
