"""Draw the documents that resemble a target collection, by hashed word sequences.

Every run of one to three words falls into a bucket by its CRC-32.  How much likelier a
bucket is in the target than in the raw collection is its gain, a document weighs the sum
of its gains, and Gumbel noise on the weights turns the largest scores into a weighted
sample without replacement.

Words repeat, so a slice of text holds each distinct sequence once.  Sequences of equal
length form a matrix of bytes, and all their checksums advance together, one column at a
time; the buckets are then scattered back to where the sequences stand.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crashgrid.llm.words import number_words, sums, text_slices
from crashgrid.session import checkpoint_root

#: Rows of a matrix that are checked together, which bounds its memory.
_ROWS = 1 << 17

#: Matrices with more columns than this have hardly any rows; their rows are checked one by one.
_WIDEST = 256

_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _crc_table() -> np.ndarray:
    """What each byte does to a CRC-32, by the reversed polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _crc_table()


def checksums(line: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of each ``line[start : start + size]``, as unsigned numbers."""
    out = np.zeros(len(starts), np.uint32)
    order = np.argsort(sizes, kind="stable")
    lengths, first = np.unique(sizes[order], return_index=True)
    data = np.frombuffer(line, np.uint8)
    for length, group in zip(lengths.tolist(), np.split(order, first[1:])):
        if length > _WIDEST:
            out[group] = [zlib.crc32(line[s : s + length]) for s in starts[group].tolist()]
        elif length:
            windows = np.lib.stride_tricks.sliding_window_view(data, length)
            for a in range(0, len(group), _ROWS):
                rows = group[a : a + _ROWS]
                crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
                for column in np.ascontiguousarray(windows[starts[rows]].T):
                    crc = _TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
                out[rows] = ~crc
    return out


def feature_buckets(texts: list[str], longest: int, buckets: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each number of words up to ``longest``: the places where such a run begins, and its
    bucket there.  Then the place of each text's first word (one more at the end)."""
    words, codes, bounds = number_words(texts, lambda t: t.encode("utf-8", "replace").translate(_SPACED).split())
    if not len(codes):
        return [(codes, codes)] * longest, bounds
    line = b" ".join(map(words.__getitem__, codes.tolist()))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))[codes] + 1)
    starts = np.concatenate([[0], ends[:-1]])
    # How many words follow in the same text, the word itself included.
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
    found, run = [], np.zeros(len(codes), np.int64)
    for n in range(1, longest + 1):
        places = np.flatnonzero(left >= n)
        # A run is the run one word shorter and its last word, both as numbers.
        known, distinct = pd.factorize(run[places] * len(words) + codes[places + n - 1])
        run[places] = known
        where = np.empty(len(distinct), np.int64)
        where[known] = places
        crc = checksums(line, starts[where], ends[where + n - 1] - 1 - starts[where])
        found.append((places, (crc % np.uint32(buckets)).astype(np.int64)[known]))
    return found, bounds


def _bucket_counts(df: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.  One row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                for _, bucket in feature_buckets(texts, longest, buckets)[0]:
                    total += np.bincount(bucket, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in df.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(df: DataFrame, target: DataFrame, text: str = "text", longest: int = 3, buckets: int = 10_000) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in ``target`` than in ``df``, rounded down.

    Both tables name their texts ``text``.  Every bucket counts one feature more than it holds.
    """
    raw, wanted = (_bucket_counts(side, text, longest, buckets).tolist() for side in (df, target))
    all_raw, all_wanted = sum(raw) + buckets, sum(wanted) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * all_raw / ((s + 1) * all_wanted))) for s, t in zip(raw, wanted)], np.int64)


def weigh(df: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", longest: int = 3, seed: int = 42) -> DataFrame:
    """``key``, ``n_words``, ``n_features``, ``weight`` and ``score`` for each row of ``df``.

    The score is the weight plus Gumbel noise from a hash of the key, both in thousandths.
    """

    @arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            made = []
            for texts in text_slices(batch):
                found, bounds = feature_buckets(texts, longest, len(gains))
                gain, n = np.zeros(bounds[-1], np.int64), np.zeros(bounds[-1], np.int64)
                for places, bucket in found:
                    gain[places] += gains[bucket]
                    n[places] += 1
                made.append((np.diff(bounds), sums(n, bounds), sums(gain, bounds)))
            columns = [np.concatenate(c) for c in zip(*made)] or [np.zeros(0, np.int64)] * 3
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_features", "weight"])

    drawn = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    return df.select(F.col(key), run(F.col(text)).alias("__w")).select(
        key, "__w.n_words", "__w.n_features", "__w.weight", (F.col("__w.weight") + noise).alias("score"))


def number_rows(df: DataFrame, order: list, out: str) -> DataFrame:
    """Add ``out``: each row's place from 1 in ``order``, over the whole table.

    Rows are sorted in ranges, one task each, and written; a range goes on from the number of
    rows in the ranges before it, which is one short row per range.
    """
    laid = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = laid.withColumn("__at", F.monotonically_increasing_id())
    part = F.shiftright("__at", 33)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(part.alias("__part")).count().select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    place = F.col("__before") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("__part", part).join(ranges, "__part").select(*[F.col(f"`{c}`") for c in df.columns], place.alias(out))


def draw_like(df: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5, min_words: int = 20,
              longest: int = 3, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents of ``df`` in proportion to their likeness to ``target``.

    One row for each row of ``df``: ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which counts the drawn documents from the highest score and is null for the others.
    Only documents of ``min_words`` or more words can be drawn, and the share is taken of these.
    Ties go to the smaller key.  Words are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased.  A null or empty text has no words and weighs 0.  Rows with the same key draw the
    same noise and are ranked one by one; a null key comes last among equals.  With an empty target all
    buckets count as equally likely there.  Only the named columns are read, so others cannot clash.
    """
    checkpoint_root(df.sparkSession)
    gains = bucket_gains(df, target, text, longest, buckets)
    scored = weigh(df, gains, key, text, longest, seed).checkpoint()
    able = F.col("n_words") >= min_words
    size = scored.where(able).count() * percent // 100
    ranked = number_rows(scored, [able.desc(), F.desc("score"), F.asc_nulls_last(key), F.desc("n_features")], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
