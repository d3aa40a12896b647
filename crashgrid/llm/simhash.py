"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Fingerprints are compared through covering masks: with a radius of r there are
2^(r+1) - 1 masks, built so that for any r positions at least one mask hides them all.
Two fingerprints within the radius therefore agree under some mask, and no link is
lost.  Copies share one fingerprint and are compared once.  Fingerprints that agree
under a mask are not compared pair by pair either: each proposes its neighbours half
the radius away, and those that propose the same one are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crashgrid.llm.components import connected_components
from crashgrid.session import checkpoint_root

BITS = 64


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words.

    A-Z are lower-cased, words stand between ASCII white space, and each run of
    ``shingle`` words counts as often as it occurs (fewer words: the whole sequence).
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a : b - 1], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i : i + 65_536]
        ones += np.unpackbits(part.view(np.uint8)).reshape(len(part), BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column | str, shingle: int) -> Column:
    """``simhash`` of a text column."""

    @arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([simhash(x.as_py(), shingle) for x in batch], pa.int64())

    # Filters on fingerprints must not move below them: they would compute every one again.
    return run.asNondeterministic()(text)


def covering_masks(radius: int) -> list[int]:
    """Masks of the bits to compare, of which one leaves out any ``radius`` given positions.

    Position i carries a vector of ``radius`` + 1 bits, and mask v keeps the positions
    whose vector has an odd number of ones in common with v.  Fewer vectors than
    dimensions are always orthogonal to some v.
    """
    size = 1 << (radius + 1)
    vectors = [i % (size - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _meeting_points(mask: int, radius: int) -> Column:
    """The fingerprint with up to half the radius (rounded up) of its hidden bits flipped."""
    free = [i for i in range(BITS) if not mask >> i & 1]
    flips = [_signed(sum(1 << i for i in some)) for n in range((radius + 1) // 2 + 1) for some in combinations(free, n)]
    return F.transform(F.array(*[F.lit(f).cast("long") for f in flips]), lambda f: F.col("fp").bitwiseXOR(f))


def linked_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``fp``, ``hub``) whose components join all fingerprints within ``radius`` (an even number) bits.

    ``fingerprints`` has one row for each distinct value, in column ``fp``.
    """
    if radius % 2:
        raise ValueError("the radius must be even: neighbours meet halfway")
    masks = covering_masks(radius)
    tables = fingerprints.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m)).cast("long")) for m in masks])).alias("mask", "seen"))
    shared = tables.groupBy("mask", "seen").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low != high").select("mask", "seen")
    points = F.coalesce(*[F.when(F.col("mask") == i, _meeting_points(m, radius)) for i, m in enumerate(masks)])
    met = tables.join(shared, ["mask", "seen"]).select("fp", F.explode(points).alias("point")).distinct()
    hubs = met.groupBy("point").agg(F.min("fp").alias("hub"), F.max("fp").alias("high")).where("hub != high").select("point", "hub")
    return met.join(hubs, "point").where("fp != hub").select("fp", "hub").distinct()


def _grouped(df: DataFrame, key: str, text: str, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """``key`` and fingerprint ``fp`` of every row with a key, and the ``group`` of every fingerprint with its smallest key ``first``."""
    checkpoint_root(df.sparkSession)
    marked = df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("fp")).checkpoint()
    first = marked.groupBy("fp").agg(F.min("key").alias("first"))
    links = linked_fingerprints(first.select("fp"), radius)
    reached = connected_components(links).select(F.col("node").alias("fp"), "component")
    return marked, first.join(reached, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("group"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row for each row of ``df`` with a key: ``key``, ``fingerprint`` (signed 64-bit) and ``component``.

    ``component`` is the smallest key that can be reached through links of at most
    ``radius`` differing bits, the row's own included.  Texts without words (null,
    empty, blank) share fingerprint 0 and are linked like any other.
    """
    marked, grouped = _grouped(df, key, text, shingle, radius)
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component"))
    of = grouped.join(smallest, "group").select("fp", "component")
    return marked.join(of, "fp").select(F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component")


def keep_one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``df`` without near duplicates: of each group the row with the smallest key stays.

    Rows without a key cannot be told apart by their group, so all of them stay.  Different
    texts that share a key are judged by their own groups, and of equal rows one stays.
    """
    _, grouped = _grouped(df, key, text, shingle, radius)
    kept = grouped.groupBy("group").agg(F.min(F.struct("first", "fp")).alias("kept")).select(F.col("kept.first").alias(key), F.col("kept.fp").alias("__fp"))
    # Equal rows are combined before they are shuffled, however many there are.
    single = df.where(F.col(key).isNotNull()).withColumn("__fp", fingerprint(F.col(text), shingle)).dropDuplicates([key, "__fp"])
    return single.join(kept, [key, "__fp"], "left_semi").select(df.columns).unionByName(df.where(F.col(key).isNull()))
