"""Pack documents into training sequences of several permitted lengths, in tokens.

Each sequence takes the longest piece left, and then always the one that fills its
remaining room best.  This is tried for every permitted length, and the length that
costs least per token it really holds is used.  So texts that leave half of a short
sequence empty share a longer one, and what is left at the end gets the shortest that
holds it.  Every few million tokens are packed on their own, where they lie: nothing
is shuffled, and only the last sequences of each such part are less than full.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashgrid.llm.bpe import WordSizes
from crashgrid.llm.words import text_slices

#: Permitted sequence lengths in tokens.
LENGTHS = (2_048, 8_192, 32_768)

#: Tokens that are packed together.
PART = 4_000_000

_PLACE = ["sequence", "position", "length"]


def sequence_cost(length: int, fixed: int = 64, attention: int = 262_144) -> float:
    """What a sequence costs to train on: a fixed part, a linear one, and attention's square."""
    return fixed + length + length * length / attention


def _fill(room: int, sizes: list[int], waiting: dict[int, list[int]]) -> tuple[list[tuple[int, int]], int]:
    """Sizes to take, longest first, with how many of each, and the room they leave."""
    taken, k = [], len(sizes)
    while k := bisect_right(sizes, room, 0, k):
        k -= 1
        n = min(len(waiting[sizes[k]]), room // sizes[k])
        taken.append((sizes[k], n))
        room -= n * sizes[k]
    return taken, room


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[tuple[int, int]], list[int]]:
    """Place pieces of the given sizes, from 1 to the greatest length.

    Returns each piece's sequence and position in it, and each sequence's length.
    """
    places: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    capacities: list[int] = []
    waiting = defaultdict(list)
    for i in reversed(range(len(sizes))):
        waiting[sizes[i]].append(i)
    left = sorted(waiting)
    while left:
        tried = [(c, *_fill(c, left, waiting)) for c in lengths if c >= left[-1]]
        length, taken, _ = min(tried, key=lambda t: (sequence_cost(t[0]) / (t[0] - t[2]), t[0]))
        at = 0
        for size, n in taken:
            for _ in range(n):
                places[waiting[size].pop()] = (len(capacities), at)
                at += size
            if not waiting[size]:
                del left[bisect_left(left, size)]
        capacities.append(length)
    return places, capacities


def pack_rows(df: DataFrame, size: str = "size", lengths: tuple[int, ...] = LENGTHS, part: int = PART) -> DataFrame:
    """The rows of ``df`` with their places among the training sequences.

    Adds ``sequence`` (an id), ``position`` in it and the sequence's ``length``, and replaces
    columns that have these names.  A row takes ``size`` units of room.  One that takes none or
    more than the greatest length, or has no size, has no place: the three are null.
    """
    permitted = tuple(sorted(lengths))
    rows = df.drop(*_PLACE)
    at = rows.columns.index(size)

    def close(sequences: str, held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.concatenate([b.column(at).fill_null(0).to_numpy(zero_copy_only=False) for b in held])
        fits = np.flatnonzero((sizes > 0) & (sizes <= permitted[-1]))
        places, capacities = pack(sizes[fits].tolist(), permitted)
        found: list[tuple] = [(None, None, None)] * len(sizes)
        for i, (number, position) in zip(fits.tolist(), places):
            found[i] = (f"{sequences}-{number}", position, capacities[number])
        done = 0
        for batch in held:
            own = zip(*found[done : done + len(batch)])
            added = [pa.array(values, kind) for values, kind in zip(own, (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *_PLACE])
            done += len(batch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held, filled = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            filled += pc.sum(batch.column(at)).as_py() or 0
            if filled >= part:
                yield from close(f"{task}-{number}", held)
                number, held, filled = number + 1, [], 0
        if held:
            yield from close(f"{task}-{number}", held)

    schema = StructType([*rows.schema]).add("sequence", "string").add("position", "long").add("length", "long")
    return rows.mapInArrow(run, schema)


def _words(text: str, start: int, end: int, tokens: WordSizes, room: int) -> Iterator[tuple[int, int, bool]]:
    """Where a word begins, its tokens, and whether it is a later part of one that had to be split to fit ``room``."""
    n = tokens[text[start:end]]
    if n <= room or end - start == 1:
        yield start, n, False
        return
    half = (start + end) // 2
    yield from _words(text, start, half, tokens, room)
    later = _words(text, half, end, tokens, room)
    at, n, _ = next(later)
    yield at, n, True
    yield from later


def cut(text: str, tokens: WordSizes, room: int) -> list[tuple[int, int]]:
    """Cut a text into pieces of at most ``room`` tokens: where each begins, and its tokens.

    Cuts fall before words; only a word that no piece could hold is itself cut.
    """
    pieces, begin, held = [], 0, 0
    for word in re.finditer("[^ \n]+", text):
        for start, n, split in _words(text, *word.span(), tokens, room):
            if split or held + n > room:
                pieces.append((begin, held))
                begin, held = start, 0
            held += n
    return [*pieces, (begin, held)]


def cut_documents(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", longest: int = LENGTHS[-1]) -> DataFrame:
    """Documents in pieces of at most ``longest`` tokens: ``key``, ``piece`` (from 0), ``start`` (its first character), ``size``, ``text``.

    ``size`` counts the piece's tokens in the vocabulary, whose file every worker can read, and one
    more that marks its end.  The pieces of a document in order are its whole text.  Null and empty
    texts give no piece, and each of several equal rows gives its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordSizes(vocabulary)
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1)):
                owner, piece, start, size, body = [], [], [], [], []
                for i, whole in enumerate(texts, done):
                    n = tokens.total(whole)
                    pieces = [(0, n)] if n < longest else cut(whole, tokens, longest - 1)
                    ends = [a for a, _ in pieces[1:]] + [len(whole)]
                    for number, ((a, n), b) in enumerate(zip(pieces, ends)):
                        owner.append(i)
                        piece.append(number)
                        start.append(a)
                        size.append(n + 1)
                        body.append(whole[a:b])
                done += len(texts)
                columns = [batch.column(0).take(pa.array(owner, pa.int64())), *[pa.array(c, pa.int64()) for c in (piece, start, size)], pa.array(body, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "size", "text"])

    rows = df.where(F.length(text) > 0).select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType([rows.schema["key"]]).add("piece", "long").add("start", "long").add("size", "long").add("text", "string")
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def pack_documents(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", lengths: tuple[int, ...] = LENGTHS, part: int = PART) -> DataFrame:
    """Documents cut by :func:`cut_documents` where they exceed the greatest length, and placed by :func:`pack_rows`."""
    return pack_rows(cut_documents(df, vocabulary, key, text, max(lengths)), "size", lengths, part)
