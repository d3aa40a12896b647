"""Find short licence notices, allowing for typing and scanning errors.

A notice with at most k edits still holds one of k + 1 pieces of it unchanged.  Those
pieces are looked up as plain strings, and only around them does a bounded-error
pattern measure the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Notices and the licence each stands for.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
    "all rights reserved": "reserved",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
}

#: Of the notices above, those whose exact occurrences are counted as places.
COUNTED = ("gnu general public license", "apache license", "cc by", "mit license")

#: One edit is allowed for so many letters of a notice, but none in words shorter than this,
#: which an edit would turn into another word.
LETTERS_PER_EDIT, SHORTEST_EDITED = 10, 5

_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_places", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("exact", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))),
])
_DDL = ("struct<n_words:long,n_places:long,first_word:long,last_word:long,exact:array<string>,labels:array<string>,score:double,"
        "spans:array<struct<label:string,start:long,end:long,edits:int>>>")

_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class _Notice:
    phrase: str
    label: str

    @property
    def edits(self) -> int:
        return len(self.phrase) // LETTERS_PER_EDIT

    def keeps_short_words(self, found: str) -> bool:
        """Whether all short words of the notice stand in ``found``."""
        return {w for w in self.phrase.split() if len(w) < SHORTEST_EDITED} <= set(found.split())

    def seeds(self) -> list[bytes]:
        """The notice cut into one more piece than it may have edits."""
        n = self.edits + 1
        cuts = [len(self.phrase) * i // n for i in range(n + 1)]
        return [self.phrase[a:b].encode() for a, b in zip(cuts, cuts[1:])]


class _Blanks:
    """How many blanks stand before a place in a line."""

    def __init__(self, line: bytes):
        self._at = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)

    def before(self, place: int) -> int:
        return int(np.searchsorted(self._at, place))


def _places(line: bytes, phrase: bytes) -> Iterator[int]:
    """Where ``phrase`` begins in a line of words with a blank on either side of each."""
    at = line.find(b" " + phrase + b" ")
    while at >= 0:
        yield at + 1
        at = line.find(b" " + phrase + b" ", at + 1)


class NoticeFinder:
    """Finds the notices in one text at a time."""

    def __init__(self, notices: dict[str, str], counted: tuple[str, ...]):
        self._counted = [(p.encode(), notices[p]) for p in counted]
        self._notices = [_Notice(p, label) for p, label in notices.items()]
        self._seeds = [(n, n.seeds()) for n in self._notices]
        fuzzy = lambda flag, n: regex.compile(rf"(?{flag})(?<=\ )(?:{regex.escape(n.phrase, special_only=True)}){{e<={n.edits}}}(?=\ )")
        self._next = {n: fuzzy("e", n) for n in self._notices}
        self._closest = {n: fuzzy("b", n) for n in self._notices}

    def __call__(self, text: str) -> dict:
        words = text.encode("utf-8", "replace").translate(_SPACED).split()
        line = b" " + b" ".join(words) + b" "
        starts, exact, blanks = [], set(), _Blanks(line)
        for phrase, label in self._counted:
            for at in _places(line, phrase):
                starts.append(blanks.before(at) - 1)
                exact.add(label)
        found = [(n, a, b, edits) for n, seeds in self._seeds for a, b, edits in self._matches(n, seeds, line)]
        spans = self._in_text(text, blanks, found) if found else []
        return {
            "n_words": len(words), "n_places": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "exact": sorted(exact), "labels": sorted(exact | {n.label for n, *_ in found}), "spans": spans,
            "score": max([1.0 * bool(exact), *(1 - edits / len(n.phrase) for n, _, _, edits in found)]),
        }

    def _matches(self, notice: _Notice, seeds: list[bytes], line: bytes) -> list[tuple[int, int, int]]:
        """Byte bounds and edits of a notice's occurrences, leftmost first, none overlapping."""
        windows, reach = [], len(notice.phrase) + notice.edits + 1
        for seed in seeds:
            at = line.find(seed)
            while at >= 0:
                windows.append((max(0, at - reach), at + reach + len(seed)))
                at = line.find(seed, at + 1)
        found, done = [], 0
        for a, b in _merge(windows):
            # One character a byte keeps positions; edits inside letters beyond ASCII count by byte.
            near = line[a:b].decode("latin-1")
            m = self._next[notice].search(near, max(0, done - a))
            while m:
                # The next occurrence may fit better with slightly other bounds, but a closer one further on must not replace it.
                m = self._closest[notice].search(near, m.start(), m.end() + notice.edits + 1) or m
                if notice.keeps_short_words(m[0]):
                    done = a + m.end()
                    found.append((a + m.start(), done, sum(m.fuzzy_counts)))
                    m = self._next[notice].search(near, m.end())
                else:
                    m = self._next[notice].search(near, m.start() + 1)
        return found

    @staticmethod
    def _in_text(text: str, blanks: _Blanks, found: list) -> list[dict]:
        """Bounds in code points of the original text, from those in the line of words."""
        words = [m.span() for m in _WORD.finditer(text)]
        spans = []
        for notice, a, b, edits in found:
            first, last = blanks.before(a + 1) - 1, blanks.before(b) - 1
            spans.append({"label": notice.label, "start": words[first][0], "end": words[last][1], "edits": edits})
        return sorted(spans, key=lambda s: (s["start"], s["end"], s["label"]))


def _merge(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(windows):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def find_notices(text: Column | str, notices: dict[str, str] | None = None, counted: tuple[str, ...] = COUNTED) -> Column:
    """Licence notices of a text column, as a struct.

    Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.
    ``n_places``, ``first_word`` and ``last_word`` describe the exact occurrences of the
    ``counted`` notices, ``exact`` their licences, ``labels`` those of all notices within
    their allowed edits, ``spans`` where these stand (code points) and how many edits each
    has, and ``score`` the share of the closest notice that is unedited.  A null or empty
    text has no words, no labels and score 0.
    """

    @arrow_udf(_DDL)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = NoticeFinder(notices or NOTICES, counted)
        for batch in batches:
            yield pa.array([find(x.as_py() or "") for x in batch], _TYPE)

    return run(text)
