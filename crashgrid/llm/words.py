"""Work on the distinct words of a few megabytes of text at a time.

Words repeat, so what depends on a word alone is computed once per slice and then
gathered for every place where the word stands.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Characters of text handled together.  One longer text is a slice of its own.
SLICE = 1_000_000


def text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, a slice at a time; null counts as empty."""
    held, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if held and size + len(text) > SLICE:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def number_words(texts: list[str], split: Callable) -> tuple[list, np.ndarray, np.ndarray]:
    """Distinct words in order of appearance, the number of the word at each place,
    and the place at which each text begins (one more at the end)."""
    seen: defaultdict = defaultdict()
    seen.default_factory = seen.__len__  # a new word gets the next number
    codes, sizes = [], np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        words = split(text)
        codes.append(np.fromiter(map(seen.__getitem__, words), np.int64, len(words)))
        sizes[i + 1] = len(words)
    return list(seen), np.concatenate(codes) if codes else np.zeros(0, np.int64), np.cumsum(sizes)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Join ``values[starts[c] : starts[c] + sizes[c]]`` over the codes ``c``."""
    n = sizes[codes]
    ends = np.cumsum(n)
    shift = np.repeat(starts[codes] - (ends - n), n)
    return values[shift + np.arange(len(shift))]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each pair of neighbouring bounds."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
