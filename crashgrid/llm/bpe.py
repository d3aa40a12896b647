"""Encode texts into the token ids of a byte-pair vocabulary, and decode them.

The words that are frequent in a collection are encoded once, on the driver, and
compiled into a lexicon (see ``lexicon``) that every worker maps into memory.  Words
outside it are split and merged by the vocabulary's rules, so the ids are those of the vocabulary's own
library for every text.  The vocabulary must drop white space and never join tokens
across it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from crashgrid.llm.lexicon import Lexicon, write_lexicon
from crashgrid.llm.words import gather, number_words, sums, text_slices

#: How many merged pieces of words a worker remembers before it starts afresh.
_REMEMBERED = 50_000

#: After how many words a worker that only counts tokens starts afresh.
_SIZES_REMEMBERED = 500_000

#: Texts that are decoded before they are handed on.
_DECODED = 256

#: A word that makes up at least one in this many is frequent, so there are no more of them than this.
LEXICON_SHARE = 1_000_000


def _split(text: str) -> list[str]:
    return [w for w in text.replace("\n", " ").split(" ") if w]


def _open(vocabulary: str) -> Tokenizer:
    """The vocabulary with truncation and padding off."""
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_words(df: DataFrame, text: str = "text", share: int = LEXICON_SHARE) -> list[str]:
    """Words, as written between blanks, that make up at least one in ``share`` of all words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    total = df.select(F.sum(F.length(whole) - F.length(F.replace(whole, F.lit(" "), F.lit(""))) + 1)).first()[0] or 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                seen: Counter = Counter()
                for t in texts:
                    seen.update(_split(t))
                yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counts = df.select(whole.alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r[0] for r in counts.where(F.col("n") >= max(2, total / share)).select("word").collect()]


def build_lexicon(df: DataFrame, vocabulary: str, text: str = "text", share: int = LEXICON_SHARE) -> str:
    """Compile the frequent words of ``df`` and hand the file to every worker; returns its name."""
    words = frequent_words(df, text, share)
    encoded = _open(vocabulary).encode_batch(words, add_special_tokens=False)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    # Spark hands the file to executors that join later too, and removes this folder when the session ends.
    path = os.path.join(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), name)
    write_lexicon(path, {w: e.ids for w, e in zip(words, encoded)})
    df.sparkSession.sparkContext.addFile(path)
    return name


class WordMerger:
    """Token ids of single words, by the merge rules of the vocabulary."""

    _PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, vocabulary: str):
        self._library = _open(vocabulary)
        self._merge = self._library.model.tokenize
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        rest = [b for b in range(256) if b not in shown]
        self._letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self._memo: dict[str, list[int]] = {}

    def __call__(self, word: str) -> list[int]:
        # Beyond Latin letters normalisation has many rules; those words go through all of the library's steps.
        if max(word) >= "Ā" or not word.isprintable() or "<|" in word:
            return self._library.encode(word, add_special_tokens=False).ids
        ids: list[int] = []
        for piece in self._PIECES.findall(word.lower()):
            known = self._memo.get(piece)
            if known is None:
                if len(self._memo) >= _REMEMBERED:
                    self._memo.clear()
                spelled = piece if piece.isascii() else "".join(map(self._letters.__getitem__, piece.encode()))
                known = self._memo[piece] = [token.id for token in self._merge(spelled)]
            ids += known
        return ids


def encode_texts(texts: list[str], lexicon: Lexicon, merge: WordMerger) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in a row, and the bounds of each text's own."""
    words, codes, bounds = number_words(texts, _split)
    found, starts, sizes = lexicon.find(words)
    merged = [merge(words[i]) for i in np.flatnonzero(~found)]
    lengths = np.fromiter(map(len, merged), np.int64, len(merged))
    starts[~found] = len(lexicon.ids) + np.cumsum(lengths) - lengths
    sizes[~found] = lengths
    values = np.concatenate([lexicon.ids, np.fromiter((i for ids in merged for i in ids), np.int64, int(lengths.sum()))])
    per_text = sums(sizes[codes], bounds)
    return gather(values, starts, sizes, codes), np.concatenate([[0], np.cumsum(per_text)])


class WordSizes(dict):
    """How many tokens each word has; words seen before are remembered."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self._merge = WordMerger(vocabulary)

    def __missing__(self, word: str) -> int:
        n = len(self._merge(word))
        if len(word) <= 64:
            self[word] = n
        return n

    def total(self, text: str) -> int:
        """The tokens of a whole text."""
        if len(self) > _SIZES_REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, _split(text)))


def encode(text: Column | str, vocabulary: str, lexicon: str) -> Column:
    """Token ids of a text column as array<int>, without special tokens added.

    ``vocabulary`` is the path of the vocabulary file, which every worker can read, and
    ``lexicon`` the name that ``build_lexicon`` returned.  A null or empty text gives an
    empty array.
    """

    @arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, merge = Lexicon(SparkFiles.get(lexicon)), WordMerger(vocabulary)
        for batch in batches:
            for texts in text_slices(batch):
                ids, bounds = encode_texts(texts, words, merge)
                yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))

    return run(text)


def decode(ids: Column | str, vocabulary: str) -> Column:
    """The text of a column of token ids, special tokens included; null gives null.

    A vocabulary without a decoder gives its tokens with blanks between them.
    """

    @arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = _open(vocabulary)
        tokens = np.array([library.id_to_token(i) for i in range(library.get_vocab_size(with_added_tokens=True))], object)
        if library.decoder is None:
            spell = lambda own: " ".join(tokens[own])
        else:
            spell = lambda own: library.decode(own.tolist(), skip_special_tokens=False)
        for batch in batches:
            for at in range(0, len(batch), _DECODED):
                yield pa.array([spell(np.asarray(x.values)) if x.is_valid else None for x in batch[at : at + _DECODED]], pa.string())

    return run(ids)
