"""Quality rules on how a public tokenizer cuts a text up.

Clean prose gives long tokens of many kinds.  Shouting and codes give short ones, runs
of symbols give tokens without a letter, unknown characters fall back to bytes, and
repetition gives few kinds.  Each
language has its own bands of accepted values, taken from all of its documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from crashgrid.llm.words import gather, number_words, sums, text_slices

_BLANKS = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 5

#: Greater than every size class.
_LAST = 99

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
RATIOS = ["chars_per_token", "byte_share", "entropy", "mark_share"]
_TYPE = pa.struct([(c, pa.int64()) for c in COUNTS] + [(r, pa.float64()) for r in RATIOS])
_DDL = f"struct<{','.join([f'{c}:long' for c in COUNTS] + [f'{r}:double' for r in RATIOS])}>"


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def _repeated_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words in windows of five that occur more than once in it."""
    n = len(codes) - _WINDOW + 1
    covered = np.zeros(len(codes), np.int64)
    if n > 0:
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        window = owner[:n]
        for i in range(_WINDOW):  # numbering each prefix anew keeps the comparison exact
            window = pd.factorize(window * (codes.max() + 1) + codes[i : i + n])[0]
        inside = owner[:n] == owner[_WINDOW - 1 :]
        again = inside & (np.bincount(window, inside)[window] > 1)
        for i in range(_WINDOW):
            covered[i : i + n] |= again
    return sums(covered, bounds)


def _entropy(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the entropy of its tokens in bits."""
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(n)), n)
    span = tokens.max(initial=0) + 1
    kinds, first = pd.factorize(owner * span + tokens)
    counts = np.bincount(kinds)
    mass = np.bincount(first // span, counts * np.log2(counts), len(n)) if len(counts) else np.zeros(len(n))
    return np.log2(np.maximum(n, 1)) - mass / np.maximum(n, 1)


def _is_mark(piece: str) -> bool:
    """Whether a token has punctuation and symbols only; the sign for a blank before it does not count."""
    body = piece.replace("\u2581", "")
    return bool(body) and all(unicodedata.category(c)[0] in "PSC" for c in body)


def _measure(texts: list[str], model: SentencePieceProcessor, is_byte: np.ndarray, is_mark: np.ndarray) -> pa.StructArray:
    words, codes, bounds = number_words(texts, lambda t: t.encode("utf-8", "replace").split())
    cut = model.encode([w.decode() for w in words], num_threads=1) if words else []
    sizes = np.fromiter(map(len, cut), np.int64, len(cut))
    flat = np.fromiter((i for ids in cut for i in ids), np.int64, int(sizes.sum()))
    n_tokens = sums(sizes[codes], bounds)
    tokens = gather(flat, np.cumsum(sizes) - sizes, sizes, codes)
    token_bounds = np.concatenate([[0], np.cumsum(n_tokens)])
    chars = np.array([len(t) - sum(map(t.count, _BLANKS)) for t in texts], np.int64)
    some = np.maximum(n_tokens, 1)
    share = lambda kind: sums(kind[tokens].astype(np.int64), token_bounds) / some
    columns = [
        np.diff(bounds), chars, np.array([sum(map(t.count, _SYMBOLS)) for t in texts], np.int64), np.array([_duplicate_lines(t) for t in texts], np.int64),
        _repeated_words(codes, bounds), n_tokens, chars / some, share(is_byte), _entropy(tokens, token_bounds), share(is_mark),
    ]
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _TYPE)], fields=list(_TYPE))


def measure(text: Column | str, vocabulary: str) -> Column:
    """Counts of a text column and how the vocabulary cuts it up, as a struct.

    ``chars_per_token`` leaves white space out, ``byte_share`` is the share of tokens that
    spell a character's bytes, ``entropy`` is that of its tokens in bits, and ``mark_share``
    the share of tokens with punctuation and symbols only.  ``vocabulary`` is a SentencePiece file that every worker can read.
    A null or empty text gives zeros.
    """

    @arrow_udf(_DDL)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_file=vocabulary)
        is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        is_mark = np.array([_is_mark(model.id_to_piece(i)) for i in range(model.get_piece_size())]) & ~is_byte
        for batch in batches:
            for texts in text_slices(batch):
                yield _measure(texts, model, is_byte, is_mark)

    # Filters on the measures must not move below them: they would measure every text again.
    return run.asNondeterministic()(text)


def _size_class() -> Column:
    """Documents with between a power of two and twice as many tokens: longer ones have more kinds of tokens."""
    return F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")


def fit_bands(measured: DataFrame, group: str = "lang", spread: float = 3.0, least_documents: int = 50) -> DataFrame:
    """Accepted values per language and size class: from the quartiles of its documents,
    ``spread`` times their distance outwards.

    ``measured`` has the fields of ``measure`` as columns.  A class under
    ``least_documents`` documents takes the band of the next shorter class of its language
    that has as many, or else of the next longer one.  Without any, it takes that of its
    size class in all languages, found in the same way, and at last that of all documents.
    A null language is a group of its own.
    """
    quartiles = [F.percentile_approx(r, [0.25, 0.75], 1000).alias(r) for r in RATIOS]
    classes = measured.select(F.struct(F.col(group).alias("of")).alias("__group"), _size_class().alias("__size"), *RATIOS)
    # The whole collection stands behind all size classes, as the last resort.
    rows = (
        classes.groupingSets([["__group", "__size"], ["__size"], []], "__group", "__size").agg(F.count("*").alias("n"), *quartiles)
        .withColumns({"__whole": F.col("__size").isNull(), "__size": F.coalesce("__size", F.lit(_LAST))})
    )
    away = lambda r: spread * F.greatest(F.col(r)[1] - F.col(r)[0], F.lit(0.02 if r == "mark_share" else 0.01))
    band = F.struct(*[F.struct((F.col(r)[0] - away(r)).alias("low"), (F.col(r)[1] + away(r)).alias("high")).alias(f"__{r}") for r in RATIOS])
    by_size = Window.partitionBy("__group").orderBy("__size")
    shorter, longer = by_size.rowsBetween(Window.unboundedPreceding, 0), by_size.rowsBetween(0, Window.unboundedFollowing)
    fitted = rows.withColumn("own", F.when((F.col("n") >= least_documents) | F.col("__whole"), band))
    near = fitted.withColumn("near", F.coalesce(F.last("own", True).over(shorter), F.first("own", True).over(longer)))
    shared = F.max(F.when(F.col("__group").isNull(), F.col("near"))).over(Window.partitionBy("__size"))
    found = near.withColumn("band", F.coalesce("near", shared)).where(F.col("__group").isNotNull())
    return found.select(F.col("__group.of").alias("__group"), "__size", "band.*")


def judge(measured: DataFrame, bands: DataFrame, group: str = "lang") -> DataFrame:
    """Add ``base_failed`` (under ten words, or over a fifth of them in repeated windows) and ``kept``.

    ``kept`` is false for those and for documents outside their band: tokens too short, too
    many bytes or symbols, or too few kinds of tokens.  Few tokens cannot be of many kinds, so a text
    whose entropy is within a bit of the most it can have is never outside for that.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    outside = (
        (F.col("chars_per_token") < F.col("__chars_per_token.low")) | (F.col("byte_share") > F.col("__byte_share.high"))
        | (F.col("entropy") < F.least(F.col("__entropy.low"), F.log2(F.greatest("n_tokens", F.lit(1))) - 1)) | (F.col("mark_share") > F.col("__mark_share.high"))
    )
    joined = measured.join(bands, F.col(group).eqNullSafe(F.col("__group")) & (_size_class() == F.col("__size")), "left")
    verdicts = {"base_failed": failed, "kept": ~failed & ~F.coalesce(outside, F.lit(False))}
    return joined.withColumns(verdicts).drop("__group", "__size", *[f"__{r}" for r in RATIOS])


def keep_fluent(df: DataFrame, vocabulary: str, text: str = "text", group: str = "lang") -> DataFrame:
    """The rows of ``df`` that ``judge`` keeps, with its columns; texts are measured again rather than stored."""
    measured = df.select(F.struct("*").alias("__row"), F.col(group).alias("__lang"), measure(F.col(text), vocabulary).alias("__m"))
    flat = measured.select("__row", "__lang", "__m.*")
    bands = fit_bands(flat.drop("__row"), "__lang")
    return judge(flat, bands, "__lang").where("kept").select("__row.*")
