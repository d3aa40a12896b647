"""Every match of a regular expression with its position, in SQL functions only.

Spark's regular expression functions give the matches of a pattern but not where
they stand.  The text between the matches does: positions are running sums of the
lengths of gaps and matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Matches are summed in blocks of this many, so that a text with very many
#: matches costs little more per match than one with few.
_BLOCK = 256

_SPANS = "array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>"


def with_matches(df: DataFrame, text: str, patterns: dict[str, tuple[str, str]], context: int = 0) -> DataFrame:
    """Add, for each name in ``patterns``, an array of that pattern's matches.

    A pattern comes with a cheaper one that occurs in every text it can match;
    texts without that are not searched further.

    Each match is a struct: ``start`` and ``end`` in code points (end exclusive),
    ``value``, and up to ``context`` characters ``before`` and ``after`` it that lie
    in no other match of the pattern.  Matches are leftmost and do not overlap.
    A null text counts as empty and gives an empty array.  A pattern must not
    match the empty string.  Columns of ``df`` with such a name are replaced.
    """
    kept = df.drop(*patterns)
    whole = F.coalesce(F.col(text), F.lit(""))
    found = kept.withColumns({f"__{k}_m": F.when(F.rlike(whole, F.lit(sign)), F.regexp_extract_all(whole, F.lit(p), F.lit(0))).otherwise(F.expr("cast(array() as array<string>)"))
                             for k, (sign, p) in patterns.items()})
    cut = found.withColumns({f"__{k}_g": F.when(F.size(f"__{k}_m") > 0, F.split(whole, p, -1)) for k, (_, p) in patterns.items()})
    offsets = cut.withColumns({f"__{k}_o": _block_offsets(f"__{k}_m", f"__{k}_g") for k in patterns})
    out = offsets.withColumns({k: _spans(f"__{k}_m", f"__{k}_g", f"__{k}_o", context) for k in patterns})
    return out.drop(*[f"__{k}_{part}" for k in patterns for part in "mgo"])


def _block_offsets(matches: str, gaps: str) -> Column:
    """The position at which each block of matches begins."""
    return F.expr(f"""
        if(size({matches}) = 0, array(0L),
           aggregate(sequence(0, (size({matches}) - 1) div {_BLOCK}), array(0L), (ends, b) ->
             array_append(ends, element_at(ends, -1)
               + aggregate(slice({matches}, b * {_BLOCK} + 1, {_BLOCK}), 0L, (n, x) -> n + length(x))
               + aggregate(slice({gaps}, b * {_BLOCK} + 1, least({_BLOCK}, size({matches}) - b * {_BLOCK})), 0L, (n, x) -> n + length(x)))))
    """)


def _spans(matches: str, gaps: str, offsets: str, context: int) -> Column:
    start = f"a.at + length({gaps}[i])"
    return F.expr(f"""
        if(size({matches}) = 0, cast(array() as {_SPANS}),
           flatten(transform(sequence(0, (size({matches}) - 1) div {_BLOCK}), b ->
             aggregate(sequence(b * {_BLOCK}, least(size({matches}), (b + 1) * {_BLOCK}) - 1),
               named_struct('at', {offsets}[b], 'spans', cast(array() as {_SPANS})),
               (a, i) -> named_struct(
                 'at', {start} + length({matches}[i]),
                 'spans', array_append(a.spans, named_struct(
                   'start', {start}, 'end', {start} + length({matches}[i]), 'value', {matches}[i],
                   'before', right({gaps}[i], {context}), 'after', left({gaps}[i + 1], {context})))),
               a -> a.spans))))
    """)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the array's order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span of ``text`` by its kind in square brackets.

    ``spans`` is sorted by start.  Where spans overlap, their union becomes one
    placeholder that names the first.  Text outside the spans stays as it is.

    Spans are taken in blocks, each with the stretch of text that it changes, and the
    stretches are joined once, so that very many spans cost little more each than a few.
    """

    def step(s: Column, span: Column) -> Column:
        start = (span["start"] - s["first"]).cast("int")
        kept = F.concat(s["out"], F.substring(s["text"], s["at"] + 1, start - s["at"]), F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            s["first"].alias("first"), F.greatest(s["at"], (span["end"] - s["first"]).cast("int")).alias("at"), s["text"].alias("text"),
            F.when(start >= s["at"], kept).otherwise(s["out"]).alias("out"), s["before"].alias("before"))

    def block(done: Column, b: Column) -> Column:
        own = F.slice(spans, b * _BLOCK + 1, F.lit(_BLOCK))
        end = F.greatest(done["at"], F.array_max(F.transform(own, lambda s: s["end"])))
        stretch = F.substring(text, done["at"].cast("int") + 1, (end - done["at"]).cast("int"))
        start = F.struct(done["at"].alias("first"), F.lit(0).alias("at"), stretch.alias("text"), F.lit("").alias("out"), done["out"].alias("before"))
        return F.aggregate(own, start, step, lambda s: F.struct((s["first"] + s["at"]).alias("at"), F.array_append(s["before"], s["out"]).alias("out")))

    blocks = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / _BLOCK).cast("int"))
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr("cast(array() as array<string>)").alias("out"))
    changed = F.aggregate(blocks, none, block, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(text, done["at"].cast("int") + 1, F.length(text))))
    return F.when(F.size(spans) > 0, changed).otherwise(text)
