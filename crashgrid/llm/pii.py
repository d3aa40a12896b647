"""Find personal data: exact patterns first, then boosted trees over loose candidates.

E-mail addresses, IP addresses, payment cards and international phone numbers that
pass their checks are always reported.  Generators with high recall propose further
spans, which may overlap: grouped numbers, long digit runs, disguised addresses.
Gradient-boosted trees score each from its format and context, and a threshold per
generator, calibrated on texts held out of training, selects what is reported.

The trees learn from the collection itself: a candidate is a positive example when
it covers checked personal data.  They never see what the checks look at (a leading
plus sign, a check digit), so they carry the format and context over to data that
the exact patterns miss.  The fitted trees become one SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.llm.spans import with_matches

#: Kinds that are reported on their own, in listing order.  The first pattern of each is a
#: cheap sign that the second can match at all.  Possessive quantifiers and
#: the checks before a match keep the time linear in long runs; the matches are the same.
CHECKED = {
    "email": (r"@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][0-9 -]{11}", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}

#: Generators of candidates for the trees.
LOOSE = {
    "numbers": (r"[0-9]{2}", r"(?<![0-9A-Za-z])\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}[0-9]{2,4}){2,5}(?![0-9A-Za-z])"),
    "digits": (r"[0-9]{9}", r"(?<![0-9A-Za-z])[0-9]{9,19}(?![0-9A-Za-z])"),
    "address": (r"@|[(\[]at[)\]]", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}(?: ?[(\[]at[)\]] ?|@)[A-Za-z0-9-]{2,63}(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z]{2,}"),
}

_CONTEXT = 24
_REACH = 200
_NEAR = (len(CHECKED) + len(LOOSE)) * (_REACH // 7 + 1)

_OCTETS = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"
_DIGITS = "length(regexp_replace({v}, '[^0-9]', ''))"

#: What the trees see of a candidate ``c``.
_FEATURES = [
    "length(c.value)",
    _DIGITS.format(v="c.value"),
    r"regexp_count(c.value, '[ ./-]')",
    r"if(contains(c.value, '('), 1, 0)",
    r"length(regexp_extract(c.value, '[0-9]+', 0))",
    r"length(regexp_extract(c.value, '[0-9]+$', 0))",
    r"length(regexp_extract(c.value, '^[^0-9]+', 0))",
    r"if(rlike(c.before, '(?i)(tel|phone|call|fax|mobil|contact|mail|card|iban|account|addr)[^a-z]*$'), 1, 0)",
    _DIGITS.format(v="concat(c.before, c.after)"),
    r"if(rlike(c.before, '[A-Za-z.,:] ?[+0-9 ]*$'), 1, 0)",
]


@dataclass(frozen=True)
class Scorer:
    """Fitted trees as an SQL expression over ``c.features``, and a threshold for each generator."""

    score: str = "0D"
    thresholds: dict[str, float] = field(default_factory=dict)


def _luhn(value: Column) -> Column:
    """Whether 13 to 19 digits, separators aside, pass the Luhn check."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return F.rlike(value, F.lit(_OCTETS))
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _candidates(df: DataFrame, text: str) -> DataFrame:
    """Add ``__parts``: checked spans and candidates by start, each with its features."""
    kinds = [*CHECKED, *LOOSE]
    found = with_matches(df, text, {f"__{k}": p for k, p in (CHECKED | LOOSE).items()}, _CONTEXT)
    features = f"array({', '.join(f'cast({f} as double)' for f in _FEATURES)})"

    def part(kind: str) -> Column:
        if kind in CHECKED:
            spans = F.filter(f"__{kind}", lambda s: _valid(kind, s))
            given = "cast(array() as array<double>)"
        else:
            spans, given = F.col(f"__{kind}"), features
        return F.expr(f"""transform(__spans_{kind}, c -> named_struct(
            'start', c.start, 'rank', {kinds.index(kind)}, 'end', c.end, 'kind', '{kind}', 'features', {given}))"""), spans

    parts = {k: part(k) for k in kinds}
    checked = found.withColumns({f"__spans_{k}": spans for k, (_, spans) in parts.items()})
    merged = checked.withColumn("__all", F.array_sort(F.concat(*[made for made, _ in parts.values()])))
    covered = f"""transform(__all, (p, i) -> named_struct(
        'start', p.start, 'rank', p.rank, 'end', p.end, 'kind', p.kind, 'features', p.features,
        'covered', p.rank >= {len(CHECKED)} and exists({_nearby("__all")},
            q -> q.rank < {len(CHECKED)} and q.start < p.end and q.end > p.start)))"""
    return merged.withColumn("__parts", F.expr(covered)).drop("__all", *[f"__{k}" for k in kinds], *[f"__spans_{k}" for k in kinds])


def _nearby(parts: str) -> str:
    """The neighbours of element ``i`` that can overlap it, in an array sorted by start.

    Spans of one kind do not overlap and are seven characters or longer, so this
    covers every span that begins up to ``_REACH`` characters before the element.
    """
    return f"slice({parts}, greatest(i - {_NEAR}, 0) + 1, 2 * {_NEAR} + 1)"


def _lessons(spark: SparkSession) -> DataFrame:
    """Made-up texts with phone numbers and look-alikes, so that the trees have both to learn from in any collection."""
    n = F.col("id")
    draw = lambda i, below: F.pmod(F.xxhash64(F.lit(i), n), F.lit(below)).cast("int")
    group = lambda i, digits: (draw(i, 9 * 10 ** (digits - 1)) + 10 ** (digits - 1)).cast("string")
    say = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    a, b, c = group(1, 3), group(2, 3), group(3, 4)
    said = F.array(
        say("call +1 (", a, ") ", b, "-", c), say("| ", a, b, c, group(4, 4), " |"),
        say("phone: +44 ", a, " ", b, " ", c), say("on ", c, "-", group(5, 2), "-", group(6, 2)),
        say("reach us at +1 ", a, "-", b, "-", c), say("part no. ", group(5, 2), ".", a, ".", b),
        say("fax +49 (", a, ") ", b, " ", c), say("rows ", group(5, 2), " ", group(6, 2), " ", a))
    around = F.array(*[F.lit(w) for w in ("", " now", " 7", " of 12", ", thanks", " 2024")])
    return spark.range(2_400).select(say("lesson ", n.cast("string")).alias("__key"), F.concat(
        F.get(around, draw(7, 6)), F.lit(" "), F.get(said, F.pmod(n, F.lit(8)).cast("int")), F.get(around, draw(8, 6))).alias("__text"))


def fit_scorer(df: DataFrame, key: str = "doc_id", text: str = "text", precision: float = 0.98, trees: int = 10) -> Scorer:
    """Fit the trees on the candidates of all documents.

    A fifth of the documents, chosen by a hash of ``key``, is held out.  A generator's threshold is the lowest score at which
    the share of held-out candidates that cover checked data reaches ``precision``; a
    generator that never reaches it reports nothing.  Some made-up texts are always added,
    so that the trees learn in small collections as they do in large ones.
    """
    texts = df.select(F.col(key).cast("string").alias("__key"), F.col(text).alias("__text"))
    found = _candidates(texts.unionByName(_lessons(df.sparkSession)), "__text")
    rows = (
        found.select("__key", (F.pmod(F.xxhash64(F.lit("fold"), "__key"), F.lit(5)) == 0).alias("held_out"), F.explode_outer("__parts").alias("c"))  # the inner form searches the texts again to see if any part exists
        .where(F.col("c.rank") >= len(CHECKED))
        .select("__key", "held_out", F.col("c.kind").alias("kind"), F.col("c.covered").cast("double").alias("label"),
                F.col("c.features").alias("plain"), array_to_vector("c.features").alias("features"))
        .repartition("__key")
        .persist()
    )
    try:
        model = GBTClassifier(maxIter=trees, maxDepth=3, seed=7).fit(rows.where("not held_out"))
        margin = " + ".join(f"({w}D * {_tree_sql(t._call_java('rootNode'))})" for t, w in zip(model.trees, model.treeWeights))
        score = f"(1 / (1 + exp(-2 * ({margin}))))"
        scored = (
            rows.where("held_out").select("kind", "label", F.struct(F.col("plain").alias("features")).alias("c"))
            .select("kind", F.expr(f"round({score}, 3)").alias("score"), "label")
            .groupBy("kind", "score").agg(F.sum("label").alias("hits"), F.count("*").alias("n")).collect()
        )
        return Scorer(score, _calibrate([tuple(r) for r in scored], precision))
    finally:
        rows.unpersist()


def _calibrate(scored: list[tuple[str, float, float, int]], precision: float) -> dict[str, float]:
    """Per generator, the lowest score at and above which ``precision`` holds."""
    thresholds = {}
    for kind in {k for k, *_ in scored}:
        hits = total = 0
        for _, score, good, n in sorted((r for r in scored if r[0] == kind), key=lambda r: -r[1]):
            hits, total = hits + good, total + n
            if total >= 20 and hits >= precision * total:
                thresholds[kind] = score
    return thresholds


def _tree_sql(node) -> str:
    """A regression tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return f"({node.prediction()!r}D)"
    split = node.split()
    return f"if(c.features[{split.featureIndex()}] <= {split.threshold()!r}D, {_tree_sql(node.leftChild())}, {_tree_sql(node.rightChild())})"


def find_pii(df: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """Add ``pii``: array of struct(start, rank, end, kind), sorted by place.

    Positions are code points, end exclusive.  Checked kinds have a rank below 4 and
    are always reported.  A candidate is reported when it overlaps no checked span,
    reaches its generator's threshold and no overlapping candidate that scores higher
    exists (ties: the earlier one).  A null or empty text has none.  An input column
    named ``pii`` is replaced; repeated rows are each searched.
    """
    found = _candidates(df.drop("pii"), text)
    limits = " ".join(f"when '{k}' then {v}D" for k, v in scorer.thresholds.items())
    passes = f"{scorer.score} >= case c.kind {limits} else 2D end" if limits else "false"
    scored = found.withColumn("__kept", F.expr(f"""
        transform(filter(__parts, c -> c.rank < {len(CHECKED)} or (not c.covered and {passes})), c -> named_struct(
            'start', c.start, 'rank', c.rank, 'end', c.end, 'kind', c.kind,
            'score', if(c.rank < {len(CHECKED)}, 2D, {scorer.score})))"""))
    best = f"""filter(__kept, (p, i) -> p.rank < {len(CHECKED)} or not exists({_nearby("__kept")}, q ->
        q.start < p.end and q.end > p.start and (q.score > p.score or
            (q.score = p.score and (q.start < p.start or (q.start = p.start and q.rank < p.rank))))))"""
    return scored.withColumn("pii", F.expr(f"transform({best}, p -> named_struct('start', p.start, 'rank', p.rank, 'end', p.end, 'kind', p.kind))")).drop("__parts", "__kept")
