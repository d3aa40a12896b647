"""Find credentials in texts, linking their parts where one alone proves little.

Assigned secrets, access key ids and long hexadecimal runs are reported wherever
they stand.  Account names, bare 40-character keys and service addresses are weak
evidence: they are reported only when a complementary part (an identifier for a
secret, a secret for an identifier, both for an address) begins within the same
scope.  The parts of a text are joined on their positions inside its row, so no
text is shuffled, and the work per part is bounded: parts of one kind cannot
overlap, so only so many can begin within a scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.llm.spans import redact, with_matches

_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Parts that are reported on their own, in the order in which spans at one place are listed.
#: The first pattern of each is a cheap sign that the second can match at all.
STRONG = {
    "assign": ("[=:]", _ASSIGN),
    "access": ("AKIA", r"AKIA[A-Z0-9]{12,}"),
    "hex": ("[0-9a-f]{32}", r"[0-9a-f]{32,}"),
}

#: Parts that are reported only next to a complementary part.
WEAK = {
    "account": ("[=:]", r"""(?i:client|user|account|login)[_-]?(?i:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{4,}"""),
    "key": ("[A-Za-z0-9+/]{40}", r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"),
    "endpoint": ("://", r"""(?i:https?|jdbc:[a-z]{1,20}|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._:@/-]{4,}"""),
}

_IDENTIFIERS = ("access", "account")
_SECRETS = ("assign", "hex", "key")

#: No part is shorter than this, which bounds how many begin within a scope.
_SHORTEST = 8


def find_secrets(df: DataFrame, text: str = "text", scope: int = 400) -> DataFrame:
    """Add ``secrets``: array of struct(start, rank, end, kind), sorted by place.

    Positions are code points, end exclusive; ``rank`` orders the kinds and is
    below 3 for those reported on their own.  Parts belong together when they
    begin at most ``scope`` characters apart and do not overlap.  A null or empty text has no
    secrets.  An input column named ``secrets`` is replaced; repeated rows are
    each scanned.
    """
    kinds = [*STRONG, *WEAK]
    found = with_matches(df.drop("secrets"), text, {f"__{k}": p for k, p in (STRONG | WEAK).items()})
    near = len(kinds) * (scope // _SHORTEST + 1)

    def part(kind: str):
        spans = F.col(f"__{kind}")
        if kind == "assign":
            spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], _ASSIGN, 2)) >= 8)
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(kinds.index(kind)).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    parts = found.withColumn("__parts", F.array_sort(F.concat(*[part(k) for k in kinds])))
    names = lambda which: ", ".join(f"'{k}'" for k in which)
    beside = lambda test: f"exists(slice(__parts, greatest(i - {near}, 0) + 1, 2 * {near} + 1), q -> abs(q.start - p.start) <= {scope} and {test})"
    other = "(q.start >= p.end or q.end <= p.start)"
    with_part = lambda kinds: beside(f"q.kind in ({names(kinds)}) and {other}")
    linked = f"""filter(__parts, (p, i) -> p.rank < {len(STRONG)} or (
        not {beside(f"q.rank < {len(STRONG)} and q.start < p.end and q.end > p.start")}
        and case p.kind
          when 'account' then {with_part(_SECRETS)}
          when 'key' then {with_part(_IDENTIFIERS)}
          else {with_part(_IDENTIFIERS)} and {with_part(_SECRETS)} end))"""
    return parts.withColumn("secrets", F.expr(linked)).drop("__parts", *[f"__{k}" for k in kinds])


def mask_secrets(df: DataFrame, text: str = "text", scope: int = 400) -> DataFrame:
    """Replace every secret that ``find_secrets`` reports by its kind in brackets.

    All rows and columns stay; texts without secrets are unchanged.
    """
    found = find_secrets(df, text, scope)
    return found.withColumn(text, redact(F.col(text), F.col("secrets"))).select(*[F.col(f"`{c}`") for c in df.columns])
