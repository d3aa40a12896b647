"""Find records that probably describe the same event, though they carry different ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgrid.functions.calendar import wall_seconds
from crashgrid.operators.proximity import cells_around, cell_of, distance_m

#: Records of one block that are compared in one task, about.
BLOCK_ROWS = 2_000

#: Sides of a block, in multiples of the distance and time that are looked for.  Wide blocks have few neighbours,
#: so most records are entered in one or two of them.
BLOCK_CELLS, BLOCK_SPANS = 8, 12


def close_pairs(records: DataFrame, key: str, at: str, lon: str, lat: str, metres: float, seconds: int) -> DataFrame:
    """Pairs of records at most ``metres`` and ``seconds`` apart: ``a`` and ``b``, structs of the key, time and place.

    ``a`` has the smaller key.  Records are blocked by a map cell and a stretch of time: each is looked for in its
    own block, and entered in all blocks that it can reach.  A block with very many records is cut into parts,
    each of which meets the whole block.
    """
    width, length = metres * BLOCK_CELLS, seconds * BLOCK_SPANS
    span = lambda shift: F.floor((wall_seconds(at) + shift) / length)
    records = records.select(key, at, lon, lat)
    record = F.struct(*records.columns)
    own = records.select(record.alias("a"), *cell_of(F.col(lon), F.col(lat), width), span(0).alias("_t"))
    by = ["_x", "_y", "_t"]
    parts = own.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("_parts"))
    parts = F.broadcast(parts.where("_parts > 1"))  # at most one short row for BLOCK_ROWS records
    cut = F.coalesce("_parts", F.lit(1))
    dealt = own.join(parts, by, "left").withColumn("_part", F.pmod(F.xxhash64(F.col(f"a.{key}")), cut)).drop("_parts")
    entered = (
        cells_around(records.select(record.alias("b"), F.col(lon).alias("_lon"), F.col(lat).alias("_lat"),
                                    F.explode(F.sequence(span(-seconds), span(seconds))).alias("_t")), metres, width)
        .join(parts, by, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), cut - 1))).drop("_parts", "_lon", "_lat"))
    apart = distance_m(F.col(f"a.{lon}"), F.col(f"a.{lat}"), F.col(f"b.{lon}"), F.col(f"b.{lat}"))
    between = F.abs(wall_seconds(f"a.{at}") - wall_seconds(f"b.{at}"))
    pairs = dealt.join(entered, [*by, "_part"]).where(F.col(f"a.{key}") < F.col(f"b.{key}"))
    return pairs.where((between <= seconds) & (apart <= metres)).select("a", "b")


def score_pairs(pairs: DataFrame, records: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """``id_a``, ``id_b``, ``agreeing`` fields and ``score`` of each pair of ``records``, which have one row per ``key``.

    A field agrees when both values are equal and not blank.  It adds -log2 of the share of all ``records``
    that have that value, so that agreeing on a rare value says more.
    """
    values = F.array(*[F.struct(F.lit(i).alias("field"), F.col(f).alias("value")) for i, f in enumerate(fields)])
    counts = records.select(F.inline(values)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    total = records.select(F.count(F.lit(1))).scalar()
    bits = -F.log2(F.col("n") / total)
    # Both records of a pair are looked up in one join, so all records move once and carry their fields only here.
    known = records.select(F.col(key).alias("_id"), F.filter(values, lambda v: v["value"] != "").alias("_values"))
    ends = pairs.select(F.col(f"a.{key}").alias("id_a"), F.col(f"b.{key}").alias("id_b")).withColumn("_id", F.explode(F.array("id_a", "id_b")))
    of = lambda end: F.max(F.when(F.col("_id") == F.col(end), F.col("_values")))
    agreed = ends.join(known, "_id").groupBy("id_a", "id_b").agg(F.array_intersect(of("id_a"), of("id_b")).alias("_agreed"))
    listed = agreed.select("id_a", "id_b", F.inline_outer("_agreed")).join(counts, ["field", "value"], "left")
    # Added up field by field, so that the sum does not depend on the order in which rows arrive.
    each = [F.coalesce(F.max(F.when(F.col("field") == i, bits)), F.lit(0.0)) for i in range(len(fields))]
    return listed.groupBy("id_a", "id_b").agg(F.count("field").cast("int").alias("agreeing"), sum(each[1:], each[0]).alias("score"))
