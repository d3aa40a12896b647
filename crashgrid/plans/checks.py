"""Data checks and corrections around landing.

Every check is a grouped aggregation or a join; windows are used only where
the group is one record id (a handful of copies) or the output is a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.functions.parsing import int_or_null, us_timestamp_or_null
from crashgrid.plans.landing import violation_candidates
from crashgrid.sources.readers import VIOLATION_FIELDS


def quarantine_duplicates(pages: DataFrame) -> DataFrame:
    """Candidates keyed landing rejects: repeats of an earlier row_id and NULL row_ids.

    ``kept_page_id``/``kept_item`` locate the landed candidate of the same
    row_id, and ``same_as_kept`` says whether all named positions equal it
    (NULL equal to NULL).
    """
    cand = violation_candidates(pages, strict=False)
    fields = list(VIOLATION_FIELDS)
    packed = F.struct(*[F.col(c) for c in fields])
    keyed = cand.where(F.col("row_id").isNotNull())
    kept = keyed.groupBy("row_id").agg(
        F.min(F.struct("page_id", "item", packed.alias("v"))).alias("k")
    ).select(
        F.col("row_id").alias("_kid"),
        F.col("k.page_id").alias("kept_page_id"),
        F.col("k.item").alias("kept_item"),
        F.col("k.v").alias("_kv"),
    )
    later = keyed.join(kept, keyed["row_id"] == kept["_kid"]).where(
        (F.col("page_id") != F.col("kept_page_id")) | (F.col("item") != F.col("kept_item"))
    )
    same = F.lit(True)
    for c in fields:
        same = same & F.col(c).eqNullSafe(F.col("_kv")[c])
    rejected = later.select("page_id", "item", "row_id", "kept_page_id", "kept_item", same.alias("same_as_kept"))
    nulls = cand.where(F.col("row_id").isNull()).select(
        "page_id", "item", "row_id",
        F.lit(None).cast("bigint").alias("kept_page_id"),
        F.lit(None).cast("int").alias("kept_item"),
        F.lit(None).cast("boolean").alias("same_as_kept"),
    )
    return rejected.unionByName(nulls)


def reconcile_counts(pairs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """``name, source_rows, stored_rows, difference`` for (name, source, stored) triples."""
    out = None
    for name, source, stored in pairs:
        s = source.agg(F.count(F.lit(1)).alias("source_rows")).withColumn("name", F.lit(name))
        t = stored.agg(F.count(F.lit(1)).alias("stored_rows")).withColumn("name", F.lit(name))
        row = s.join(t, "name").select(
            "name", "source_rows", "stored_rows",
            (F.col("source_rows") - F.col("stored_rows")).alias("difference"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def oldest_and_newest(df: DataFrame, ts_col: str, id_col: str, order: Sequence[str], feed: str) -> DataFrame:
    """The earliest and latest rows by ``ts_col``; ties go to the first delivered row."""
    pos = F.struct(*[F.col(c) for c in order])
    lo = df.agg(F.min(F.struct(F.col(ts_col).alias("t"), pos.alias("p"), F.col(id_col).alias("i"))).alias("r"))
    hi_key = F.struct(F.col(ts_col).alias("t"), F.struct(*[(-F.col(c)).alias(c) for c in order]).alias("p"),
                      F.col(id_col).alias("i"))
    hi = df.agg(F.max(hi_key).alias("r"))
    oldest = lo.where(F.col("r").isNotNull()).select(
        F.lit(feed).alias("feed"), F.lit("oldest").alias("which"),
        F.col("r.i").alias("record_id"), F.col("r.t").alias("ts"))
    newest = hi.where(F.col("r").isNotNull()).select(
        F.lit(feed).alias("feed"), F.lit("newest").alias("which"),
        F.col("r.i").alias("record_id"), F.col("r.t").alias("ts"))
    return oldest.unionByName(newest)


def invalid_crash_lines(raw: DataFrame) -> DataFrame:
    """One row per line and field whose text would fail strict landing."""
    checks = F.array(
        F.struct(F.lit("CRASH_DATE").alias("field"), F.col("CRASH_DATE").alias("value"),
                 us_timestamp_or_null(F.col("CRASH_DATE")).isNull().alias("bad")),
        F.struct(F.lit("DATE_POLICE_NOTIFIED").alias("field"), F.col("DATE_POLICE_NOTIFIED").alias("value"),
                 us_timestamp_or_null(F.col("DATE_POLICE_NOTIFIED")).isNull().alias("bad")),
        F.struct(F.lit("POSTED_SPEED_LIMIT").alias("field"), F.col("POSTED_SPEED_LIMIT").alias("value"),
                 int_or_null(F.col("POSTED_SPEED_LIMIT")).isNull().alias("bad")),
    )
    bad = F.filter(checks, lambda s: s["bad"])
    return raw.select("src_pos", F.explode(bad).alias("b")).select("src_pos", "b.field", "b.value")


def correction_log(raw: DataFrame, id_col: str = "CRASH_RECORD_ID", pos_col: str = "src_pos") -> DataFrame:
    """Per id delivered more than once: line count, first/last position, the
    columns the last line changed, and the number of distinct versions."""
    # Few ids repeat: whole lines are only compared, and shuffled, for those.
    repeated = raw.groupBy(id_col).agg(F.count(F.lit(1)).alias("_lines")).where("_lines >= 2").select(F.col(id_col).alias("_id"))
    raw = raw.join(repeated, raw[id_col].eqNullSafe(repeated["_id"]), "left_semi")
    cols = [c for c in raw.columns if c != pos_col]
    norm = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols}
    content = F.struct(*[norm[c].alias(c) for c in cols])
    agg = raw.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.struct(F.col(pos_col).alias("p"), content.alias("v"))).alias("first"),
        F.max(F.struct(F.col(pos_col).alias("p"), content.alias("v"))).alias("last"),
        F.count_distinct(content).alias("distinct_versions"),
    ).where(F.col("lines") >= 2)
    names = sorted(cols, key=lambda s: s.encode())
    changed = F.array(*[
        F.when(F.col("first.v")[c] != F.col("last.v")[c], F.lit(c)) for c in names
    ])
    return agg.select(
        id_col, "lines",
        F.col("first.p").alias("first_pos"), F.col("last.p").alias("last_pos"),
        "distinct_versions",
        F.filter(changed, lambda x: x.isNotNull()).alias("changed_columns"),
    )


def late_lines(df: DataFrame, ts_col: str, pos_col: str, days: int = 7,
               chunk_rows: int = 1 << 20) -> DataFrame:
    """Mark lines whose time is more than ``days`` behind the greatest earlier time.

    ``high_mark`` is the running maximum of ``ts_col`` over all lines with a
    smaller position, computed without sorting everything in one task:
    positions are cut into chunks of ``chunk_rows``; a window inside each
    chunk gives the running maximum there, and a running maximum over the
    per-chunk maxima (one row per chunk) gives the mark each chunk starts
    from.
    """
    chunk = F.floor(F.col(pos_col) / chunk_rows)
    data = df.withColumn("_chunk", chunk)
    chunk_max = data.groupBy("_chunk").agg(F.max(ts_col).alias("_cmax"))
    carry = chunk_max.select(
        F.col("_chunk").alias("_c_chunk"),
        F.max("_cmax").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    within = Window.partitionBy("_chunk").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, -1)
    local = data.withColumn("_local", F.max(ts_col).over(within))
    joined = local.join(carry, local["_chunk"] == carry["_c_chunk"], "left")
    out = joined.withColumn("high_mark", F.greatest(F.col("_local"), F.col("_carry")))
    late = F.col("high_mark") > F.col(ts_col) + F.make_dt_interval(F.lit(days))
    gap = F.col("high_mark") - F.col(ts_col)
    return out.withColumn("late", F.coalesce(late, F.lit(False))).withColumn(
        "days_late", F.extract(F.lit("DAY"), gap).cast("bigint")
    ).drop("_chunk", "_c_chunk", "_carry", "_local")


def profile_columns(df: DataFrame, feed: str) -> DataFrame:
    """One row per text column of ``df``: rows, missing and distinct values, and the most frequent value.

    Values that are NULL, empty or only white space are missing.  Equal values are counted together
    before the shuffle, and the most frequent one is a minimum over the counts, so no task holds a
    column's values.  An empty table gives one row per column, with zeros.
    """
    present = lambda c: F.when(F.col(c).rlike(r"(?U)\S"), F.col(c))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), present(c).alias("value")) for c in df.columns])
    counted = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    names = F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name")
    zeros = df.sparkSession.range(1).select(names, F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"))
    found = F.col("value").isNotNull()
    return counted.unionByName(zeros).groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(found, 0).otherwise(F.col("n"))).alias("missing_rows"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(found, F.struct((-F.col("n")).alias("less"), "value"))).alias("_top"),
    ).select(F.lit(feed).alias("feed"), "column_name", "total_rows", "missing_rows", "distinct_values",
             F.col("_top.value").alias("top_value"), F.coalesce(-F.col("_top.less"), F.lit(0)).cast("bigint").alias("top_rows"))
