"""Deal rows into shards by jump consistent hashing, in SQL functions only.

A key jumps from shard to shard, each time to a higher one drawn from a hash of the key and
of where it stands, and rests before it would leave the last shard.  No table of shards is
kept, and when shards are appended a key either stays or jumps into a new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.session import checkpoint_root

#: Rows of one shard that one task numbers: 2 to the power of this, at most.
_BLOCK_BITS = 16


def jump(key: Column, shards: int) -> Column:
    """Where ``key`` rests among ``shards`` shards, and where it would jump next.

    A struct of ``at`` and ``next``, which is ``shards`` or more.  Keys are hashed as text, so a
    number and its digits rest in the same shard.  All null keys rest in one shard.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.struct(F.coalesce(key.cast("string"), F.lit("")).alias("key"), F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next"))
    # Each jump leads at least one shard on, so there are no more jumps than shards.
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)), start,
        lambda s, _: F.when(s["next"] < shards, _jumped(s)).otherwise(s),
        lambda s: F.struct(s["at"].cast("int").alias("at"), s["next"].alias("next")))


def _jumped(s: Column) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(s["key"], s["next"]), 33) + 1
    return F.struct(s["key"].alias("key"), s["next"].alias("at"), F.floor((s["next"] + 1) * (F.lit(2147483648.0) / draw)).alias("next"))


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, from 0."""
    return jump(key, shards)["at"]


def deal_rows(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text", overhead: int = 8) -> DataFrame:
    """One row for each row of ``df``: ``key``, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's length in UTF-8 bytes plus ``overhead``, ``text_crc32`` its unsigned
    checksum, ``slot`` the row's place in its shard, from 0 without gaps and in the order of the
    input, and ``grown_shard`` its shard if there were one more.  A null text counts as empty.
    Rows with a null key share a shard, as do rows with equal keys.  Only the named columns are
    read, so others cannot clash.
    """
    checkpoint_root(df.sparkSession)
    whole, resting = F.coalesce(F.col(text), F.lit("")), F.col("__jump")
    placed = df.select(
        F.col(key).alias("key"), (F.octet_length(whole) + F.lit(overhead).cast("bigint")).alias("size"), F.crc32(whole).alias("text_crc32"),
        jump(F.col(key), shards).alias("__jump"), F.monotonically_increasing_id().alias("position"),
    ).select("key", "size", "text_crc32", resting["at"].alias("shard"), "position",
             F.when(resting["next"] == shards, shards).otherwise(resting["at"]).cast("int").alias("grown_shard"),
             F.shiftright("position", _BLOCK_BITS).alias("block")).checkpoint()
    # Rows are numbered block by block, and each block goes on from those before it: a short row per block.
    within = Window.partitionBy("shard", "block").orderBy("position")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = placed.withColumn("place", F.row_number().over(within)).join(blocks, ["shard", "block"])
    return numbered.select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"), "grown_shard")


def write_shards(df: DataFrame, path: str, shards: int, key: str = "doc_id", files: int = 1) -> None:
    """Write ``df`` with one folder ``shard=N`` per shard, each of up to ``files`` files.

    An input column named ``shard`` is replaced.  Choose ``files`` so that one task can write a file.
    """
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(files))
    dealt = df.drop("shard").withColumn("shard", shard_of(F.col(key), shards))
    dealt.withColumn("__salt", salt).repartition(shards * files, "shard", "__salt").drop("__salt").write.partitionBy("shard").parquet(path)
