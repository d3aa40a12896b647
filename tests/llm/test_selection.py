"""Drawing by likeness, sharding and clustering, each held against a plain version on small tables."""

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashgrid.llm import queries
from crashgrid.llm.clustering import cluster_vectors
from crashgrid.llm.sharding import deal_rows, shard_of, write_shards
from crashgrid.llm.targeting import checksums, draw_like

DOCS = "doc_id long, text string, rank string, weight string"


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target):
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    raw, wanted = [0] * 10000, [0] * 10000
    for texts, counts in (([t for _, t in docs], raw), (target, wanted)):
        for t in texts:
            for f in features(t)[1]:
                counts[bucket(f)] += 1
    S, T = sum(raw), sum(wanted)
    gain = [math.floor(1000 * math.log((t + 1) * (S + 10000) / ((s + 1) * (T + 10000)))) for s, t in zip(raw, wanted)]
    rows = []
    for key, t in docs:
        words, fs = features(t)
        weight = sum(gain[bucket(f)] for f in fs)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(words), len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-r[4], r[0] is None, r[0] or 0, -r[2]) for r in rows if r[1] >= 20)
    return rows, [(s, k if not none else None) for s, none, k, _ in able[: len(able) * 5 // 100]]


def test_checksums_of_all_lengths():
    line = os.urandom(5000)
    sizes = np.array([0, 1, 2, 2, 255, 256, 257, 1000, 3, 1])
    starts = np.array([7, 4999, 0, 4998, 10, 20, 30, 4000, 1, 0])
    assert checksums(line, starts, sizes).tolist() == [zlib.crc32(line[a : a + n]) for a, n in zip(starts, sizes)]


def test_draw_equals_a_plain_one(spark):
    rng = np.random.default_rng(1)
    words = ["Alpha", "beta", "été", "x1", "9", "--", "γδ", "road", "SIGN", "w" * 300]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(400)]
    docs += [(None, "road " * 30), (None, None), (5, docs[5][1]), (5, "Road_sign " * 30), (1000, ""), (1001, None), (1002, "z" * 200_000), (1003, "É, ab﻿c " * 9000)]
    target = ["road sign alpha", "Alpha x1 beta road", None, ""]
    df = spark.createDataFrame([(*d, "clash", "clash") for d in docs], DOCS).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = draw_like(df, wanted).collect()
    rows, drawn = plain_draw(docs, target)
    by = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted((tuple(r)[:5] for r in got), key=by) == sorted(rows, key=by)
    assert [(-r.score, r.doc_id) for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1))


def test_draw_from_nothing_and_towards_nothing(spark):
    none = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(1, "a b c " * 20, "", "")], DOCS)
    assert draw_like(none, some).collect() == []
    (row,) = draw_like(some, none).collect()
    assert row.n_features == 177 and row["rank"] is None


def plain_shard(spark, keys, shards):
    """Each key moves to a new shard with the chance that keeps shards equal, tried shard by shard."""
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    return {r.k: r.s for r in df.select("k", shard_of(F.col("k"), shards).alias("s")).collect()}


def test_appended_shards_only_take_rows(spark):
    keys = list(range(20_000))
    before = plain_shard(spark, keys, 1)
    assert set(before.values()) == {0}
    for shards in (2, 3, 7, 24, 25):
        now = plain_shard(spark, keys, shards)
        counts = np.bincount(list(now.values()), minlength=shards)
        assert len(counts) == shards and abs(counts - len(keys) / shards).max() < 6 * (len(keys) / shards) ** 0.5
        if shards in (2, 3, 25):
            moved = [k for k in keys if now[k] != before[k]]
            assert {now[k] for k in moved} == {shards - 1} and len(moved) == counts[-1]
        before = now


def test_rows_get_gapless_slots(spark):
    texts = ["same"] * 300 + [None, "", "é𝔘", "long " * 50_000]
    rows = [(i if i % 7 else 3, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, "n", "", "")] * 40
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot string").repartition(6)
    got = deal_rows(df, 5).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (k or -1, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for k, t, *_ in rows)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    grown = plain_shard(spark, [r.doc_id for r in got], 6)
    assert all(r.grown_shard == grown[r.doc_id] and r.grown_shard in (r.shard, 5) for r in got)
    assert deal_rows(df.limit(0), 5).collect() == []
    with pytest.raises(ValueError):
        deal_rows(df, 0)


def test_written_shards_hold_every_row(spark, scratch):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("old").alias("shard"), F.col("id").cast("string").alias("text"))
    path = os.path.join(scratch, "shards")
    write_shards(df, path, 4, files=2)
    back = spark.read.parquet(path)
    assert sorted(r.doc_id for r in back.collect()) == list(range(500))
    assert back.where(shard_of(F.col("doc_id"), 4) != F.col("shard")).isEmpty()


def plain_clusters(rows, k=8, rounds=10):
    kept = [(key, [math.floor(1024 * float(np.float32(x))) for x in v]) for key, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=digest)[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda i: (far(v, centroids[i]), i))
    for _ in range(rounds):
        own = [nearest(v) for _, v in kept]
        for i in range(len(centroids)):
            held = [v for (_, v), c in zip(kept, own) if c == i]
            if held:
                centroids[i] = [sum(x) // len(held) for x in zip(*held)]
    return sorted((str(key), nearest(v), far(v, centroids[nearest(v)]), centroids[nearest(v)]) for key, v in kept)


@pytest.mark.parametrize("n, rounds", [(300, 10), (300, 2), (5, 10)])
def test_clusters_equal_plain_ones(spark, n, rounds):
    rng = np.random.default_rng(n)
    middle = rng.normal(size=(12, 64))
    rows = [(i, (middle[i % 12] + rng.normal(size=64) * 0.7).astype(np.float32).tolist()) for i in range(n)]
    rows += [(1, rows[1][1]), (None, rows[2][1]), (900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [None] * 64), (904, [float("inf")] * 64), (905, [])]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, cluster string").repartition(4)
    got = cluster_vectors(df, rounds=rounds).collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance, r.centroid) for r in got) == plain_clusters(rows, rounds=rounds)
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    for c in {r.cluster for r in got}:
        assert {r.cluster_inertia for r in got if r.cluster == c} == {sum(r.distance for r in got if r.cluster == c)}


def test_no_vectors_no_clusters(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    empty = cluster_vectors(df)
    assert empty.collect() == [] and "inertia" in empty.columns


def test_registered_columns(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    types = lambda df: [f"{n} {t}" for n, t in df.dtypes]
    assert types(queries.target_draw(spark, small)) == ["doc_id bigint", "n_features bigint", "weight bigint", "score bigint", "rank bigint"]
    assert types(queries.shard_places(spark, small)) == [
        "doc_id bigint", "size bigint", "text_crc32 bigint", "law string", "shard int", "slot bigint", "grown_shard int"]
    found = queries.vector_clusters(spark, small)
    assert types(found) == ["vec_id bigint", "cluster int", "distance bigint", "cluster_inertia bigint", "inertia bigint", "centroid_sha256 string"]
    digests = {hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest() for r in cluster_vectors(
        spark.read.parquet(os.path.join(small, "embeddings.parquet"))).collect()}
    assert {r.centroid_sha256 for r in found.collect()} == digests
