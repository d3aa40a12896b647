"""Near duplicates, packing, neighbours and resampling against brute force."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from crashgrid.llm.components import connected_components
from crashgrid.llm.neighbours import nearest_neighbours
from crashgrid.llm.packing import pack, pack_documents, pack_rows, sequence_cost
from crashgrid.llm.resampling import fit_ratio, kth_largest, resample
from crashgrid.llm.simhash import covering_masks, fingerprint, keep_one_of_each, linked_fingerprints, near_duplicates, simhash


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    draw = random.Random(4)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 480)] + [(500, i) for i in range(501, 560)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = components({x for link in links for x in link}, links)
    assert got == {n: c for n, c in wanted.items() if n in got}
    assert all(n in got for a, b in links if a != b for n in (a, b))
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_every_pair_within_the_radius_agrees_under_a_mask():
    masks = covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_links_join_what_brute_force_joins(spark):
    draw = random.Random(6)
    values = {0, -1}
    for _ in range(25):
        v = draw.getrandbits(64) - (1 << 63)
        for _ in range(12):
            values.add(v)
            for _ in range(draw.randrange(1, 4)):
                v ^= 1 << draw.randrange(63)
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    made = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 2).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 2 for a, b in made)
    assert components(values, made) == components(values, near)


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base), (9, base.upper()), (7, None), (8, ""), (6, " \n"), (1, "quite another text with words"), (1, "quite another text with words"), (None, "x")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, component string")
    got = sorted((r.doc_id, r.component) for r in near_duplicates(df).collect())
    assert got == [(1, 1), (1, 1), (3, 3), (5, 3), (6, 6), (7, 6), (8, 6), (9, 3)]
    kept = keep_one_of_each(df)
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 1), (False, 3), (False, 6), (True, None)]
    assert near_duplicates(df.where("false")).collect() == []
    assert spark.range(1).select(fingerprint(F.lit("a b"), 3)).first()[0] == simhash("A\tb", 3)


def test_texts_that_share_an_id_are_judged_apart(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(300)) for c in "ab")
    rows = [(1, one), (1, other), (1, other), (2, one), (3, other)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect())) == [(1, one), (1, other)]


def test_packing_keeps_every_character(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    draw = random.Random(8)
    words = ["lamp", "Straße", "it's", "42", "\n", "", "你好", "qzxv" * 9]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 900))) for _ in range(300)]
    texts += [None, "", " \n", texts[0], "a b\n" * 5000, "qx7" * 9000 + " end", "é" * 3000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length long").coalesce(2)
    lengths = (512, 2048, 4096)
    rows = pack_documents(df, vocabulary, lengths=lengths, part=100_000).collect()
    whole, used = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[r.doc_id].append((r.piece, r.start, r.text))
        used[r.sequence, r.length].append((r.position, r.size))
        assert r.size == len(library.encode(r.text, add_special_tokens=False).ids) + 1
    assert {k: "".join(p[2] for p in sorted(v)) for k, v in whole.items()} == {i: t for i, t in enumerate(texts) if t}
    assert all(texts[k][at:].startswith(t) for k, v in whole.items() for _, at, t in v)
    assert max(map(len, whole.values())) > 2
    for (_, length), pieces in used.items():
        ends = 0
        for at, size in sorted(pieces):
            assert at == ends
            ends = at + size
        assert ends <= length and length == min(c for c in lengths if c >= ends)
    assert sum(r.size for r in rows) / sum(length for _, length in used) > 0.9
    assert pack_documents(df.where("false"), vocabulary).collect() == []


def test_rows_are_packed_by_any_size(spark):
    sizes = [5, 3, None, 0, -1, 9, 8, 3, 5]
    df = spark.createDataFrame([(n, "kept", "old") for n in sizes], "size int, note string, sequence string").coalesce(1)
    rows = pack_rows(df, lengths=(4, 8)).collect()
    assert [r.size for r in rows] == sizes and {r.note for r in rows} == {"kept"}
    assert [r.position is None for r in rows] == [r.sequence is None for r in rows] == [n not in range(1, 9) for n in sizes]
    assert sorted(r.length for r in rows if r.length) == [8] * 5
    assert len({r.sequence for r in rows if r.length}) == 3


def cheapest(sizes, lengths):
    """The least cost of any packing, by trying all."""
    best = math.inf

    def place(i, loads):
        nonlocal best
        if i == len(sizes):
            best = min(best, sum(sequence_cost(min(c for c in lengths if c >= load)) for load in loads))
            return
        for at in range(len(loads)):
            if loads[at] + sizes[i] <= lengths[-1]:
                place(i + 1, [*loads[:at], loads[at] + sizes[i], *loads[at + 1 :]])
        place(i + 1, [*loads, sizes[i]])

    place(0, [])
    return best


def test_packings_cost_little_more_than_the_cheapest():
    draw = random.Random(4)
    paid = []
    for _ in range(150):
        sizes = [draw.randrange(1, 33) * 256 for _ in range(draw.randrange(1, 8))]
        lengths = (2048, 4096, 8192)
        paid.append(sum(map(sequence_cost, pack(sizes, lengths)[1])) / cheapest(sizes, lengths))
    assert min(paid) >= 1 - 1e-9
    assert sum(p < 1 + 1e-9 for p in paid) > 130 and max(paid) < 1.2


@pytest.mark.parametrize("sizes, lengths", [
    ([1100] * 70, [8192] * 10),  # seven fill a longer sequence, where a short one stays half empty
    ([1100] * 8, [8192, 2048]),  # the last one needs a short sequence only
    ([2048] * 5, [2048] * 5),
    ([1500] * 2 + [548] * 2, [2048] * 2),
    ([5000, 100], [8192]),
    ([], []),
])
def test_the_cheapest_length_is_used(sizes, lengths):
    places, used = pack(sizes)
    assert used == lengths
    assert len(set(places)) == len(sizes)


def brute_neighbours(vectors, k=5):
    ids = np.array([i for i, _ in vectors])
    x = np.array([v for _, v in vectors], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for i in np.flatnonzero(ids % 50 == 0):
        like = np.where(ids == ids[i], -9, x @ x[i]).round(12)
        found[int(ids[i])] = [int(ids[j]) for j in np.lexsort((ids, -like))[:k] if like[j] > -9]
    return found


def neighbours(df, **options):
    got = defaultdict(list)
    for r in nearest_neighbours(df.where("vec_id % 50 = 0"), df, **options).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    return got


def test_few_vectors_are_searched_exactly(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [2.0, 0.2]), (50, [0.0, -1.0])]
    odd = [(100, None), (150, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0]), (7, [])]
    df = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>")
    assert neighbours(df) == {0: [1, 2, 50], 50: [0, 1, 2]}
    assert neighbours(df.where("vec_id = 100")) == {}
    assert neighbours(df.where("vec_id = 0")) == {}


def test_only_vectors_of_equal_size_are_compared(spark):
    rng = np.random.default_rng(1)
    long = [(i, rng.standard_normal(8).tolist()) for i in range(400)]
    short = [(i, rng.standard_normal(3).tolist()) for i in range(400, 408)] + [(450, [1.0, 2.0, 3.0]), (500, [1.0] * 5)]
    got = neighbours(spark.createDataFrame(long + short, "vec_id long, embedding array<double>"))
    assert {q: w for q, w in got.items() if q >= 400} == brute_neighbours(short[:-1])
    wanted = brute_neighbours(long)
    assert sum(len(set(got[q]) & set(w)) for q, w in wanted.items()) >= 0.9 * 5 * len(wanted)


def test_recall(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((30, 16))
    vectors = [(i, (centres[i % 30] + 0.5 * rng.standard_normal(16)).astype(np.float32).tolist()) for i in range(5000)]
    vectors += [(i, vectors[7][1]) for i in range(5000, 6000)]  # many copies of one vector
    got = neighbours(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    wanted = brute_neighbours(vectors)
    assert got.keys() == wanted.keys()
    assert sum(len(set(got[q]) & set(w)) for q, w in wanted.items()) >= 0.9 * 5 * len(wanted)
    assert got[5000] == [7, 5001, 5002, 5003, 5004]


def test_resampling_prefers_the_target(spark):
    draw = random.Random(9)
    good, bad = [f"good{i}" for i in range(300)], [f"bad{i}" for i in range(300)]
    rows = [(i, " ".join(draw.choices(bad if i % 4 == 0 else good, k=80)), 0.5) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, weight double")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), None) for i in range(800)] + [(None, 1, None)], "doc_id long, quality long, text string")
    kept = {r.doc_id for r in resample(df, labels).collect()}
    unseen = range(800, 2000)
    assert sum((i in kept) == (i % 4 != 0) for i in unseen) >= 0.97 * len(unseen)
    assert resample(df, labels.where("false")).count() == 2000
    assert resample(df.where("false"), labels).count() == 0
    odd = spark.createDataFrame([(None,), ("",), (" ",)], "text string")
    assert [r[0] for r in odd.select(fit_ratio(df, labels).weight("text")).collect()] == [0.0] * 3


def test_shares_drawn_follow_the_weights(spark):
    rows = [(i, "fine words here " * 20 if i % 2 else "other stuff there " * 20) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(1, 400, 2)] + [(i, 1) for i in range(0, 60, 2)], "doc_id long, quality long")
    weight = {r.doc_id: r.w for r in df.where("doc_id < 2").select("doc_id", fit_ratio(df, labels).weight("text").alias("w")).collect()}
    excerpt = math.log(3) / (weight[1] - weight[0])  # the first kind is three times as likely to be drawn
    drawn = [r.doc_id % 2 for seed in range(3) for r in resample(df, labels, excerpt=excerpt, seed=seed, size=200).collect()]
    assert len(drawn) == 600 and abs(sum(drawn) / 600 - 0.75) < 0.06


@pytest.mark.parametrize("k", [1, 2, 500, 999, 1000])
def test_kth_largest(spark, k):
    values = [float(i % 700) ** 3 for i in range(1000)]
    assert kth_largest(spark.createDataFrame([(v,) for v in values], "v double"), k, enough=20) == sorted(values)[-k]


def test_pipeline_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        assert 0 < out.count() <= docs.count()
        assert stage(spark, docs.where("false"), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 100
