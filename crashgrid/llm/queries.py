"""The operators applied to whole tables: each job takes (spark, data_dir) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.llm.bpe import build_lexicon, decode, encode
from crashgrid.llm.clustering import cluster_vectors
from crashgrid.llm.fertility import fit_bands, judge, measure
from crashgrid.llm.licenses import find_notices
from crashgrid.llm.neighbours import nearest_neighbours
from crashgrid.llm.packing import pack_documents
from crashgrid.llm.pii import CHECKED, find_pii, fit_scorer
from crashgrid.llm.resampling import resample
from crashgrid.llm.secrets import STRONG, find_secrets
from crashgrid.llm.sharding import deal_rows
from crashgrid.llm.simhash import near_duplicates
from crashgrid.llm.spans import spans_text
from crashgrid.llm.targeting import draw_like
from crashgrid.session import checkpoint_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def vocabulary(name: str) -> str:
    """The path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _count(spans: str, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts, a digest of those found alone, and all spans."""
    found = find_secrets(_texts(spark, data_dir))
    alone = F.filter("secrets", lambda s: s["rank"] < len(STRONG))
    return found.select("doc_id", *[_count("secrets", k) for k in STRONG],
                        F.sha2(spans_text(alone), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and what they decode to, as digests."""
    texts, file = _texts(spark, data_dir), vocabulary("word_bpe_49k.json")
    coded = texts.select("doc_id", encode(F.col("text"), file, build_lexicon(texts, file)).alias("ids"))
    back = coded.select("doc_id", "ids", decode(F.col("ids"), file).alias("decoded"))
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the checked spans, and all spans."""
    texts = _texts(spark, data_dir)
    found = find_pii(texts, fit_scorer(texts))
    by_kind = F.array_sort(F.transform("pii", lambda s: F.struct(s["rank"], s["start"], s["end"], s["kind"])))
    listed = found.withColumn("pii", by_kind)
    checked = F.filter("pii", lambda s: s["rank"] < len(CHECKED))
    return listed.select("doc_id", *[_count("pii", k) for k in CHECKED],
                         F.sha2(spans_text(checked), 256).alias("base_sha256"), spans_text(F.col("pii")).alias("spans"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document it is linked to."""
    found = near_duplicates(_texts(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece with its text."""
    return pack_documents(_texts(spark, data_dir), vocabulary("word_bpe_49k.json"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, out of all."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: exact places, licences, and how close the best notice is."""
    found = _texts(spark, data_dir).select("doc_id", find_notices("text").alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
                        F.array_join("exact", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score", "spans")


def fluency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality counts and whether the tokenizer rules keep it."""
    checkpoint_root(spark)
    documents = _table(spark, data_dir, "documents")
    measured = documents.select("doc_id", "lang", measure("text", vocabulary("piece_bpe_32k.model")).alias("m")).select("doc_id", "lang", "m.*").checkpoint()
    return judge(measured, fit_bands(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chars_per_token", "byte_share", "entropy")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for their likeness to those labelled good, with their weights."""
    checkpoint_root(spark)
    drawn = resample(_texts(spark, data_dir), _table(spark, data_dir, "labels"))
    return drawn.select("doc_id", "weight", F.lit(True).alias("kept"))


def target_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among the five percent drawn by it."""
    drawn = draw_like(_texts(spark, data_dir), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards that its key decides, and its shard if there were one more."""
    dealt = deal_rows(_texts(spark, data_dir), 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in eight clusters, with each vector's distance and a digest of its centroid."""
    found = cluster_vectors(_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
