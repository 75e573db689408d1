"""Corpus jobs: each applies one operator, with its production parameters, to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens.llm.alignment import alignment
from crawlens.llm.bpe import bpe_ids, bpe_text
from crawlens.llm.clustering import clusters
from crawlens.llm.clustering import whole_vectors as whole_vectors_of_width
from crawlens.llm.examples import id_remainder, labelled_texts
from crawlens.llm.fingerprints import edit_resistance
from crawlens.llm.licences import licences
from crawlens.llm.mixing import mix
from crawlens.llm.near_duplicates import near_duplicate_groups
from crawlens.llm.packing import packed_documents
from crawlens.llm.page_text import page_text
from crawlens.llm.quality import QualityModel, fit_quality, quality_score
from crawlens.llm.sharding import shards
from crawlens.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from crawlens.llm.vector_search import top_products, whole_vectors

#: Labelled texts that a classifier learns from, at most.  The quality classifier compares every text with each of them.
TOXICITY_EXAMPLES = 20_000
QUALITY_EXAMPLES = 4_096
#: Largest shard in bytes of text.
SHARD_BYTES = 64 * 2**20
#: Scores from here on count as label 1.
ACCEPT = 0.7


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names; by default the one that sequences are packed for."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def trained_toxicity(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Learnt from two thirds of the labels; ids with crc32 remainder 1 of 3 are held out."""
    train = id_remainder(F.col("doc_id"), 3) != 1
    return fit_toxicity(labelled_texts(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), "toxic", train, TOXICITY_EXAMPLES))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    model = trained_toxicity(spark, tables_dir)
    return _scored(read(spark, tables_dir, "documents"), id_remainder(F.col("doc_id"), 3) == 1, toxicity_score(F.col("text"), model))


def trained_quality(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Learnt from three quarters of the labels; ids with crc32 remainder 2 of 4 are held out."""
    train = id_remainder(F.col("doc_id"), 4) != 2
    return fit_quality(labelled_texts(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), "quality", train, QUALITY_EXAMPLES))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    model = trained_quality(spark, tables_dir)
    return _scored(read(spark, tables_dir, "documents"), id_remainder(F.col("doc_id"), 4) == 2, quality_score(F.col("text"), model))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens, with a checksum of its ids."""
    placed = packed_documents(read(spark, tables_dir, "documents"), tokenizer_path(), 4096, F.crc32("ids"))
    return placed.select("doc_id", "piece", "start", "length", F.col("digest").alias("ids_crc32"), "sequence_id", "offset")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors most like each 50th one: query_id, rank, vec_id, score."""
    vectors = whole_vectors(read(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    best = top_products(vectors, vectors.where(F.col("key") % 50 == 0), k=5)
    return best.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every web page: page_id, url, text, n_chars."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by 4-word shingles: doc_id, n_shingles, component_id, kept."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"), words=4, percent=80)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document: doc_id, n_bytes, shard, depth, shard_bytes."""
    return shards(read(spark, tables_dir, "documents"), F.octet_length("text"), SHARD_BYTES)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return edit_resistance(read(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families that every document states: doc_id, families, n_statements, lines."""
    return licences(read(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated to tempered source weights: doc_id, source, mix_pass, mix_order."""
    return mix(read(spark, tables_dir, "documents")).select("doc_id", "source", "mix_pass", "mix_order")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text they decode to."""
    path = tokenizer_path()
    coded = read(spark, tables_dir, "documents").select("doc_id", bpe_ids(F.col("text"), path).alias("ids"))
    listed = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2(bpe_text(F.col("ids"), path), 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in every document."""
    return alignment(read(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster among 40: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256."""
    vectors = whole_vectors_of_width(read(spark, tables_dir, "embeddings"), "vec_id", "embedding", width=64)
    return clusters(vectors, k=40, rounds=5, seed="2", width=64).withColumnRenamed("key", "vec_id")
