"""The corpus pipeline: from raw documents to packed training sequences.

Every stage reads all that its predecessor kept, stored as Parquet in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens.llm.corpus_jobs import ACCEPT, tokenizer_path, trained_quality, trained_toxicity
from crawlens.llm.mixing import mix
from crawlens.llm.near_duplicates import near_duplicate_groups
from crawlens.llm.packing import packed_documents
from crawlens.llm.quality import quality_score
from crawlens.llm.toxicity import toxicity_score
from crawlens.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject."""
    return docs.where(toxicity_score(F.col("text"), trained_toxicity(spark, sf_dir)) < ACCEPT)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their nearest labelled neighbours do not surely call bad.

    A document goes only when bad is as sure as good must be elsewhere, so doubtful ones stay.
    """
    return docs.where(quality_score(F.col("text"), trained_quality(spark, sf_dir)) > 1 - ACCEPT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8): the one with the smallest id."""
    repeated = near_duplicate_groups(docs, words=5, percent=80).where(~F.col("kept")).select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their tempered weights."""
    return mix(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4,096 tokens: the pieces with their ids and places."""
    return packed_documents(docs, tokenizer_path(), 4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the last one's stored result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = new_run_dir(spark, "pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{n}")
        docs = spark.read.parquet(f"{root}/{n}")
    return docs
