"""Input tables, read with declared schemas.

``tables_dir`` holds one Parquet dataset per table (``<name>.parquet``), which may be a
single file or a Hive-partitioned folder; with ``crawl=``/``subset=`` folders the filters
below prune partitions, and on a flat file they are pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlens import schemas
from crawlens.functions.text import crawl_id, crawl_name, strip_prefix


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl dimension, with ``crawl_id`` (name without prefix) added."""
    return read_table(spark, tables_dir, "crawls", schemas.CRAWLS).withColumn("crawl_id", crawl_id(F.col("crawl")))


def read_url_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the URL index, all crawls and subsets."""
    return read_table(spark, tables_dir, "url_index", schemas.URL_INDEX)


def read_wet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wet_records", schemas.WET_RECORDS)


def read_wat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wat_records", schemas.WAT_RECORDS)


def read_emotion_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "emotion_lexicon", schemas.EMOTION_LEXICON)


def read_emotion_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "emotion_examples", schemas.EMOTION_EXAMPLES)


def study_crawl_ids(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    """One row per crawl id of the study: the given ids, or every crawl of the crawl table."""
    if crawls is not None:
        ids = list(dict.fromkeys(strip_prefix(c) for c in crawls))
        return spark.createDataFrame([(c,) for c in ids], "crawl string")
    return read_crawls(spark, tables_dir).select(F.col("crawl_id").alias("crawl"))


def index_scan(
    spark: SparkSession,
    tables_dir: str,
    crawls: Iterable[str] | None = None,
    subset: str = "warc",
) -> DataFrame:
    """Page captures of the chosen crawls (default: every crawl of the crawl table).

    Only rows of ``subset`` and of the chosen crawls are read; ``crawl`` becomes the id
    without ``CC-MAIN-``.  Repeated rows stay repeated.
    """
    index = read_url_index(spark, tables_dir).where(F.col("subset") == subset)
    if crawls is not None:
        names = sorted({crawl_name(c) for c in crawls})
        index = index.where(F.col("crawl").isin(names))
    else:
        known = read_crawls(spark, tables_dir).select("crawl")
        index = index.join(known, "crawl", "left_semi")
    return index.select(
        crawl_id(F.col("crawl")).alias("crawl"),
        "url",
        "url_host_name",
        "url_host_tld",
        "warc_filename",
        "warc_record_offset",
        "warc_record_length",
        "warc_segment",
    )
