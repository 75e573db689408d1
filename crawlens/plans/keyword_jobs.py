"""Keyword jobs: each topic page's best keyword, stored per crawl as ``news_keywords``,
and the keyword weights the visualisation uses (counts, relevance-weighted importance,
top-k with a representative page, word-cloud weights, maps, exports and trends)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens import schemas
from crawlens.config import TEXT_TERMS
from crawlens.functions.text import term_frequency
from crawlens.operators import keywords as kw
from crawlens.plans.text_jobs import crawl_ids_list, fetch_text, frequency_table, parameters_of
from crawlens.session import checkpointed, results_root
from crawlens.sources.storage import CrawlTable, export_rows, new_run


def keyword_table(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> CrawlTable:
    return CrawlTable(spark, out_root or results_root(spark, tables_dir), "news_keywords", schemas.PAGE_KEYWORDS)


def page_keywords(
    spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None, out_root: str | None = None
) -> DataFrame:
    """Best keyword of each fetched topic page; stored per crawl, returns the stored rows."""
    ids = crawl_ids_list(spark, tables_dir, crawls)
    table = keyword_table(spark, tables_dir, out_root)
    table.replace(kw.extract_keywords(fetch_text(spark, tables_dir, ids)), ids)
    return table.read(ids)


def keyword_counts(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return kw.keyword_counts(page_keywords(spark, tables_dir, crawls))


def _inputs(spark: SparkSession, tables_dir: str, crawls) -> tuple[DataFrame, DataFrame]:
    """Stored keywords and relevance of each page, from one read of the texts."""
    ids = crawl_ids_list(spark, tables_dir, crawls)
    text = checkpointed(fetch_text(spark, tables_dir, ids))
    keywords, frequency = keyword_table(spark, tables_dir), frequency_table(spark, tables_dir)
    keywords.replace(kw.extract_keywords(text), ids)
    frequency.replace(text.select("crawl", "url", term_frequency(F.col("text"), TEXT_TERMS)), ids, parameters_of(TEXT_TERMS))
    return keywords.read(ids), frequency.read(ids)


def keyword_importance(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return kw.keyword_importance(*_inputs(spark, tables_dir, crawls))


def top_keywords(spark: SparkSession, tables_dir: str, k: int = 50, crawls: Iterable[str] | None = None) -> DataFrame:
    return kw.top_keywords(*_inputs(spark, tables_dir, crawls), k=k)


def cloud_weights(spark: SparkSession, tables_dir: str, max_words: int = 200, crawls: Iterable[str] | None = None) -> DataFrame:
    return kw.cloud_weights(*_inputs(spark, tables_dir, crawls), max_words=max_words)


def keyword_map(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    return kw.keyword_map(top_keywords(spark, tables_dir, crawls=crawls))


def keyword_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kw.keyword_trend(top_keywords(spark, tables_dir))


def keyword_trend_by_host(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Per top keyword and leading host: crawls led, first and last, importance and share."""
    return kw.keyword_host_leaders(*_inputs(spark, tables_dir, None), k=k)


EXPORT_SCHEMA = "name string, value double, url string, crawl string"


def export_top_keywords(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write each crawl's top keywords as JSON lines and as header-less CSV (one folder
    per crawl); returns the JSON files read back."""
    root = out_root or results_root(spark, tables_dir)
    top = top_keywords(spark, tables_dir)
    run = new_run(f"{root}/export")
    export_rows(top, f"{run}/top_keywords_json", "json")
    export_rows(top, f"{run}/top_keywords_csv", "csv")
    back = spark.read.schema(EXPORT_SCHEMA).json(f"{run}/top_keywords_json")
    return back.select("crawl", "name", "value", "url")


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a header-less keyword CSV export back."""
    return spark.read.schema(EXPORT_SCHEMA).option("header", "false").csv(path).select("crawl", "name", "value", "url")
