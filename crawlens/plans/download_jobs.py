"""Planning the download of new crawls from their index."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens.config import TEXT_TERMS
from crawlens.operators import planning, records
from crawlens.plans.index_jobs import index_scan
from crawlens.session import results_root, stored
from crawlens.sources.storage import new_run
from crawlens.sources.tables import read_wet_records


def download_plan(spark: SparkSession, tables_dir: str, last_known: str = "2020-50", tld: str = "uk", terms: Iterable[str] = TEXT_TERMS, out_root: str | None = None) -> DataFrame:
    """Pages of the crawls after ``last_known`` with the likelihood that they write about the topic.

    Learns from the texts of crawls up to ``last_known`` and reads no later text.  The later
    crawls' archive files are stored under ``download_plan``, those with most to expect first.
    """
    pages = records.page_inputs(index_scan(spark, tables_dir).where(F.col("url_host_tld") == tld))
    texts = records.score_pages(pages.where(F.col("crawl") <= last_known), read_wet_records(spark, tables_dir), tuple(terms))
    known = texts.select("url", (F.col("word_frequency") > 0).cast("double").alias("about"))
    later = pages.where(F.col("crawl") > last_known).select("crawl", "url", "warc_filename")
    planned = stored(planning.topic_likelihood(later, known), "planned-pages")
    planning.archive_plan(planned).write.parquet(new_run(f"{out_root or results_root(spark, tables_dir)}/download_plan"))
    return planned
