"""Streaming jobs run to completion over the current tables, each with fresh state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlens.session import new_run_dir
from crawlens.sources.tables import study_crawl_ids, table_path
from crawlens.streaming import jobs as S


def streaming_topic_volume(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Topic captures per crawl from the index read as a stream."""
    run = run_dir or new_run_dir(spark, "stream-topic-volume")
    S.run_topic_counts(spark, table_path(tables_dir, "url_index"), f"{run}/state", f"{run}/out")
    return S.topic_volume_result(spark, f"{run}/out", study_crawl_ids(spark, tables_dir))


def streaming_daily_topic_captures(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Topic captures per crawl and UTC day from the index read as a stream."""
    run = run_dir or new_run_dir(spark, "stream-daily-captures")
    S.run_topic_counts(spark, table_path(tables_dir, "url_index"), f"{run}/state", f"{run}/out", by_day=True)
    return S.daily_captures_result(spark, f"{run}/out", study_crawl_ids(spark, tables_dir))


DAILY_TOPIC_CAPTURES_SQL = """
SELECT substr(crawl, 9) AS crawl, (fetch_time AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n
FROM url_index
WHERE subset = 'warc' AND crawl IN (SELECT crawl FROM crawls) AND url_host_tld = 'uk' AND contains(lower(url), 'covid') AND contains(lower(url), '/news/')
GROUP BY ALL
"""


def streaming_page_term_frequency(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Relevance of every first text record per (file, URL), from the records as a stream."""
    run = run_dir or new_run_dir(spark, "stream-page-frequency")
    S.run_to_end(S.start_page_frequency(spark, table_path(tables_dir, "wet_records"), f"{run}/state", f"{run}/out"))
    return S.page_frequency_result(spark, f"{run}/out")
