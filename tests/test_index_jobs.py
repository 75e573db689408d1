"""Index jobs against SQL over the same tables, plus edge cases on built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crawlens.operators import selection, volume
from crawlens.plans import index_jobs as J
from tests.conftest import assert_same_rows, duck

CASES = [
    (J.index_scan, J.INDEX_SCAN_SQL),
    (J.uk_record_locators, J.UK_RECORD_LOCATORS_SQL),
    (J.url_term_captures, J.URL_TERM_CAPTURES_SQL),
    (J.topic_pages, J.TOPIC_PAGES_SQL),
    (J.topic_volume, J.TOPIC_VOLUME_SQL),
    (J.topic_volume_distinct_urls, J.TOPIC_VOLUME_DISTINCT_URLS_SQL),
    (J.sibling_archive_paths, J.SIBLING_ARCHIVE_PATHS_SQL),
    (J.first_pages, J.FIRST_PAGES_SQL),
    (J.topic_share_by_crawl, J.TOPIC_SHARE_BY_CRAWL_SQL),
    (J.top_hosts_by_crawl, J.TOP_HOSTS_BY_CRAWL_SQL),
    (J.topic_host_trend, J.TOPIC_HOST_TREND_SQL),
    (J.late_captures, J.LATE_CAPTURES_SQL),
    (J.index_quality_by_crawl, J.INDEX_QUALITY_BY_CRAWL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_topic_selection_cases(spark):
    rows = [
        ("https://a.uk/news/covid-1", "uk", True),
        ("https://a.uk/NEWS/COVID", "uk", True),
        ("https://covid.a.uk/news/x", "uk", True),
        ("https://a.uk/news/coronavirus", "uk", False),
        ("https://a.uk/newsroom/covid", "uk", False),
        ("https://a.com/news/covid", "com", False),
        ("https://a.uk/news/covid", None, False),
    ]
    df = spark.createDataFrame([(u, t) for u, t, _ in rows], "url string, url_host_tld string")
    kept = {r.url for r in selection.select_topic_pages(df).collect()}
    assert kept == {u for u, _, k in rows if k}
    exact = {r.url for r in selection.filter_url_any(selection.filter_tld(df), ["covid"]).collect()}
    assert "https://a.uk/NEWS/COVID" not in exact


def test_sample_is_by_url_and_within_bounds(spark, sf001):
    pages = J.topic_pages(spark, sf001)
    a = J.sample_pages(spark, sf001)
    kept = {(r.crawl, r.url) for r in a.collect()}
    m = pages.select("crawl", "url").distinct().count()
    assert abs(len(kept) - 0.1 * m) <= 4 * math.sqrt(m * 0.09) + 1
    # every capture of a kept URL is kept
    all_rows = pages.collect()
    assert sum(1 for r in all_rows if (r.crawl, r.url) in kept) == a.count()
    # independent of partitioning, different for another seed
    again = {(r.crawl, r.url) for r in selection.sample_pages(pages.repartition(3, "url")).collect()}
    assert again == kept
    other = {(r.crawl, r.url) for r in J.sample_pages(spark, sf001, seed=7).collect()}
    assert other != kept


def test_approx_distinct_urls_close(spark, sf001):
    got = {r.crawl: r.n_urls_approx for r in J.approx_distinct_urls_per_crawl(spark, sf001).collect()}
    exact = {r.crawl: r.n for r in J.index_scan(spark, sf001).groupBy("crawl").agg(F.count_distinct("url").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for c, n in exact.items():
        assert got[c] == n if n < 1000 else abs(got[c] - n) <= 0.05 * n


def test_heavy_hosts_bounds(spark, sf001):
    got = {(r.crawl, r.url_host_name): r.n_approx for r in J.approx_top_hosts(spark, sf001).collect()}
    scan = J.index_scan(spark, sf001)
    counts = scan.groupBy("crawl", "url_host_name").count().collect()
    totals = {r.crawl: r["count"] for r in scan.groupBy("crawl").count().collect()}
    for r in counts:
        key, n, total = (r.crawl, r.url_host_name), r["count"], totals[r.crawl]
        if n > 0.05 * total:
            assert key in got and abs(got[key] - n) <= 0.01 * total
        if n <= 0.04 * total:
            assert key not in got


def test_late_rows_of_unknown_crawl(spark):
    index = spark.createDataFrame(
        [("CC-MAIN-2099-01", "u", "f", 1, "x")], "crawl string, url string, warc_filename string, warc_record_offset int, tag string"
    ).withColumn("fetch_time", F.current_timestamp())
    crawls = spark.createDataFrame([], "crawl string, start_time timestamp, end_time timestamp")
    out = volume.late_captures(index, crawls).collect()
    assert len(out) == 1 and out[0].hours is None
