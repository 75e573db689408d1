"""Jobs over the URL index: page selection, topic volume, hosts and index health.

All of them read the index once; filters on ``subset``, ``crawl`` and ``url_host_tld``
are plain comparisons, so they reach the Parquet scan (or prune partitions).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens.config import EXPLORE_URL_TERMS
from crawlens.functions.text import crawl_id, sibling_path
from crawlens.operators import history, selection, volume
from crawlens.sources.tables import index_scan as scan
from crawlens.sources.tables import read_crawls, read_url_index, study_crawl_ids


def index_scan(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    """Page captures of the chosen crawls, crawl ids without prefix."""
    return scan(spark, tables_dir, crawls)


INDEX_SCAN_SQL = """
SELECT substr(i.crawl, 9) AS crawl, url, url_host_name, url_host_tld, warc_filename,
       warc_record_offset, warc_record_length, warc_segment
FROM url_index i
WHERE subset = 'warc' AND i.crawl IN (SELECT crawl FROM crawls)
"""


def uk_record_locators(spark: SparkSession, tables_dir: str, crawl: str = "2021-43", tld: str = "uk") -> DataFrame:
    """Host, URL and archive locator of each capture under one domain in one crawl."""
    return selection.record_locators(selection.filter_tld(scan(spark, tables_dir, [crawl]), tld))


UK_RECORD_LOCATORS_SQL = """
SELECT url_host_name, url, warc_filename, warc_record_offset, warc_record_length, warc_segment
FROM url_index WHERE subset = 'warc' AND crawl = 'CC-MAIN-2021-43' AND url_host_tld = 'uk'
"""


def url_term_captures(
    spark: SparkSession,
    tables_dir: str,
    crawl: str = "2021-43",
    tld: str = "uk",
    terms: Iterable[str] = EXPLORE_URL_TERMS,
) -> DataFrame:
    """Captures of one domain in one crawl whose URL contains any term, exact case."""
    pages = selection.filter_url_any(selection.filter_tld(scan(spark, tables_dir, [crawl]), tld), terms)
    return pages.select("url", "warc_filename")


URL_TERM_CAPTURES_SQL = """
SELECT url, warc_filename FROM url_index
WHERE subset = 'warc' AND crawl = 'CC-MAIN-2021-43' AND url_host_tld = 'uk'
  AND (contains(url, 'covid') OR contains(url, 'coronavirus') OR contains(url, 'epidemic') OR contains(url, 'pneumonia'))
"""


def topic_page_rows(
    spark: SparkSession,
    tables_dir: str,
    crawls: Iterable[str] | None = None,
    tld: str = "uk",
    term: str = "covid",
    section: str = "/news/",
) -> DataFrame:
    """Topic captures with every index_scan column (host and offset included)."""
    return selection.select_topic_pages(scan(spark, tables_dir, crawls), tld, term, section)


def topic_pages(
    spark: SparkSession,
    tables_dir: str,
    crawls: Iterable[str] | None = None,
    tld: str = "uk",
    term: str = "covid",
    section: str = "/news/",
) -> DataFrame:
    """Topic-page captures: crawl, url and page archive file."""
    return topic_page_rows(spark, tables_dir, crawls, tld, term, section).select("crawl", "url", "warc_filename")


_TOPIC_ROWS_SQL = """
SELECT substr(crawl, 9) AS crawl, url, url_host_name, warc_filename, warc_record_offset, fetch_time
FROM url_index
WHERE subset = 'warc' AND crawl IN (SELECT crawl FROM crawls) AND url_host_tld = 'uk'
  AND contains(lower(url), 'covid') AND contains(lower(url), '/news/')
"""

TOPIC_PAGES_SQL = f"SELECT crawl, url, warc_filename FROM ({_TOPIC_ROWS_SQL})"


def topic_volume(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None, **selection_args) -> DataFrame:
    """Topic captures per crawl of the study, 0 for crawls without any; one index scan."""
    ids = study_crawl_ids(spark, tables_dir, crawls)
    return volume.topic_volume(ids, topic_pages(spark, tables_dir, crawls, **selection_args))


TOPIC_VOLUME_SQL = f"""
SELECT substr(c.crawl, 9) AS crawl, count(t.url)::BIGINT AS n
FROM crawls c LEFT JOIN ({_TOPIC_ROWS_SQL}) t ON t.crawl = substr(c.crawl, 9)
GROUP BY 1
"""


def topic_volume_distinct_urls(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None, **selection_args) -> DataFrame:
    ids = study_crawl_ids(spark, tables_dir, crawls)
    return volume.topic_volume_distinct_urls(ids, topic_pages(spark, tables_dir, crawls, **selection_args))


TOPIC_VOLUME_DISTINCT_URLS_SQL = f"""
SELECT substr(c.crawl, 9) AS crawl, count(t.url)::BIGINT AS n_captures, count(DISTINCT t.url)::BIGINT AS n_urls
FROM crawls c LEFT JOIN ({_TOPIC_ROWS_SQL}) t ON t.crawl = substr(c.crawl, 9)
GROUP BY 1
"""


def sibling_archive_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and metadata archive paths of each page archive file."""
    files = (
        read_url_index(spark, tables_dir)
        .where(F.col("subset") == "warc")
        .groupBy("warc_filename")
        .agg(F.min("crawl").alias("crawl"))
    )
    return files.select(
        crawl_id(F.col("crawl")).alias("crawl"),
        "warc_filename",
        sibling_path(F.col("warc_filename"), "wet").alias("wet_file"),
        sibling_path(F.col("warc_filename"), "wat").alias("wat_file"),
    )


SIBLING_ARCHIVE_PATHS_SQL = """
WITH f AS (SELECT warc_filename, min(crawl) AS crawl FROM url_index WHERE subset = 'warc' GROUP BY 1),
p AS (SELECT crawl, warc_filename, strpos(warc_filename, '/warc/') AS pos FROM f)
SELECT substr(crawl, 9) AS crawl, warc_filename,
  replace(CASE WHEN pos > 0 THEN substr(warc_filename, 1, pos - 1) || '/wet/' || substr(warc_filename, pos + 6) ELSE warc_filename END, 'warc.gz', 'warc.wet.gz') AS wet_file,
  replace(CASE WHEN pos > 0 THEN substr(warc_filename, 1, pos - 1) || '/wat/' || substr(warc_filename, pos + 6) ELSE warc_filename END, 'warc.gz', 'warc.wat.gz') AS wat_file
FROM p
"""


def first_pages(spark: SparkSession, tables_dir: str, n: int = 10, crawls: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` topic pages of each crawl in URL order."""
    return selection.first_pages(topic_page_rows(spark, tables_dir, crawls), n)


FIRST_PAGES_SQL = f"""
SELECT crawl, url, warc_filename, position::INTEGER AS position FROM (
  SELECT crawl, url, warc_filename,
         row_number() OVER (PARTITION BY crawl ORDER BY url, warc_filename, warc_record_offset) AS position
  FROM ({_TOPIC_ROWS_SQL})) WHERE position <= 10
"""


def sample_pages(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 0, crawls: Iterable[str] | None = None
) -> DataFrame:
    """A seeded sample of the topic pages, by URL, without replacement."""
    return selection.sample_pages(topic_pages(spark, tables_dir, crawls), fraction, seed)


def topic_share_by_crawl(
    spark: SparkSession,
    tables_dir: str,
    crawls: Iterable[str] | None = None,
    tld: str = "uk",
    term: str = "covid",
    section: str = "/news/",
) -> DataFrame:
    """Share of a domain's captures that are topic pages, per crawl; one index scan."""
    domain = selection.filter_tld(scan(spark, tables_dir, crawls), tld).withColumn(
        "is_topic", selection.topic_condition(tld, term, section)
    )
    ids = study_crawl_ids(spark, tables_dir, crawls)
    return volume.topic_share(ids, domain)


TOPIC_SHARE_BY_CRAWL_SQL = """
WITH d AS (SELECT substr(crawl, 9) AS crawl, url FROM url_index
           WHERE subset = 'warc' AND crawl IN (SELECT crawl FROM crawls) AND url_host_tld = 'uk'),
a AS (SELECT substr(c.crawl, 9) AS crawl, count(d.url)::BIGINT AS domain_captures,
             count(d.url) FILTER (WHERE contains(lower(d.url), 'covid') AND contains(lower(d.url), '/news/'))::BIGINT AS topic_captures
      FROM crawls c LEFT JOIN d ON d.crawl = substr(c.crawl, 9) GROUP BY 1)
SELECT crawl, domain_captures, topic_captures,
       CASE WHEN domain_captures = 0 THEN NULL ELSE topic_captures / domain_captures END AS share
FROM a
"""


def top_hosts_by_crawl(spark: SparkSession, tables_dir: str, k: int = 10, crawls: Iterable[str] | None = None) -> DataFrame:
    """Hosts with most topic captures per crawl, top ``k``."""
    return volume.top_hosts(topic_page_rows(spark, tables_dir, crawls), k)


TOP_HOSTS_BY_CRAWL_SQL = f"""
SELECT crawl, url_host_name, n, position::INTEGER AS position FROM (
  SELECT crawl, url_host_name, n, row_number() OVER (PARTITION BY crawl ORDER BY n DESC, url_host_name) AS position
  FROM (SELECT crawl, url_host_name, count(*)::BIGINT AS n FROM ({_TOPIC_ROWS_SQL}) GROUP BY 1, 2))
WHERE position <= 10
"""


def topic_host_trend(spark: SparkSession, tables_dir: str, k: int = 10, crawls: Iterable[str] | None = None) -> DataFrame:
    """Shares of the leading topic hosts per crawl, with the change from the previous crawl."""
    ids = study_crawl_ids(spark, tables_dir, crawls)
    return volume.host_share_trend(ids, topic_page_rows(spark, tables_dir, crawls), k)


TOPIC_HOST_TREND_SQL = f"""
WITH c AS (SELECT crawl, url_host_name, count(*)::BIGINT AS captures FROM ({_TOPIC_ROWS_SQL}) GROUP BY 1, 2),
tot AS (SELECT crawl, sum(captures) AS total FROM c GROUP BY 1),
lead AS (
  SELECT DISTINCT url_host_name FROM (
    SELECT url_host_name, row_number() OVER (PARTITION BY crawl ORDER BY captures DESC, url_host_name) AS p FROM c)
  WHERE p <= 10),
s AS (
  SELECT c.crawl, c.url_host_name, c.captures, c.captures / tot.total AS share
  FROM c JOIN tot USING (crawl) WHERE c.url_host_name IN (SELECT url_host_name FROM lead)),
ids AS (SELECT substr(crawl, 9) AS crawl, lag(substr(crawl, 9)) OVER (ORDER BY substr(crawl, 9)) AS previous_crawl FROM crawls)
SELECT s.crawl, s.url_host_name, s.captures, s.share, ids.previous_crawl,
  CASE WHEN ids.previous_crawl IS NOT NULL THEN coalesce(p.share, 0) END AS previous_share,
  s.share - CASE WHEN ids.previous_crawl IS NOT NULL THEN coalesce(p.share, 0) END AS share_change
FROM s JOIN ids USING (crawl)
LEFT JOIN s p ON p.crawl = ids.previous_crawl AND p.url_host_name = s.url_host_name
"""


def late_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct captures fetched outside their crawl's window, all subsets."""
    crawls = read_crawls(spark, tables_dir)
    return volume.late_captures(read_url_index(spark, tables_dir), crawls)


LATE_CAPTURES_SQL = """
SELECT DISTINCT ON (i.warc_filename, i.warc_record_offset)
  i.crawl, i.url, i.fetch_time, i.warc_filename, i.warc_record_offset,
  (epoch_us(i.fetch_time) - epoch_us(c.start_time)) / 3600000000.0 AS hours
FROM url_index i LEFT JOIN crawls c ON c.crawl = i.crawl
WHERE c.crawl IS NULL OR i.fetch_time < c.start_time OR i.fetch_time >= c.end_time
"""


def index_quality_by_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, captures, repeats, URLs, late captures and missing domains per crawl."""
    crawls = read_crawls(spark, tables_dir)
    return volume.index_quality(read_url_index(spark, tables_dir), crawls)


INDEX_QUALITY_BY_CRAWL_SQL = """
WITH late AS (
  SELECT i.crawl, count(DISTINCT (i.warc_filename, i.warc_record_offset)) AS n_late
  FROM url_index i LEFT JOIN crawls c ON c.crawl = i.crawl
  WHERE c.crawl IS NULL OR i.fetch_time < c.start_time OR i.fetch_time >= c.end_time
  GROUP BY 1)
SELECT i.crawl, count(*)::BIGINT AS n_rows,
  count(DISTINCT (warc_filename, warc_record_offset))::BIGINT AS n_captures,
  (count(*) - count(DISTINCT (warc_filename, warc_record_offset)))::BIGINT AS n_repeats,
  count(DISTINCT url)::BIGINT AS n_urls,
  coalesce(max(late.n_late), 0)::BIGINT AS n_late,
  count(*) FILTER (WHERE url_host_tld IS NULL)::BIGINT AS n_null_tld
FROM url_index i LEFT JOIN late ON late.crawl = i.crawl
GROUP BY 1
"""


def approx_distinct_urls_per_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct URLs per crawl of the index scan (exact for small crawls)."""
    return volume.approx_distinct_urls(scan(spark, tables_dir).select("crawl", "url"))


def approx_top_hosts(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    """Hosts holding a large share of a crawl's captures."""
    return volume.heavy_hosts(scan(spark, tables_dir).select("crawl", "url_host_name"), share)


def topic_page_lifetimes(spark: SparkSession, tables_dir: str, **selection_args) -> DataFrame:
    """When each topic page was first and last online, and whether it has moved or vanished."""
    captures = read_url_index(spark, tables_dir).where(F.col("subset") != "robotstxt")
    return history.page_lifetimes(captures.where(selection.topic_condition(**selection_args)))


TOPIC_PAGE_LIFETIMES_SQL = """
WITH c AS (
  SELECT url, crawl, fetch_time AS t, fetch_status AS s FROM url_index
  WHERE subset <> 'robotstxt' AND url_host_tld = 'uk' AND contains(lower(url), 'covid') AND contains(lower(url), '/news/')),
g AS (SELECT url, min(t) AS first_online, max(t) AS last_online, count(DISTINCT crawl) AS n_crawls FROM c WHERE s < 300 GROUP BY url),
l AS (SELECT url, arg_max(s, (t, s)) AS s FROM c GROUP BY url),
b AS (SELECT c.url, min(t) AS lost_at FROM c JOIN g USING (url) WHERE c.s >= 300 AND t >= last_online GROUP BY c.url)
SELECT url, first_online, last_online, n_crawls,
  CASE WHEN s < 300 THEN 'online' WHEN s < 400 THEN 'moved' ELSE 'gone' END AS fate, CASE WHEN s >= 300 THEN lost_at END AS lost_at
FROM g JOIN l USING (url) LEFT JOIN b USING (url)
"""


def crawl_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every two crawls captured the same pages, and the same topic pages."""
    pages = scan(spark, tables_dir).select("crawl", "url", F.coalesce(selection.topic_condition(), F.lit(False)).alias("topic"))
    return history.crawl_overlap(pages, study_crawl_ids(spark, tables_dir))


CRAWL_OVERLAP_SQL = """
WITH p AS (
  SELECT substr(crawl, 9) AS crawl, url, bool_or(coalesce(url_host_tld = 'uk' AND contains(lower(url), 'covid') AND contains(lower(url), '/news/'), false)) AS topic
  FROM url_index WHERE subset = 'warc' AND crawl IN (SELECT crawl FROM crawls) GROUP BY ALL),
ids AS (SELECT substr(crawl, 9) AS crawl FROM crawls),
n AS (SELECT ids.crawl, count(url) AS n, count(url) FILTER (WHERE topic) AS t FROM ids LEFT JOIN p USING (crawl) GROUP BY ALL),
s AS (SELECT a.crawl AS crawl_a, b.crawl AS crawl_b, count(*) AS n, count(*) FILTER (WHERE a.topic) AS t FROM p a JOIN p b ON a.url = b.url AND a.crawl < b.crawl GROUP BY ALL)
SELECT a.crawl AS crawl_a, b.crawl AS crawl_b, coalesce(s.n, 0) AS shared, coalesce(s.n, 0) / nullif(a.n + b.n - coalesce(s.n, 0), 0) AS similarity,
  coalesce(s.t, 0) AS topic_shared, coalesce(s.t, 0) / nullif(a.t + b.t - coalesce(s.t, 0), 0) AS topic_similarity
FROM n a JOIN n b ON a.crawl < b.crawl LEFT JOIN s ON s.crawl_a = a.crawl AND s.crawl_b = b.crawl
"""
