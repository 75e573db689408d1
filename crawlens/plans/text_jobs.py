"""Jobs over the archive records: validation, text and metadata fetch, and relevance.

Relevance is the share of a page's space-separated pieces that are topic-term hits.  It
is stored per crawl as ``news_word_frequency``; reruns replace exactly the crawls they
process, and a restarted run skips crawls already committed.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens import schemas
from crawlens.config import TEXT_TERMS
from crawlens.operators import records
from crawlens.plans.index_jobs import topic_pages
from crawlens.session import results_root
from crawlens.sources.storage import CrawlTable, new_run
from crawlens.sources.tables import index_scan, read_wat_records, read_wet_records, study_crawl_ids


def _pages(spark: SparkSession, tables_dir: str, crawls=None, **selection_args) -> DataFrame:
    return records.page_inputs(topic_pages(spark, tables_dir, crawls, **selection_args))


# ------------------------------------------------------------------- validation

def validate_wet_records(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Status of every text record.  Accepted records are written to
    ``wet_records_checked/status=ok`` and quarantined ones, with their status, to the
    other ``status=`` folders, in one write."""
    path = new_run(f"{out_root or results_root(spark, tables_dir)}/wet_records_checked")
    checked = records.wet_status(read_wet_records(spark, tables_dir))
    checked.write.partitionBy("status").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("file", "record_no", "target_uri", "status")


VALIDATE_WET_RECORDS_SQL = """
SELECT file, record_no, target_uri,
  CASE WHEN warc_type <> 'conversion' OR target_uri IS NULL THEN 'no_uri'
       WHEN octet_length(payload) < content_length THEN 'truncated'
       WHEN NOT coalesce(try(decode(payload)) IS NOT NULL, false) THEN 'bad_utf8'
       WHEN min(CASE WHEN warc_type = 'conversion' THEN record_no END) OVER (PARTITION BY file, target_uri) < record_no THEN 'duplicate'
       ELSE 'ok' END AS status
FROM wet_records
"""


def validate_wat_records(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Status of every metadata record, written as accepted and quarantined folders."""
    path = new_run(f"{out_root or results_root(spark, tables_dir)}/wat_records_checked")
    checked = records.wat_status(read_wat_records(spark, tables_dir))
    checked.write.partitionBy("status").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("file", "record_no", "target_uri", "status", "envelope_type")


def parse_wat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.parse_wat(read_wat_records(spark, tables_dir))


def response_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.response_records(read_wat_records(spark, tables_dir)).select("file", "record_no", "target_uri")


RESPONSE_RECORDS_SQL = """
SELECT file, record_no, target_uri FROM wat_records
WHERE warc_type = 'metadata' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND json_extract_string(payload, '$.Envelope.WARC-Header-Metadata.WARC-Type') = 'response'
"""


# ----------------------------------------------------------------- page records

def fetch_text(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None, **selection_args) -> DataFrame:
    """Each topic page's text from its first record in the sibling text file."""
    return records.fetch_text(_pages(spark, tables_dir, crawls, **selection_args), read_wet_records(spark, tables_dir))


_PAGES_SQL = """
SELECT crawl, url, min(warc_filename) AS warc_filename FROM (
  SELECT substr(crawl, 9) AS crawl, url, warc_filename FROM url_index
  WHERE subset = 'warc' AND crawl IN (SELECT crawl FROM crawls) AND url_host_tld = 'uk'
    AND contains(lower(url), 'covid') AND contains(lower(url), '/news/'))
GROUP BY 1, 2
"""

_FIRST_TEXT_SQL = f"""
WITH p AS (
  SELECT crawl, url, warc_filename,
    replace(regexp_replace(warc_filename, '/warc/', '/wet/'), 'warc.gz', 'warc.wet.gz') AS wet_file
  FROM ({_PAGES_SQL})),
r AS (
  SELECT p.crawl, p.url, w.payload, w.content_length,
         row_number() OVER (PARTITION BY p.crawl, p.url ORDER BY w.record_no) AS k
  FROM p JOIN wet_records w ON w.file = p.wet_file AND w.target_uri = p.url AND w.warc_type = 'conversion')
SELECT crawl, url, payload, content_length FROM r WHERE k = 1
"""

FETCH_TEXT_SQL = f"""
SELECT crawl, url, decode(payload) AS text FROM ({_FIRST_TEXT_SQL})
WHERE octet_length(payload) >= content_length AND try(decode(payload)) IS NOT NULL
"""


def unfetched_topic_pages(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None, **selection_args) -> DataFrame:
    """Topic pages without usable text, with the reason."""
    return records.unfetched_pages(_pages(spark, tables_dir, crawls, **selection_args), read_wet_records(spark, tables_dir))


def fetch_metadata(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None, **selection_args) -> DataFrame:
    """Each topic page's first response record in its sibling metadata file."""
    return records.fetch_metadata(_pages(spark, tables_dir, crawls, **selection_args), read_wat_records(spark, tables_dir))


FETCH_METADATA_SQL = f"""
WITH p AS (
  SELECT crawl, url,
    replace(regexp_replace(warc_filename, '/warc/', '/wat/'), 'warc.gz', 'warc.wat.gz') AS wat_file
  FROM ({_PAGES_SQL})),
r AS (
  SELECT p.crawl, p.url, w.record_no, w.payload,
         row_number() OVER (PARTITION BY p.crawl, p.url ORDER BY w.record_no) AS k
  FROM p JOIN wat_records w ON w.file = p.wat_file AND w.target_uri = p.url
  WHERE w.warc_type = 'metadata' AND json_valid(w.payload) AND json_type(w.payload) = 'OBJECT'
    AND json_extract_string(w.payload, '$.Envelope.WARC-Header-Metadata.WARC-Type') = 'response')
SELECT crawl, url, record_no, payload FROM r WHERE k = 1
"""


# -------------------------------------------------------------------- relevance

def page_frequency(
    spark: SparkSession,
    tables_dir: str,
    crawls: Iterable[str] | None = None,
    terms: Iterable[str] = TEXT_TERMS,
    **selection_args,
) -> DataFrame:
    """(crawl, url, word_frequency) of every fetched topic page; zeros are kept."""
    return records.score_pages(_pages(spark, tables_dir, crawls, **selection_args), read_wet_records(spark, tables_dir), tuple(terms))


PAGE_TERM_FREQUENCY_SQL = f"""
SELECT crawl, url,
  ((length(lower(text)) - length(replace(lower(text), 'coronavirus', ''))) // 11
   + (length(lower(text)) - length(replace(lower(text), 'covid', ''))) // 5)::DOUBLE
  / (length(text) - length(replace(text, ' ', '')) + 1) AS word_frequency
FROM ({FETCH_TEXT_SQL})
"""


def missed_topic_pages(spark: SparkSession, tables_dir: str, tld: str = "uk", term: str = "covid", section: str = "/news/", terms: Iterable[str] = TEXT_TERMS) -> DataFrame:
    """Pages that write about the topic although their URL doesn't pass the topic filter, with what it lacks."""
    lowered = F.lower("url")
    lacks = {"lacks_term": ~lowered.contains(term), "lacks_section": ~lowered.contains(section)}
    others = index_scan(spark, tables_dir).where((F.col("url_host_tld") == tld) & (lacks["lacks_term"] | lacks["lacks_section"]))
    scored = records.score_pages(records.page_inputs(others), read_wet_records(spark, tables_dir), tuple(terms))
    return scored.where("word_frequency > 0").withColumns(lacks)


MISSED_TOPIC_PAGES_SQL = f"""
SELECT *, NOT contains(lower(url), 'covid') AS lacks_term, NOT contains(lower(url), '/news/') AS lacks_section
FROM ({PAGE_TERM_FREQUENCY_SQL.replace("AND contains(lower(url), 'covid') AND contains(lower(url), '/news/')", "AND NOT (contains(lower(url), 'covid') AND contains(lower(url), '/news/'))")})
WHERE word_frequency > 0
"""


def frequency_table(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> CrawlTable:
    return CrawlTable(spark, out_root or results_root(spark, tables_dir), "news_word_frequency", schemas.WORD_FREQUENCY)


def parameters_of(terms: Iterable[str], **selection_args) -> str:
    """What stored relevance depends on besides the tables, as text for the commit log."""
    return json.dumps({"terms": list(terms), **selection_args}, sort_keys=True)


def crawl_ids_list(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None) -> list[str]:
    """Crawl ids as a driver-side list (the crawl dimension: one short row per crawl)."""
    return [r.crawl for r in study_crawl_ids(spark, tables_dir, crawls).collect()]


def page_term_frequency(
    spark: SparkSession,
    tables_dir: str,
    crawls: Iterable[str] | None = None,
    terms: Iterable[str] = TEXT_TERMS,
    out_root: str | None = None,
    **selection_args,
) -> DataFrame:
    """Score and store relevance for the chosen crawls; returns their stored rows."""
    ids = crawl_ids_list(spark, tables_dir, crawls)
    table = frequency_table(spark, tables_dir, out_root)
    table.replace(page_frequency(spark, tables_dir, ids, terms, **selection_args), ids, parameters_of(terms, **selection_args))
    return table.read(ids)


def resume_term_frequency(
    spark: SparkSession,
    tables_dir: str,
    crawls: Iterable[str] | None = None,
    terms: Iterable[str] = TEXT_TERMS,
    out_root: str | None = None,
    **selection_args,
) -> DataFrame:
    """Finish a stopped relevance run: skip crawls committed with the same parameters,
    redo the rest whole.  Returns the whole
    stored table."""
    ids = crawl_ids_list(spark, tables_dir, crawls)
    table = frequency_table(spark, tables_dir, out_root)
    parameters = parameters_of(terms, **selection_args)
    complete = table.complete_crawls(ids, parameters)
    todo = [c for c in ids if c not in complete]
    if todo:
        table.replace(page_frequency(spark, tables_dir, todo, terms, **selection_args), todo, parameters)
    return table.read()


def relevance_by_crawl(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    """Pages scored, pages mentioning the topic, mean and largest frequency per crawl."""
    return page_frequency(spark, tables_dir, crawls).groupBy("crawl").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("word_frequency") > 0).alias("mentioning"),
        F.avg("word_frequency").alias("mean_frequency"),
        F.max("word_frequency").alias("max_frequency"),
    )


RELEVANCE_BY_CRAWL_SQL = f"""
SELECT crawl, count(*)::BIGINT AS pages, count(*) FILTER (WHERE word_frequency > 0)::BIGINT AS mentioning,
       avg(word_frequency) AS mean_frequency, max(word_frequency) AS max_frequency
FROM ({PAGE_TERM_FREQUENCY_SQL}) GROUP BY 1
"""


def approx_frequency_quantiles(
    spark: SparkSession, tables_dir: str, probabilities: Iterable[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Median and upper quantiles of page frequency per crawl from a quantile sketch
    (rank error at most 1/accuracy); each value is one of the crawl's frequencies."""
    ps = list(probabilities)
    sketch = page_frequency(spark, tables_dir).groupBy("crawl").agg(
        F.percentile_approx("word_frequency", ps, accuracy).alias("values")
    )
    return sketch.select(
        "crawl",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("values").alias("value"))).alias("q"),
    ).select("crawl", F.col("q.p").alias("p"), F.col("q.value").alias("value"))
