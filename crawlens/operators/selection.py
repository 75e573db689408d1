"""Selecting pages from the URL index."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOCATOR_COLUMNS = ("url_host_name", "url", "warc_filename", "warc_record_offset", "warc_record_length", "warc_segment")


def filter_tld(index: DataFrame, tld: str = "uk") -> DataFrame:
    """Rows whose ``url_host_tld`` equals ``tld`` exactly; a bare equality, so it reaches the scan."""
    return index.where(F.col("url_host_tld") == tld)


def url_contains_any(url: Column, terms: Iterable[str]) -> Column:
    """Case-sensitive: true when the URL contains at least one of the terms."""
    cond = F.lit(False)
    for term in terms:
        cond = cond | url.contains(term)
    return cond


def filter_url_any(index: DataFrame, terms: Iterable[str]) -> DataFrame:
    return index.where(url_contains_any(F.col("url"), terms))


def topic_condition(tld: str = "uk", term: str = "covid", section: str = "/news/") -> Column:
    """Domain equals ``tld`` and the lower-cased URL contains both ``term`` and ``section``."""
    lowered = F.lower(F.col("url"))
    return (F.col("url_host_tld") == tld) & lowered.contains(term) & lowered.contains(section)


def select_topic_pages(index: DataFrame, tld: str = "uk", term: str = "covid", section: str = "/news/") -> DataFrame:
    """Topic-page captures; repeated captures stay (one row per capture)."""
    return index.where(topic_condition(tld, term, section))


def record_locators(index: DataFrame) -> DataFrame:
    """Host, URL and archive locator of each capture."""
    return index.select(*LOCATOR_COLUMNS)


def sample_condition(fraction: float = 0.1, seed: int = 0) -> Column:
    """A seeded Bernoulli draw per page (crawl, url) that depends only on the seed and the page.

    The first 32 bits of ``md5(seed:crawl:url)`` are compared with ``fraction * 2^32``, so
    every capture of a page is kept or dropped together and the draw does not change with
    partitioning or between runs.  The crawl is part of the key because the same URL is
    captured in many crawls: drawing by URL alone would keep or drop it in all of them at
    once and make the sample size of a study far more variable.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    bits = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("crawl"), F.col("url"))), 1, 8), 16, 10).cast("bigint")
    return bits < F.lit(int(fraction * (1 << 32)))


def sample_pages(pages: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    return pages.where(sample_condition(fraction, seed))


def first_pages(pages: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each crawl ordered by url, file and offset; ``position`` 1..n.

    The row-number filter is planned as a per-crawl group limit, applied before the
    shuffle, so only ``n`` rows per crawl and partition cross the network.
    """
    w = Window.partitionBy("crawl").orderBy("url", "warc_filename", "warc_record_offset")
    return (
        pages.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("crawl", "url", "warc_filename", F.col("position").cast("int"))
    )
