"""Counts over the URL index: topic volume, hosts, late captures and index health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zero_filled(crawl_ids: DataFrame, counts: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join per-crawl counts onto the crawl list, with 0 where a crawl has none.

    Both sides hold one row per crawl, so the join is between two tiny relations."""
    joined = crawl_ids.join(counts, "crawl", "left")
    return joined.select("crawl", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def topic_volume(crawl_ids: DataFrame, topic_pages: DataFrame) -> DataFrame:
    """Topic captures per crawl, 0 for crawls without any."""
    counts = topic_pages.groupBy("crawl").agg(F.count(F.lit(1)).alias("n"))
    return zero_filled(crawl_ids, counts, ["n"])


def topic_volume_distinct_urls(crawl_ids: DataFrame, topic_pages: DataFrame) -> DataFrame:
    """Captures and distinct URLs per crawl.

    Two-level aggregation: captures are first counted per (crawl, url), which combines
    map-side, and the per-crawl totals come from that much smaller relation.
    """
    per_url = topic_pages.groupBy("crawl", "url").agg(F.count(F.lit(1)).alias("captures"))
    counts = per_url.groupBy("crawl").agg(F.sum("captures").alias("n_captures"), F.count(F.lit(1)).alias("n_urls"))
    return zero_filled(crawl_ids, counts, ["n_captures", "n_urls"])


def topic_share(crawl_ids: DataFrame, domain_captures: DataFrame, topic_flag: str = "is_topic") -> DataFrame:
    """Share of a domain's captures that are topic pages; null when the domain has none.

    ``domain_captures`` carries a boolean ``topic_flag`` so both counts come from one scan."""
    counts = domain_captures.groupBy("crawl").agg(
        F.count(F.lit(1)).alias("domain_captures"),
        F.count_if(F.col(topic_flag)).alias("topic_captures"),
    )
    filled = zero_filled(crawl_ids, counts, ["domain_captures", "topic_captures"])
    return filled.withColumn("share", F.try_divide(F.col("topic_captures").cast("double"), F.col("domain_captures")))


def top_hosts(topic_pages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with most topic captures per crawl; ties go to the smaller host name."""
    counts = topic_pages.groupBy("crawl", "url_host_name").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("crawl").orderBy(F.desc("n"), F.asc("url_host_name"))
    return (
        counts.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("crawl", "url_host_name", "n", F.col("position").cast("int"))
    )


def host_share_trend(crawl_ids: DataFrame, topic_rows: DataFrame, k: int = 10) -> DataFrame:
    """How the leading hosts' shares of topic captures move from crawl to crawl.

    Leading hosts are those among the ``k`` hosts with most topic captures in any crawl.
    For each crawl in which such a host has captures: its captures, its share of the
    crawl's topic captures, the previous crawl of the study and the host's share there
    (0 when it had none) and the change.  The first crawl has no previous crawl.

    Captures per (crawl, host) combine map-side; crawl totals and the leading hosts (at
    most ``k`` per crawl) are small and broadcast; ``crawl_ids`` is the crawl dimension,
    so ordering it to find each crawl's predecessor is a one-task sort of one row per
    crawl."""
    counts = topic_rows.groupBy("crawl", "url_host_name").agg(F.count(F.lit(1)).alias("captures"))
    totals = counts.groupBy("crawl").agg(F.sum("captures").alias("total"))
    by_size = Window.partitionBy("crawl").orderBy(F.desc("captures"), F.asc("url_host_name"))
    leaders = (
        counts.withColumn("p", F.row_number().over(by_size)).where(F.col("p") <= k).select("url_host_name").distinct()
    )
    shares = (
        counts.join(F.broadcast(leaders), "url_host_name", "left_semi")
        .join(F.broadcast(totals), "crawl")
        .select("crawl", "url_host_name", "captures", (F.col("captures") / F.col("total")).alias("share"))
    )
    previous = crawl_ids.select("crawl", F.lag("crawl").over(Window.orderBy("crawl")).alias("previous_crawl"))
    earlier = shares.select(F.col("crawl").alias("previous_crawl"), "url_host_name", F.col("share").alias("earlier_share"))
    joined = shares.join(F.broadcast(previous), "crawl").join(earlier, ["previous_crawl", "url_host_name"], "left")
    previous_share = F.when(F.col("previous_crawl").isNotNull(), F.coalesce(F.col("earlier_share"), F.lit(0.0)))
    return joined.select(
        "crawl",
        "url_host_name",
        F.col("captures").cast("bigint").alias("captures"),
        "share",
        "previous_crawl",
        previous_share.alias("previous_share"),
        (F.col("share") - previous_share).alias("share_change"),
    )


def late_flag(index: DataFrame, crawls: DataFrame) -> DataFrame:
    """Adds ``late`` and ``hours`` to index rows by their crawl's window.

    ``crawls`` is a small dimension (one row per crawl).  Rows of a crawl missing from it
    count as late, with null hours; a row without fetch time in a known crawl does not."""
    windows = crawls.select("crawl", "start_time", "end_time", F.lit(True).alias("known"))
    joined = index.join(windows, "crawl", "left")
    outside = (F.col("fetch_time") < F.col("start_time")) | (F.col("fetch_time") >= F.col("end_time"))
    hours = (F.unix_micros("fetch_time") - F.unix_micros("start_time")) / F.lit(3_600_000_000.0)
    late = F.coalesce(outside, F.col("known").isNull())
    return joined.withColumn("late", late).withColumn("hours", hours).drop("known")


def late_captures(index: DataFrame, crawls: DataFrame) -> DataFrame:
    """One row per distinct capture (file, offset) fetched outside its crawl's window.

    Late rows are filtered before de-duplication, so only they are shuffled."""
    flagged = late_flag(index.select("crawl", "url", "fetch_time", "warc_filename", "warc_record_offset"), crawls)
    late = flagged.where("late").select("crawl", "url", "fetch_time", "warc_filename", "warc_record_offset", "hours")
    return late.dropDuplicates(["warc_filename", "warc_record_offset"])


def index_quality(index: DataFrame, crawls: DataFrame) -> DataFrame:
    """Per-crawl health counts of the index.

    Rows are first reduced to one per capture (copies share every column), then to one
    per crawl; distinct URLs come from a second, independent aggregation.  Both combine
    map-side, so each shuffles at most one row per key and partition.
    """
    flagged = late_flag(index.select("crawl", "url", "url_host_tld", "fetch_time", "warc_filename", "warc_record_offset"), crawls)
    per_capture = flagged.groupBy("crawl", "warc_filename", "warc_record_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("late").cast("int")).alias("late"),
        F.count_if(F.col("url_host_tld").isNull()).alias("null_tld"),
    )
    captures = per_capture.groupBy("crawl").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_captures"),
        F.sum("late").alias("n_late"),
        F.sum("null_tld").alias("n_null_tld"),
    )
    urls = index.select("crawl", "url").distinct().groupBy("crawl").agg(F.count(F.lit(1)).alias("n_urls"))
    return captures.join(urls, "crawl", "left").select(
        "crawl",
        F.col("n_rows").cast("bigint"),
        F.col("n_captures").cast("bigint"),
        (F.col("n_rows") - F.col("n_captures")).cast("bigint").alias("n_repeats"),
        F.coalesce("n_urls", F.lit(0)).cast("bigint").alias("n_urls"),
        F.col("n_late").cast("bigint"),
        F.col("n_null_tld").cast("bigint"),
    )


def approx_distinct_urls(index: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct URLs per crawl from one theta sketch of at most 2**``log_entries`` hashes.

    The sketch is one pass with a bounded buffer per crawl, and exact until it is full."""
    sketch = F.theta_sketch_agg("url", log_entries)
    return index.groupBy("crawl").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("n_urls_approx"))


def heavy_hosts(index: DataFrame, share: float = 0.05, slack: float = 0.005) -> DataFrame:
    """Hosts holding more than ``share - slack`` of a crawl's captures, with their counts.

    Counts per (crawl, host) combine map-side, so a host with a third of all rows costs one
    partial row per partition; crawl totals come from those partial counts."""
    per_host = index.groupBy("crawl", "url_host_name").agg(F.count(F.lit(1)).alias("n_approx"))
    # One row per crawl, broadcast back: no task ever holds all hosts of a crawl.
    totals = per_host.groupBy("crawl").agg(F.sum("n_approx").alias("total"))
    return (
        per_host.join(F.broadcast(totals), "crawl")
        .where(F.col("n_approx") > F.col("total") * (share - slack))
        .select("crawl", "url_host_name", F.col("n_approx").cast("bigint"))
    )
