"""Keyword extraction and keyword importance.

``extract_keywords`` picks each page's best single-word keyword by the statistics of
YAKE (Campos et al., "YAKE! Keyword extraction from single documents using multiple
local features", Information Sciences 509, 2020), with a co-occurrence window of one
word.  Per candidate term t of a page:

    case   = max(tf_acronym, tf_capitalised_not_sentence_initial) / (1 + ln tf)
    pos    = ln(ln(3 + median of the ids of the sentences holding t))
    freq   = tf / (mean tf + population std of tf, over non-stopword terms)
    rel    = 1 + (distinct_left / total_left + distinct_right / total_right) * tf / max tf
    spread = sentences holding t / sentences
    H      = rel * pos / (case + freq / rel + spread / rel)
    score  = H / (tf * (1 + H))                                lowest wins

Stopwords, terms under three characters, numbers and tokens mixing digits and letters
are not candidates.  The first surface form is returned; ties go to the first position.
The tokeniser is a regular expression, not the library's, so results are YAKE-style.

Scale: texts are hash-partitioned by page once.  Tokens are generated inside that
partitioning and all statistics (per term, then per page) are aggregations that the
partitioning already satisfies, so no token row crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlens.functions.urls import http_host

_SENTENCE_SPLIT = r"(?<=[.!?])\s+|[\r\n]+"
_BLOCK_SPLIT = r"[,;:()\[\]\"“”]"
_TOKEN = r"([\p{L}\p{N}]+(?:['’\-][\p{L}\p{N}]+)*)"


def english_stopwords() -> list[str]:
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def _tag(token: Column) -> Column:
    """YAKE word tag: d (number), u (unusual: digits with letters), a (acronym), n
    (capitalised, set later by position), p (plain)."""
    digits = F.length(F.regexp_replace(token, r"[^\p{N}]", ""))
    letters = F.length(F.regexp_replace(token, r"[^\p{L}]", ""))
    return (
        F.when(token.rlike(r"^[0-9]+(?:[.,][0-9]+)*$"), F.lit("d"))
        .when(((digits > 0) & (letters > 0)) | ((digits == 0) & (letters == 0)), F.lit("u"))
        .when(token == F.upper(token), F.lit("a"))
        .otherwise(F.lit("p"))
    )


def _median_of_sorted(arr: Column) -> Column:
    n = F.size(arr)
    mid = F.element_at(arr, ((n + 1) / 2).cast("int")).cast("double")
    lo = F.element_at(arr, (n / 2).cast("int")).cast("double")
    hi = F.element_at(arr, (n / 2 + 1).cast("int")).cast("double")
    return F.when(n % 2 == 1, mid).otherwise((lo + hi) / 2)


def term_statistics(texts: DataFrame, stopwords: list[str] | None = None) -> DataFrame:
    """Per (crawl, url, term): the YAKE features of every term of every page."""
    stop = [w.lower() for w in (stopwords if stopwords is not None else english_stopwords())]
    pages = texts.select("crawl", "url", F.split(F.col("text"), _SENTENCE_SPLIT).alias("sentences")).repartition("crawl", "url")
    sentences = pages.select(
        "crawl", "url", F.size("sentences").alias("n_sent"), F.posexplode("sentences").alias("sid", "sentence")
    )
    blocks = sentences.select(
        "crawl", "url", "n_sent", "sid", F.posexplode(F.split(F.col("sentence"), _BLOCK_SPLIT)).alias("bid", "block")
    ).select("crawl", "url", "n_sent", "sid", "bid", F.regexp_extract_all(F.col("block"), F.lit(_TOKEN), 1).alias("toks"))
    tokens = blocks.select("crawl", "url", "n_sent", "sid", "bid", "toks", F.posexplode("toks").alias("pos", "tok"))

    tag = _tag(F.col("tok"))
    initial = (F.col("pos") == 0) & (F.col("bid") == 0)
    capitalised = F.substring(F.col("tok"), 1, 1).rlike(r"^\p{Lu}$") & ~initial
    left = F.element_at(F.col("toks"), F.greatest(F.col("pos"), F.lit(1)))
    right = F.try_element_at(F.col("toks"), F.col("pos") + 2)
    keep = ~tag.isin("u", "d")
    tagged = tokens.select(
        "crawl",
        "url",
        "n_sent",
        "sid",
        "bid",
        "pos",
        "tok",
        F.lower("tok").alias("term"),
        F.when(tag == "p", F.when(capitalised, F.lit("n")).otherwise(F.lit("p"))).otherwise(tag).alias("tag"),
        F.when((F.col("pos") > 0) & keep & ~_tag(left).isin("u", "d"), F.lower(left)).alias("left"),
        F.when(right.isNotNull() & keep & ~_tag(right).isin("u", "d"), F.lower(right)).alias("right"),
    )
    stats = tagged.groupBy("crawl", "url", "term").agg(
        F.count(F.lit(1)).alias("tf"),
        F.count_if(F.col("tag") == "a").alias("tf_a"),
        F.count_if(F.col("tag") == "n").alias("tf_n"),
        F.sort_array(F.collect_set("sid")).alias("sids"),
        F.size(F.collect_set("left")).alias("wdl"),
        F.count("left").alias("wil"),
        F.size(F.collect_set("right")).alias("wdr"),
        F.count("right").alias("wir"),
        F.min_by("tok", F.struct("sid", "bid", "pos")).alias("surface"),
        F.min(F.struct("sid", "bid", "pos")).alias("first"),
        F.max(F.col("tag").isin("u", "d").cast("int")).alias("discard"),
        F.first("n_sent").alias("n_sent"),
    )
    is_stop = F.col("term").isin(stop) | (F.length(F.regexp_replace("term", r"[^\p{L}\p{N}]", "")) < 3)
    return stats.withColumn("stopword", is_stop)


def score_terms(stats: DataFrame) -> DataFrame:
    """Adds the YAKE ``score`` of each candidate term (null for non-candidates)."""
    page = Window.partitionBy("crawl", "url")
    valid_tf = F.when(~F.col("stopword"), F.col("tf"))
    with_page = (
        stats.withColumn("max_tf", F.max("tf").over(page))
        .withColumn("avg_tf", F.avg(valid_tf).over(page))
        .withColumn("std_tf", F.stddev_pop(valid_tf).over(page))
    )
    tf = F.col("tf").cast("double")
    pwl = F.when(F.col("wil") > 0, F.col("wdl") / F.col("wil")).otherwise(F.lit(0.0))
    pwr = F.when(F.col("wir") > 0, F.col("wdr") / F.col("wir")).otherwise(F.lit(0.0))
    rel = F.lit(1.0) + (pwl + pwr) * tf / F.col("max_tf")
    freq = tf / (F.col("avg_tf") + F.col("std_tf"))
    spread = F.size("sids") / F.col("n_sent").cast("double")
    case = F.greatest("tf_a", "tf_n").cast("double") / (F.lit(1.0) + F.log(tf))
    pos = F.log(F.log(F.lit(3.0) + _median_of_sorted(F.col("sids"))))
    h = rel * pos / (case + freq / rel + spread / rel)
    score = h / (tf * (F.lit(1.0) + h))
    candidate = ~F.col("stopword") & (F.col("discard") == 0)
    return with_page.withColumn("score", F.when(candidate, score))


def extract_keywords(texts: DataFrame, stopwords: list[str] | None = None) -> DataFrame:
    """(crawl, url, keywords): each page's single best keyword; pages without a
    candidate give no row."""
    scored = score_terms(term_statistics(texts, stopwords)).where(F.col("score").isNotNull())
    best = scored.groupBy("crawl", "url").agg(F.min_by("surface", F.struct("score", "first")).alias("keywords"))
    return best


# ------------------------------------------------------------------ importance

def keyword_counts(keywords: DataFrame) -> DataFrame:
    """Pages per crawl and lower-cased keyword."""
    return (
        keywords.where(F.col("keywords").isNotNull())
        .groupBy("crawl", F.lower("keywords").alias("keywords"))
        .agg(F.count(F.lit(1)).alias("importance"))
    )


def keyword_pages(keywords: DataFrame, frequency: DataFrame) -> DataFrame:
    """Keyword pages joined to their relevance, keyword lower-cased."""
    return (
        keywords.where(F.col("keywords").isNotNull())
        .join(frequency.select("crawl", "url", "word_frequency"), ["crawl", "url"])
        .select("crawl", "url", F.lower("keywords").alias("keywords"), "word_frequency")
    )


def keyword_importance(keywords: DataFrame, frequency: DataFrame) -> DataFrame:
    """Summed relevance of the pages each lower-cased keyword heads, per crawl."""
    return keyword_pages(keywords, frequency).groupBy("crawl", "keywords").agg(
        F.sum("word_frequency").alias("importance")
    )


def _ranked(keywords: DataFrame, frequency: DataFrame) -> DataFrame:
    agg = keyword_pages(keywords, frequency).groupBy("crawl", "keywords").agg(
        F.sum("word_frequency").alias("importance"),
        F.min_by("url", F.struct(-F.col("word_frequency"), F.col("url"))).alias("url"),
    )
    w = Window.partitionBy("crawl").orderBy(F.desc("importance"), F.asc("keywords"))
    return agg.withColumn("position", F.row_number().over(w).cast("int"))


def top_keywords(keywords: DataFrame, frequency: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most important keywords per crawl with their best page."""
    return _ranked(keywords, frequency).where(F.col("position") <= k).select(
        "crawl", F.col("keywords").alias("name"), F.col("importance").alias("value"), "url"
    )


def cloud_weights(keywords: DataFrame, frequency: DataFrame, max_words: int = 200) -> DataFrame:
    """Top keywords per crawl weighted relative to the crawl's largest importance."""
    top = _ranked(keywords, frequency).where(F.col("position") <= max_words)
    largest = F.max("importance").over(Window.partitionBy("crawl"))
    return top.select(
        "crawl",
        "keywords",
        F.try_divide(F.col("importance"), F.when(largest != 0, largest)).alias("weight"),
        "position",
    )


def keyword_map(top: DataFrame) -> DataFrame:
    """One map per crawl from keyword to importance (top keywords only, so bounded by k)."""
    return top.groupBy("crawl").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("weights")
    )


def keyword_trend(top: DataFrame) -> DataFrame:
    """Per keyword: crawls listing it among the top, first and last such crawl, best value."""
    return top.groupBy(F.col("name").alias("keywords")).agg(
        F.count_distinct("crawl").alias("n_crawls"),
        F.min("crawl").alias("first_crawl"),
        F.max("crawl").alias("last_crawl"),
        F.max("value").alias("best_value"),
    )


def keyword_host_leaders(keywords: DataFrame, frequency: DataFrame, k: int = 50) -> DataFrame:
    """Which hosts lead each top keyword over the crawls.

    For every crawl's ``k`` top keywords, the leading host is the one whose pages give the
    keyword the most importance (summed relevance; ties go to the smaller host name).
    Per (keyword, host): the crawls it led, the first and last of them, the importance
    it held there and its mean share of the keyword's importance.  Pages without an
    http(s) host are left out of the host sums.

    The top keywords are at most ``k`` per crawl, so they are broadcast; the sums per
    (crawl, keyword, host) combine map-side, so a host with most of the pages is summed
    before the shuffle, and the leader is an aggregate, not a collected group."""
    top = _ranked(keywords, frequency).where(F.col("position") <= k).select("crawl", "keywords")
    pages = keyword_pages(keywords, frequency).join(F.broadcast(top), ["crawl", "keywords"], "left_semi")
    per_host = (
        pages.withColumn("url_host_name", http_host(F.col("url")))
        .where(F.col("url_host_name").isNotNull())
        .groupBy("crawl", "keywords", "url_host_name")
        .agg(F.coalesce(F.sum("word_frequency"), F.lit(0.0)).alias("importance"))
    )
    leaders = per_host.groupBy("crawl", "keywords").agg(
        F.min_by(F.struct("url_host_name", "importance"), F.struct(-F.col("importance"), F.col("url_host_name"))).alias("lead"),
        F.sum("importance").alias("total"),
    )
    return leaders.groupBy("keywords", F.col("lead.url_host_name").alias("url_host_name")).agg(
        F.count(F.lit(1)).alias("crawls_led"),
        F.min("crawl").alias("first_crawl"),
        F.max("crawl").alias("last_crawl"),
        F.sum("lead.importance").alias("led_importance"),
        F.avg(F.try_divide(F.col("lead.importance"), F.when(F.col("total") != 0, F.col("total")))).alias("mean_share"),
    )

