"""Words of page texts over time: what gains ground, what changes in an article, and a word index for searching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlens.functions.text import letter_tokens, term_frequency


def rising_words(texts: DataFrame, k: int = 50) -> DataFrame:
    """The k words per crawl whose share of pages grew most since the crawl before.

    ``texts`` holds crawl, url and text.  A crawl's share of a word is added and that of
    its predecessor subtracted in one aggregation, so words that are new or gone need no
    join.  The first crawl gives no rows.
    """
    words = texts.select("crawl", F.explode(F.array_distinct(letter_tokens(F.col("text")))).alias("word"))
    counts = words.groupBy("crawl", "word").agg(F.count(F.lit(1)).alias("pages"))
    # One row for each crawl.
    order = Window.orderBy("crawl")
    sizes = texts.groupBy("crawl").agg(F.count(F.lit(1)).alias("n")).select("crawl", "n", F.lag("crawl").over(order).alias("before"), F.lead("crawl").over(order).alias("next"))
    shares = counts.join(F.broadcast(sizes), "crawl").withColumn("share", F.col("pages") / F.col("n"))
    now = F.when(F.col("before").isNotNull(), F.struct("crawl", "pages", "share", F.lit(0.0).alias("earlier")))
    later = F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("crawl"), F.lit(0).cast("long").alias("pages"), F.lit(0.0).alias("share"), F.col("share").alias("earlier")))
    both = shares.select("word", F.explode(F.array_compact(F.array(now, later))).alias("one")).select("word", "one.*")
    change = both.groupBy("crawl", "word").agg(F.sum("pages").alias("pages"), F.sum("share").alias("share"), F.sum("earlier").alias("earlier"))
    risen = change.withColumn("rise", F.round(F.col("share") - F.col("earlier"), 6)).where("rise > 0")
    position = F.row_number().over(Window.partitionBy("crawl").orderBy(F.desc("rise"), "word"))
    return risen.withColumn("position", position).where(F.col("position") <= k).select("crawl", "word", "pages", "share", "rise", "position")


def article_revisions(texts: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    """Each text compared with the same URL's text in the crawl before that has one.

    Word counts of a text are added in its own row and subtracted in its successor's, so
    two texts never have to stand side by side.
    """
    headline = F.regexp_replace(F.regexp_extract("text", r"^([^\n]*)", 1), r"^[ \t\r]+|[ \t\r]+$", "")
    order = Window.partitionBy("url").orderBy("crawl")
    pages = texts.select("url", "crawl", "text", headline.alias("headline"), term_frequency(F.col("text"), terms)).withColumns({
        "previous_crawl": F.lag("crawl").over(order), "previous_headline": F.lag("headline").over(order),
        "previous_frequency": F.lag("word_frequency").over(order), "next_crawl": F.lead("crawl").over(order),
    })
    revised = pages.where(F.col("previous_crawl").isNotNull()).select(
        "url", "crawl", "previous_crawl", (F.col("headline") != F.col("previous_headline")).alias("headline_changed"), (F.col("word_frequency") - F.col("previous_frequency")).alias("frequency_change")
    )
    own = F.when(F.col("previous_crawl").isNotNull(), F.struct("crawl", F.lit(1).alias("n")))
    later = F.when(F.col("next_crawl").isNotNull(), F.struct(F.col("next_crawl").alias("crawl"), F.lit(-1).alias("n")))
    words = pages.select("url", F.explode(letter_tokens(F.col("text"))).alias("word"), F.array_compact(F.array(own, later)).alias("sides"))
    change = words.select("url", "word", F.explode("sides").alias("side")).groupBy("url", "side.crawl", "word").agg(F.sum("side.n").alias("n"))
    sums = change.groupBy("url", "crawl").agg(F.sum(F.greatest("n", F.lit(0))).alias("words_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("words_removed"))
    return revised.join(sums, ["url", "crawl"], "left").select(
        "url", "crawl", "previous_crawl", "headline_changed", F.coalesce("words_added", F.lit(0)).alias("words_added"), F.coalesce("words_removed", F.lit(0)).alias("words_removed"), "frequency_change"
    )


def word_index(texts: DataFrame) -> DataFrame:
    """How often each word stands in each page, with the page's length: word, crawl, url, n, length.

    A page without words has one row with a null word, so that it still counts as a page.
    """
    tokens = texts.select("crawl", "url", letter_tokens(F.col("text")).alias("all"))
    words = tokens.select("crawl", "url", F.size("all").alias("length"), F.explode_outer("all").alias("word"))
    return words.groupBy("word", "crawl", "url").agg(F.count("word").alias("n"), F.first("length").alias("length"))


def search(index: DataFrame, pages: int, words: int, requests: list[str], k: int = 10) -> DataFrame:
    """The k best pages for each request by BM25 (k1 1.2, b 0.25), from a stored word index.

    ``pages`` and ``words`` are the corpus's totals.  Only the index rows of the requested
    words are read; requests are a short list, so they are sent to them.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(r,) for r in dict.fromkeys(requests)], "request string")
    asked = asked.select("request", F.explode(F.array_distinct(letter_tokens(F.col("request")))).alias("word"))
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    hits = index.where(F.col("word").isin(wanted))
    held = hits.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    n, f = F.col("held"), F.col("n")
    weight = F.log(1 + (pages - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * F.col("length") / F.lit(words / max(pages, 1)))
    scored = hits.join(F.broadcast(asked.join(held, "word")), "word").groupBy("request", "crawl", "url").agg(F.sum(weight).alias("score"))
    order = Window.partitionBy("request").orderBy(F.desc(F.round("score", 6)), "crawl", "url")
    return scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select("request", "position", "crawl", "url", "score")
