"""The whole topic study over a list of crawls, stored per crawl.

Stages: topic pages, their text (fetched once and checkpointed, then shared by the
relevance and keyword stages), relevance (``news_word_frequency``), best keywords
(``news_keywords``), the sampled link graph and its ranks (``pagerank/vertices`` and
``pagerank/edges``), PT scores (``PT_score``), and keyword importance and word-cloud
weights (``keyword_importance``, ``cloud_weights``).  Every stage replaces exactly the
processed crawls.  Returns one row per crawl and stage with the rows stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlens import schemas
from crawlens.config import StudyConfig
from crawlens.functions.text import term_frequency
from crawlens.operators import keywords as kw
from crawlens.operators import records
from crawlens.plans.link_jobs import pt_score_of, topic_pagerank
from crawlens.plans.index_jobs import topic_pages
from crawlens.plans.text_jobs import crawl_ids_list
from crawlens.session import checkpointed, results_root
from crawlens.sources.storage import CrawlTable
from crawlens.sources.tables import read_wet_records

IMPORTANCE = T.StructType([
    T.StructField("keywords", T.StringType()),
    T.StructField("importance", T.DoubleType()),
    T.StructField("crawl", T.StringType()),
])
CLOUD = T.StructType([
    T.StructField("keywords", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("crawl", T.StringType()),
])


def run_topic_study(
    spark: SparkSession, tables_dir: str, config: StudyConfig = StudyConfig(), out_root: str | None = None
) -> DataFrame:
    root = out_root or f"{results_root(spark, tables_dir)}/study"
    ids = crawl_ids_list(spark, tables_dir, config.crawls)
    selection = {"tld": config.tld, "term": config.term, "section": config.section}
    pages = records.page_inputs(topic_pages(spark, tables_dir, ids, **selection))
    text = checkpointed(records.fetch_text(pages, read_wet_records(spark, tables_dir)))

    written: dict[str, dict[str, int]] = {}

    def store(name: str, schema: T.StructType, df: DataFrame) -> DataFrame:
        table = CrawlTable(spark, root, name, schema)
        written[name] = table.replace(df, ids)
        return table.read(ids)

    frequency = store("news_word_frequency", schemas.WORD_FREQUENCY, text.select("crawl", "url", term_frequency(F.col("text"), config.text_terms)))
    keywords = store("news_keywords", schemas.PAGE_KEYWORDS, kw.extract_keywords(text))
    ranks = topic_pagerank(spark, tables_dir, ids, config.sample_fraction, config.sample_seed, root, config.pagerank_reset, config.pagerank_iterations, **selection)
    written["pagerank/vertices"] = {r.crawl: r.n for r in ranks.groupBy("crawl").agg(F.count(F.lit(1)).alias("n")).collect()}
    store("PT_score", schemas.PT_SCORE, pt_score_of(frequency, ranks))
    store("keyword_importance", IMPORTANCE, kw.keyword_importance(keywords, frequency))
    store("cloud_weights", CLOUD, kw.cloud_weights(keywords, frequency, config.cloud_words))

    rows = [(c, stage, int(counts.get(c, 0))) for stage, counts in written.items() for c in ids]
    return spark.createDataFrame(rows, "crawl string, stage string, rows bigint")


def topic_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study with its default parameters over every crawl of the crawl table."""
    return run_topic_study(spark, tables_dir)
