"""Emotion jobs.

Pages are the captures of a domain whose URL contains a term (exact case, no section
test), fetched as in the relevance job.  They are labelled by an emotion lexicon, or by a
classifier trained on labelled example texts, and tallied per crawl.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens.config import NEGATIVE_EMOTIONS
from crawlens.operators import emotion, keywords, records, selection
from crawlens.session import results_root
from crawlens.sources.storage import exists, new_run
from crawlens.sources.tables import index_scan, read_emotion_examples, read_emotion_lexicon, read_wet_records


def emotion_texts(
    spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None, tld: str = "uk", term: str = "coronavirus"
) -> DataFrame:
    """(crawl, url, text) of the pages the emotion jobs read."""
    captures = selection.filter_url_any(selection.filter_tld(index_scan(spark, tables_dir, crawls), tld), [term])
    return records.fetch_text(records.page_inputs(captures), read_wet_records(spark, tables_dir))


def lexicon_page_emotion(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None) -> DataFrame:
    """Dominant lexicon emotion of each selected page."""
    return emotion.lexicon_emotion(emotion_texts(spark, tables_dir, crawls), read_emotion_lexicon(spark, tables_dir))


LEXICON_PAGE_EMOTION_SQL = """
WITH pages AS (
  SELECT crawl, url, min(warc_filename) AS warc_filename FROM (
    SELECT substr(crawl, 9) AS crawl, url, warc_filename FROM url_index
    WHERE subset = 'warc' AND crawl IN (SELECT crawl FROM crawls) AND url_host_tld = 'uk' AND contains(url, 'coronavirus'))
  GROUP BY 1, 2),
p AS (SELECT crawl, url, replace(regexp_replace(warc_filename, '/warc/', '/wet/'), 'warc.gz', 'warc.wet.gz') AS wet_file FROM pages),
r AS (SELECT p.crawl, p.url, w.payload, w.content_length,
             row_number() OVER (PARTITION BY p.crawl, p.url ORDER BY w.record_no) AS k
      FROM p JOIN wet_records w ON w.file = p.wet_file AND w.target_uri = p.url AND w.warc_type = 'conversion'),
t AS (SELECT crawl, url, decode(payload) AS text FROM r
      WHERE k = 1 AND octet_length(payload) >= content_length AND try(decode(payload)) IS NOT NULL),
lex AS (SELECT DISTINCT lower(trim(word, E' \\t\\n\\r')) AS tok, emotion FROM emotion_lexicon),
tok AS (SELECT crawl, url, unnest(regexp_extract_all(lower(replace(text, '/', ' ')), '\\p{L}+')) AS tok FROM t),
c AS (SELECT crawl, url, emotion, count(*) AS n FROM tok JOIN lex USING (tok) GROUP BY ALL),
b AS (SELECT crawl, url, arg_min(emotion, (-n, emotion)) AS emotion, max(n) AS hits FROM c GROUP BY ALL)
SELECT t.crawl, t.url, b.emotion, coalesce(b.hits, 0)::BIGINT AS hits FROM t LEFT JOIN b USING (crawl, url)
"""


def emotion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emotion.emotion_counts(lexicon_page_emotion(spark, tables_dir))


EMOTION_COUNTS_SQL = f"""
WITH l AS ({LEXICON_PAGE_EMOTION_SQL}),
e AS (SELECT unnest(['sadness', 'joy', 'anger', 'fear', 'surprise', 'love']) AS emotion)
SELECT c.crawl, e.emotion, count(l.url)::BIGINT AS n
FROM (SELECT DISTINCT crawl FROM l) c CROSS JOIN e LEFT JOIN l ON l.crawl = c.crawl AND l.emotion = e.emotion
GROUP BY ALL
"""


def negative_pages(spark: SparkSession, tables_dir: str, labels: Iterable[str] = NEGATIVE_EMOTIONS) -> DataFrame:
    return emotion.negative_pages(lexicon_page_emotion(spark, tables_dir), labels).select("crawl", "url", "emotion")


NEGATIVE_PAGES_SQL = f"""
SELECT crawl, url, emotion FROM ({LEXICON_PAGE_EMOTION_SQL}) WHERE emotion IN ('sadness', 'anger', 'fear')
"""


# ------------------------------------------------------------------ classifier

def _held_out() -> Column:
    return F.col("example_id") % 5 == 0


def trained_classifier(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> PipelineModel | None:
    """The classifier fitted on the labelled examples whose id is not a multiple of 5.

    It is stored under a checksum of those examples, so it is fitted again whenever they
    change and reused while they don't.  None without a labelled example."""
    examples = read_emotion_examples(spark, tables_dir).where(~_held_out()).select("text", "emotion").dropna()
    n, checksum = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("text", "emotion") % 2**40), F.lit(0))).first()
    if not n:
        return None
    root = f"{out_root or results_root(spark, tables_dir)}/emotion_classifier"
    log = f"{root}/{n}-{checksum}"  # names the folder of a model once it is saved whole
    if not exists(spark, f"{log}/_SUCCESS"):
        path = new_run(root)
        emotion.fit_emotion_classifier(examples).save(path)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").parquet(log)
    return PipelineModel.load(spark.read.parquet(log).first()["path"])


def train_emotion_classifier(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Fit and store the classifier, and predict the held-out examples."""
    held_out = read_emotion_examples(spark, tables_dir).where(_held_out()).select("example_id", "text")
    return emotion.classify(trained_classifier(spark, tables_dir, out_root), held_out).select("example_id", "predicted")


def score_page_emotion_learned(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The trained classifier applied to every selected page's text."""
    model = trained_classifier(spark, tables_dir, out_root)
    texts = emotion_texts(spark, tables_dir)
    return emotion.classify(model, texts).select("crawl", "url", F.col("predicted").alias("emotion"))


# ------------------------------------------------------------- summaries, report

def summarize_pages(spark: SparkSession, tables_dir: str, max_length: int = 200, model_factory=None) -> DataFrame:
    """Summary of each selected page (extractive stand-in unless a model is given)."""
    texts = emotion_texts(spark, tables_dir)
    if model_factory is not None:
        return emotion.model_summary(texts, model_factory)
    return emotion.extractive_summary(texts, keywords.english_stopwords(), max_length=max_length)


def classify_emotion_model(spark: SparkSession, tables_dir: str, out_root: str | None = None, model_factory=None) -> DataFrame:
    """Each page summary labelled by the trained emotion classifier, or by the caller's model."""
    summaries = summarize_pages(spark, tables_dir)
    if model_factory is not None:
        return summaries.withColumn("emotion", emotion.batch_model(model_factory)("summary"))
    model = trained_classifier(spark, tables_dir, out_root)
    return emotion.classify(model, summaries.withColumnRenamed("summary", "text")).select(
        "crawl", "url", F.col("text").alias("summary"), F.col("predicted").alias("emotion")
    )


def emotion_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole emotion study: summaries, labels, the six-way tally per crawl (stored as
    ``emotion_tally``) and the negative pages (stored as ``negative_pages``).  Returns the
    labelled pages with a ``negative`` flag."""
    root = new_run(f"{out_root or results_root(spark, tables_dir)}/emotion_report")
    labelled = classify_emotion_model(spark, tables_dir, out_root).withColumn(
        "negative", F.col("emotion").isin(list(NEGATIVE_EMOTIONS))
    )
    labelled.write.parquet(f"{root}/emotion_pages")
    stored = spark.read.schema(labelled.schema).parquet(f"{root}/emotion_pages")
    emotion.emotion_counts(stored).write.parquet(f"{root}/emotion_tally")
    emotion.negative_pages(stored).write.parquet(f"{root}/negative_pages")
    return stored
