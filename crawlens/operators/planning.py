"""Which pages will write about a topic, told from their URLs alone.

URLs of pages whose texts are known teach a logistic regression over hashed URL words, so
new crawls can be planned before any of their archives is downloaded.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.session import checkpointed


def topic_likelihood(pages: DataFrame, known: DataFrame, buckets: int = 2**15, reg: float = 0.02) -> DataFrame:
    """Add ``likelihood`` (0 to 1) to pages with a url, learnt from known rows (url, about: 1.0 or 0.0).

    Without known rows of both kinds no URL tells anything: every page then gets the
    share of known pages about the topic, or 0.5 without any.
    """
    known = checkpointed(known.select("url", F.col("about").cast("double").alias("about")))
    total, about = known.agg(F.count("about"), F.coalesce(F.sum("about"), F.lit(0.0))).first()
    if not 0 < about < total:
        return pages.withColumn("likelihood", F.lit(about / total if total else 0.5))
    words = RegexTokenizer(inputCol="url", outputCol="url_words", pattern="[^a-z0-9]+")
    hashed = HashingTF(inputCol="url_words", outputCol="url_features", numFeatures=buckets, binary=True)
    regression = LogisticRegression(featuresCol="url_features", labelCol="about", regParam=reg, maxIter=50, probabilityCol="url_probability", rawPredictionCol="url_raw", predictionCol="url_prediction")
    scored = Pipeline(stages=[words, hashed, regression]).fit(known).transform(pages)
    return scored.select(*pages.columns, vector_to_array("url_probability")[1].alias("likelihood"))


def archive_plan(pages: DataFrame) -> DataFrame:
    """Each crawl's archive files with their pages and how many of them should be about the topic, best files first."""
    files = pages.groupBy("crawl", "warc_filename").agg(F.count(F.lit(1)).alias("pages"), F.sum("likelihood").alias("expected_pages"))
    return files.orderBy("crawl", F.desc("expected_pages"), "warc_filename")
