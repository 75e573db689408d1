"""Emotion of pages: lexicon labels, summaries, a learned classifier and tallies.

The original study summarised each page with a pretrained sequence model and labelled
the summary with a pretrained emotion classifier.  No such weights ship with this
library, so its defaults are explicit stand-ins that keep the data flow and the output
schema:

* ``summarize`` is extractive: sentences are scored by the mean in-page frequency of
  their non-stopword words, the best three are kept in page order, and the result is cut
  to ``max_length`` words.  A caller with a model passes ``model_factory``; it runs as a
  batched pandas UDF, loaded once per Python worker.
* ``fit_emotion_classifier`` trains a Spark ML pipeline (word presence, multinomial
  logistic regression) on labelled example texts; the
  fitted model labels summaries or page text in batches inside the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crawlens.config import EMOTIONS, NEGATIVE_EMOTIONS
from crawlens.functions.text import letter_tokens


# ------------------------------------------------------------------- lexicon

def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct (word, emotion), words trimmed of white space and lower-cased."""
    word = F.lower(F.regexp_replace(F.col("word"), r"^\s+|\s+$", ""))
    return lexicon.select(word.alias("tok"), "emotion").where(F.col("tok") != "").distinct()


def lexicon_emotion(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(crawl, url, emotion, hits): the emotion whose lexicon words occur most often in
    the text (ties to the alphabetically first), null with no hit.

    Tokens meet the lexicon in a broadcast hash join inside the scan stage (the lexicon's
    size is checked first); only per-page, per-emotion counts are shuffled."""
    lex = clean_lexicon(lexicon)
    tokens = texts.select("crawl", "url", F.explode(letter_tokens(F.col("text"))).alias("tok"))
    counts = tokens.join(lex, "tok").groupBy("crawl", "url", "emotion").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("crawl", "url").agg(
        F.min_by("emotion", F.struct(-F.col("n"), F.col("emotion"))).alias("emotion"),
        F.max("n").alias("hits"),
    )
    pages = texts.select("crawl", "url").distinct()
    return pages.join(best, ["crawl", "url"], "left").select(
        "crawl", "url", "emotion", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )


def emotion_counts(labelled: DataFrame, emotions: Iterable[str] = EMOTIONS) -> DataFrame:
    """Pages per crawl and emotion, every emotion reported (0 when none).

    One conditional count per emotion in a single aggregation, then unpivoted, so the
    zero rows come without joining crawls to labels."""
    labels = list(emotions)
    wide = labelled.groupBy("crawl").agg(*[F.count_if(F.col("emotion") == e).alias(e) for e in labels])
    stacked = ", ".join(f"'{e}', `{e}`" for e in labels)
    return wide.select("crawl", F.expr(f"stack({len(labels)}, {stacked}) AS (emotion, n)")).select(
        "crawl", "emotion", F.col("n").cast("bigint")
    )


def negative_pages(labelled: DataFrame, labels: Iterable[str] = NEGATIVE_EMOTIONS) -> DataFrame:
    return labelled.where(F.col("emotion").isin(list(labels)))


# ------------------------------------------------------------------ summaries

def extractive_summary(texts: DataFrame, stopwords: list[str], sentences: int = 3, max_length: int = 200) -> DataFrame:
    """(crawl, url, summary) by the extractive stand-in described in the module notes.

    All grouping is by page after one repartition by page, so no word row is shuffled."""
    pages = texts.select("crawl", "url", F.translate("text", "/", " ").alias("text")).repartition("crawl", "url")
    sents = pages.select(
        "crawl", "url", F.posexplode(F.split("text", r"(?<=[.!?])\s+|[\r\n]+")).alias("sid", "sentence")
    ).where(F.trim("sentence") != "")
    words = sents.select("crawl", "url", "sid", F.explode(letter_tokens(F.col("sentence"))).alias("w")).where(
        ~F.col("w").isin(stopwords)
    )
    freq = words.groupBy("crawl", "url", "w").agg(F.count(F.lit(1)).alias("f"))
    scored = (
        words.join(freq, ["crawl", "url", "w"])
        .groupBy("crawl", "url", "sid")
        .agg(F.avg("f").alias("score"))
    )
    rank = Window.partitionBy("crawl", "url").orderBy(F.desc("score"), F.asc("sid"))
    best = scored.withColumn("k", F.row_number().over(rank)).where(F.col("k") <= sentences)
    chosen = best.join(sents, ["crawl", "url", "sid"]).groupBy("crawl", "url").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("sid", "sentence"))), lambda s: s["sentence"]), " ").alias("summary")
    )
    cut = F.array_join(F.slice(F.split(F.trim("summary"), r"\s+"), 1, max_length), " ")
    return texts.select("crawl", "url").join(chosen, ["crawl", "url"], "left").select(
        "crawl", "url", F.coalesce(cut, F.lit("")).alias("summary")
    )


def model_summary(texts: DataFrame, model_factory: Callable[[], Callable], batch_size: int = 16) -> DataFrame:
    """(crawl, url, summary) from a caller's sequence model (see ``batch_model``)."""
    return texts.select("crawl", "url", batch_model(model_factory, batch_size)(F.translate("text", "/", " ")).alias("summary"))


def batch_model(model_factory: Callable[[], Callable], batch_size: int = 16) -> Callable:
    """A caller's model as a column function from text to text, batched with Arrow.

    ``model_factory()`` returns ``predict(list_of_texts) -> list_of_results``; it is
    called once per Python worker."""
    from pyspark.ml.functions import predict_batch_udf
    import numpy as np

    def make_predict():
        predict = model_factory()

        def run(inputs: np.ndarray) -> np.ndarray:
            return np.array(predict([str(x) for x in inputs]), dtype=object)

        return run

    return predict_batch_udf(make_predict, return_type=StringType(), batch_size=batch_size)


def annotated_sentences(sentences: DataFrame, model_factory: Callable[[], Callable], batch_size: int = 16) -> DataFrame:
    """One row per sentence from a caller's model that labels whole texts at once.

    ``sentences`` holds any keys and an array of strings, ``sentences``.  ``model_factory()``
    returns ``predict(list of arrays) -> list of (labels, scores)``, each as long as its
    array; it is called once per Python worker.  The arrays are put side by side and
    exploded: keys, sentence_no (from 1), sentence, label, score."""
    @F.pandas_udf("struct<labels: array<string>, scores: array<double>>")
    def annotate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = model_factory()
        for batch in batches:
            parts = [predict([list(x) for x in batch.iloc[at : at + batch_size]]) for at in range(0, len(batch), batch_size)]
            yield pd.DataFrame([(list(labels), list(scores)) for part in parts for labels, scores in part], columns=["labels", "scores"])

    keys = [c for c in sentences.columns if c != "sentences"]
    found = sentences.where(F.size("sentences") > 0).withColumn("found", annotate("sentences"))
    rows = found.select(*keys, F.posexplode(F.arrays_zip("sentences", F.col("found.labels").alias("labels"), F.col("found.scores").alias("scores"))).alias("at", "one"))
    return rows.select(*keys, (F.col("at") + 1).alias("sentence_no"), F.col("one.sentences").alias("sentence"), F.col("one.labels").alias("label"), F.col("one.scores").alias("score"))


# ---------------------------------------------------------------- classifier

def emotion_pipeline(buckets: int = 1 << 13, reg: float = 0.004) -> Pipeline:
    """Lower-cased letter runs, hashed to word presence, and a multinomial logistic
    regression.  Every word takes part; the penalty on absolute weights leaves filler words
    without weight, which matters because the example texts carry few emotion cues."""
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\p{L}+", gaps=False, toLowercase=True)
    words = HashingTF(inputCol="tokens", outputCol="features", numFeatures=buckets, binary=True)
    indexer = StringIndexer(inputCol="emotion", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=1.0, maxIter=60)
    return Pipeline(stages=[tokenizer, words, indexer, lr])


def fit_emotion_classifier(examples: DataFrame) -> PipelineModel:
    """Fit on labelled rows of (text, emotion)."""
    labelled = examples.where(F.col("emotion").isNotNull() & F.col("text").isNotNull()).select("text", "emotion")
    model = emotion_pipeline().fit(labelled)
    labels = model.stages[2].labels
    return PipelineModel(stages=model.stages + [IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)])


def classify(model: PipelineModel | None, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``predicted`` (an emotion name) to every row, null without a model; the label column is not needed."""
    if model is None:
        return df.withColumn("predicted", F.lit(None).cast("string"))
    stages = [s for s in model.stages if not isinstance(s, StringIndexerModel)]
    scoring = PipelineModel(stages=stages)
    texts = df.withColumnRenamed(text_col, "text") if text_col != "text" else df
    out = scoring.transform(texts.withColumn("text", F.coalesce("text", F.lit(""))))
    return out.drop("tokens", "features", "rawPrediction", "probability", "prediction")


def sentence_emotions(model: PipelineModel | None, texts: DataFrame) -> DataFrame:
    """Every sentence of each text with its emotion and a score for each: crawl, url,
    sentence_no (from 1), sentence, emotion, scores.

    A sentence ends after ``.``, ``!`` or ``?`` before white space and at line breaks; parts
    without a letter are left out.  Without a model there are no scores and no emotion."""
    parts = F.split(F.translate("text", "/", " "), r"(?<=[.!?])(?=[ \t])|[\r\n]+")
    sentences = F.filter(F.transform(parts, lambda s: F.regexp_replace(s, r"^[ \t]+|[ \t]+$", "")), lambda s: s.rlike(r"\p{L}"))
    rows = texts.select("crawl", "url", F.posexplode(sentences).alias("at", "text")).withColumn("sentence_no", F.col("at") + 1)
    if model is None:
        scored = rows.withColumns({"predicted": F.lit(None).cast("string"), "scores": F.lit(None).cast("map<string,double>")})
    else:
        labels = F.array(*map(F.lit, model.stages[-1].getLabels()))
        scoring = PipelineModel(stages=[s for s in model.stages if not isinstance(s, StringIndexerModel)])
        scored = scoring.transform(rows).withColumn("scores", F.map_from_arrays(labels, vector_to_array("probability")))
    return scored.select("crawl", "url", "sentence_no", F.col("text").alias("sentence"), F.col("predicted").alias("emotion"), "scores")
