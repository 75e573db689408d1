"""Emotion jobs: lexicon labels, tallies, summaries and the learned classifier."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crawlens.operators import emotion
from crawlens.plans import emotion_jobs as M
from crawlens.session import new_run_dir
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize(
    "job,sql",
    [(M.lexicon_page_emotion, M.LEXICON_PAGE_EMOTION_SQL), (M.emotion_counts, M.EMOTION_COUNTS_SQL), (M.negative_pages, M.NEGATIVE_PAGES_SQL)],
    ids=["lexicon_page_emotion", "emotion_counts", "negative_pages"],
)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_lexicon_rules(spark):
    lexicon = spark.createDataFrame(
        [(" Grief", "sadness"), ("grief", "sadness"), ("HAPPY", "joy"), ("rage", "anger"), ("rage", "fear")], "word string, emotion string"
    )
    texts = spark.createDataFrame(
        [
            ("c", "u1", "grief/grief happy"),
            ("c", "u2", "Rage!"),
            ("c", "u3", "nothing here"),
            ("d", "u4", "happy happy grief"),
        ],
        "crawl string, url string, text string",
    )
    got = {r.url: (r.emotion, r.hits) for r in emotion.lexicon_emotion(texts, lexicon).collect()}
    assert got == {"u1": ("sadness", 2), "u2": ("anger", 1), "u3": (None, 0), "u4": ("joy", 2)}
    counts = {(r.crawl, r.emotion): r.n for r in emotion.emotion_counts(emotion.lexicon_emotion(texts, lexicon)).collect()}
    assert len(counts) == 12 and counts[("c", "sadness")] == 1 and counts[("c", "joy")] == 0 and counts[("d", "joy")] == 1


def test_extractive_summary(spark):
    text = "Covid cases rise in the city. The weather is mild.\nCovid wards fill as cases rise. Shops open late."
    texts = spark.createDataFrame([("c", "u", text), ("c", "e", "")], "crawl string, url string, text string")
    got = {r.url: r.summary for r in emotion.extractive_summary(texts, ["the", "in", "is", "as"], sentences=2, max_length=8).collect()}
    assert got["e"] == ""
    assert got["u"] == "Covid cases rise in the city. Covid wards"


def test_classifier_accuracy_and_case(spark, sf001):
    root = new_run_dir(spark, "test-classifier")
    pred = M.train_emotion_classifier(spark, sf001, out_root=root)
    examples = spark.read.parquet(f"{sf001}/emotion_examples.parquet")
    held = examples.where(F.col("example_id") % 5 == 0)
    assert pred.count() == held.count() and pred.where(F.col("predicted").isNull()).count() == 0
    labelled = pred.join(held.where(F.col("emotion").isNotNull()), "example_id")
    assert labelled.where(F.col("predicted") == F.col("emotion")).count() / labelled.count() >= 0.70
    model = M.trained_classifier(spark, sf001, root)
    upper = emotion.classify(model, held.select("example_id", F.upper("text").alias("text")))
    assert upper.join(pred.withColumnRenamed("predicted", "p0"), "example_id").where("predicted != p0").count() == 0


def test_stub_model_runs_batched(spark):
    texts = spark.createDataFrame([("c", f"u{i}", f"text/{i}") for i in range(40)], "crawl string, url string, text string")

    def factory():
        return lambda batch: [s.upper()[:4] for s in batch]

    got = {r.url: r.summary for r in emotion.model_summary(texts, factory, batch_size=8).collect()}
    assert got["u3"] == "TEXT"


def test_a_callers_model_labels_the_summaries(spark, sf001, monkeypatch):
    pages = spark.createDataFrame([("c", "u1", "good news"), ("c", "u2", "bad news")], "crawl string, url string, summary string")
    monkeypatch.setattr(M, "summarize_pages", lambda *args: pages)
    got = M.classify_emotion_model(spark, sf001, model_factory=lambda: lambda batch: ["joy" if "good" in s else "fear" for s in batch])
    assert sorted(tuple(r) for r in got.collect()) == [("c", "u1", "good news", "joy"), ("c", "u2", "bad news", "fear")]
