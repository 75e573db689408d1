"""Streaming jobs: results after several batches and a restart equal the batch results."""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import functions as F

from crawlens import schemas
from crawlens.plans import index_jobs, text_jobs
from crawlens.session import new_run_dir
from crawlens.sources.tables import read_url_index, read_wet_records, study_crawl_ids
from crawlens.streaming import jobs as S


def _split(df, folder, parts):
    """Write the rows, shuffled, as ``parts`` new Parquet files in the watched ``folder``
    (written to a side folder first, then copied in under unique names)."""
    side = folder.rstrip("/") + "-staging-" + uuid.uuid4().hex[:8]
    df.withColumn("_k", F.rand(7)).orderBy("_k").drop("_k").repartition(parts).write.parquet(side)
    os.makedirs(folder, exist_ok=True)
    for name in sorted(os.listdir(side)):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(side, name), os.path.join(folder, uuid.uuid4().hex[:8] + "-" + name))


def test_topic_volume_resumes_without_double_counting(spark, sf001):
    run = new_run_dir(spark, "test-stream-volume")
    index = read_url_index(spark, sf001)
    first, second = index.randomSplit([0.5, 0.5], seed=3)
    _split(first, f"{run}/in", 3)
    S.run_topic_counts(spark, f"{run}/in", f"{run}/state", f"{run}/out", max_files=1)
    _split(second, f"{run}/in", 3)
    S.run_topic_counts(spark, f"{run}/in", f"{run}/state", f"{run}/out", max_files=2)
    got = {r.crawl: r.n for r in S.topic_volume_result(spark, f"{run}/out", study_crawl_ids(spark, sf001)).collect()}
    want = {r.crawl: r.n for r in index_jobs.topic_volume(spark, sf001).collect()}
    assert got == want


def test_daily_captures_equal_batch(spark, sf001):
    run = new_run_dir(spark, "test-stream-daily")
    _split(read_url_index(spark, sf001), f"{run}/in", 4)
    S.run_topic_counts(spark, f"{run}/in", f"{run}/state", f"{run}/out", by_day=True)
    got = sorted((r.crawl, r.day, r.n) for r in S.daily_captures_result(spark, f"{run}/out", study_crawl_ids(spark, sf001)).collect())
    topic = index_jobs.topic_page_rows(spark, sf001)
    pages = read_url_index(spark, sf001).where(F.col("subset") == "warc")
    day = F.to_date(F.col("fetch_time"))
    from crawlens.operators.selection import topic_condition

    want = sorted(
        (r.crawl, r.day, r.n)
        for r in pages.where(topic_condition()).groupBy(F.regexp_replace("crawl", "^CC-MAIN-", "").alias("crawl"), day.alias("day")).count().withColumnRenamed("count", "n").collect()
    )
    assert topic.count() <= sum(n for _, _, n in got)
    assert got == want


def test_stream_frequency_independent_of_order(spark, sf001):
    run = new_run_dir(spark, "test-stream-frequency")
    wet = read_wet_records(spark, sf001)
    late, early = wet.where(F.col("record_no") % 2 == 0), wet.where(F.col("record_no") % 2 == 1)
    _split(late, f"{run}/in", 2)
    S.run_to_end(S.start_page_frequency(spark, f"{run}/in", f"{run}/state", f"{run}/out"))
    _split(early, f"{run}/in", 2)
    S.run_to_end(S.start_page_frequency(spark, f"{run}/in", f"{run}/state", f"{run}/out"))
    got = {(r.file, r.target_uri): r.word_frequency for r in S.page_frequency_result(spark, f"{run}/out").collect()}
    batch = S._frequency_candidates(("coronavirus", "covid"))(spark.read.schema(schemas.WET_RECORDS).parquet(f"{sf001}/wet_records.parquet"))
    want = {(r.file, r.target_uri): r.word_frequency for r in batch.where("usable").collect()}
    assert got == want
    fetched = {r.url: r.word_frequency for r in text_jobs.page_frequency(spark, sf001).collect()}
    by_uri = {u: f for (_, u), f in got.items()}
    assert all(by_uri[u] == f for u, f in fetched.items())
