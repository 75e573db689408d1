"""Download planning: later pages about the topic come first, and files follow their pages."""

import glob

import pytest
from pyspark.sql import functions as F

from crawlens.config import TEXT_TERMS
from crawlens.operators import planning, records
from crawlens.plans.download_jobs import download_plan
from crawlens.plans.index_jobs import index_scan
from crawlens.sources.tables import read_wet_records


def test_later_pages_about_the_topic_are_likelier(spark, sf001, tmp_path):
    plan = download_plan(spark, sf001, out_root=str(tmp_path)).toPandas()
    pages = records.page_inputs(index_scan(spark, sf001).where("url_host_tld = 'uk' AND crawl > '2020-50'"))
    assert len(plan) == pages.count() == len(plan.drop_duplicates(["crawl", "url"]))
    assert plan["likelihood"].between(0, 1).all()

    texts = records.score_pages(pages, read_wet_records(spark, sf001), TEXT_TERMS).toPandas().merge(plan, on=["crawl", "url"])
    about = texts["word_frequency"] > 0
    ranks, n = texts["likelihood"].rank(), about.sum()
    ordered = (ranks[about].sum() - n * (n + 1) / 2) / (n * (~about).sum())
    print("pairs in order", ordered, "of", n, "x", (~about).sum())
    assert ordered >= 0.65

    files = spark.read.parquet(*glob.glob(f"{tmp_path}/download_plan/run=*")).toPandas()
    expected = plan.groupby(["crawl", "warc_filename"])["likelihood"].sum()
    assert files.set_index(["crawl", "warc_filename"])["expected_pages"].to_dict() == pytest.approx(expected.to_dict())


@pytest.mark.parametrize("labels, likelihood", [([], 0.5), ([1.0, 1.0], 1.0), ([0.0], 0.0)])
def test_one_kind_of_known_page_tells_only_its_share(spark, labels, likelihood):
    known = spark.createDataFrame([(f"http://a.uk/{i}", x) for i, x in enumerate(labels)], "url string, about double")
    pages = spark.range(2).select(F.concat(F.lit("http://b.uk/"), "id").alias("url"))
    assert [r.likelihood for r in planning.topic_likelihood(pages, known).collect()] == [likelihood] * 2
