"""Archive-record, relevance and storage jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crawlens import schemas
from crawlens.functions.text import sibling_path, term_frequency
from crawlens.operators import records
from crawlens.plans import text_jobs as T
from crawlens.session import new_run_dir
from crawlens.sources.storage import CrawlTable
from tests.conftest import assert_same_rows, duck

CASES = [
    (T.validate_wet_records, T.VALIDATE_WET_RECORDS_SQL),
    (T.response_records, T.RESPONSE_RECORDS_SQL),
    (T.fetch_text, T.FETCH_TEXT_SQL),
    (T.fetch_metadata, T.FETCH_METADATA_SQL),
    (T.page_term_frequency, T.PAGE_TERM_FREQUENCY_SQL),
    (T.relevance_by_crawl, T.RELEVANCE_BY_CRAWL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_term_frequency_cases(spark):
    rows = [
        ("COVID-19 covidcovid Coronavirus", ("coronavirus", "covid"), 4 / 3),
        ("covid\ncovid\ncovid", ("coronavirus", "covid"), 3.0),
        ("a  b ", ("coronavirus", "covid"), 0.0),
        ("", ("coronavirus", "covid"), 0.0),
        ("ththth", ("thth",), 1.0),
    ]
    for text, terms, want in rows:
        got = spark.createDataFrame([(text,)], "t string").select(term_frequency(F.col("t"), terms)).first()[0]
        assert got == pytest.approx(want)


def test_sibling_path_replaces_first_warc_folder(spark):
    df = spark.createDataFrame([("crawl-data/C/segments/1/warc/warc/x.warc.gz",)], "f string")
    row = df.select(sibling_path(F.col("f"), "wet").alias("wet"), sibling_path(F.col("f"), "wat").alias("wat")).first()
    assert row.wet == "crawl-data/C/segments/1/wet/warc/x.warc.wet.gz"
    assert row.wat == "crawl-data/C/segments/1/wat/warc/x.warc.wat.gz"


def _wet(spark, rows):
    return spark.createDataFrame(
        [(f, n, t, u, None, "text/plain", ln, None, p) for f, n, t, u, ln, p in rows], schemas.WET_RECORDS
    )


def test_wet_status_order(spark):
    rows = [
        ("f", 0, "warcinfo", None, 3, b"abc"),
        ("f", 1, "conversion", "u1", 9, b"short"),
        ("f", 2, "conversion", "u2", 2, b"\xff\xfe"),
        ("f", 3, "conversion", "u3", 2, b"ok"),
        ("f", 4, "conversion", "u3", 2, b"ok"),
    ]
    got = {r.record_no: r.status for r in records.wet_status(_wet(spark, rows)).collect()}
    assert got == {0: "no_uri", 1: "truncated", 2: "bad_utf8", 3: "ok", 4: "duplicate"}


def test_fetch_uses_first_record_only(spark):
    pages = spark.createDataFrame(
        [("2020-10", "u1", "w", "f"), ("2020-10", "u2", "w", "f"), ("2020-10", "u3", "w", "f"), ("2020-10", "u4", "w", "g")],
        "crawl string, url string, warc_filename string, wet_file string",
    )
    rows = [
        ("f", 1, "conversion", "u1", 5, "first".encode()),
        ("f", 2, "conversion", "u1", 6, "second".encode()),
        ("f", 3, "conversion", "u2", 50, b"cut"),
        ("f", 4, "conversion", "u2", 5, b"later"),
        ("f", 5, "conversion", "u3x", 1, b"x"),
    ]
    wet = _wet(spark, rows)
    text = {r.url: r.text for r in records.fetch_text(pages, wet).collect()}
    assert text == {"u1": "first"}
    reasons = {r.url: r.reason for r in records.unfetched_pages(pages, wet).collect()}
    assert reasons == {"u2": "unreadable", "u3": "record_missing", "u4": "file_missing"}


def test_crawl_table_replace_and_resume(spark):
    root = new_run_dir(spark, "test-store")
    table = CrawlTable(spark, root, "news_word_frequency", schemas.WORD_FREQUENCY)
    first = spark.createDataFrame([("a", 0.1, "c1"), ("b", 0.2, "c2"), ("c", 0.3, "c3")], schemas.WORD_FREQUENCY)
    table.replace(first, ["c1", "c2", "c3"])
    # rerun c1 with new rows and c2 with none: c2's old rows must go, c3 stays
    table.replace(spark.createDataFrame([("z", 0.9, "c1")], schemas.WORD_FREQUENCY), ["c1", "c2"])
    got = sorted((r.crawl, r.url) for r in table.read().collect())
    assert got == [("c1", "z"), ("c3", "c")]
    assert table.complete_crawls(["c1", "c2", "c3"]) == {"c1", "c2", "c3"}
    # what a stopped run wrote without a commit is not read
    spark.createDataFrame([("extra", 0.5)], "url string, word_frequency double").write.parquet(f"{table.path}/run=stopped/crawl=c3")
    assert sorted((r.crawl, r.url) for r in table.read().collect()) == got
    assert table.complete_crawls(["c1", "c4"]) == {"c1"} and not table.complete_crawls(["c1"], "other parameters")


def test_results_stay_readable_whatever_runs_later(spark):
    root = new_run_dir(spark, "test-readable")
    table = CrawlTable(spark, root, "news_word_frequency", schemas.WORD_FREQUENCY)
    table.replace(spark.createDataFrame([("a", 0.1, "c1"), ("b", 0.2, "c2")], schemas.WORD_FREQUENCY), ["c1", "c2"])
    before = table.read()
    table.replace(spark.createDataFrame([("z", 0.9, "c1")], schemas.WORD_FREQUENCY), ["c1", "c2"])
    assert sorted(r.url for r in before.collect()) == ["a", "b"]
    assert [r.url for r in table.read().collect()] == ["z"]


def test_resume_and_overwrite_jobs(spark, sf001):
    root = new_run_dir(spark, "test-resume")
    want = T.page_frequency(spark, sf001)
    wanted_rows = sorted((r.crawl, r.url, r.word_frequency) for r in want.collect())
    crawls = sorted({c for c, _, _ in wanted_rows})
    assert crawls, "the test data should have fetched topic pages"
    # start: first crawl complete, second crawl partly written without a commit
    T.page_term_frequency(spark, sf001, crawls[:1], out_root=root)
    part = [r for r in wanted_rows if r[0] == crawls[-1]][:1]
    spark.createDataFrame([(u, f) for _, u, f in part] + [("junk", 1.0)], "url string, word_frequency double").write.parquet(
        f"{root}/news_word_frequency/run=stopped/crawl={crawls[-1]}"
    )
    out = T.resume_term_frequency(spark, sf001, out_root=root)
    got = sorted((r.crawl, r.url, r.word_frequency) for r in out.collect())
    assert got == wanted_rows
    # rerunning a crawl whose run is now empty removes its partition
    empty_terms = T.page_term_frequency(spark, sf001, crawls[:1], out_root=root, term="no-such-term")
    assert empty_terms.count() == 0
    left = {r.crawl for r in T.frequency_table(spark, sf001, root).read().collect()}
    assert crawls[0] not in left and left == set(crawls[1:])


def test_resume_redoes_crawls_stored_with_other_terms(spark, sf001):
    root = new_run_dir(spark, "test-resume-terms")
    rows = lambda df: sorted((r.crawl, r.url, r.word_frequency) for r in df.collect())
    T.page_term_frequency(spark, sf001, terms=["the"], out_root=root)
    assert rows(T.resume_term_frequency(spark, sf001, out_root=root)) == rows(T.page_frequency(spark, sf001))


def test_repeated_records_are_found_without_their_payloads(spark):
    # Made-up records: three of one page, one of another, one without a page.
    rows = [("f", i, kind, uri, b"x", 1) for i, kind, uri in [(0, "warcinfo", None), (1, "conversion", "u"), (2, "conversion", "u"), (3, "conversion", "v"), (4, "conversion", "u")]]
    found = records.wet_status(spark.createDataFrame(rows, "file string, record_no long, warc_type string, target_uri string, payload binary, content_length long"))
    assert {r.record_no: r.status for r in found.collect()} == {0: "no_uri", 1: "ok", 2: "duplicate", 3: "ok", 4: "duplicate"}
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
