"""Jobs on raw archive files against a plain-Python reading of the same files."""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections import defaultdict

import duckdb
import pytest

from crawlens.operators import links
from crawlens.plans import archived_jobs as A
from crawlens.plans import text_jobs
from crawlens.session import new_run_dir
from crawlens.sources.archives import UrlFilter, record_index

PAGES = """
SELECT substr(crawl, 9), url, min(warc_filename) FROM url_index
WHERE subset = 'warc' AND crawl IN (SELECT crawl FROM crawls) AND url_host_tld = 'uk' AND contains(lower(url), 'covid') AND contains(lower(url), '/news/')
GROUP BY ALL"""


def members(data: bytes):
    """(start, whole record or None) of each gzip member."""
    at = 0
    while at < len(data):
        unzip = zlib.decompressobj(31)
        try:
            body = unzip.decompress(data[at:])
        except zlib.error:
            yield at, None
            return
        head, _, rest = body.partition(b"\r\n\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
        length = fields.get("content-length", "")
        whole = unzip.eof and body.startswith(b"WARC/") and length.isdigit() and len(rest) >= int(length)
        yield at, (fields.get("warc-type"), fields.get("warc-target-uri"), rest[: int(length)] if whole else None)
        at = len(data) - len(unzip.unused_data)


@pytest.fixture(scope="module")
def plain(sf001):
    """Texts and response metadata of the topic pages, by (crawl, url)."""
    con = duckdb.connect()
    for t in ("crawls", "url_index", "archive_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    files = dict(con.execute("SELECT path, data FROM archive_files").fetchall())
    texts, metadata = {}, {}
    for crawl, url, warc in con.execute(PAGES).fetchall():
        path = lambda kind: warc.replace("/warc/", f"/{kind}/", 1).replace("warc.gz", f"warc.{kind}.gz")
        for _, record in members(files.get(path("wet"), b"")):
            if record and record[:2] == ("conversion", url):
                try:
                    texts[crawl, url] = record[2].decode()
                except (AttributeError, UnicodeDecodeError):
                    pass
                break
        for _, record in members(files.get(path("wat"), b"")):
            if record and record[:2] == ("metadata", url) and record[2] is not None:
                try:
                    kind = json.loads(record[2])["Envelope"]["WARC-Header-Metadata"].get("WARC-Type")
                except (ValueError, KeyError):
                    continue
                if kind == "response":
                    metadata[crawl, url] = record[2]
                    break
    assert len(texts) > 20 and len(metadata) > 20
    return texts, metadata


def test_study_matches_plain_python(spark, sf001, plain):
    texts, metadata = plain
    before = text_jobs.page_term_frequency(spark, sf001)
    wanted = sorted(map(tuple, before.collect()))
    rows = A.study_from_archives(spark, sf001).collect()
    assert {(r.crawl, r.url) for r in rows} == texts.keys() & metadata.keys()
    frequency = lambda t: (t.lower().count("coronavirus") + t.lower().count("covid")) / (t.count(" ") + 1)
    for r in rows:
        assert r.word_frequency == pytest.approx(frequency(texts[r.crawl, r.url]))
        assert r.pt_score == pytest.approx((r.pagerank - 1) / 9 + r.word_frequency)

    # PageRank of the same graph by a plain loop.
    pages = [("crawl-data/CC-MAIN-" + c, v.decode()) for (c, _), v in metadata.items()]
    found = links.links_of_responses(spark.createDataFrame(pages, "file string, payload string")).collect()
    out = defaultdict(set)
    for e in found:
        if (e.crawl, e.src) in metadata and (e.crawl, e.dst) in metadata:
            out[e.crawl, e.src].add((e.crawl, e.dst))
    rank = dict.fromkeys(metadata, 1.0)
    for _ in range(10):
        after = dict.fromkeys(metadata, 0.15)
        for page, targets in out.items():
            for target in targets:
                after[target] += 0.85 * rank[page] / len(targets)
        rank = after
    for r in rows:
        of_crawl = [v for (c, _), v in rank.items() if c == r.crawl]
        assert r.pagerank == pytest.approx(rank[r.crawl, r.url] * len(of_crawl) / sum(of_crawl))
    for crawl in {r.crawl for r in rows}:
        ordered = sorted((r for r in rows if r.crawl == crawl), key=lambda r: (-round(r.pt_score, 6), r.url))
        assert [r.position for r in ordered] == list(range(1, len(ordered) + 1))
    # Results that other jobs stored are as they were.
    assert sorted(map(tuple, text_jobs.frequency_table(spark, sf001).read().collect())) == wanted == sorted(map(tuple, before.collect()))


def test_single_records_equal_a_full_read(spark, sf001, plain):
    texts, metadata = plain
    rows = A.read_archived_pages(spark, sf001).collect()
    got = {(r.crawl, r.url): bytes(r.payload) for r in rows if r.kind == "text"}
    assert got == {page: text.encode() for page, text in texts.items()}
    assert {(r.crawl, r.url): bytes(r.payload) for r in rows if r.kind == "metadata"} == metadata
    assert len(rows) == len(texts) + len(metadata)
    files = {r.path: bytes(r.data) for r in A.read_archive_files(spark, sf001).collect()}
    for r in rows:  # the named bytes alone hold the whole record
        alone = gzip.decompress(files[r.path][r.record_offset : r.record_offset + r.record_length])
        assert bytes(r.payload) in alone


def test_index_of_damaged_archives(spark):
    # Made-up records: two whole ones around a short one, then bytes that are no gzip.
    record = lambda uri, body, length: gzip.compress(f"WARC/1.0\r\nWARC-Type: conversion\r\nWARC-Target-URI: {uri}\r\nContent-Length: {length}\r\n\r\n{body}\r\n\r\n".encode())
    parts = [record("u1", "one", 3), record("u2", "two", 300), record("u3", "three", 5), b"no gzip"]
    table = spark.createDataFrame([("a", bytearray(b"".join(parts))), ("empty", bytearray())], "path string, data binary")
    rows = sorted(record_index(table).collect(), key=lambda r: r.record_no)
    starts = [sum(map(len, parts[:n])) for n in range(4)]
    assert [(r.target_uri, r.status, r.offset, r.length) for r in rows] == [
        (uri, status, start, len(part)) for uri, status, start, part in zip(["u1", "u2", "u3", None], ["ok", "truncated", "ok", "bad_header"], starts, parts)
    ]
    assert [start for start, _ in members(io.BytesIO(b"".join(parts)).read())] == starts


def test_url_filter_lets_every_wanted_url_pass(spark):
    urls = [f"http://h{n}.uk/é{n}" for n in range(3000)]
    wanted = UrlFilter(spark.createDataFrame([(u,) for u in [*urls, None]], "url string"))
    assert all(map(wanted.may_hold, urls)) and not wanted.may_hold(None)
    assert sum(wanted.may_hold(u + "x") for u in urls) < 5
    assert not UrlFilter(spark.createDataFrame([], "url string")).may_hold("u")


def test_search_answers_from_a_stored_index(spark, sf001, plain):
    texts, _ = plain
    index = new_run_dir(spark, "test-index")
    first = A.search_pages(spark, sf001, ["vaccine school"], 1000)
    assert 0 < first.count() <= len(texts)
    with pytest.raises(Exception):  # a named index is read, never built
        A.search_pages(spark, sf001, index_dir=index)
