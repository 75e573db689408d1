"""Raw archives: damaged records lose nothing else.  All records are made up for the tests."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from crawlens.functions.text import letter_tokens
from crawlens.operators.records import json_ok
from crawlens.operators.volume import late_flag
from crawlens.plans.archive_jobs import archive_line_count, archive_records
from crawlens.session import new_run_dir, results_root
from crawlens.sources.archives import read_archive_records


def member(uri: str, payload: bytes, declared: int | None = None, name: str = "WARC-Target-URI") -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: conversion\r\n{name}: {uri}\r\nContent-Length: {len(payload) if declared is None else declared}\r\n\r\n"
    return gzip.compress(head.encode() + payload + b"\r\n\r\n")


def damaged_archive() -> tuple[bytes, list[tuple]]:
    """A short record in the middle, an error page, a payload with a header in it, and a cut-off end."""
    inner = b"WARC/1.0\r\nContent-Length: 3\r\n\r\nabc"
    parts = [member("u1", b"one"), member("u2", b"two", 500), member("u3", inner, name="warc-target-uri"), gzip.compress(b"<html>busy</html>"), member("u5", b""), member("u6", bytes(range(256)) * 40)[:-60]]
    want = [(0, "u1", "ok", b"one"), (1, "u2", "truncated", None), (2, "u3", "ok", inner), (3, None, "bad_header", None), (4, "u5", "ok", b""), (5, "u6", "truncated", None)]
    return b"".join(parts), want


def test_archive_records_of_a_damaged_file(spark):
    data, want = damaged_archive()
    root = new_run_dir(spark, "test-archive-table")
    rows = [("a", data), ("b", b"no gzip at all"), ("c", b""), ("d", None), ("e", member("x", b"y"))]
    spark.createDataFrame(rows, "path string, data binary").write.parquet(f"{root}/archive_files.parquet")
    got = archive_records(spark, root).collect()
    of = lambda path: [(r.record_no, r.target_uri, r.status, None if r.payload is None else bytes(r.payload)) for r in sorted(got, key=lambda r: r.record_no) if r.path == path]
    assert of("a") == want
    assert of("b") == [(0, None, "bad_header", None)]
    assert of("c") == of("d") == []
    assert of("e") == [(0, "x", "ok", b"y")]


def test_lines_of_archives(spark):
    root = new_run_dir(spark, "test-archive-lines")
    rows = [("a", gzip.compress(b"1\n2\n") + gzip.compress(b"3\n4")), ("b", gzip.compress(b"")), ("c", None), ("d", gzip.compress(b"1\n") + b"no gzip")]
    spark.createDataFrame(rows, "path string, data binary").write.parquet(f"{root}/archive_files.parquet")
    assert {r.file: r.lines for r in archive_line_count(spark, root).collect()} == {"a": 4, "b": 0, "c": 0, "d": 1}


def test_archive_reader_goes_on_after_a_short_record(spark, tmp_path):
    data, want = damaged_archive()
    (tmp_path / "a.gz").write_bytes(data)
    files = spark.createDataFrame([(str(tmp_path / "a.gz"), "a")], "path string, name string")
    got = sorted(read_archive_records(files).collect(), key=lambda r: r.record_no)
    assert [(r.target_uri, r.error or "ok") for r in got] == [(uri, status) for _, uri, status, _ in want]


def test_json_must_be_one_whole_object(spark):
    payloads = {'{"a": 1}': True, "{'a': 1}": False, '{"a": 1} more': False, '{"a": 1}{"b": 2}': False, '{"a": ': False, "[1]": False, "": False}
    got = spark.createDataFrame([(p,) for p in payloads] + [(None,)], "p string").select("p", json_ok(F.col("p")).alias("ok")).collect()
    assert {r.p: r.ok for r in got} == payloads | {None: False}


def test_a_capture_without_time_is_late_only_in_an_unknown_crawl(spark):
    crawls = spark.sql("SELECT 'a' AS crawl, timestamp'2020-01-01' AS start_time, timestamp'2020-01-10' AS end_time")
    index = spark.sql("SELECT * FROM VALUES ('a', null), ('b', null), ('a', timestamp'2020-01-10'), ('a', timestamp'2020-01-09') AS t(crawl, fetch_time)")
    got = sorted((r.crawl, str(r.fetch_time)[:10], r.late) for r in late_flag(index, crawls).collect())
    assert got == [("a", "2020-01-09", False), ("a", "2020-01-10", True), ("a", "None", False), ("b", "None", True)]


def test_letters_are_split_before_they_are_lowered(spark):
    assert spark.sql("SELECT 'İzmir/Über 2nd' AS t").select(letter_tokens(F.col("t")).alias("x")).first().x == ["i̇zmir", "über", "nd"]


def test_tables_in_a_store_keep_their_results_folder(spark, monkeypatch, tmp_path):
    before = results_root(spark, "s3://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert results_root(spark, "s3://bucket/tables/") == before
