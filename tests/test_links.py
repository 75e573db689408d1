"""Link extraction, URL resolution, pruning and PageRank."""

from __future__ import annotations

import json
import random
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from crawlens.functions.urls import http_host, is_parsable, with_resolved
from crawlens.operators import graph, links
from crawlens.plans import link_jobs as L

BASE = "http://a.uk/news/b?x=1"
RESOLVED = {
    "": "http://a.uk/news/b?x=1",
    "#f": "http://a.uk/news/b?x=1#f",
    "?q=1": "http://a.uk/news/b?q=1",
    "c": "http://a.uk/news/c",
    "c?": "http://a.uk/news/c",
    "c#": "http://a.uk/news/c",
    "/c": "http://a.uk/c",
    "../c": "http://a.uk/c",
    "../../../c": "http://a.uk/c",
    "//h.uk/c": "http://h.uk/c",
    "mailto:x@y": "mailto:x@y",
    "javascript:void(0)": "javascript:void(0)",
    "./": "http://a.uk/news/",
    "c/./d/../e": "http://a.uk/news/c/e",
    "HTTP://H.uk/a/../b": "http://H.uk/a/../b",
    "HTTPS://H.uk/a": "HTTPS://H.uk/a",
    "//h.uk/a/../b": "http://h.uk/a/../b",
    "http:foo": "http://a.uk/news/foo",
    " \t/a\nb": "http://a.uk/ab",
    "c?#f": "http://a.uk/news/c#f",
    "g//h": "http://a.uk/news/g/h",
    "/g//h": "http://a.uk/g//h",
}


def test_resolution(spark):
    df = spark.createDataFrame([(BASE, k) for k in RESOLVED], "b string, l string")
    got = {r.l: r.r for r in with_resolved(df, "b", "l", "r").collect()}
    assert got == RESOLVED
    bad = spark.createDataFrame([("http://[bad",), ("//[::1]/x",), ("/ok",)], "l string")
    assert [r.ok for r in bad.select(is_parsable(F.col("l")).alias("ok")).collect()] == [False, True, True]


def test_random_links_resolve_as_in_the_standard_library(spark):
    rng = random.Random(3)
    parts = ["http:", "HTTP:", "https:", "//", "/", "/", "h.uk", "a", "b", "..", ".", "?", "#", "x=1", " ", "\t", "c"]
    made = {"".join(rng.choice(parts) for _ in range(rng.randrange(1, 9))) for _ in range(4000)}
    bases = [BASE, "http://a.uk", "http://a.uk/x//y/z/", "http://a.uk/n?q#f"]
    pairs = [(rng.choice(bases), link) for link in made]
    rows = with_resolved(spark.createDataFrame(pairs, "b string, l string"), "b", "l", "r").collect()
    # Above the root the standard library also drops an empty segment, which RFC 3986 keeps.
    climbs = lambda link: ".." in link and "//" in link
    differ = [(r.b, r.l, r.r, urljoin(r.b, r.l)) for r in rows if r.r != urljoin(r.b, r.l) and not climbs(r.l)]
    assert not differ, (len(differ), differ[:10])


def test_http_host(spark):
    df = spark.createDataFrame([("HTTPS://User@WWW.A.uk:8080/x?y",), ("mailto:a@b",), ("http://b.uk",)], "u string")
    assert [r.h for r in df.select(http_host(F.col("u")).alias("h")).collect()] == ["www.a.uk", None, "b.uk"]


def _response(uri, response_meta):
    env = {"WARC-Header-Metadata": {"WARC-Type": "response", "WARC-Target-URI": uri}}
    if response_meta is not None:
        env["Payload-Metadata"] = {"HTTP-Response-Metadata": response_meta}
    return json.dumps({"Envelope": env})


U = "http://a.uk/news/b"
LINK_CASES = [
    ({"Headers": {"Content-Location": "/x"}}, [("header", "/x")]),
    ({"Headers": {"content-location": "/x"}}, []),
    ({"HTML-Metadata": {"Head": {"Base": "/r/"}, "Links": [{"url": "c"}]}}, [("link", "http://a.uk/r/c")]),
    ({"HTML-Metadata": {"Head": {"Link": []}, "Links": [{"url": "/c"}]}}, [("self", U), ("link", "http://a.uk/c")]),
    ({"HTML-Metadata": {"Links": [{"href": "/c"}]}}, [("self", U)]),
    ({"HTML-Metadata": {"Links": [{"url": "http://[bad"}]}}, [("self", U)]),
    ({"HTML-Metadata": {"Links": [{"url": "/c"}, {"url": "/c"}]}}, [("link", "http://a.uk/c"), ("link", "http://a.uk/c")]),
    ({"HTML-Metadata": {"Head": {"Base": "http://[bad", "Scripts": [{"url": "s.js"}]}}}, [("script", "http://a.uk/news/s.js")]),
    ({"HTML-Metadata": {}}, []),
    (None, []),
]


@pytest.mark.parametrize("meta,want", LINK_CASES)
def test_link_cases(spark, meta, want):
    df = spark.createDataFrame([("crawl-data/CC-MAIN-2020-24/segments/1/wat/x.warc.wat.gz", _response(U, meta))], "file string, payload string")
    got = [(r.kind, r.dst) for r in links.links_of_responses(df).collect()]
    assert sorted(got) == sorted(want)
    assert all(r.crawl == "2020-24" and r.src == U for r in links.links_of_responses(df).collect())


def test_invalid_json_gives_nothing(spark):
    df = spark.createDataFrame([("f", '{"Envelope": {"WARC-Header')], "file string, payload string")
    assert links.links_of_responses(df).count() == 0


def test_pruning_modes(spark):
    edges = spark.createDataFrame(
        [("c", s, d, "link") for s, d in [("a", "b"), ("a", "b"), ("b", "a"), ("b", "x"), ("c", "c")]],
        "crawl string, src string, dst string, kind string",
    )
    def pairs(mode):
        return sorted((r.src, r.dst) for r in links.prune_links(edges, mode).collect())

    assert pairs("closed") == [("a", "b"), ("b", "a"), ("c", "c")]
    assert pairs("self_only") == [("c", "c")]
    assert pairs("all") == [("a", "b"), ("b", "a"), ("b", "x"), ("c", "c")]
    w = {(r.src, r.dst): r.weight for r in links.edge_weights(links.prune_links(edges, "all")).collect()}
    assert w[("b", "a")] == 0.5 and w[("c", "c")] == 1.0


def test_pagerank_matches_reference_values(spark):
    def ranks(pairs, crawl):
        return [(crawl, str(a), str(b)) for a, b in pairs]

    rows = ranks([(1, 2), (1, 3), (2, 3), (3, 1), (4, 3)], "g1") + ranks([(1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (3, 5)], "g2") + ranks([(1, 1), (2, 2)], "g3")
    edges = spark.createDataFrame(rows, "crawl string, src string, dst string")
    got = {(r.crawl, r.id): r.pagerank for r in graph.pagerank(edges).collect()}
    want = {
        ("g1", "1"): 1.500217529, ("g1", "2"): 0.779748235, ("g1", "3"): 1.570034235, ("g1", "4"): 0.15,
        ("g2", "1"): 1.074894590, ("g2", "2"): 0.785263114, ("g2", "3"): 1.738824264, ("g2", "4"): 0.326123443, ("g2", "5"): 1.074894590,
        ("g3", "1"): 1.0, ("g3", "2"): 1.0,
    }
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    # an isolated vertex keeps the reset value before scaling, and ranks sum to N
    verts = spark.createDataFrame([("g1", str(i)) for i in range(1, 6)], "crawl string, id string")
    alone = {r.id: r.pagerank for r in graph.pagerank(edges.where("crawl = 'g1'"), verts).collect()}
    assert sum(alone.values()) == pytest.approx(5.0)


def test_pt_score_cases(spark):
    freq = spark.createDataFrame([("c", "a", 0.02), ("c", "b", 0.0), ("c", "d", 0.0), ("c", "e", 0.1)], "crawl string, url string, word_frequency double")
    ranks = spark.createDataFrame([("c", "a", 1.0), ("c", "b", 10.0), ("c", "d", 0.15)], "crawl string, id string, pagerank double")
    got = {r.url: r.pt_score for r in L.pt_score_of(freq, ranks).collect()}
    assert got.keys() == {"a", "b", "d"}
    assert got["a"] == pytest.approx(0.02) and got["b"] == pytest.approx(1.0) and got["d"] == pytest.approx(-0.094444, abs=1e-6)


def test_graph_jobs_on_tables(spark, sf0001):
    pruned = L.link_edges_pruned(spark, sf0001)
    extracted = L.extract_links(spark, sf0001)
    sources = {(r.crawl, r.src) for r in extracted.select("crawl", "src").distinct().collect()}
    assert all((r.crawl, r.dst) in sources for r in pruned.collect())
    ranks = L.pagerank(spark, sf0001)
    totals = ranks.groupBy("crawl").agg(F.sum("pagerank").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r.s == pytest.approx(r.n) for r in totals)
    assert all(r.pagerank == pytest.approx(1.0) for r in L.pagerank_self_only(spark, sf0001).collect())


def test_rank_pages_positions_follow_the_scores(spark, sf001):
    ranked = L.rank_pages(spark, sf001).collect()
    by_crawl: dict[str, list] = {}
    for r in ranked:
        by_crawl.setdefault(r.crawl, []).append(r)
    assert by_crawl
    for rows in by_crawl.values():
        ordered = sorted(rows, key=lambda r: (r.pt_score is None, -(r.pt_score or 0.0), r.url))
        assert [r.position for r in ordered] == list(range(1, len(rows) + 1))
    top = {(r.crawl, r.url, r.position) for r in L.rank_pages(spark, sf001, k=3).collect()}
    assert top == {(r.crawl, r.url, r.position) for r in ranked if r.position <= 3}
