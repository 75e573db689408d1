"""What became of pages and links, host centrality, and plans that shuffle no payload.  Captures and links are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from crawlens.operators.centrality import harmonic_centrality
from crawlens.plans import index_jobs, link_jobs, text_jobs
from tests.conftest import assert_same_rows, duck

DAY = datetime(2021, 1, 1)
CAPTURES = "url string, crawl string, fetch_time timestamp, fetch_status int"


def at(day: int) -> datetime:
    return DAY + timedelta(days=day)


@pytest.mark.parametrize("module,name", [(index_jobs, "topic_page_lifetimes"), (index_jobs, "crawl_overlap"), (text_jobs, "missed_topic_pages")])
def test_matches_sql(spark, sf001, module, name):
    assert_same_rows(getattr(module, name)(spark, sf001), duck(sf001), getattr(module, f"{name.upper()}_SQL"))


def exact_centrality(edges: list[tuple[str, str]]) -> dict[str, float]:
    into = defaultdict(set)
    for a, b in edges:
        into[b].add(a)
    out = {}
    for host in {h for e in edges for h in e}:
        seen, ring, distance, total = {host}, {host}, 0, 0.0
        while ring:
            distance += 1
            ring = {a for b in ring for a in into[b]} - seen
            seen |= ring
            total += len(ring) / distance
        out[host] = total
    return out


def test_centrality_matches_breadth_first_search(spark):
    rng = random.Random(6)
    chain = [(f"n{i}", f"n{i + 1}") for i in range(12)] + [("loop", "loop")]
    dense = [(f"h{rng.randrange(600)}", f"h{min(rng.randrange(600), rng.randrange(600))}") for _ in range(2500)]
    rows = [("a", *e) for e in chain] + [("b", *e) for e in dense]
    got = {(r.crawl, r.host): r.centrality for r in harmonic_centrality(spark.createDataFrame(rows, "crawl string, src_host string, dst_host string")).collect()}
    want = {("a", h): c for h, c in exact_centrality(chain).items()} | {("b", h): c for h, c in exact_centrality(dense).items()}
    assert got.keys() == want.keys()
    assert all(got[h] == pytest.approx(want[h], rel=0.15, abs=0) for h in want)
    assert got["a", "loop"] == got["a", "n0"] == 0


def test_no_payload_is_shuffled_to_find_repeated_records(spark, sf0001):
    for df in (link_jobs.extract_links(spark, sf0001), text_jobs.page_frequency(spark, sf0001)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "payload" in plan
        executed = df._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" not in executed or "payload" not in executed.split("SortMergeJoin")[0]
