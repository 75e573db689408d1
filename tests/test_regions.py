"""Link graph regions against plain reachability.  All graphs are made up for the tests."""

from __future__ import annotations

import random
import re

from crawlens.operators.regions import link_regions


def reach(start, steps):
    seen, todo = {start}, [start]
    while todo:
        for to in steps.get(todo.pop(), ()):
            if to not in seen:
                seen.add(to)
                todo.append(to)
    return seen


def expected(edges):
    out, back, either = {}, {}, {}
    for a, b in edges:
        for steps, x, y in ((out, a, b), (back, b, a), (either, a, b), (either, b, a)):
            steps.setdefault(x, set()).add(y)
    groups = {v: reach(v, out) & reach(v, back) for v in either}
    core = min(groups.values(), key=lambda g: (-len(g), min(g)))
    into, led, near = (reach(min(core), steps) for steps in (back, out, either))
    region = {v: "core" if v in core else "in" if v in into else "out" if v in led else "attached" if v in near else "apart" for v in either}
    return {v: (min(g), len(g), region[v]) for v, g in groups.items()}


def test_regions_equal_plain_reachability(spark):
    rng = random.Random(4)
    graphs = {
        "chains": [("m", "a"), ("a", "z"), ("z", "m"), ("k", "a"), ("z", "b"), ("b", "c"), ("k", "d"), ("e", "e"), ("f", "g"), ("g", "f"), ("é", "A")],
        "ties": [("b", "a"), ("a", "b"), ("d", "c"), ("c", "d"), ("d", "a")],
        "loops only": [("x", "x"), ("w", "w")],
        "random": [(f"p{rng.randrange(60)}", f"p{rng.randrange(60)}") for _ in range(75)],
    }
    edges = spark.createDataFrame([(crawl, *e) for crawl, es in graphs.items() for e in set(es)], "crawl string, src string, dst string")
    vertices = edges.selectExpr("crawl", "src id").union(edges.selectExpr("crawl", "dst")).distinct()
    rows = link_regions(vertices, edges).collect()
    got = {(r.crawl, r.id): (r.group_id, r.group_size, r.region) for r in rows}
    assert len(rows) == len(got)
    assert got == {(crawl, v): x for crawl, es in graphs.items() for v, x in expected(es).items()}
    assert {x[2] for x in got.values()} == {"core", "in", "out", "attached", "apart"}


def test_regions_of_an_empty_graph(spark):
    edges = spark.createDataFrame([], "crawl string, src string, dst string")
    assert link_regions(edges.selectExpr("crawl", "src id"), edges).collect() == []


def test_repeated_searches_keep_size_estimates_short(spark, capsys):
    # The smallest ids stand at alternate ends, so each search finds the group of one page only.
    chain = "ybdfecaz"
    links = list(zip(chain, chain[1:]))
    edges = spark.createDataFrame([("c", *e) for e in links], "crawl string, src string, dst string")
    vertices = spark.createDataFrame([("c", v) for v in chain], "crawl string, id string")
    regions = link_regions(vertices, edges)
    assert {r.id: (r.group_id, r.group_size, r.region) for r in regions.collect()} == expected(links)
    capsys.readouterr()
    regions.explain("cost")
    estimates = re.findall(r"sizeInBytes=[\d.]+(?:E\+(\d+))? ", capsys.readouterr().out)
    assert estimates and max(int(digits or 0) for digits in estimates) < 1000
