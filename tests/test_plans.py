"""Plan checks and properties that must hold for any input."""

from __future__ import annotations

import string

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlens.functions.text import term_frequency
from crawlens.operators import graph, keywords, ranking
from crawlens.plans import index_jobs, text_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_filters_reach_the_scan(spark, sf0001):
    plan = _plan(index_jobs.topic_pages(spark, sf0001))
    assert "PushedFilters: [IsNotNull(subset), IsNotNull(url_host_tld), EqualTo(subset,warc), EqualTo(url_host_tld,uk)" in plan or (
        "EqualTo(subset,warc)" in plan and "EqualTo(url_host_tld,uk)" in plan
    )
    # only the columns the selection needs are read
    assert "url_surtkey" not in plan and "content_languages" not in plan


def test_relevance_and_keywords_stay_in_the_jvm(spark, sf0001):
    for df in (text_jobs.page_frequency(spark, sf0001), keywords.extract_keywords(text_jobs.fetch_text(spark, sf0001), ["the"])):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_keyword_tokens_are_not_shuffled(spark, sf0001):
    df = keywords.extract_keywords(text_jobs.fetch_text(spark, sf0001), ["the"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # one exchange brings each page's text together; the token aggregations reuse it
    generate_at = plan.find("Generate")
    assert generate_at >= 0
    assert "Exchange hashpartitioning(crawl" in plan[generate_at:]
    assert plan[:generate_at].count("Exchange hashpartitioning") == 0


def test_record_joins_get_a_runtime_bloom_filter(spark, sf0001):
    # a record table counts as large from one byte on, standing in for a full crawl
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (text_jobs.fetch_text(spark, sf0001), text_jobs.fetch_metadata(spark, sf0001)):
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            assert "might_contain" in plan and "bloom_filter_agg" in plan
    finally:
        spark.conf.unset("spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pagerank_rounds_do_not_reshuffle_edges(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.range(2000).select((F.col("id") % 97).alias("s"), (F.col("id") % 31).alias("d"))
        cached = graph._cached_keeping_partitioning(edges.repartition("s").sortWithinPartitions("s"))
        ranks = edges.groupBy(F.col("d").alias("v")).agg(F.count(F.lit(1)).alias("r"))
        joined = cached.join(ranks.withColumnRenamed("v", "s"), "s", "left")
        joined.collect()
        plan = _plan(joined)
        cached.unpersist()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # the cached edges reach the join directly; only the rank side is exchanged
    scan_at = plan.find("InMemoryTableScan")
    join_at = plan.find("SortMergeJoin")
    assert 0 <= join_at < scan_at
    assert "Exchange" not in plan[join_at:scan_at]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-5, 5)), st.integers(0, 10**6)),
        min_size=1,
        max_size=300,
        unique_by=lambda r: (r[0], r[2]),
    )
)
def test_positions_within_match_a_sort(spark, rows):
    df = spark.createDataFrame(rows, "g string, score int, u int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        got = {(r.g, r.u): r.position for r in ranking.positions_within(df, "g", [F.desc("score"), F.asc("u")]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {}
    for g in {r[0] for r in rows}:
        # descending score with nulls last, then ascending u
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        for i, r in enumerate(ordered, start=1):
            want[(g, r[2])] = i
    assert got == want


TEXT = st.text(alphabet=string.ascii_letters + " \n\t-covidCORONAVIRUS", max_size=80)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXT, min_size=1, max_size=8))
def test_term_frequency_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.f for r in df.select("i", term_frequency(F.col("t"), ("coronavirus", "covid")).alias("f")).collect()}
    for i, t in enumerate(texts):
        low = t.lower()
        want = (low.count("coronavirus") + low.count("covid")) / len(t.split(" "))
        assert got[i] == pytest.approx(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=20, unique=True))
def test_pagerank_sums_to_vertex_count_and_ignores_partitioning(spark, pairs):
    rows = [("c", str(a), str(b)) for a, b in pairs] + [("d", str(a), str(b)) for a, b in pairs[:3]]
    edges = spark.createDataFrame(rows, "crawl string, src string, dst string")
    one = {(r.crawl, r.id): r.pagerank for r in graph.pagerank(edges, checkpoint_every=5).collect()}
    other = {(r.crawl, r.id): r.pagerank for r in graph.pagerank(edges.repartition(5)).collect()}
    assert one.keys() == other.keys()
    for k in one:
        assert one[k] == pytest.approx(other[k], abs=1e-9)
    for crawl in ("c", "d"):
        ranks = [v for (c, _), v in one.items() if c == crawl]
        assert sum(ranks) == pytest.approx(len(ranks))
    # the second crawl's graph does not change the first crawl's ranks
    alone = {(r.crawl, r.id): r.pagerank for r in graph.pagerank(edges.where("crawl = 'c'")).collect()}
    for k, v in alone.items():
        assert one[k] == pytest.approx(v, abs=1e-9)
