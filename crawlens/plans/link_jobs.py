"""Link-graph jobs: extraction, pruning, counts, PageRank and the PT score.

The original graph job samples topic pages, extracts the links of their response
metadata, keeps links between sampled pages, ranks them and stores the ranked vertices
and weighted edges per crawl.  The PT score adds a page's scaled rank to its relevance.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlens import schemas
from crawlens.operators import graph, history, links, ranking, records, selection
from crawlens.operators.centrality import harmonic_centrality
from crawlens.operators.regions import link_regions
from crawlens.plans.index_jobs import topic_pages
from crawlens.plans.text_jobs import crawl_ids_list, page_term_frequency
from crawlens.session import checkpointed, results_root
from crawlens.sources.storage import CrawlTable
from crawlens.sources.tables import read_url_index, read_wat_records


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(crawl, src, dst, kind) for every fetched page's response metadata."""
    return links.extract_links(read_wat_records(spark, tables_dir))


def extracted_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted links, checkpointed to the shared folder.

    Pruning, weighting and ranking read the links more than once, and filters on link
    targets would otherwise be pushed below the resolution and repeat it; reading one
    materialised copy avoids both and keeps the downstream plans small."""
    return checkpointed(extract_links(spark, tables_dir))


def link_edges_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.prune_links(extracted_links(spark, tables_dir), "closed")


def link_edges_self_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.prune_links(extracted_links(spark, tables_dir), "self_only")


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.graph_vertices(link_edges_pruned(spark, tables_dir))


def _store(spark: SparkSession, tables_dir: str, out_root: str | None, name: str, schema, df: DataFrame) -> DataFrame:
    """Replace every crawl of the study in a stored table (a crawl without rows is
    emptied); returns the stored rows.  The crawl list comes from the crawl table, so
    the result is computed only once, by the write."""
    table = CrawlTable(spark, out_root or results_root(spark, tables_dir), name, schema)
    crawls = crawl_ids_list(spark, tables_dir, None)
    table.replace(df, crawls)
    return table.read(crawls)


def edge_weights(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Pruned edges weighted by 1 / out-degree, stored as ``pagerank/edges``."""
    weighted = links.edge_weights(link_edges_pruned(spark, tables_dir))
    return _store(spark, tables_dir, out_root, "pagerank/edges", schemas.RANK_EDGES, weighted)


def page_inlink_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.inlink_counts(extracted_links(spark, tables_dir))


def host_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonic centrality of every host of each crawl's host graph."""
    return harmonic_centrality(host_link_counts(spark, tables_dir))


def link_graph_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's group and region in each crawl's pruned link graph."""
    edges = checkpointed(link_edges_pruned(spark, tables_dir))
    return link_regions(links.graph_vertices(edges), edges)


def dead_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links on fetched pages whose target has since vanished, and since when."""
    return history.dead_links(extracted_links(spark, tables_dir), read_url_index(spark, tables_dir).select("url", "fetch_time", "fetch_status"))


def host_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.host_link_counts(extracted_links(spark, tables_dir))


def pagerank(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Ten rounds of PageRank on each crawl's pruned graph, stored as ``pagerank/vertices``."""
    edges = link_edges_pruned(spark, tables_dir)
    ranks = graph.pagerank(edges, links.graph_vertices(edges))
    return _store(spark, tables_dir, out_root, "pagerank/vertices", schemas.RANK_VERTICES, ranks)


def pagerank_self_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank on the self-link graph; every rank is 1."""
    edges = link_edges_self_only(spark, tables_dir)
    return graph.pagerank(edges, edges.select("crawl", F.col("src").alias("id")))


def pagerank_all_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank over every distinct link; targets outside the fetched pages are sinks."""
    return graph.pagerank(links.prune_links(extracted_links(spark, tables_dir), "all"))


def distinct_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = link_edges_pruned(spark, tables_dir)
    return graph.distinct_ranks(graph.pagerank(edges, links.graph_vertices(edges)))


def page_graph(meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph between pages whose metadata is given (crawl, url, payload).

    Vertices (crawl, id) are the pages, edges (crawl, src, dst) their distinct links to
    pages of the same crawl, self-links included."""
    vertices = meta.select("crawl", F.col("url").alias("id")).distinct()
    page_links = checkpointed(
        links.links_of_responses(
            meta.select(F.col("payload"), F.concat(F.lit("crawl-data/CC-MAIN-"), F.col("crawl"), F.lit("/")).alias("file"))
        )
    )
    edges = links.prune_links(page_links, "all").join(
        vertices.select("crawl", F.col("id").alias("dst")), ["crawl", "dst"], "left_semi"
    ).join(vertices.select("crawl", F.col("id").alias("src")), ["crawl", "src"], "left_semi")
    return vertices, edges.select("crawl", "src", "dst")


def topic_pagerank(
    spark: SparkSession,
    tables_dir: str,
    crawls: Iterable[str] | None = None,
    fraction: float = 0.1,
    seed: int = 0,
    out_root: str | None = None,
    reset: float = 0.15,
    iterations: int = 10,
    **selection_args,
) -> DataFrame:
    """The original graph job over a seeded sample of topic pages.

    Vertices are the sampled pages with a response record; edges are their distinct links
    to sampled vertices of the same crawl (self-links included).  Vertices and weighted
    edges are stored per crawl; returns the stored vertices of the processed crawls."""
    ids = crawl_ids_list(spark, tables_dir, crawls)
    sampled = selection.sample_pages(topic_pages(spark, tables_dir, ids, **selection_args), fraction, seed)
    # Links, vertices and both stores read the metadata, so it is fetched once.
    meta = checkpointed(records.fetch_metadata(records.page_inputs(sampled), read_wat_records(spark, tables_dir)))
    vertices, edges = page_graph(meta)
    # The graph of the topic pages has a folder of its own, beside that of all pages.
    root = out_root or f"{results_root(spark, tables_dir)}/topic"
    CrawlTable(spark, root, "pagerank/edges", schemas.RANK_EDGES).replace(links.edge_weights(edges), ids)
    table = CrawlTable(spark, root, "pagerank/vertices", schemas.RANK_VERTICES)
    table.replace(graph.pagerank(edges, vertices, reset, iterations), ids)
    return table.read(ids)


def pt_score_of(frequency: DataFrame, ranks: DataFrame, rank_range=(1.0, 10.0), frequency_range=(0.0, 1.0)) -> DataFrame:
    """PT score = rank scaled by ``rank_range`` plus frequency scaled by
    ``frequency_range``; unclamped.  Pages missing from either input give no row."""
    lo, hi = rank_range
    flo, fhi = frequency_range
    joined = frequency.join(ranks.withColumnRenamed("id", "url"), ["crawl", "url"])
    score = (F.col("pagerank") - lo) / F.lit(hi - lo) + (F.col("word_frequency") - flo) / F.lit(fhi - flo)
    return joined.select("crawl", "url", score.alias("pt_score"))


def pt_score(spark: SparkSession, tables_dir: str, crawls: Iterable[str] | None = None, out_root: str | None = None, fraction: float = 0.1) -> DataFrame:
    """Relevance plus importance per topic page, stored as ``PT_score``."""
    ids = crawl_ids_list(spark, tables_dir, crawls)
    frequency = page_term_frequency(spark, tables_dir, ids, out_root=out_root)
    ranks = topic_pagerank(spark, tables_dir, ids, fraction, out_root=out_root)
    table = CrawlTable(spark, out_root or results_root(spark, tables_dir), "PT_score", schemas.PT_SCORE)
    table.replace(pt_score_of(frequency, ranks), ids)
    return table.read(ids)


def rank_pages(spark: SparkSession, tables_dir: str, k: int | None = None, crawls: Iterable[str] | None = None, fraction: float = 0.1) -> DataFrame:
    """Topic pages per crawl by PT score, highest first; positions from 1, up to ``k``.

    With ``k`` the ranking is a per-crawl top-k (a partial top-k per task, then a small
    shuffle); without it every page is numbered by a distributed sort."""
    scores = pt_score(spark, tables_dir, crawls, fraction=fraction)
    order = [F.desc("pt_score"), F.asc("url")]
    if k is None:
        ranked = ranking.positions_within(scores, "crawl", order)
    else:
        w = Window.partitionBy("crawl").orderBy(*order)
        ranked = scores.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
    return ranked.select("crawl", "url", "pt_score", "position")
