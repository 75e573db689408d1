"""Link extraction from WAT response metadata, and the link-graph edge operators.

Per page, the header link, the ``<head>`` links, the scripts and the body links are
gathered into one array of (kind, link) entries, exploded once, and resolved against the
page's base URL with built-in expressions.  A link list that is present but yields no
usable link contributes a self-link, so the page still appears in the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlens.functions.text import crawl_of_path
from crawlens.functions.urls import http_host, is_parsable, with_resolved
from crawlens.operators.records import first_responses, parsed_envelope

_ENTRY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("resolve", T.BooleanType()),
])


def _no_entries() -> Column:
    return F.array().cast(T.ArrayType(_ENTRY))


def _entry(kind: Column, link: Column, needs_resolve: bool) -> Column:
    return F.struct(kind.alias("kind"), link.alias("link"), F.lit(needs_resolve).alias("resolve"))


def _list_entries(entries: Column, kind: str, page: Column) -> Column:
    usable = F.filter(entries, lambda e: e["url"].isNotNull() & is_parsable(e["url"]))
    return (
        F.when(entries.isNull(), _no_entries())
        .when(F.size(usable) == 0, F.array(_entry(F.lit("self"), page, False)))
        .otherwise(F.transform(usable, lambda e: _entry(F.lit(kind), e["url"], True)))
    )


def links_of_responses(responses: DataFrame) -> DataFrame:
    """(crawl, src, dst, kind) for response records carrying ``file`` and a JSON ``payload``.

    Invalid JSON yields nothing.  The ``Content-Location`` header (exact key case) is
    kept unresolved; list links are resolved against the base URL, which is ``Head.Base``
    resolved against the page, or the page itself."""
    j = parsed_envelope(F.col("payload"))
    env = j["Envelope"]
    page = env["WARC-Header-Metadata"]["WARC-Target-URI"]
    response = env["Payload-Metadata"]["HTTP-Response-Metadata"]
    html = response["HTML-Metadata"]
    head = html["Head"]
    header_link = F.try_element_at(response["Headers"], F.lit("Content-Location"))

    staged = responses.select(
        crawl_of_path(F.col("file")).alias("crawl"),
        page.alias("src"),
        header_link.alias("header_link"),
        html.isNotNull().alias("has_html"),
        head["Base"].alias("base_link"),
        head["Link"].alias("head_links"),
        head["Scripts"].alias("scripts"),
        html["Links"].alias("links"),
    ).where(F.col("src").isNotNull())

    src = F.col("src")
    entries = F.concat(
        F.when(F.col("header_link").isNotNull(), F.array(_entry(F.lit("header"), F.col("header_link"), False))).otherwise(_no_entries()),
        F.when(
            F.col("has_html"),
            F.concat(
                _list_entries(F.col("head_links"), "head_link", src),
                _list_entries(F.col("scripts"), "script", src),
                _list_entries(F.col("links"), "link", src),
            ),
        ).otherwise(_no_entries()),
    )
    with_entries = staged.select(
        "crawl",
        "src",
        F.when(F.col("base_link").isNotNull() & is_parsable(F.col("base_link")), F.col("base_link")).alias("base_link"),
        entries.alias("entries"),
    )
    based = with_resolved(with_entries, "src", "base_link", "resolved_base").select(
        "crawl", "src", F.coalesce(F.col("resolved_base"), F.col("src")).alias("base"), "entries"
    )
    exploded = based.select("crawl", "src", "base", F.explode("entries").alias("e")).select(
        "crawl", "src", "base", F.col("e.kind").alias("kind"), F.col("e.link").alias("link"), F.col("e.resolve").alias("needs")
    )
    resolved = with_resolved(exploded, "base", "link", "resolved")
    dst = F.when(F.col("needs"), F.col("resolved")).otherwise(F.col("link"))
    return resolved.select("crawl", "src", dst.alias("dst"), "kind")


def extract_links(wat: DataFrame) -> DataFrame:
    """Every outgoing link of each fetched page: the first response record per
    (file, target_uri), then its links, repeats kept."""
    return links_of_responses(first_responses(wat))


def prune_links(links: DataFrame, mode: str = "closed") -> DataFrame:
    """Distinct (crawl, src, dst) edges for ranking.

    ``closed`` keeps links whose target is itself a source page of the crawl (a
    semi-join on the crawl's distinct sources); ``self_only`` keeps self-links, the
    literal behaviour of the original filter; ``all`` keeps every distinct link."""
    edges = links.select("crawl", "src", "dst").where(F.col("dst").isNotNull()).distinct()
    if mode == "all":
        return edges
    if mode == "self_only":
        return edges.where(F.col("src") == F.col("dst"))
    if mode == "closed":
        sources = edges.select("crawl", F.col("src").alias("dst")).distinct()
        return edges.join(sources, ["crawl", "dst"], "left_semi").select("crawl", "src", "dst")
    raise ValueError(f"unknown prune mode {mode!r}")


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct pages of each crawl's graph: sources and targets, as ``id``."""
    return (
        edges.select("crawl", F.col("src").alias("id"))
        .unionByName(edges.select("crawl", F.col("dst").alias("id")))
        .distinct()
    )


def edge_weights(edges: DataFrame) -> DataFrame:
    """Each edge weighted by 1 / out-degree of its source (self-loops count)."""
    outdeg = edges.groupBy("crawl", "src").agg(F.count(F.lit(1)).alias("outdeg"))
    return edges.join(outdeg, ["crawl", "src"]).select(
        "crawl", "src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("weight")
    )


def inlink_counts(links: DataFrame) -> DataFrame:
    """Per (crawl, target): distinct linking pages and links, self-links excluded.

    Two-level aggregation: (crawl, dst, src) first, which combines map-side, so a target
    linked from everywhere (a front page) never collects all its rows in one task."""
    real = links.where((F.col("kind") != "self") & (F.col("src") != F.col("dst")))
    per_pair = real.groupBy("crawl", "dst", "src").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("crawl", "dst").agg(
        F.count(F.lit(1)).alias("n_sources"), F.sum("n").cast("bigint").alias("n_links")
    )


def host_link_counts(links: DataFrame) -> DataFrame:
    """Host-to-host link counts per crawl over web (http/https) links."""
    web = links.where(F.col("kind") != "self").select(
        "crawl", http_host(F.col("src")).alias("src_host"), http_host(F.col("dst")).alias("dst_host")
    )
    return (
        web.where(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull())
        .groupBy("crawl", "src_host", "dst_host")
        .agg(F.count(F.lit(1)).alias("n"))
    )
