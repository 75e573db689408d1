"""Regions of a link graph: its core, what leads there, what it leads to, and the rest.

Pages pass on the smallest value known to reach them along links, and the smallest that
they reach, round by round.  Two pages reach each other only if they agree on both, which
splits the graph into parts that are then searched alone; where both values are the same
page, the group of that page is found.

Pages are numbered, so that rounds pass numbers instead of URLs.  What one search hands to
the next is stored as a table, whose size is known.  A checkpoint would keep the size that
Spark estimates, for a join the product of both sides' sizes; from search to search that
number would gain so many digits that it fills the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.session import checkpointed, stored


def _spread(state: DataFrame, links: DataFrame) -> DataFrame:
    """Lower each page's ``behind`` to the least of all that reach it, and ``ahead`` to the least of all it reaches.

    ``links`` (page, to, forward) holds every link in both directions.  Only pages whose
    values fell in the last round pass them on, and values for one page are combined before
    they are shuffled.  There is one round per link of the longest path that matters.
    """
    state = stored(state.select("page", "behind", "ahead", F.lit(True).alias("fell")), "link-graph-pages")
    while state.where("fell").limit(1).count():
        sent = links.join(state.where("fell"), "page").select(F.col("to").alias("page"), F.when(F.col("forward"), F.col("behind")).alias("b"), F.when(~F.col("forward"), F.col("ahead")).alias("a"))
        least = sent.groupBy("page").agg(F.min("b").alias("b"), F.min("a").alias("a"))
        fell = F.coalesce(F.col("b") < F.col("behind"), F.lit(False)) | F.coalesce(F.col("a") < F.col("ahead"), F.lit(False))
        state = checkpointed(state.join(least, "page", "left").select("page", F.least("behind", "b").alias("behind"), F.least("ahead", "a").alias("ahead"), fell.alias("fell")))
    return state.drop("fell")


def _numbered(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(crawl, id, page): pages with many links both ways get the smallest numbers.

    They are likely to lie in the core, whose pages then agree after few rounds."""
    ends = edges.where("src != dst").select("crawl", F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("out")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("out")))).alias("end"))
    degrees = ends.groupBy("crawl", "end.id").agg(F.sum("end.out").alias("out"), F.sum(1 - F.col("end.out")).alias("into"))
    ranked = vertices.join(degrees, ["crawl", "id"], "left").orderBy(F.desc_nulls_last(F.least("out", "into")), "id")
    return checkpointed(ranked.select("crawl", "id", F.monotonically_increasing_id().alias("page")))


def _both_ways(pages: DataFrame, edges: DataFrame) -> DataFrame:
    src = pages.select("crawl", F.col("id").alias("src"), F.col("page").alias("s"))
    dst = pages.select("crawl", F.col("id").alias("dst"), F.col("page").alias("d"))
    numbered = edges.where("src != dst").join(src, ["crawl", "src"]).join(dst, ["crawl", "dst"])
    ways = F.array(F.struct(F.col("s").alias("page"), F.col("d").alias("to"), F.lit(True).alias("forward")), F.struct(F.col("d").alias("page"), F.col("s").alias("to"), F.lit(False).alias("forward")))
    return stored(numbered.select(F.explode(ways).alias("way")).select("way.*"), "link-graph-links")


def mutual_groups(pages: DataFrame, links: DataFrame) -> DataFrame:
    """(page, group): pages that reach each other share the smallest number among them."""
    found, rest = [], pages
    while True:
        state = _spread(rest.select("page", F.col("page").alias("behind"), F.col("page").alias("ahead")), links)
        found.append(state.where("behind = ahead").select("page", F.col("ahead").alias("group")))
        rest = state.where("behind != ahead")
        if not rest.limit(1).count():
            break
        # Only links within a part can still join pages.
        target = rest.select(F.col("page").alias("to"), "behind", "ahead")
        links = stored(links.join(rest, "page").join(target, ["to", "behind", "ahead"]).select("page", "to", "forward"), "link-graph-links")
    groups = found[0]
    for more in found[1:]:
        groups = groups.union(more)
    return groups


def link_regions(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(crawl, id, group_id, group_size, region) for vertices (crawl, id) and edges (crawl, src, dst).

    The core is a crawl's largest group (of equals, the one with the smallest id).  Other
    pages lead ``in``, are led ``out`` to, are ``attached`` when only links in changing
    directions join them to the core, or lie ``apart``.
    """
    pages = _numbered(vertices, edges)
    links = _both_ways(pages, edges)
    groups = stored(mutual_groups(pages, links), "link-graph-groups")
    # Stored, so that the join below can split a core of very many pages over tasks.
    sizes = stored(pages.join(groups, "page").groupBy("crawl", "group").agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("group_id")), "link-graph-groups")
    core = sizes.groupBy("crawl").agg(F.min(F.struct(-F.col("group_size"), "group_id", "group"))["group"].alias("core"))
    outside = (F.col("group") != F.col("core")).cast("int").alias("outside")
    sized = stored(groups.join(sizes.join(F.broadcast(core), "crawl"), "group").select("page", "group_id", "group_size", outside), "link-graph-groups")
    directed = _spread(sized.select("page", F.col("outside").alias("behind"), F.col("outside").alias("ahead")), links)
    # Every link is there in both directions, so calling all of them forward ignores direction.
    joined = _spread(directed.select("page", F.least("behind", "ahead").alias("behind"), F.lit(0).alias("ahead")), links.withColumn("forward", F.lit(True)))
    region = (
        F.when(F.col("outside") == 0, "core").when(F.col("leads") == 0, "in").when(F.col("led") == 0, "out").when(F.col("near") == 0, "attached").otherwise("apart")
    )
    reached = directed.select("page", F.col("behind").alias("led"), F.col("ahead").alias("leads")).join(joined.select("page", F.col("behind").alias("near")), "page")
    return pages.join(sized, "page").join(reached, "page").select("crawl", "id", "group_id", "group_size", region.alias("region"))
