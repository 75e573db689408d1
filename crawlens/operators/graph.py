"""PageRank over each crawl's link graph.

The recurrence is the fixed-iteration one used by GraphX (and so by GraphFrames):
``r0 = 1``, ``r(k+1)(v) = reset + (1 - reset) * sum over u->v of rk(u) / outdeg(u)``; a
sink's rank is not passed on.  After the last round ranks are scaled so that each
crawl's ranks sum to its number of vertices.

Scale: vertices get dense 64-bit ids once (after a checkpoint, so the ids are stable),
so every round joins and aggregates longs instead of URLs.  Weighted edges are
partitioned and sorted by source once and kept, so a round's join neither shuffles nor
sorts them.  A round carries ranks only for vertices with in-links; every other vertex
has the same known rank, filled in by the join.  Each round therefore shuffles only the
per-target partial sums (map-side combined, so a heavily linked front page is summed
before the shuffle), and ranks are checkpointed to the shared folder every few rounds so
the plan stays short.  All crawls run in the same rounds, since their vertex ids are
disjoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlens.operators.links import graph_vertices
from crawlens.session import checkpointed


def pagerank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    reset: float = 0.15,
    iterations: int = 10,
    checkpoint_every: int = 3,
) -> DataFrame:
    """(crawl, id, pagerank) for the graph (crawl, src, dst).

    ``vertices`` (crawl, id) adds pages without edges (rank ``reset`` before scaling);
    by default the vertices are the edge ends.  Edges whose ends are not vertices are
    dropped.  Ranks are checkpointed every ``checkpoint_every`` rounds (and after the
    last), which bounds both the plan and the work redone after a lost executor."""
    edges = edges.select("crawl", "src", "dst")
    verts = (vertices.select("crawl", "id") if vertices is not None else graph_vertices(edges)).distinct()
    vtab = checkpointed(verts.withColumn("vid", F.monotonically_increasing_id()))

    src_ids = vtab.select("crawl", F.col("id").alias("src"), F.col("vid").alias("s"))
    dst_ids = vtab.select("crawl", F.col("id").alias("dst"), F.col("vid").alias("d"))
    numbered = edges.join(src_ids, ["crawl", "src"]).join(dst_ids, ["crawl", "dst"]).select("s", "d")
    outdeg = F.count(F.lit(1)).over(Window.partitionBy("s"))
    weighted = _cached_keeping_partitioning(
        numbered.withColumn("w", F.lit(1.0) / outdeg).repartition("s").sortWithinPartitions("s")
    )

    # ``ranks`` holds the vertices with in-links; any other vertex has rank ``default``.
    ranks = None
    default = 1.0
    try:
        for step in range(iterations):
            if ranks is None:
                sent = weighted.select("d", (F.col("w") * F.lit(default)).alias("x"))
            else:
                sent = weighted.join(ranks.withColumnRenamed("v", "s"), "s", "left").select(
                    "d", (F.col("w") * F.coalesce(F.col("r"), F.lit(default))).alias("x")
                )
            ranks = sent.groupBy(F.col("d").alias("v")).agg(
                (F.lit(reset) + F.lit(1.0 - reset) * F.sum("x")).alias("r")
            )
            default = reset
            if (step + 1) % checkpoint_every == 0 or step + 1 == iterations:
                ranks = checkpointed(ranks)
    finally:
        weighted.unpersist()

    if ranks is None:
        named = vtab.withColumn("r", F.lit(default))
    else:
        named = vtab.join(ranks.withColumnRenamed("v", "vid"), "vid", "left").withColumn(
            "r", F.coalesce(F.col("r"), F.lit(default))
        )
    # One row per crawl: broadcast, so the scaling join never groups a crawl in one task.
    totals = named.groupBy("crawl").agg(F.sum("r").alias("total"), F.count(F.lit(1)).alias("n"))
    return named.join(F.broadcast(totals), "crawl").select(
        "crawl", "id", (F.col("r") * F.col("n") / F.col("total")).alias("pagerank")
    )


def _cached_keeping_partitioning(df: DataFrame) -> DataFrame:
    """Cache ``df`` so that later plans see its hash partitioning and sort order.

    With adaptive execution a cached plan normally hides its partitioning, and every
    round would shuffle and sort all edges again to join them with the ranks."""
    spark = df.sparkSession
    key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        spark.conf.set(key, before)


def distinct_ranks(ranks: DataFrame) -> DataFrame:
    """Distinct ranks per crawl, rounded half up to 6 decimals, with their vertex counts."""
    return ranks.groupBy("crawl", F.round("pagerank", 6).alias("rank6")).agg(F.count(F.lit(1)).alias("n"))
