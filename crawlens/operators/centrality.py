"""Harmonic centrality of hosts by counting, round by round, who can reach them.

Every host carries a sketch of the set of hosts that reach it within t links.  Sketches
merge without loss, so a round unites each host's sketch with those of the hosts that
link to it; what the estimate grows by in round t lies t links away and adds growth / t.
Small sets are counted exactly, large ones within about two percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.session import checkpointed

#: Sketch size as a power of two: about 2.3% standard error in at most 2 KB.
SKETCH = 11


def harmonic_centrality(edges: DataFrame) -> DataFrame:
    """(crawl, host, centrality) for host links (crawl, src_host, dst_host).

    Rounds go on until no set grows, however long the paths are.  Only hosts whose set
    grew in the last round pass it on.  Sketches of a much linked host are united in the
    tasks that hold the links before they are shuffled.
    """
    links = checkpointed(edges.select("crawl", F.col("src_host").alias("host"), F.col("dst_host").alias("to")).distinct())
    hosts = links.select("crawl", "host").union(links.select("crawl", "to")).distinct()
    links = links.where("host != to")
    state = hosts.groupBy("crawl", "host").agg(F.hll_sketch_agg("host", SKETCH).alias("sketch"))
    state = checkpointed(state.select("crawl", "host", "sketch", F.lit(1).cast("long").alias("n"), F.lit(0.0).alias("centrality"), F.lit(True).alias("grew")))
    distance, quiet = 0, 0
    # A large set can grow without moving its estimate, so one quiet round isn't the end.
    while quiet < 2:
        distance += 1
        sources = state.where("grew") if not quiet else state
        sent = links.join(sources.select("crawl", "host", "sketch"), ["crawl", "host"]).select("crawl", F.col("to").alias("host"), "sketch")
        known = state.select("crawl", "host", "sketch", "n", "centrality")
        none = [F.lit(None).cast("long").alias("n"), F.lit(None).cast("double").alias("centrality")]
        united = known.union(sent.select("crawl", "host", "sketch", *none)).groupBy("crawl", "host").agg(
            F.hll_union_agg("sketch").alias("sketch"), F.max("n").alias("before"), F.max("centrality").alias("centrality")
        )
        n = F.greatest(F.hll_sketch_estimate("sketch"), F.col("before"))
        grown = united.withColumn("n", n).withColumn("grew", F.col("n") > F.col("before"))
        gained = F.col("centrality") + (F.col("n") - F.col("before")) / F.lit(float(distance))
        state = checkpointed(grown.select("crawl", "host", "sketch", "n", gained.alias("centrality"), "grew"))
        quiet = 0 if state.where("grew").limit(1).count() else quiet + 1
    return state.select("crawl", "host", "centrality")
