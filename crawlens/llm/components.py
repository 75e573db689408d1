"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach, as (node, root).

    ``links`` holds two integer columns; direction, repeats and self-links don't matter.
    Every round points a node's links at its smallest neighbour and then one step further,
    so the number of rounds grows with the logarithm of the longest path.  The smallest
    neighbours are stored before they are joined: both sides of a join are then plain
    shuffles, of which adaptive execution splits one node's many links over several tasks.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    links, before = checkpointed(links.distinct()), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root") % 2**40)).first()
        if state == before:
            return links
        before = state
        smallest = checkpointed(links.groupBy("node").agg(F.min("root").alias("least")))
        links = links.join(smallest, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("x")).select("x.*")
        links = checkpointed(links.where("node != root").distinct())
        further = checkpointed(links.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("further")))
        links = checkpointed(links.join(further, "root", "left").select("node", F.coalesce("further", "root").alias("root")).distinct())
