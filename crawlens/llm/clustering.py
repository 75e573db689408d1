"""k-means over whole-number vectors, with Orchard's search for the nearest centroid.

Every centroid keeps a list of the others, nearest first.  A vector walks down the list
of its best centroid so far and jumps to the list of any closer one it finds; centroids
already measured are passed over.  The walk ends at the first centroid that lies
strictly beyond twice the current distance: by the triangle inequality neither it nor
any later one can be closer, or as close with a smaller number.

A round reads the stored vectors once.  Each task sums its vectors by cluster, so only
k sums a task are shuffled, and only the k centroids pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlens.session import checkpointed

#: Components beyond this size are held to it, so that squared distances fit 64 bits.
LARGEST = 2.0**19
BLOCK = 4096


def whole_vectors(vectors: DataFrame, key: str, vector: str, width: int, scale: int = 256) -> DataFrame:
    """(key, v): floor(scale * x) of each component as packed 32-bit integers.

    Vectors that are null, have another width or hold a null or non-finite component are left out.
    """
    sound = (F.size(vector) == width) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                whole = np.floor(scale * np.clip(np.stack(batch["v"]).astype("float64"), -LARGEST, LARGEST)).astype("<i4")
                yield pd.DataFrame({"key": batch["key"], "v": [row.tobytes() for row in whole]})

    chosen = vectors.where(F.coalesce(sound, F.lit(False)) & F.col(key).isNotNull())
    return chosen.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("v")).mapInPandas(packed, "key long, v binary")


class Centroids:
    """Centroids as rows of whole numbers, with each one's list of the others."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.apart = ((rows[:, None] - rows[None]) ** 2).sum(2)
        self.lists = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; the smaller number on a tie."""
        n, k = len(vectors), len(self.rows)
        best, distance = np.zeros(n, "int64"), ((vectors - self.rows[0]) ** 2).sum(1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        step, walking = np.zeros(n, "int64"), np.arange(n)
        while len(walking):
            now = best[walking]
            next_ = self.lists[now, step[walking]]
            # Compared as gap > 4 * distance without leaving 64 bits.
            near = (self.apart[now, next_] + 3) // 4 <= distance[walking]
            walking, next_ = walking[near], next_[near]
            step[walking] += 1
            fresh = ~visited[walking, next_]
            asked, centroid = walking[fresh], next_[fresh]
            visited[asked, centroid] = True
            found = ((vectors[asked] - self.rows[centroid]) ** 2).sum(1)
            closer = (found < distance[asked]) | ((found == distance[asked]) & (centroid < best[asked]))
            jump = asked[closer]
            best[jump], distance[jump], step[jump] = centroid[closer], found[closer], 0
            walking = walking[step[walking] < k]
        return best, distance


def _blocks(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[pd.Series, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.iloc[at : at + BLOCK]
            yield part["key"], np.frombuffer(b"".join(part["v"]), "<i4").reshape(-1, width).astype("int64")


def _moved(vectors: DataFrame, centroids: Centroids) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    k, width = centroids.rows.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros((k, width), "int64"), np.zeros(k, "int64")
        for _, rows in _blocks(batches, width):
            cluster, _ = centroids.nearest(rows)
            np.add.at(total, cluster, rows)
            count += np.bincount(cluster, minlength=k)
        if len(held := np.flatnonzero(count)):
            yield pd.DataFrame({"cluster": held, "n": count[held], "total": list(total[held])})

    each = vectors.mapInPandas(sums, "cluster long, n long, total array<long>").select("cluster", "n", F.posexplode("total").alias("component", "total"))
    found = each.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
    rows = centroids.rows.copy()
    for r in found:
        rows[r["cluster"], r["component"]] = r["total"] // r["n"]
    return rows


def clusters(vectors: DataFrame, k: int, rounds: int, seed: str, width: int) -> DataFrame:
    """Assign (key, v) rows, as ``whole_vectors`` makes them, to k clusters.

    The first centroids are the k vectors whose keys have the smallest SHA-256 of
    ``seed:key``, in that order; with fewer vectors there are fewer clusters.  Repeated
    rows count each.  Returns key, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all) and centroid_sha256 (of the
    centroid's components as decimal numbers joined by commas).
    """
    vectors = checkpointed(vectors)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = [r["v"] for r in vectors.orderBy(order, "key", "v").limit(k).collect()]
    centroids = Centroids(np.frombuffer(b"".join(first), "<i4").reshape(-1, width).astype("int64"))
    for _ in range(rounds if first else 0):
        centroids = Centroids(_moved(vectors, centroids))

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, rows in _blocks(batches, width):
            cluster, distance = centroids.nearest(rows)
            yield pd.DataFrame({"key": keys.to_numpy(), "cluster": cluster.astype("int32"), "distance": distance})

    found = checkpointed(vectors.mapInPandas(assigned, "key long, cluster int, distance long"))
    digests = [(n, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for n, row in enumerate(centroids.rows.tolist())]
    named = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance")).first()[0]
    # One row for each of the k clusters.
    of_cluster = sums.join(named, "cluster").withColumn("inertia", F.lit(total).cast("long"))
    return found.join(F.broadcast(of_cluster), "cluster").select("key", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
