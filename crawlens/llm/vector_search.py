"""Exact nearest vectors by inner product, over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it, and stored in that
order, so a run of rows is a ring around a pivot.  By the triangle inequality a ring's
distances bound every inner product in it; a query skips the rings that cannot reach its
k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlens.session import checkpointed

RING = 512
#: Vectors from which pivots and starting scores are taken, and queries that are looked up together.
SAMPLE, PIVOTS, TOGETHER = 2048, 32, 20_000


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """Key and floor(scale * x) of each component as packed 64-bit integers.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    sound = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "v": [np.floor(scale * np.asarray(x, "float64")).astype("int64").tobytes() for x in batch["v"]]})

    return vectors.where(sound & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(vector).alias("v")).mapInPandas(packed, "key long, v binary")


def _matrix(packed: pd.Series, width: int) -> np.ndarray:
    """Rows of packed vectors; shorter ones are filled with zeros, which add nothing to a product."""
    if len(packed) and packed.map(len).min() == packed.map(len).max() == 8 * width:
        return np.frombuffer(b"".join(packed), "int64").reshape(-1, width)
    return np.array([np.pad(np.frombuffer(x, "int64")[:width], (0, max(0, width - len(x) // 8))) for x in packed], "int64").reshape(len(packed), width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while every sum stays below 2**53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype("float64") @ b.T.astype("float64")).astype("int64") if most < 2**53 else a @ b.T


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype("float64"), b.astype("float64")
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k highest scores, ties to the smaller key."""
    found = found.sort_values(["query", "score", "key"], ascending=[True, False, True])
    return found[found.groupby("query").cumcount() < k]


def _pivots(sample: np.ndarray) -> np.ndarray:
    """Vectors of the sample that lie far from each other."""
    chosen = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(PIVOTS, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the k other vectors with the highest inner product.

    Both sides hold (key, v) as made by ``whole_vectors``; a query's own key is no
    candidate.  Returns query, rank (from 1), key, score; fewer rows where there are
    fewer candidates.  Queries are sent to the index in blocks of bounded size.
    """
    spark = vectors.sparkSession
    vectors, queries = checkpointed(vectors), checkpointed(queries)
    sample = vectors.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).toPandas()
    width = max([1, *(len(x) // 8 for x in sample["v"])], default=1)
    width = max(width, (vectors.agg(F.max(F.length("v"))).first()[0] or 8) // 8)
    known = _matrix(sample["v"], width)
    pivots = _pivots(known) if len(known) else known

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = _distances(_matrix(batch["v"], width), pivots)
            yield batch.assign(pivot=apart.argmin(1).astype("int32"), distance=apart.min(1))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = vectors.mapInPandas(keyed, "key long, v binary, pivot int, distance double").repartitionByRange(parts, "pivot", "distance", "key").sortWithinPartitions("pivot", "distance", "key")
    blocks = -(-queries.count() // TOGETHER)
    index = checkpointed(index) if blocks > 1 else index
    found = [_look_up(index, queries.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == n).toPandas(), sample["key"].to_numpy(), known, pivots, k) for n in range(blocks)]
    if not found:
        return spark.createDataFrame([], "query long, rank int, key long, score long")
    results = found[0]
    for more in found[1:]:
        results = results.union(more)
    ranked = results.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key")))
    return ranked.where(F.col("rank") <= k).select("query", "rank", "key", "score")


def _look_up(index: DataFrame, queries: pd.DataFrame, sample_keys: np.ndarray, sample: np.ndarray, pivots: np.ndarray, k: int) -> DataFrame:
    """Each task's best k for each query of a block; a block is bounded, so every task holds it."""
    width = sample.shape[1]
    asked, keys = _matrix(queries["v"], width), queries["key"].to_numpy("int64")
    squares = (asked.astype("float64") ** 2).sum(1)
    to_pivot = _distances(asked, pivots)
    # The k-th best score within the sample: no worse score can be among a query's k best.
    floor = np.full(len(keys), np.iinfo("int64").min)
    for at in range(0, len(keys), 2048):
        scores = _products(asked[at : at + 2048], sample)
        scores[keys[at : at + 2048, None] == sample_keys] = np.iinfo("int64").min
        if scores.shape[1] >= k:
            floor[at : at + 2048] = np.partition(scores, -k, axis=1)[:, -k]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = floor.copy()
        best = pd.DataFrame({"query": [], "key": [], "score": []}, dtype="int64")
        for batch in batches:
            for pivot, rows in batch.groupby("pivot"):
                rings = [rows.iloc[at : at + RING] for at in range(0, len(rows), RING)]
                bounds = []
                for ring in rings:
                    v = _matrix(ring["v"], width)
                    gap = np.maximum(np.maximum(to_pivot[:, pivot] - ring["distance"].iloc[-1], ring["distance"].iloc[0] - to_pivot[:, pivot]), 0)
                    reach = (v.astype("float64") ** 2).sum(1).max()
                    bounds.append((squares + reach - gap**2) / 2)
                for n in np.argsort([-b.max(initial=-np.inf) for b in bounds]):  # the most promising ring first
                    near = np.flatnonzero(bounds[n] * (1 + 1e-9) + 1 >= least)
                    ring = rings[n]
                    scores = _products(asked[near], _matrix(ring["v"], width))
                    ring_keys = ring["key"].to_numpy("int64")
                    q, row = np.nonzero((scores >= least[near, None]) & (keys[near, None] != ring_keys))
                    if not len(q):
                        continue
                    best = _best(pd.concat([best, pd.DataFrame({"query": keys[near[q]], "key": ring_keys[row], "score": scores[q, row]})]), k)
                    full = best.groupby("query")["score"].agg(["min", "size"])
                    full = full[full["size"] == k]["min"]
                    at = order[np.searchsorted(keys, full.index.to_numpy(), sorter=order)]
                    least[at] = np.maximum(least[at], full.to_numpy())
        yield best

    order = np.argsort(keys)
    return index.mapInPandas(search, "query long, key long, score long")
