"""k-means with Orchard's search against plain k-means over all centroids.  All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from crawlens.llm.clustering import clusters, whole_vectors


def plain_kmeans(vectors: dict[int, list[int]], k: int, rounds: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def nearest(v):
        distance, n = min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
        return n, distance

    for _ in range(rounds):
        held: dict[int, list] = {}
        for v in vectors.values():
            held.setdefault(nearest(v)[0], []).append(v)
        centroids = [[sum(x) // len(held[n]) for x in zip(*held[n])] if n in held else c for n, c in enumerate(centroids)]
    return {i: nearest(v) for i, v in vectors.items()}, centroids


def test_clusters_match_plain_kmeans(spark):
    rng = random.Random(5)
    # Coarse steps make many ties; some vectors repeat.
    vectors = {i: [rng.choice([-1.0, -0.5, 0.0, 0.25, 1.0]) for _ in range(6)] for i in range(400)}
    vectors |= {i: vectors[0] for i in range(400, 460)}
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [1.0] * 5 + [float("nan")]), (904, [float("inf")] * 6), (None, [1.0] * 6), (905, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").repartition(5)
    rows = {r.key: r for r in clusters(whole_vectors(table, "vec_id", "embedding", 6), 12, 4, "2", 6).collect()}
    found, centroids = plain_kmeans({i: [int(256 * x) for x in v] for i, v in vectors.items()}, 12, 4)
    assert {i: (r.cluster, r.distance) for i, r in rows.items()} == found
    for r in rows.values():
        assert r.inertia == sum(d for _, d in found.values())
        assert r.cluster_inertia == sum(d for n, d in found.values() if n == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_huge_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1e30, -1e30]), (2, [0.0, 0.1])], "vec_id long, embedding array<double>")
    rows = clusters(whole_vectors(table, "vec_id", "embedding", 2), 40, 2, "2", 2).collect()
    assert sorted(r.distance for r in rows) == [0, 0]
    assert clusters(whole_vectors(table.limit(0), "vec_id", "embedding", 2), 40, 2, "2", 2).count() == 0
