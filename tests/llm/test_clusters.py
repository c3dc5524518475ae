"""Centroid clusters against a plain computation with whole numbers of any size."""

import hashlib
import math
import random

from cdnpulse.llm.clusters import centroid_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, key int"  # further columns clash with inner names


def plain(rows, size, clusters, rounds):
    """vec_id, cluster, distance, inertia of the cluster and of all, centroid digest; by definition."""
    usable = [
        (i, [math.floor(64 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(usable, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in usable]

    for _ in range(rounds):
        found = nearest()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(usable, found) if m == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = nearest()
    inertia = [sum(d for d, m in found if m == n) for n in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia), digest[n]) for (i, _), (d, n) in zip(usable, found))


def test_clusters_match_a_plain_computation(spark):
    rng = random.Random(2)
    rows = [(i, [round(rng.gauss(i % 5, 1), 1) for _ in range(4)]) for i in range(300)]
    rows += [(300, None), (301, []), (302, [1.0, None, 2.0, 3.0]), (303, [math.nan] * 4), (304, [math.inf, 0.0, 0.0, 0.0])]
    rows += [(305, [1.0] * 5), (306, [-2.0e6, 2.0e6, 0.0, -0.0]), *[(400 + i, [0.5] * 4) for i in range(200)], rows[7], rows[7]]
    df = spark.createDataFrame([(*r, "c", 1) for r in rows], SCHEMA).repartition(5)
    got = centroid_clusters(df, size=4, clusters=6)
    assert sorted(map(tuple, got.collect())) == plain(rows, 4, 6, 3)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.0, 1.0]), (2, [3.0, 1.0])]
    df = spark.createDataFrame([(*r, "c", 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, centroid_clusters(df, size=2).collect())) == plain(rows, 2, 16, 3)
    assert centroid_clusters(df, size=3).count() == 0
    assert centroid_clusters(df.limit(0), size=2).count() == 0
