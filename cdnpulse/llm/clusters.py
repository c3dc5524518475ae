"""Clusters of embedding vectors by a tournament of bisectors.

Two centroids are parted by the plane of equal distance from both, so one linear test tells
which of them a vector is nearer to. The normals and thresholds of all pairs are computed once
per round. A vector then meets the centroids in turn, and each test removes the loser: one test
less than there are centroids finds the nearest, and only its distance is computed. All
arithmetic is on integers, so results don't depend on how the vectors are spread over tasks.

Centroids, their sums and their counts are all that leaves the tasks, whatever the table's size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.llm.common import table

SCALE = 64
LIMIT = 1 << 27  # squared distances between smaller components fit 64 bits


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a list column can be used, and their components as scaled integers."""
    sizes = np.diff(column.offsets.to_numpy())
    fits = (sizes == size) & ~np.asarray(column.is_null())
    flat = column.values.slice(column.offsets[0].as_py(), int(sizes.sum()))
    flat = flat.to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat[np.repeat(fits, sizes)].reshape(-1, size)
    with np.errstate(over="ignore"):
        scaled = np.floor(rows * SCALE)
    usable = (np.abs(scaled) < LIMIT).all(axis=1)  # false for what is null or not a finite number
    fits[fits] = usable
    return fits, scaled[usable].astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centroid; the smaller number of equally near ones."""
    normals = 2 * (centroids[None] - centroids[:, None])
    squares = (centroids**2).sum(axis=1)
    thresholds = squares[None] - squares[:, None]
    best = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", vectors, normals[best, rival]) - thresholds[best, rival]
        best[side > 0] = rival
    return best


def _per_batch(rows: DataFrame, size: int, schema: str, work: Callable[[pa.Array, np.ndarray], list]) -> DataFrame:
    """Applies `work` to the keys and scaled vectors of each batch of `rows` (key, vector)."""
    names = [x.split(" ")[0] for x in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, vectors = whole_vectors(batch.column(1), size)
            yield pa.RecordBatch.from_arrays(work(batch.column(0).filter(pa.array(fits)), vectors), names)

    return rows.mapInArrow(read, schema)


def _components(vectors: np.ndarray) -> pa.Array:
    ends = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(vectors.ravel()))


def _first_centroids(rows: DataFrame, size: int, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded identifiers have the smallest SHA-256."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    drawn = _per_batch(
        rows.select(draw.alias("draw"), "vector"), size, "draw string, vector array<long>",
        lambda keys, vectors: [keys, _components(vectors)],
    )
    first = drawn.orderBy("draw", "vector").limit(clusters).collect()
    return np.array([r.vector for r in first], np.int64).reshape(-1, size)


def _moved(rows: DataFrame, size: int, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; those without vectors stay."""

    def sums(_: pa.Array, vectors: np.ndarray) -> list:
        best = nearest(vectors, centroids)
        found = np.unique(best)
        totals = np.array([vectors[best == c].sum(axis=0) for c in found], np.int64).reshape(-1, size)
        return [pa.array(found), pa.array(np.bincount(best)[found]), _components(totals)]

    parts = _per_batch(rows, size, "cluster long, n long, totals array<long>", sums)
    exact = [F.sum(F.col("totals")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(size)]
    moved = centroids.copy()
    for cluster, n, *totals in parts.groupBy("cluster").agg(F.sum("n"), *exact).collect():
        moved[cluster] = [int(t) // n for t in totals]
    return moved


def centroid_clusters(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    size: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Per usable vector: vec_id, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.

    A vector is usable if it has `size` components, all of them finite numbers below 2^21 in
    magnitude; larger ones have no 64-bit distance. Others, null vectors included, have no row. Repeated
    rows each count and each have a row; with fewer vectors than `clusters` there are fewer
    clusters, and a table without usable vectors gives an empty result. Other columns play no part.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    rows = vectors.select(F.col(id_column).alias("key"), F.col(vector_column).alias("vector"))
    centroids = _first_centroids(rows, size, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, size, centroids)

    def assign(keys: pa.Array, found: np.ndarray) -> list:
        best = nearest(found, centroids) if len(found) else np.empty(0, np.int64)
        distance = ((found - centroids[best]) ** 2).sum(axis=1)
        return [keys, pa.array(best.astype(np.int32)), pa.array(distance)]

    assigned = _per_batch(rows, size, f"vec_id {kind}, cluster int, distance long", assign)
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    named = [
        (c, sums.get(c, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest())
        for c, x in enumerate(centroids.tolist())
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    about = F.broadcast(vectors.sparkSession.createDataFrame(named, schema))  # one row for each cluster
    return assigned.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of the `embeddings` table."""
    return centroid_clusters(table(spark, folder, "embeddings"))
