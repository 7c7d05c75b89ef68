"""Clusters of vectors around centroids, in exact whole-number arithmetic.

The nearest centroid is found by Orchard's search.  Every centroid has a list of
the others by distance.  A vector walks down the list of the closest centroid so
far and changes to the list of a closer one as soon as it meets it.  Once the next
centroid in the list is more than twice as far from the current one as the vector
is, the triangle inequality rules out that one and all that follow.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

ADDED = {"cluster": IntegerType(), "distance": LongType(), "cluster_inertia": LongType(), "inertia": LongType(), "centroid_sha256": StringType()}
SLICE = 8192


class Centroids:
    """Whole-number centroids with their sorted neighbour lists."""

    def __init__(self, points: np.ndarray):
        self.points = points
        apart = points[:, None, :] - points[None, :, :]
        between = np.einsum("abi,abi->ab", apart, apart)
        # The list of a centroid leaves out the centroid itself.
        between[np.diag_indices(len(points))] = -1
        self.neighbours = np.argsort(between, axis=1, kind="stable")[:, 1:]
        self.reach = np.take_along_axis(between, self.neighbours, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid (the smaller number of equally near ones) and squared
        distance of every vector."""
        parts = [self._nearest(vectors[at:at + SLICE]) for at in range(0, max(len(vectors), 1), SLICE)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, k = len(vectors), len(self.points)
        current, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = self._squared(vectors, current)
        best = current.copy()
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        open_ = np.arange(n)
        while True:
            open_ = open_[place[open_] < k - 1]
            open_ = open_[self.reach[current[open_], place[open_]] <= 4 * distance[open_]]
            if not len(open_):
                return best, distance
            met = self.neighbours[current[open_], place[open_]]
            place[open_] += 1
            fresh = ~visited[open_, met]
            rows, met = open_[fresh], met[fresh]
            visited[rows, met] = True
            found = self._squared(vectors[rows], met)
            closer = found < distance[rows]
            equal = (found == distance[rows]) & (met < best[rows])
            best[rows[equal]] = met[equal]
            rows, met = rows[closer], met[closer]
            best[rows] = current[rows] = met
            distance[rows], place[rows] = found[closer], 0

    def _squared(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        apart = vectors - self.points[centroids]
        return np.einsum("ai,ai->a", apart, apart)


def whole_numbers(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """Vectors of ``size`` finite components as rows of floor(scale * component)."""
    return np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64).reshape(-1, size)


def usable(vector: str, size: int, scale: int) -> Column:
    """Whether a vector has ``size`` components, all finite, whose squared
    distances fit into 64 bits."""
    limit = math.isqrt(2**60 // size) // 2 // scale
    return F.coalesce((F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False))), F.lit(False))


def first_centroids(vectors: DataFrame, key: str, vector: str, clusters: int, seed: int) -> list[list[float]]:
    """The vectors whose keys have the smallest hashes.  The last step runs in a
    task, so the driver gets these vectors only."""
    chosen = (vectors.select(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256).alias("hash"), F.col(vector).alias("vector"))
              .orderBy("hash", "vector").limit(clusters).agg(F.array_sort(F.collect_list(F.struct("hash", "vector"))).alias("chosen")))
    return [c["vector"] for c in chosen.first()["chosen"]]


def cluster_sums(vectors: DataFrame, vector: str, scale: int, centroids: Centroids) -> dict[tuple[int, int], int]:
    """Exact sums over each cluster by (cluster, component).  Component -1 is the
    number of vectors and -2 the sum of their squared distances."""
    k, size = centroids.points.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch.column(0), size, scale)
            best, distance = centroids.nearest(numbers)
            order = np.argsort(best, kind="stable")
            found, first = np.unique(best[order], return_index=True)
            columns = np.column_stack((distance, np.ones(len(best), np.int64), numbers))[order]
            totals = np.add.reduceat(columns, first) if len(first) else columns
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(found, size + 2), pa.int32()), pa.array(np.tile(np.arange(-2, size), len(found)), pa.int32()),
                 pa.array(totals.ravel(), pa.int64())], names=["cluster", "component", "total"])

    rows = (vectors.select(vector).mapInArrow(run, "cluster int, component int, total long")
            .groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    return {(r["cluster"], r["component"]): int(r["total"]) for r in rows}


def assign_clusters(df: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64,
                    clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Group vectors around ``clusters`` centroids and add each vector's cluster.

    A component x counts as the whole number floor(scale * x).  The first
    centroids are the vectors whose keys have the smallest SHA-256 hashes of
    ``seed:key``.  Each round gives every vector to its nearest centroid and moves
    each centroid to the floor of its vectors' mean; an empty cluster stays where
    it is.  Added columns: ``cluster``, ``distance`` (squared, to the centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all vectors) and ``centroid_sha256`` (of the centroid's components joined by
    commas).

    Vectors that are null, of another size, or have a component that is null, not
    finite or too large for 64-bit distances are left out.  Repeated rows count each
    time.  With fewer vectors than clusters every vector is a first centroid; an
    empty table gives an empty result.  Other columns stay, but those named like the
    added ones are replaced.  The table is read once for each round and three times
    more, so give one that is stored.
    """
    vectors = df.drop(*(c for c in ADDED if c not in (key, vector))).where(usable(vector, size, scale))
    schema = StructType([*vectors.schema, *(StructField(name, kind) for name, kind in ADDED.items())])
    first = first_centroids(vectors, key, vector, clusters, seed)
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)
    centroids = Centroids(whole_numbers(pa.array(first, pa.list_(pa.float64())), size, scale))
    for _ in range(rounds):
        sums, moved = cluster_sums(vectors, vector, scale, centroids), centroids.points.copy()
        for c in range(len(moved)):
            if count := sums.get((c, -1)):
                moved[c] = [sums[c, i] // count for i in range(size)]
        centroids = Centroids(moved)
    sums = cluster_sums(vectors, vector, scale, centroids)
    by_cluster = np.array([sums.get((c, -2), 0) for c in range(len(centroids.points))], np.int64)
    names = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.points.tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = centroids.nearest(whole_numbers(batch.column(batch.schema.get_field_index(vector)), size, scale))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.int32()), pa.array(distance), pa.array(by_cluster[best]),
                 pa.array(np.full(len(best), by_cluster.sum())), pa.array(names[best], pa.string())], names=schema.names)

    return vectors.mapInArrow(run, schema)
