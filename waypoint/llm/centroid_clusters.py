"""Exact k-means over integer vectors, with centroids filtered by n-simplex projection.

The pivots are the starting centroids and further vectors, seven for every eight
components: where vectors spread evenly over all directions, fewer pivots leave
so much height that the bounds tell little. The pivots form a simplex, and a
vector's distances to them place it as one more corner, the apex, of a simplex
with that base. Distances are measured once and the apex is stored beside the
vector. For two apexes, their Euclidean distance never exceeds the distance of
the vectors, and after mirroring the height of one of them it never falls below
it. In each round a centroid whose lower bound is above the smallest upper bound
is out; the rest are compared exactly, in integers.

A round returns one sum for each centroid and component from every task, so what
is shuffled and what the driver sees does not grow with the vectors of a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.llm.stored import stored
from waypoint.llm.vectors import matrix

# Vectors compared at a time, and the largest integer component.
STRIP, LARGEST = 1024, 1 << 24


class Simplex:
    """Pivots in general position and the apex of other points over them."""

    def __init__(self, points: np.ndarray) -> None:
        self.pivots, self.corners = points[:1].astype(float), np.zeros((1, 0))
        self._solve = np.zeros((0, 0))
        for point in points[1:].astype(float):
            apex = self.apexes(point[None])[0]
            # A pivot close to the span of the others would add rounding errors, not distance.
            if apex[-1] > 0.01 * np.linalg.norm(apex):
                self.pivots = np.vstack([self.pivots, point])
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])
                self._solve = np.linalg.inv(self.corners[1:])

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Apex of each point, from its distances to the pivots alone; the last coordinate is the height."""
        squares = np.stack([((points - p) ** 2).sum(1) for p in self.pivots], 1)
        base = (squares[:, :1] + (self.corners[1:] ** 2).sum(1) - squares[:, 1:]) / 2 @ self._solve.T
        height = np.sqrt(np.maximum(squares[:, 0] - (base**2).sum(1), 0))
        return np.column_stack([base, height])


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centroids can be nearest to each vector, by the bounds on their distance; apexes may be in single precision."""
    lower = (apexes**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * apexes @ centres.T
    upper = lower + 4 * np.outer(apexes[:, -1], centres[:, -1])
    least = upper.min(1, keepdims=True)
    return lower <= least + 1e-5 * (1 + (apexes**2).sum(1, keepdims=True) + (centres**2).sum(1).max())


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, ties going to the smaller one, and the squared distance."""
    cluster, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    for at in range(0, len(vectors), STRIP):
        row, number = np.nonzero(possible(apexes[at: at + STRIP], centres))
        apart = vectors[at + row] - centroids[number]
        square = np.einsum("ij,ij->i", apart, apart)
        order = np.lexsort((number, square, row))
        first = order[np.append(True, np.diff(row[order]) > 0)]
        cluster[at: at + STRIP], distance[at: at + STRIP] = number[first], square[first]
    return cluster, distance


def _integers(scale: int, width: int, simplex: Simplex | None):
    """Integer vectors, with their apexes if there is a simplex."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = matrix(batch.column(1), width)
            values = np.floor(values * scale)
            small = np.abs(values).max(1, initial=0) <= LARGEST
            rows, values = rows[small], values[small]
            apexes = simplex.apexes(values) if simplex else np.zeros((len(rows), 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array([v.tobytes() for v in values.astype(np.int32)], pa.binary()),
                 pa.array([a.tobytes() for a in apexes.astype(np.float32)], pa.binary())], ["vec_id", "vector", "apex"])

    return run


def _compared(batch: pa.RecordBatch, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors, apexes = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind).reshape(len(batch), -1)
                       for c, kind in (("vector", np.int32), ("apex", np.float32)))
    vectors = vectors.astype(np.int64)
    return vectors, *nearest(vectors, apexes.astype(float), centroids, centres)


def _sums(centroids: np.ndarray, centres: np.ndarray):
    """Per centroid the sum of each component, and the number of vectors as one component more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        totals = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                vectors, cluster, _ = _compared(batch, centroids, centres)
                for c in np.unique(cluster):
                    own = vectors[cluster == c]
                    totals[c] += np.append(own.sum(0), len(own))
        cluster, place = np.nonzero(np.repeat(totals[:, -1:] > 0, width + 1, 1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (cluster, place, totals[cluster, place])], ["cluster", "place", "total"])

    return run


def _assigned(centroids: np.ndarray, centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = _compared(batch, centroids, centres)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, width: int = 64, seed: int = 1) -> DataFrame:
    """Group ``vectors(vec_id, embedding)`` around ``k`` centroids, exactly and reproducibly.

    A component ``x`` counts as ``floor(scale * x)``. The centroids start as
    the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order;
    fewer vectors give fewer centroids. A round assigns every vector to the
    nearest centroid, ties going to the smaller number, and moves each centroid
    to the floor of its vectors' mean; one without vectors stays.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``:
    the squared distance, its sum over the cluster and over all, and the final
    centroid. Vectors that are null, hold a null or non-finite component, have
    another number of components than ``width`` or exceed 2**24 once scaled
    take no part. Repeated rows count each; rows without an id start no cluster
    unless there are too few others.
    """
    spark = vectors.sparkSession
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.size("embedding") == width)
    schema = "vec_id long, vector binary, apex binary"
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = own.mapInArrow(_integers(scale, width, None), schema).orderBy(name.asc_nulls_last(), "vector").limit(
        max(k, width * 7 // 8)).collect()
    if not first:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    pivots = np.stack([np.frombuffer(r.vector, np.int32) for r in first]).astype(np.int64)
    simplex, centroids = Simplex(pivots), pivots[:k]
    rows = stored(own.mapInArrow(_integers(scale, width, simplex), schema))
    for _ in range(rounds):
        sums = rows.mapInArrow(_sums(centroids, simplex.apexes(centroids)), "cluster long, place long, total long")
        totals = {(r.cluster, r.place): r.total for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()}
        centroids = np.array([[totals[c, i] // totals[c, width] if (c, i) in totals else x for i, x in enumerate(centroid)]
                              for c, centroid in enumerate(centroids.tolist())])
    found = stored(rows.mapInArrow(_assigned(centroids, simplex.apexes(centroids)), "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
