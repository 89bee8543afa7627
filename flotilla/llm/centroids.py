"""Cluster vectors around centroids, exactly, in whole numbers.

Every vector remembers its nearest and second-nearest centroid, a bound above
the distance to the first and one below that to all others. While the centroids
moved too little to change the order, nothing is measured. Otherwise the search
starts from the closer of the two remembered centroids and goes through its
neighbours, nearest first, only as far as a better one can still lie; that
reach shrinks with each better one found. Those left are compared by exact
squared distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, read_table

# Distances in doubles are trusted up to this part of themselves.
MARGIN = 1e-9


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


class NearestCentroid:
    """Finds the nearest centroid of vectors, given how far each centroid moved since the last search."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.centroids = centroids
        k = len(centroids)
        gaps = np.sqrt(np.stack([_squares(centroids, c) for c in centroids]).astype(float))
        np.fill_diagonal(gaps, -1)  # first in its own row, also among equal centroids
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        self.half_gap = self.gaps[:, 1] / 2 if k > 1 else np.full(k, np.inf)
        self.moved = np.sqrt(_squares(centroids, centroids if before is None else before).astype(float))
        # how far any other centroid moved at most
        most = int(np.argmax(self.moved))
        self.others_moved = np.full(k, self.moved[most])
        self.others_moved[most] = np.delete(self.moved, most).max(initial=0.0)

    def distances(self, points: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Exact squared distance of each vector to the centroid named for it."""
        return _squares(points, self.centroids[near])

    def search(self, points: np.ndarray, near: np.ndarray, second: np.ndarray, above: np.ndarray,
               below: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What each vector remembers, brought up to date; of equally near centroids the first is taken."""
        near, second = near.astype(np.int64), second.astype(np.int64)
        above, below = above + self.moved[near], below - self.others_moved[near]

        def unsure(rows):
            return rows[above[rows] * (1 + MARGIN) >= np.maximum(below[rows], self.half_gap[near[rows]])]

        rows = unsure(np.arange(len(points)))
        above[rows] = np.sqrt(self.distances(points[rows], near[rows]))
        rows = unsure(rows)
        found = self._nearest_two(points[rows], near[rows], second[rows])
        near[rows], second[rows], above[rows], below[rows] = found
        return near, second, above, below

    def _nearest_two(self, points: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple:
        least, next_least = self.distances(points, first), self.distances(points, second)
        swap = (next_least < least) | ((next_least == least) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        least, next_least = np.where(swap, next_least, least), np.where(swap, least, next_least)
        start, met, radius = first.copy(), second.copy(), np.sqrt(least)
        left = np.arange(len(points))
        for k in range(1, len(self.centroids)):
            reach = (radius[left] + np.sqrt(next_least[left])) * (1 + MARGIN)
            left = left[self.gaps[start[left], k] <= reach]
            if not len(left):
                break
            number = self.order[start[left], k]
            rows, number = left[number != met[left]], number[number != met[left]]
            own = self.distances(points[rows], number)
            closer = (own < least[rows]) | ((own == least[rows]) & (number < first[rows]))
            between = ~closer & (own < next_least[rows])
            a, b = rows[closer], rows[between]
            second[a], next_least[a] = first[a], least[a]
            first[a], least[a] = number[closer], own[closer]
            second[b], next_least[b] = number[between], own[between]
        lone = len(self.centroids) == 1
        return first, second, np.sqrt(least), np.full(len(points), np.inf) if lone else np.sqrt(next_least)


def whole_numbers(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``: every component times ``scale``, rounded down.

    Left out are vectors that are null, have another size than ``size``, or hold a
    component that is null, not finite or so large that squared distances no
    longer fit in 63 bits (over 2**27 after scaling, at 64 components).
    """
    limit = isqrt(((1 << 63) - 1) // size) // 2 - 1
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    kept = vectors.where((F.size("embedding") == size) & F.forall(scaled, lambda x: F.abs(x) <= limit))
    return kept.select("vec_id", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("point"))


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _assigned(state: DataFrame, search: NearestCentroid) -> DataFrame:
    """``state`` after one search, with the squared distance to the nearest centroid."""
    size = search.centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1), size)
            near, second, above, below = search.search(points, *(x.to_numpy() for x in batch.columns[2:6]))
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:2], pa.array(near.astype(np.int32)), pa.array(second.astype(np.int32)),
                pa.array(above), pa.array(below), pa.array(search.distances(points, near))],
                names=["vec_id", "point", "cluster", "second", "above", "below", "distance"])

    kind = state.schema["vec_id"].dataType.simpleString()
    return state.select("vec_id", "point", "cluster", "second", "above", "below").mapInArrow(
        run, f"vec_id {kind}, point array<int>, cluster int, second int, above double, below double, distance long")


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; an empty cluster keeps its centroid."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # one row of sums per cluster and task, with the number of vectors at the end
        sums = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            cluster = batch.column(0).to_numpy()
            order = np.argsort(cluster, kind="stable")
            own, first = np.unique(cluster[order], return_index=True)
            if len(own):
                sums[own, :size] += np.add.reduceat(_matrix(batch.column(1), size)[order], first)
                sums[own, size] += np.diff(np.append(first, len(order)))
        seen = np.flatnonzero(sums[:, size])
        yield pa.RecordBatch.from_arrays([
            pa.array(seen.astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(seen) + 1, dtype=np.int32) * (size + 1)),
                                     pa.array(sums[seen].reshape(-1)))], names=["cluster", "sums"])

    parts = state.select("cluster", "point").mapInArrow(run, "cluster int, sums array<long>")
    rows = (parts.select("cluster", F.posexplode("sums").alias("place", "value"))
                 .groupBy("cluster", "place").agg(F.sum("value").alias("value"))).toArrow()
    totals = np.zeros((k, size + 1), np.int64)
    totals[rows["cluster"].to_numpy(), rows["place"].to_numpy()] = rows["value"].to_numpy()
    means = totals[:, :size] // np.maximum(1, totals[:, size:])
    return np.where(totals[:, size:] > 0, means, centroids)


def centroid_clusters(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                      seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every usable vector, and the centroids.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of numbers; other
    columns are ignored. :func:`whole_numbers` says which vectors are left out.
    The first centroids are the vectors whose ids have the smallest hashes; a null
    id counts as an empty one, and equal ids are ordered by their vectors. With
    fewer vectors than ``clusters`` each is a centroid. In each round all vectors
    are assigned to the nearest centroid and each centroid moves to the mean of its
    vectors, rounded down; then they are assigned once more. The rows hold
    ``vec_id``, ``point``, ``cluster`` and ``distance``, which is squared.
    """
    folder = new_run_dir(vectors.sparkSession, "centroids")
    state = materialize_table(whole_numbers(vectors, size, scale), f"{folder}/points")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = state.orderBy(F.sha2(key, 256), "point").limit(clusters).select("point").collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(-1, size)
    if not len(centroids):
        return state.select("vec_id", "point", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    # nothing is known of any distance yet
    state = state.select("*", F.lit(0).alias("cluster"), F.lit(min(1, len(centroids) - 1)).alias("second"),
                         F.lit(float("inf")).alias("above"), F.lit(float("-inf")).alias("below"))
    search = NearestCentroid(centroids)
    for k in range(rounds):
        state = materialize_table(_assigned(state, search), f"{folder}/{k}")
        before, centroids = centroids, _means(state, centroids)
        search = NearestCentroid(centroids, before)
    state = materialize_table(_assigned(state, search), f"{folder}/{rounds}")
    return state.select("vec_id", "point", "cluster", "distance"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of embeddings, with how tight each is and a digest of its centroid.

    An inertia that doesn't fit in 63 bits is null.
    """
    found, centroids = centroid_clusters(read_table(spark, tables_dir, "embeddings"))
    tight = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    total = sum(tight.values())
    rows = [(k, *(x if x < 1 << 63 else None for x in (tight.get(k, 0), total)),
             sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
