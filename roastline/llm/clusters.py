"""Clusters of vectors around centroids, with distances skipped by Ptolemy's inequality.

For any vector x, centroid c and two pivots p and q,
|xp * cq - xq * cp| / pq is at most the distance from x to c.  Distances to a
few fixed pivots are computed once per vector and kept, so each round bounds
most distances to centroids from below without reading the vectors.  Only
centroids whose bound doesn't rule them out are measured, and in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.batches import column, read_table, workspace

CLUSTERS, ROUNDS = 16, 3
DIMENSIONS, SCALE = 64, 64
PIVOTS = 6
#: Components beyond this have squared distances that may not fit a long.
_LARGEST = 1 << 27
#: Relative error that bounds are widened by; roundings of doubles stay far below it.
_SLACK = 1e-9


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``whole``, the components times ``scale`` rounded down, of the rows with ``dimensions`` usable components."""
    scaled = F.transform(F.col("vector").cast("array<double>"), lambda x: F.floor(x * scale))
    given = rows.select(column(vec_id).alias("vec_id"), column(vector).alias("vector")).where(F.size("vector") == dimensions)
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= _LARGEST))
    return given.where(usable).select("vec_id", scaled.cast("array<int>").alias("whole"))


def squared_distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = vectors.astype(np.int64) - centre
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """Centroids with their distances to fixed pivots."""

    def __init__(self, values: np.ndarray, pivots: np.ndarray):
        self.values, self.pivots = values, pivots
        self.to_pivots = np.sqrt([squared_distances(values, p) for p in pivots]).T.reshape(len(values), len(pivots))
        between = np.sqrt([squared_distances(pivots, p) for p in pivots])
        self.pairs = [(i, j, between[i, j]) for i, j in combinations(range(len(pivots)), 2) if between[i, j] > 0]

    def least_distances(self, to_pivots: np.ndarray) -> np.ndarray:
        """A lower bound of the distance from each vector to each centroid, never above the true one."""
        bounds = np.zeros((len(to_pivots), len(self.values)))
        for i, j, apart in self.pairs:
            one = to_pivots[:, i, None] * self.to_pivots[None, :, j]
            other = to_pivots[:, j, None] * self.to_pivots[None, :, i]
            np.maximum(bounds, (np.abs(one - other) - _SLACK * (one + other)) / apart, out=bounds)
        return bounds * (1 - _SLACK)

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The nearest centroid of each vector, the smaller number on ties, its squared distance, and how many distances were measured."""
        bounds = self.least_distances(to_pivots)
        first = bounds.argmin(axis=1)
        cluster, best, measured = first.copy(), np.empty(len(vectors), np.int64), len(vectors)
        for number, centre in enumerate(self.values):
            at = np.flatnonzero(first == number)
            best[at] = squared_distances(vectors[at], centre)
        for number, centre in enumerate(self.values):
            at = np.flatnonzero((bounds[:, number] <= np.sqrt(best) * (1 + _SLACK)) & (first != number))
            found = squared_distances(vectors[at], centre)
            better = (found < best[at]) | ((found == best[at]) & (number < cluster[at]))
            cluster[at[better]], best[at[better]] = number, found[better]
            measured += len(at)
        return cluster, best, measured


def distant_pivots(seeds: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of ``seeds``, each the one farthest from those before it."""
    chosen = [0]
    while len(chosen) < min(most, len(seeds)):
        apart = np.min([squared_distances(seeds, seeds[i]) for i in chosen], axis=0)
        if not apart.any():
            break
        chosen.append(int(apart.argmax()))
    return seeds[chosen]


def _matrix(values: pa.Array) -> np.ndarray:
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), -1) if len(values) else flat.reshape(0, 0)


def cluster_vectors(
    rows: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector, as (vec_id, cluster, distance, cluster_inertia, inertia), and the final centroids.

    Components are multiplied by ``scale`` and rounded down, and all that
    follows is exact in whole numbers.  The first centroids are the vectors
    whose ids have the smallest hashes.  In each round every vector joins its
    nearest centroid, of equally near ones the first, and every centroid moves
    to the rounded-down mean of its vectors; one without vectors stays.
    ``distance`` is squared; the inertias are its sums over the cluster and
    over all vectors.

    Vectors that are null, have another number of components, or hold a null,
    non-finite or huge one (beyond 2^27 once scaled) take no part.  Rows
    without an id are clustered, but are no first centroids.  An empty table
    gives no rows; fewer vectors than ``clusters`` give fewer clusters.
    """
    space = workspace(rows, "clusters")
    usable = whole_vectors(rows, vec_id, vector, dimensions, scale)
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    seeds = usable.where("vec_id IS NOT NULL").withColumn("order", order).orderBy("order", "whole").limit(clusters)
    values = np.array([r["whole"] for r in seeds.collect()], np.int64).reshape(-1, dimensions)
    pivots = distant_pivots(values, PIVOTS) if len(values) else values

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            apart = np.sqrt([squared_distances(vectors, p) for p in pivots]).T if len(vectors) else np.zeros((0, len(pivots)))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * len(pivots), pa.int32()), pa.array(apart.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), flat], ["vec_id", "whole", "to_pivots"])

    kind = usable.schema["vec_id"].dataType.simpleString()
    if not len(values):
        return rows.sparkSession.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long"), values
    kept = space.stage(usable.mapInArrow(measure, f"vec_id {kind}, whole array<int>, to_pivots array<double>"), "vectors")

    for _ in range(rounds):
        values = _moved(kept, Centroids(values, pivots))

    last = Centroids(values, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance, _ = last.nearest(_matrix(batch.column(1)), _matrix(batch.column(2)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = space.stage(kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "assigned")
    # One row per cluster, so it can be broadcast.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance")).first()[0]
    return assigned.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia")), values


def _moved(kept: DataFrame, centroids: Centroids) -> np.ndarray:
    """The centroids after one round: each task sums its own vectors per cluster, so one row per cluster and task is shuffled."""
    count, dimensions = centroids.values.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column(1))
                cluster, _, _ = centroids.nearest(vectors, _matrix(batch.column(2)))
                order = np.argsort(cluster, kind="stable")
                used, first = np.unique(cluster[order], return_index=True)
                sums[used] += np.add.reduceat(vectors[order], first, axis=0, dtype=np.int64)
                sizes += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(sizes)
        columns = [np.repeat(used, dimensions), np.tile(np.arange(dimensions), len(used)), sums[used].reshape(-1), np.repeat(sizes[used], dimensions)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "place", "total", "n"])

    parts = kept.mapInArrow(add, "cluster long, place long, total long, n long")
    moved = centroids.values.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38)")).alias("total"), F.sum("n").alias("n")).collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with a digest of the cluster's centroid."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return found.withColumn("centroid_sha256", F.array(*map(F.lit, digests))[F.col("cluster")] if digests else F.lit(None).cast("string"))
