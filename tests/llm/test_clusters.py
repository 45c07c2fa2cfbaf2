"""Clusters of vectors against a version that measures every distance."""

from __future__ import annotations

import hashlib

import numpy as np

from roastline.llm.clusters import Centroids, cluster_vectors, distant_pivots, embedding_clusters, squared_distances


def expected(rows, clusters=16, rounds=3):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    values = np.floor(64 * np.array([v for _, v in kept], np.float64)).astype(np.int64)
    first = sorted((k for k in range(len(kept)) if kept[k][0] is not None), key=lambda k: (hashlib.sha256(f"1:{kept[k][0]}".encode()).hexdigest(), values[k].tolist()))
    centres = values[first[:clusters]].copy()
    apart = lambda: ((values[:, None, :] - centres) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = apart().argmin(axis=1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = values[nearest == k].sum(axis=0) // (nearest == k).sum()
    nearest, least = apart().argmin(axis=1), apart().min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return sorted(
        ((i, int(k), int(d), int(least[nearest == k].sum()), int(least.sum()), digests[k]) for (i, _), k, d in zip(kept, nearest, least)), key=str
    )


def made_up_rows():
    """Vectors in loose groups, with copies, ties, repeated and missing ids, and unusable ones."""
    random = np.random.default_rng(4)
    values = (random.normal(size=(12, 64)).repeat(25, axis=0) + random.normal(size=(300, 64)) * 0.4).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(values)] + [(400 + i, values[0]) for i in range(40)] + [(3, values[9]), (None, values[5])]
    odd = [None, [], [1.0] * 63, [None] + [0.0] * 63, [float("nan")] * 64, [float("inf")] * 64]
    return rows + [(800 + i, v) for i, v in enumerate(odd)] + [(900, [0.0] * 64)]


def test_query(spark, tmp_path):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as cluster", "2 as whole").repartition(4)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_clusters(spark, str(tmp_path))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_few_vectors_and_empty_tables(spark):
    rows = [(1, [0.5] * 64), (2, [0.5] * 64), (3, [-0.5] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted((tuple(r) for r in cluster_vectors(table)[0].collect()), key=str) == [r[:5] for r in expected(rows)]
    assert cluster_vectors(table.where("false"))[0].collect() == []


def test_bounds_never_exceed_distances():
    random = np.random.default_rng(6)
    vectors, centres = random.integers(-200, 200, (500, 3)), random.integers(-200, 200, (9, 3))
    found = Centroids(centres, distant_pivots(centres, 5))
    apart = np.stack([squared_distances(vectors, c) for c in centres], axis=1)
    to_pivots = np.sqrt([squared_distances(vectors, p) for p in found.pivots]).T
    assert (found.least_distances(to_pivots) <= np.sqrt(apart)).all()
    cluster, best, measured = found.nearest(vectors, to_pivots)
    assert (cluster == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all() and measured < apart.size / 2
