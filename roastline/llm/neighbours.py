"""Approximate nearest neighbours by cosine, with one navigable graph per shard.

Distinct vectors are dealt to shards of bounded size.  Each shard gets a
hierarchical small-world graph, stored as one row of flat arrays, and answers
every query by itself; the shards' answers are then merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastline.llm.batches import read_table, workspace

SHARD_VECTORS = 8192
QUERY_BLOCK = 8192
NEIGHBOURS = 16
BUILD_WIDTH, SEARCH_WIDTH = 80, 160


class Graph:
    """A hierarchical navigable small-world graph over unit vectors; ``links[level]`` has a row per vector, filled up with -1."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], entry: int):
        self.vectors, self.links, self.entry = vectors, links, entry

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        draws = np.random.default_rng(0).random(len(vectors))
        levels = np.minimum((-np.log(1 - draws) / math.log(NEIGHBOURS)).astype(int), 8)
        links = [np.full((len(vectors), NEIGHBOURS * (2 if level == 0 else 1)), -1, np.int32) for level in range(levels.max() + 1)]
        graph = cls(vectors, links, 0)
        top = levels[0]
        for new in range(1, len(vectors)):
            vector, at = vectors[new], [graph.entry]
            for level in range(top, -1, -1):
                found = graph._search_level(vector, at, BUILD_WIDTH if level <= levels[new] else 1, level)
                at = [i for _, i in found]
                if level <= levels[new]:
                    near = graph._diverse(found, NEIGHBOURS)
                    links[level][new, : len(near)] = near
                    for other in near:
                        graph._link(other, new, level)
            if levels[new] > top:
                top, graph.entry = levels[new], new
        return graph

    def _diverse(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` of the nearest, first those that are nearer to the vector than to any chosen one."""
        places = [i for _, i in found]
        between = self.vectors[places] @ self.vectors[places].T
        chosen: list[int] = []
        for k, (score, _) in enumerate(found):
            if len(chosen) < most and (not chosen or between[k, chosen].max() < score):
                chosen.append(k)
        rest = [k for k in range(len(found)) if k not in set(chosen)]
        return [places[k] for k in (chosen + rest)[:most]]

    def _link(self, node: int, new: int, level: int) -> None:
        row = self.links[level][node]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = new
            return
        near = np.append(row, new)
        scores = self.vectors[near] @ self.vectors[node]
        order = np.argsort(-scores, kind="stable")
        row[:] = self._diverse([(float(scores[k]), int(near[k])) for k in order], len(row))

    def _search_level(self, vector: np.ndarray, start: list[int], width: int, level: int) -> list[tuple[float, int]]:
        """The ``width`` nearest that a best-first walk from ``start`` finds, nearest first."""
        seen = np.zeros(len(self.vectors), bool)
        seen[start] = True
        found = [(float(s), i) for s, i in zip(self.vectors[start] @ vector, start)]
        heapq.heapify(found)
        while len(found) > width:
            heapq.heappop(found)
        ahead = [(-s, i) for s, i in found]
        heapq.heapify(ahead)
        while ahead:
            score, node = heapq.heappop(ahead)
            if len(found) >= width and -score < found[0][0]:
                break
            near = self.links[level][node]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            for s, i in zip((self.vectors[near] @ vector).tolist(), near.tolist()):
                if len(found) < width:
                    heapq.heappush(found, (s, i))
                elif s > found[0][0]:
                    heapq.heapreplace(found, (s, i))
                else:
                    continue
                heapq.heappush(ahead, (-s, i))
        return sorted(found, reverse=True)

    def search(self, vector: np.ndarray, width: int = SEARCH_WIDTH) -> list[int]:
        at = [self.entry]
        for level in range(len(self.links) - 1, 0, -1):
            at = [i for _, i in self._search_level(vector, at, 1, level)]
        return [i for _, i in self._search_level(vector, at, width, 0)]


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector has only finite components, not all of them zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    given = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"))
    return given.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard with its graph in flat arrays.

    Equal vectors share a node, which keeps their ``k + 1`` smallest ids: more
    can't be among the ``k`` nearest of a query that is one of them.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    first = vectors.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    nodes = workspace(vectors, "neighbours").stage(first.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "nodes")
    shards = max(1, math.ceil(nodes.count() / shard_vectors))

    def build(table: pa.Table) -> pa.Table:
        size, shard = table["size"][0].as_py(), table["shard"][0].as_py()
        values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        wide = values.astype(np.float64)
        graph = Graph.build((wide / np.linalg.norm(wide, axis=1)[:, None]).astype(np.float32))
        row = {"size": size, "shard": shard, "ids": table["ids"].to_pylist(), "vectors": values.reshape(-1), "links": np.concatenate([x.reshape(-1) for x in graph.links]), "entry": int(graph.entry)}
        return pa.table({name: pa.array([value], table_schema.field(name).type) for name, value in row.items()})

    table_schema = pa.schema([("size", pa.int32()), ("shard", pa.int32()), ("ids", pa.list_(pa.list_(pa.int64()))), ("vectors", pa.list_(pa.float32())), ("links", pa.list_(pa.int32())), ("entry", pa.int32())])
    dealt = nodes.select("vector", "ids", F.size("vector").alias("size"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"))
    return dealt.groupBy("size", "shard").applyInArrow(build, "size int, shard int, ids array<array<long>>, vectors array<float>, links array<int>, entry int")


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "embedding", shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """The ``k`` nearest rows found for each of ``queries``, by largest cosine: query_id, rank, vec_id, score.

    A row is not its own neighbour, and equal scores are in the order of
    ``vec_id``.  Vectors that are null, zero, or hold null or non-finite
    components take no part.  Scores are exact cosines in double precision.
    """
    index = workspace(rows, "neighbours").stage(build_index(usable_vectors(rows, vec_id, vector), k, shard_vectors), "index")
    asked = usable_vectors(queries, vec_id, vector)
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    shards = index.select(F.col("size").alias("length"), F.col("shard").alias("part"))
    sent = asked.select("vec_id", "vector", F.size("vector").alias("length"), block.alias("asked")).join(F.broadcast(shards), "length")
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def answer(shard: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(shard) and len(queries):
            row = shard.to_pylist()[0]
            values = np.array(row["vectors"], np.float64).reshape(-1, row["size"])
            norms = np.linalg.norm(values, axis=1)
            n, links = len(values), np.array(row["links"], np.int32)
            levels = np.split(links, range(2 * NEIGHBOURS * n, len(links), NEIGHBOURS * n))
            graph = Graph((values / norms[:, None]).astype(np.float32), [x.reshape(n, -1) for x in levels], row["entry"])
            for query, vector in zip(queries["vec_id"].to_pylist(), queries["vector"].to_pylist()):
                own = np.array(vector, np.float64)
                size = np.linalg.norm(own)
                near = np.array(graph.search((own / size).astype(np.float32), max(SEARCH_WIDTH, k + 1)))
                scores = values[near] @ own / (norms[near] * size)
                best = sorted((-s, i) for s, node in zip(scores.tolist(), near.tolist()) for i in row["ids"][node] if i != query)[:k]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += [i for _, i in best]
                out["score"] += [-s for s, _ in best]
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    found = copies.groupBy("size", "shard", "block").cogroup(sent.groupBy("length", "part", "asked")).applyInArrow(answer, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = read_table(spark, folder, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % 50 == 0), 5)
