"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.sources.storage import Workspace


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (a, b), as (node, component).

    In each round every node moves to its smallest neighbour, and that one's
    smallest neighbour, and links are carried over to where their ends have
    moved.  A round leaves far fewer nodes, and the rounds end when no link is
    left.  Every round is written to ``space``, so lost executors don't bring
    back earlier ones.  Nodes without links are not returned.
    """
    edges = space.stage(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links-0")
    moves = []
    while not edges.isEmpty():
        number = len(moves)
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        nearest = space.stage(ends.groupBy("node").agg(F.least("node", F.min("near")).alias("to")), f"nearest-{number}")
        moves.append(space.stage(_follow(nearest, "to", nearest), f"moves-{number}"))
        moved = _follow(_follow(edges, "a", moves[-1]), "b", moves[-1]).where("a != b")
        moved = moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        edges = space.stage(moved, f"links-{number + 1}")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0]
    for move in moves[1:]:
        found = _follow(found, "to", move)
    return found.withColumnRenamed("to", "component")


def _follow(rows: DataFrame, name: str, moves: DataFrame) -> DataFrame:
    """``rows`` with the node in column ``name`` replaced by the one it moved to, if any."""
    moved = moves.select(F.col("node").alias("_from"), F.col("to").alias("_to"))
    joined = rows.join(moved, F.col(name) == F.col("_from"), "left")
    return joined.withColumn(name, F.coalesce("_to", name)).select(*rows.columns)
