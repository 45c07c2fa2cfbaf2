"""A trie of conversations by their first turns, with what its subtrees hold.

Conversations that begin alike share nodes, so a model needs to read a shared
beginning only once.  Subtrees are summed with an Euler tour: every node is
entered and left once, and the tour is a linked list of these arcs.  Ranking
the list gives each arc its position, and a subtree is what lies between the
positions of a node's two arcs, so running sums over the positions answer for
all nodes at once, however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.llm.batches import column, workspace
from roastline.operators.joins import hot_key_left_join
from roastline.operators.windows import running_totals
from roastline.sources.storage import Workspace

#: A list is shortened until one task can hold so many of its items.
HELD_ITEMS = 1 << 16
#: Nodes with more children than this are joined to them by broadcast.
HOT_CHILDREN = 100_000
_ROOT = b""
_STEP = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("chars", pa.int64()), ("ends", pa.bool_())])


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on the way of each conversation, from its turns (conv_id, role, text) in order.

    A node's key is a digest of its parent's key and its own turn.  One row is
    held back, because only the next one tells whether a conversation ends.
    """
    conv, key, depth, held = None, _ROOT, 0, None
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != conv:
                if held:
                    rows.append((*held, True))
                conv, key, depth, held = conv_id, _ROOT, 0, (_ROOT, None, 0, conv_id, 0)
            rows.append((*held, False))
            turn = role.encode()
            parent, depth = key, depth + 1
            key = hashlib.blake2b(b"%b%d:%b%b" % (parent, len(turn), turn, text.encode()), digest_size=16).digest()
            held = (key, parent, depth, conv_id, len(text))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _STEP)] if rows else [pa.array([], f.type) for f in _STEP], schema=_STEP)
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(_STEP.names, (*held, True)))], schema=_STEP)


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node of the ids in rows (node, conv_id) sorted by both; no node's ids are held together."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(b"%d" % conv_id)
            else:
                digest.update(b",%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["ended", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["ended", "ends_sha256"])


def rank_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranks of a short list (item, next, steps) by pointer jumping."""
    table = pa.Table.from_batches(batches, pa.schema([("item", pa.int64()), ("next", pa.int64()), ("steps", pa.int64())])).sort_by("item")
    item, last = table["item"].to_numpy(), table["next"].is_null().to_numpy()
    after = np.where(last, np.arange(len(item)), np.searchsorted(item, table["next"].fill_null(0).to_numpy()))
    left = np.where(last, 0, table["steps"].to_numpy())
    for _ in range(len(item).bit_length()):
        left, after = left + left[after], after[after]
    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(left.max(initial=0) - left)], ["item", "rank"])


def list_ranks(links: DataFrame, space: Workspace, held_items: int = HELD_ITEMS) -> DataFrame:
    """The place from 0 on of every item of one linked list (item, next), as (item, rank).

    In each round every item draws a coin.  Items with tails whose predecessor
    has heads leave the list, about a quarter of it, and the predecessor
    remembers how far it is to the next one.  The short list that remains is
    ranked at once, and the others get their ranks back in reverse order.
    """
    rows = space.stage(links.select("item", "next", F.lit(1).cast("long").alias("steps")), "list-0")
    rounds: list[DataFrame] = []
    while rows.count() > held_items:
        number = len(rounds) + 1
        heads = lambda item: F.xxhash64(item, F.lit(number)) % 2 == 0
        joins = F.col("next").isNotNull() & heads("item") & ~heads("next")
        leaving = rows.where(~heads("item")).select(F.col("item").alias("gone"), F.col("next").alias("beyond"), F.col("steps").alias("further"))
        met = rows.where(joins).join(leaving, F.col("next") == F.col("gone"), "full")
        alone = F.col("item").isNull()
        merged = met.select(
            F.coalesce("item", "gone").alias("item"),
            F.col("beyond").alias("next"),
            (F.coalesce("steps", F.lit(0)) + F.col("further")).alias("steps"),
            F.when(~alone, F.col("gone")).alias("gone"),
            F.col("steps").alias("at"),
        )
        rest = rows.where(heads("item") & ~joins)
        shorter = space.stage(merged.unionByName(rest, allowMissingColumns=True), f"list-{number}")
        rounds.append(shorter.where("gone IS NOT NULL").select("gone", "item", "at"))
        rows = shorter.select("item", "next", "steps")
    ranks = space.stage(rows.coalesce(1).mapInArrow(rank_held, "item long, rank long"), "ranks-0")
    for number, left in enumerate(reversed(rounds), 1):
        back = left.join(ranks, "item").select(F.col("gone").alias("item"), (F.col("rank") + F.col("at")).alias("rank"))
        ranks = space.stage(ranks.union(back), f"ranks-{number}")
    return ranks


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, held_items: int = HELD_ITEMS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of ``depth`` d stands for the first d turns, compared by role and
    text, and its members are the conversations that begin so; the root has
    depth 0 and all of them.  ``conv_id`` is the smallest member and
    ``parent_conv_id`` that of the parent.  ``n_convs`` and ``n_children``
    count members and children, ``n_leaves`` the nodes of the subtree without
    children, and ``saved_tokens`` the characters that sharing saves in the
    subtree: for each node, those of its last text for every member but one.
    ``ends_sha256`` is a digest of the ids, in ascending order, of the members
    that have no further turn.

    Turns are ordered by ``turn``, null first, and equal ones by role and text.
    Null roles and texts are empty; turns without a ``conv_id`` are left out.
    ``conversations`` may name conversations (conv_id) that have no turns.
    Without any conversation there are no rows.
    """
    space = workspace(turns, "prefix-trie")
    text = lambda name: F.coalesce(column(name).cast("string"), F.lit("")).alias(name)
    given = turns.select(column("conv_id").cast("long").alias("conv_id"), column("turn").alias("turn"), text("role"), text("text")).where("conv_id IS NOT NULL")
    ordered = given.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    walked = ordered.mapInArrow(steps, "node binary, parent binary, depth long, conv_id long, chars long, ends boolean")
    if conversations is not None:
        silent = conversations.select(column("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct().join(given, "conv_id", "left_anti")
        root = {"node": F.lit(_ROOT), "parent": F.lit(None).cast("binary"), "depth": F.lit(0).cast("long"), "chars": F.lit(0).cast("long"), "ends": F.lit(True)}
        walked = walked.unionByName(silent.withColumns(root))
    walked = space.stage(walked, "steps")

    nodes = walked.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.min("chars").alias("chars"), F.count("*").alias("n_convs")
    )
    # Children of one parent have different smallest members; in this order they are neighbours, after the root.
    order = [F.col("parent").asc_nulls_first(), F.col("conv_id").asc()]
    nodes = space.stage(running_totals(nodes, order, {"place": F.lit(1)}, lambda rows: space.stage(rows, "ordered")), "nodes")
    families = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.min("place").alias("first"), F.max("place").alias("last"))
    tree = space.stage(nodes.join(families, "node", "left"), "tree")

    ranks = list_ranks(_tour(tree), space, held_items)
    entered = F.col("item") % 2 == 0
    own = {"leaves": F.col("first").isNull().cast("long"), "saved": (F.col("n_convs") - 1) * F.col("chars")}
    weighted = ranks.withColumn("place", F.floor(F.col("item") / 2)).join(tree.select("place", *[c.alias(n) for n, c in own.items()]), "place")
    weighted = weighted.select("place", "rank", *[F.when(entered, F.col(n)).otherwise(0).alias(n) for n in own])
    summed = running_totals(weighted, [F.col("rank").asc()], {f"{n}_so_far": F.col(n) for n in own}, lambda rows: space.stage(rows, "tour"))
    between = lambda name: F.max(f"{name}_so_far") - F.min(f"{name}_so_far") + F.sum(name)
    subtrees = summed.groupBy("place").agg(between("leaves").alias("n_leaves"), between("saved").alias("saved_tokens"))

    ended = walked.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digests, "ended binary, ends_sha256 string")
    children = F.coalesce(F.col("last") - F.col("first") + 1, F.lit(0))
    found = tree.withColumn("n_children", children).join(subtrees, "place").join(ended, F.col("node") == F.col("ended"), "left")
    found = space.stage(found.drop("place", "first", "last", "chars", "ended"), "subtrees")
    parents = found.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("joined"))
    found = hot_key_left_join(found, parents, "parent", "joined", hot_rows=HOT_CHILDREN)
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def _tour(tree: DataFrame) -> DataFrame:
    """The Euler tour as a list (item, next): the node at place p is entered by item 2p and left by item 2p + 1.

    A node is followed by its first child, a child by the next one, and the
    last child by leaving the parent.
    """
    enter, leave = lambda place: place * 2, lambda place: place * 2 + 1
    place: Column = F.col("place")
    lasts = tree.where("last IS NOT NULL").select(F.col("last").alias("place"), F.col("place").alias("above"))
    linked = tree.select("place", "parent", "first").join(lasts, "place", "left")
    down = F.coalesce(enter(F.col("first")), leave(place))
    up = F.when(F.col("parent").isNotNull(), F.coalesce(leave(F.col("above")), enter(place + 1)))
    arcs = F.array(F.struct(enter(place).alias("item"), down.alias("next")), F.struct(leave(place).alias("item"), up.alias("next")))
    return linked.select(F.inline(arcs))
