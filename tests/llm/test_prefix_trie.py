"""The trie of conversations against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from roastline.llm.prefix_trie import list_ranks, prefix_trie
from roastline.sources.storage import Workspace


def expected(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c in members[path] if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((members[path][0], len(path), parent, len(members[path]), len(children[path]), leaves[path], saved[path], digest))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def turns():
    """Made-up turns: many shared beginnings, one long conversation, copies, nulls and ties."""
    rnd = random.Random(2)
    rows = [(c, t, rnd.choice(["user", "assistant"]), rnd.choice(["hi", "é 😀", "", "a longer text"])) for c in range(120) for t in range(rnd.randrange(1, 6))]
    rows += [(500, t, "user", f"turn {t}") for t in range(300)] + [(c, t, "user", "copy") for c in range(600, 630) for t in range(3)]
    return rows + [(700, None, None, None), (700, 1, "user", "b"), (700, 1, "user", "a"), (None, 0, "user", "nobody's")]


def as_conversations(turns):
    found = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            found[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    return {c: [r[1:] for r in sorted(rows)] for c, rows in found.items()}


@pytest.mark.parametrize("held_items", [1 << 16, 40])
def test_trie(spark, turns, held_items):
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as depth", "2 as node").repartition(5)
    silent = spark.createDataFrame([(5,), (-3,), (None,)], "conv_id long")
    found = prefix_trie(rows, silent, held_items=held_items)
    assert sorted(map(tuple, found.collect()), key=str) == expected({-3: [], **as_conversations(turns)})


def test_list_ranks(spark, tmp_path):
    items = list(range(500))
    random.Random(1).shuffle(items)
    links = spark.createDataFrame([*zip(items, items[1:]), (items[-1], None)], "item long, next long")
    found = list_ranks(links, Workspace(spark, "test", str(tmp_path / "list")), held_items=10)
    assert [r["item"] for r in found.orderBy("rank").collect()] == items
    assert found.agg({"rank": "max"}).first()[0] == 499


def test_empty(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(nothing).collect() == []
    assert [tuple(r)[:7] for r in prefix_trie(nothing, spark.createDataFrame([(4,), (4,)], "conv_id long")).collect()] == [(4, 0, None, 1, 0, 1, 0)]
