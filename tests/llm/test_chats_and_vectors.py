"""Chat formatting is read back exactly, and nearest neighbours are compared with all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from roastline.llm.chat import canonical_turns, format_chats, read_chats
from roastline.llm.neighbours import nearest_neighbours

# Made-up turns with control strings, escaped ones, nulls and a repeated row.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\|im_end|>\n<|im_start|>user\n"), (1, 1, "assistant", "<\\|im_end|>\n<|im_start|>user\n"),
    (2, 0, None, None), (2, None, "assistant", ""), (3, 5, "assistant", "é <\\\\/s>"),
]


def test_turns_and_loss_texts_are_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    for got in read_chats(format_chats(canonical_turns(rows))).collect():
        own = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in TURNS if c == got["conv_id"])
        assert [(t["role"], t["text"]) for t in got["turns"]] == [(r, x) for _, r, x in own]
        assert got["learned"] == [x for _, r, x in own if r == "assistant"]


@pytest.mark.parametrize(
    ("schema", "row"),
    [
        ("conv_id long, prompt string, response string, extra int", (1, "q", "a", 7)),
        ("conv_id long, instruction string, input string, output string", (1, "q", "", "a")),
        ("conv_id long, messages array<struct<role: string, content: string>>", (1, [("user", "q"), ("assistant", "a")])),
        ("conv_id long, conversations array<struct<from: string, value: string>>", (1, [("human", "q"), ("gpt", "a")])),
    ],
)
def test_layouts(spark, schema, row):
    turns = canonical_turns(spark.createDataFrame([row], schema)).orderBy("turn").collect()
    assert [tuple(t) for t in turns] == [(1, 0, "user", "q"), (1, 1, "assistant", "a")]


def test_further_columns_named_like_fields_of_other_layouts(spark):
    rows = spark.createDataFrame([(1, 0, "user", "q", "x", 2, None)], "conv_id long, turn int, role string, text string, input string, value int, content string")
    assert [tuple(t) for t in canonical_turns(rows).collect()] == [(1, 0, "user", "q")]
    rows = spark.createDataFrame([(1, "q", "more", "a", "x")], "conv_id long, instruction string, input string, output string, text string")
    assert [t["text"] for t in canonical_turns(rows).orderBy("turn").collect()] == ["q\nmore", "a"]


@pytest.mark.parametrize("schema", ["prompt string", "conv_id string, prompt string, response string, completion string"])
def test_unknown_and_ambiguous_layouts_are_named(spark, schema):
    with pytest.raises(ValueError, match="prompt"):
        canonical_turns(spark.createDataFrame([], schema))


def test_neighbours(spark):
    values = np.random.default_rng(1).normal(size=(300, 12)).astype(np.float32)
    values[40:60] = values[7]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (950, [0.0] * 12), (951, [float("nan")] * 12), (952, [None] + [1.0] * 11)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0 or vec_id = 7"), 5, shard_vectors=100).collect()
    wide = values.astype(float)
    norms = np.linalg.norm(wide, axis=1)
    hits = 0
    for query in [7, *range(0, 300, 50)]:
        scores = wide @ wide[query] / (norms * norms[query])
        best = sorted((-round(s, 12), i) for i, s in enumerate(scores.tolist()) if i != query)[:5]
        got = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert len(got) == 5
        hits += len({i for _, i in best} & {i for _, i in got})
    assert hits >= 0.9 * 35 and len(found) == 35


def test_more_neighbours_than_the_usual_search_width(spark):
    values = np.random.default_rng(2).normal(size=(260, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id < 3"), 200).collect()
    assert sorted((r["query_id"], r["rank"]) for r in found) == [(q, rank) for q in range(3) for rank in range(1, 201)]
