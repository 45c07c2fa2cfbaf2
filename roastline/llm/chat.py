"""Formatting conversations of different layouts with one chat template.

A table's layout is known by a fingerprint: the hash of the nested paths of
those fields that conversations are made of.  The fingerprint selects a
declarative mapping to canonical turns: conversation, position, role and text.
The template marks each turn; strings in a text that look like its marks, or
like those of other chat templates, get a backslash inside, which reading back
removes.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>"
#: The inside of control strings of common chat templates, after their opening bracket.
_CONTROL = r"(\|im_start\||\|im_end\||\|endoftext\||/?s>|/?INST\]|/?SYS>)"
_HIDE, _SHOW = rf"([<\[])(\\*){_CONTROL}", rf"([<\[])\\(\\*){_CONTROL}"

#: Fields that layouts are told apart by; other columns of a table don't matter.
_FIELDS = frozenset(
    ["conv_id", "turn", "role", "text", "prompt", "response", "completion", "instruction", "input", "output", "messages", "conversations", "content", "from", "value"]
)


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """The paths of all known fields in a schema, ``[]`` standing for the elements of an array."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    if not isinstance(kind, StructType):
        return [path]
    inner = [(f"{path}.{f.name}" if path else f.name, f) for f in kind if f.name in _FIELDS]
    return [p for name, f in inner for p in field_paths(f.dataType, name)]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _turn(role: str, text: str | Column) -> Column:
    return F.struct(F.lit(role).alias("role"), F.col(text).alias("text") if isinstance(text, str) else text.alias("text"))


def _instruction_text() -> Column:
    return F.concat_ws("\n", "instruction", F.when(F.col("input") != "", F.col("input")))


def _messages(array: str, role: str, text: str) -> Column:
    return F.transform(array, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))


#: For each layout of one conversation a row: its field paths and its turns.
_LAYOUTS: list[tuple[list[str], Callable[[], Column]]] = [
    (["conv_id", "prompt", "response"], lambda: F.array(_turn("user", "prompt"), _turn("assistant", "response"))),
    (["conv_id", "prompt", "completion"], lambda: F.array(_turn("user", "prompt"), _turn("assistant", "completion"))),
    (["conv_id", "instruction", "output"], lambda: F.array(_turn("user", "instruction"), _turn("assistant", "output"))),
    (["conv_id", "instruction", "input", "output"], lambda: F.array(_turn("user", _instruction_text()), _turn("assistant", "output"))),
    (["conv_id", "messages[].role", "messages[].content"], lambda: _messages("messages", "role", "content")),
    (["conv_id", "conversations[].from", "conversations[].value"], lambda: _messages("conversations", "from", "value")),
]
MAPPINGS = {fingerprint(paths): turns for paths, turns in _LAYOUTS}
_TURN_FIELDS = ["conv_id", "turn", "role", "text"]
_TURN_ROWS = fingerprint(_TURN_FIELDS)
#: Other names of the canonical roles.
_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def known_layout(paths: list[str]) -> str | None:
    """The fingerprint of the largest layout whose fields are all among ``paths``; none if two are equally large."""
    held = [fields for fields in (_TURN_FIELDS, *(fields for fields, _ in _LAYOUTS)) if set(fields) <= set(paths)]
    largest = [fields for fields in held if len(fields) == max(map(len, held))]
    return fingerprint(largest[0]) if len(largest) == 1 else None


def canonical_turns(rows: DataFrame) -> DataFrame:
    """One row per turn of ``rows`` in any known layout: conv_id, turn, role, text.

    Null roles and texts become empty, and a conversation without messages has
    no turns.  Columns beyond those of a layout are ignored, whatever their
    names.  Fields that follow no layout, or two alike, are an error that names
    them.
    """
    paths = field_paths(rows.schema)
    layout = fingerprint(paths)
    if layout != _TURN_ROWS and layout not in MAPPINGS:
        layout = known_layout(paths)
    if layout == _TURN_ROWS:
        turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    elif layout in MAPPINGS:
        turns = rows.select("conv_id", F.posexplode(MAPPINGS[layout]()).alias("turn", "said"))
        role = F.col("said.role")
        known = F.create_map([F.lit(x) for pair in _ROLES.items() for x in pair])
        turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(known[role], role).alias("role"), "said.text")
    else:
        raise ValueError(f"no mapping for conversations with the fields {sorted(paths)}")
    return turns.fillna("", ["role", "text"])


def hide_marks(text: str | Column) -> Column:
    """``text`` with a backslash put into every control string, also into those that have some already."""
    return F.regexp_replace(text, _HIDE, r"$1\\$2$3")


def show_marks(text: str | Column) -> Column:
    """The text that ``hide_marks`` was given."""
    return F.regexp_replace(text, _SHOW, "$1$2$3")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss``.

    Turns are in the order of turn, role and text, so repeated turns stay and
    ties have one result.  A line break in a role becomes a space.  ``loss`` has the start and length, in code points
    from 0, of each assistant text in ``formatted``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(START), F.regexp_replace(hide_marks("role"), "\n", " "), F.lit("\n"))
    marked = (
        turns.withColumns({"head": head, "body": hide_marks("text"), "place": F.row_number().over(order)})
        .withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
        .withColumn("before", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    )
    start = F.coalesce("before", F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    pieces = F.array_sort(F.collect_list(F.struct("place", "piece", span.alias("span"))))
    return marked.groupBy("conv_id").agg(pieces.alias("pieces")).select(
        "conv_id",
        F.array_join("pieces.piece", "").alias("formatted"),
        F.filter("pieces.span", lambda s: s.isNotNull()).alias("loss"),
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``, an array of role and text, and ``learned``, the texts under the loss mask."""
    parts = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        return F.struct(
            show_marks(F.substring_index(part, "\n", 1)).alias("role"),
            show_marks(F.regexp_extract(part, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
        )

    learned = F.transform("loss", lambda s: show_marks(F.substring("formatted", s["start"].cast("int") + 1, s["length"].cast("int"))))
    return formatted.withColumns({"turns": F.transform(parts, turn), "learned": learned})


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations of ``rows`` and sum up what is read back from the result."""
    chats = read_chats(format_chats(canonical_turns(rows)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(F.array_join("learned", "")).cast("long").alias("loss_chars"),
        F.sha2(F.array_join("learned", ""), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
