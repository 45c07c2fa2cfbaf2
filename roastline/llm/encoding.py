"""Encoding texts into the piece ids of a SentencePiece model of the BPE kind, and back.

Words of one length are encoded together.  A table over the prefixes of each
word holds the last piece of the prefix: of the pieces that end there, the one
that the model's merge order allows after the piece before it.  Following
these backpointers from the end of a word gives the ids that the model itself
would return.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.batches import column, read_table, tokenizer_path, with_text_columns
from roastline.llm.pieces import SPACE, KeyIndex, Pieces, by_length, numbered

_NEVER = np.iinfo(np.int32).max
#: Text and ids that are worked on at once; a slice takes about a hundred times its size in memory.
SLICE_BYTES, SLICE_IDS = 1 << 20, 1 << 18
#: Words longer than this are merged pair by pair, because a table over their prefixes would take a step per character.
LONG_WORD = 2000
_MEMO_BITS = 20
_PAIR_BITS = 22


class Encoder:
    """A model's pieces with the order in which it merges them."""

    def __init__(self, model_file: str):
        self.pieces = Pieces(model_file)
        number = {text: i for i, text in self.pieces.text.items()}
        size = self.pieces.size
        self.rank = np.full(size, -1, np.int32)
        self.parts = np.full((size, 2), -1, np.int32)
        merges = {}
        for text, i in number.items():
            if len(text) > 1 and (last := self._last_merge(text, number)):
                self.rank[i] = int(-self.pieces.scores[i])
                self.parts[i] = last
                merges[last] = self.rank[i]
        self.single = np.zeros(sys.maxunicode + 1, bool)
        self.single[[ord(text) for text in number if len(text) == 1]] = True
        self.merges = KeyIndex(np.array([a << 32 | b for a, b in merges], np.uint64))
        self.merge_rank = np.array(list(merges.values()), np.int32)
        self.joined = self._pair_bits({p[i : i + 2] for p in number for i in range(len(p) - 1)})
        self.memo = (np.zeros(1 << _MEMO_BITS, np.uint64), np.zeros(1 << _MEMO_BITS, bool))

    def _last_merge(self, text: str, number: dict[str, int]) -> tuple[int, int] | None:
        """The two pieces that are merged last when the model encodes ``text``; None if it never forms it."""
        parts = list(text)
        while len(parts) > 2:
            options = [(self.pieces.scores[number[a + b]], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in number]
            if not options:
                return None
            at = -max(options)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (number[parts[0]], number[parts[1]]) if all(p in number for p in parts) else None

    @staticmethod
    def _slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first.astype(np.int64) * 2654435761 + second) & ((1 << _PAIR_BITS) - 1)

    def _pair_bits(self, pairs: set[str]) -> np.ndarray:
        """Marks pairs of neighbouring characters that some piece holds; between single pieces, a stray mark only makes a word longer."""
        bits = np.zeros(1 << _PAIR_BITS, bool)
        codes = np.array([[ord(a), ord(b)] for a, b in pairs], np.int64).reshape(-1, 2)
        bits[self._slots(codes[:, 0], codes[:, 1])] = True
        return bits

    def _allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging by rank can leave ``left`` and ``right`` side by side.

        Undo their merges from the latest on.  The two parts that touch at each
        moment must have no merge of their own that comes before the next undone
        one; of two merges of the same rank, the one further left comes first.
        """
        left, right = left.copy(), right.copy()
        allowed = np.ones(len(left), bool)
        limit = np.full(len(left), _NEVER, np.int64)
        live = np.arange(len(left))
        while len(live):
            a, b = left[live], right[live]
            at = self.merges.find(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64))
            crossed = (at >= 0) & (self.merge_rank[at] < limit[live])
            allowed[live[crossed]] = False
            undo_left = self.rank[a] > self.rank[b]
            left[live] = np.where(undo_left, self.parts[a, 1], a)
            right[live] = np.where(undo_left, b, self.parts[b, 0])
            limit[live] = np.where(undo_left, self.rank[a], self.rank[b].astype(np.int64) + 1)
            live = live[~crossed & (np.maximum(self.rank[a], self.rank[b]) >= 0)]
        return allowed

    def _follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_allowed`` with a memory of recent pairs."""
        keys, values = self.memo
        pair = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) | np.uint64(1 << 63)
        slot = (pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _MEMO_BITS)).astype(np.int64)
        out = values[slot]
        new = np.flatnonzero(keys[slot] != pair)
        if len(new):
            out[new] = self._allowed(left[new], right[new])
            # Two pairs may share a slot; the value is written for the pair that ends up there.
            keys[slot[new]] = pair[new]
            kept = new[keys[slot[new]] == pair[new]]
            values[slot[kept]] = out[kept]
        return out

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of equally long words, one word after another, and each word's number of pieces."""
        m, n = words.shape
        spans = self.pieces.spans(words)
        last = np.full((n + 1, m), -1, np.int32)
        length_of = np.zeros((n + 1, m), np.int16)
        for end in range(1, n + 1):
            open_ = np.arange(m)
            for length in range(min(end, len(spans)), 0, -1):
                piece = spans[length - 1][open_, end - length]
                fits = piece >= 0
                if length > 1:
                    fits &= self.rank[piece] >= 0
                at = np.flatnonzero(fits)
                if end > length and len(at):
                    at = at[self._follows(last[end - length, open_[at]], piece[at])]
                if len(at):
                    last[end, open_[at]], length_of[end, open_[at]] = piece[at], length
                    rest = np.ones(len(open_), bool)
                    rest[at] = False
                    open_ = open_[rest]
                    if not len(open_):
                        break
        ids = np.full((m, n), -1, np.int32)
        end, row = np.full(m, n), np.arange(m)
        while len(row):
            here = end[row]
            ids[row, here - 1] = last[here, row]
            end[row] = here - length_of[here, row]
            row = row[end[row] > 0]
        return ids[ids >= 0], (ids >= 0).sum(axis=1)

    @cached_property
    def _joins(self) -> tuple[KeyIndex, np.ndarray, np.ndarray]:
        """All pairs of pieces that together are a piece: their keys, that piece, and its place in the merge order."""
        number = {text: i for i, text in self.pieces.text.items()}
        whole = {number[t[:k]] << 32 | number[t[k:]]: i for t, i in number.items() for k in range(1, len(t)) if t[:k] in number and t[k:] in number}
        made = np.fromiter(whole.values(), np.int64, len(whole))
        return KeyIndex(np.fromiter(whole, np.uint64, len(whole))), made, -self.pieces.scores[made]

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        """Piece ids of one long word: every occurrence of the pair that comes first in the merge order is joined at once."""
        index, made, rank = self._joins
        ids = self.pieces.spans(word[None])[0][0].astype(np.int64)

        def rank_of(at: np.ndarray) -> None:
            """Look up the pairs that start at ``at``."""
            found = index.find(ids[at].astype(np.uint64) << np.uint64(32) | ids[at + 1].astype(np.uint64))
            pair[at], order[at] = found, np.where(found >= 0, rank[found], np.inf)

        pair, order = np.zeros(len(ids), np.int64), np.full(len(ids), np.inf)
        rank_of(np.arange(len(ids) - 1))
        while (first := order.min()) < np.inf:
            at = np.flatnonzero(order == first)
            # In a row of overlapping pairs, every second one is joined, from the left.
            start = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(start, np.diff(start, append=len(at)))) % 2 == 0]
            ids[at] = made[pair[at]]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, pair, order, new = ids[kept], pair[kept], order[kept], (np.cumsum(kept) - 1)[at]
            order[-1] = np.inf
            changed = np.union1d(new, new - 1)
            order[new] = np.inf
            rank_of(changed[(changed >= 0) & (changed < len(ids) - 1)])
        return ids.astype(np.int32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the offsets of the texts in them."""
        marked = [(SPACE + t if t else "").replace("▁", SPACE) for t in texts]
        whole = "".join(marked)
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        cut = np.ones(len(codes) + 1, bool)
        if len(codes):
            # A character that is no piece stands alone, so that it gets byte pieces.
            single = self.single[codes]
            cut[1:-1] = ~(self.joined[self._slots(codes[:-1], codes[1:])] & single[:-1] & single[1:])
        bounds = np.cumsum([0, *map(len, marked)])
        cut[bounds] = True
        edges = np.flatnonzero(cut).tolist() if len(codes) else [0]
        numbers, word = numbered([whole[a:b] for a, b in zip(edges, edges[1:])])
        ids, sizes, starts = [np.zeros(0, np.int32)], np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
        done = 0
        for at, matrix in by_length(numbers):
            if matrix.shape[1] == 1:
                found = self.pieces.spans(matrix)[0][:, 0]
                each = [np.array([p]) if p >= 0 else self.byte_pieces(chr(c)) for p, c in zip(found.tolist(), matrix[:, 0].tolist())]
                got, count = np.concatenate(each).astype(np.int32), np.array([len(x) for x in each])
            elif matrix.shape[1] > LONG_WORD:
                each = [self._merge_long(word) for word in matrix]
                got, count = np.concatenate(each), np.array([len(x) for x in each])
            else:
                got, count = self._encode_words(matrix)
            ids.append(got)
            sizes[at] = count
            starts[at] = done + np.cumsum(count) - count
            done += len(got)
        taken = sizes[word]
        offsets = np.concatenate([[0], np.cumsum(taken)])
        flat = np.concatenate(ids)[np.repeat(starts[word] - offsets[:-1], taken) + np.arange(offsets[-1])]
        return flat, offsets[np.searchsorted(edges, bounds)]

    def byte_pieces(self, character: str) -> np.ndarray:
        return self.pieces.byte_ids[list(character.encode())]

    def decoder(self) -> list[bytes]:
        """The bytes that each id stands for; control ids stand for none."""
        table = [b""] * self.pieces.size
        for byte, i in enumerate(self.pieces.byte_ids.tolist()):
            table[i] = bytes([byte])
        for i, text in self.pieces.text.items():
            table[i] = text.encode()
        return table


def encode_texts(docs: DataFrame, encoder: Encoder, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``, the model's ids of each whole text; null and empty texts have none.

    The mark that the vocabulary uses for a space stands for a space in a text too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def annotate(texts: pa.StringArray) -> list[pa.Array]:
        ids, offsets = shared.value.encode(texts.to_pylist())
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]

    return with_text_columns(docs, text, "piece_ids array<int>", annotate, keep, SLICE_BYTES)


def decoded(ids: pa.ListArray, table: list[bytes]) -> pa.StringArray:
    """The text of each row of ids, without the space that encoding put before it."""
    pieces = list(map(table.__getitem__, ids.flatten().to_numpy().tolist()))
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
    return pa.array([b"".join(pieces[a:b])[1:].decode(errors="replace") for a, b in zip([0, *ends], ends)], pa.string())


def decode_texts(encoded: DataFrame, encoder: Encoder, ids: str = "piece_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that the ids stand for; no ids give an empty text."""
    table = encoded.sparkSession.sparkContext.broadcast(encoder.decoder())
    kept = [c for c in encoded.columns if c.lower() != "decoded"]
    given = encoded.select(F.struct(*map(column, kept)).alias("kept"), column(ids).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy())
            cuts = np.flatnonzero(np.diff(ends // SLICE_IDS, append=-1) != 0) + 1
            for start, end in zip([0, *cuts.tolist()], cuts.tolist()):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column(0), decoded(part.column(1), table.value)], ["kept", "decoded"])

    schema = given.select("kept", F.lit("").alias("decoded")).schema
    return given.mapInArrow(run, schema).select("kept.*", "decoded")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document and the text read back from them."""
    encoder = Encoder(tokenizer_path("piece_bpe_32k.model"))
    encoded = encode_texts(read_table(spark, folder, "documents"), encoder, keep=["doc_id"])
    return decode_texts(encoded, encoder).select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "decoded")
