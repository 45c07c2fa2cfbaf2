"""The pieces of a public SentencePiece vocabulary, found in many words at once.

Words of one length form a matrix of code points.  A rolling hash gives the
key of every substring, and the keys are looked up in the sorted keys of the
pieces.  Both the encoder and the language scores work on what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import sentencepiece

SPACE = " "
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BUCKET_BITS = 18
_SHIFT = np.uint64(64 - _BUCKET_BITS)
_MATRIX_CELLS = 400_000


class KeyIndex:
    """Finds 64-bit keys in a sorted table, entered by the keys' leading bits."""

    def __init__(self, keys: np.ndarray):
        spread = keys.astype(np.uint64) * _SPREAD
        self.order = np.argsort(spread).astype(np.int32)
        self.keys = spread[self.order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two entries share a key")
        self.starts = np.searchsorted(self.keys >> _SHIFT, np.arange((1 << _BUCKET_BITS) + 1, dtype=np.uint64)).astype(np.int32)
        self.longest = int(np.diff(self.starts).max(initial=0))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position each key had in the input of this index, or -1."""
        flat = keys.reshape(-1) * _SPREAD
        bucket = (flat >> _SHIFT).astype(np.int64)
        found = np.full(len(flat), -1, np.int32)
        slot = self.starts[bucket]
        live = np.flatnonzero(self.starts[bucket + 1] > slot)
        for step in range(self.longest):
            at = slot[live] + step
            same = self.keys[at] == flat[live]
            found[live[same]] = self.order[at[same]]
            rest = live[~same]
            live = rest[self.starts[bucket[rest] + 1] > slot[rest] + step + 1]
            if not len(live):
                break
        return found.reshape(keys.shape)


class Pieces:
    """The ordinary pieces of a model file, with a plain space for the word mark."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self.text: dict[int, str] = {}
        self.byte_ids = np.full(256, model.unk_id(), np.int32)
        for i in range(self.size):
            if model.is_byte(i):
                self.byte_ids[int(model.id_to_piece(i)[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.text[i] = model.id_to_piece(i).replace("▁", SPACE)
        self.scores = np.array([model.get_score(i) for i in range(self.size)])
        self.ids = np.array(list(self.text), np.int32)
        self.longest = max(map(len, self.text.values()))
        self.index = KeyIndex(np.array([self._key(p) for p in self.text.values()], np.uint64))

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * int(_BASE) + ord(c) + 1) % 2**64
        return key

    def spans(self, words: np.ndarray) -> list[np.ndarray]:
        """For each piece length from 1, the piece id (or -1) at each start of each word of a matrix."""
        codes = words.astype(np.uint64) + np.uint64(1)
        keys, found = np.zeros_like(codes), []
        for length in range(1, min(words.shape[1], self.longest) + 1):
            keys = keys[:, : words.shape[1] - length + 1] * _BASE + codes[:, length - 1 :]
            at = self.index.find(keys)
            found.append(np.where(at >= 0, self.ids[at], -1))
        return found


def numbered(words: list[str]) -> tuple[list[str], np.ndarray]:
    """The distinct words in order of appearance, and the place of every word among them."""
    places = dict.fromkeys(words)
    for i, word in enumerate(places):
        places[word] = i
    return list(places), np.fromiter(map(places.__getitem__, words), np.int64, len(words))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and code points of the words, equal lengths together, in matrices of bounded size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for start, end in zip(edges, edges[1:]):
        n = int(lengths[order[start]])
        step = max(1, _MATRIX_CELLS // max(n, 1))
        for first in range(start, end, step) if n else ():
            at = order[first : min(first + step, end)]
            text = "".join([words[i] for i in at.tolist()])
            yield at, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, n)
