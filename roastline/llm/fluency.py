"""Language-model scores of documents by stupid backoff over the corpus's own n-grams.

The corpus is counted into tables of n-grams from single words up to the
model's order, partitioned by the n-gram's hash.  Each document's n-grams are
looked up there, and the log scores are summed per document.  An n-gram that
the corpus holds only once tells nothing about the text it is in, so it backs
off to the one without its first word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.batches import column, read_table, slices, workspace
from roastline.llm.exchange import BUCKET_BYTES, store_bucketed, with_answers
from roastline.llm.pieces import numbered

ORDER = 3
BACKOFF = 0.4
SLICE_BYTES = 4 << 20
#: Bytes of an n-gram's hash that are sent.  A bucket has a few million keys at any size of the corpus, so they still tell them apart.
KEY_BYTES = 6
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_NO_QUESTIONS = pa.table({
    "asker": pa.array([], pa.int64()), "length": pa.array([], pa.int32()), "bucket": pa.array([], pa.int64()),
    "keys": pa.array([], pa.binary()), "counts": pa.array([], pa.list_(pa.int32())),
})


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct words of ``texts``, the place of every word among them, and the words per text.

    Words are separated by white space, without regard to the case of A to Z.
    """
    rows = [t.lower().split() for t in texts]
    distinct, places = numbered([w for row in rows for w in row])
    return np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct)), places, np.fromiter(map(len, rows), np.int64, len(rows))


def gram_hashes(words: np.ndarray, sizes: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per length from 1 to ``order``, the places of the words that end an n-gram of one text, and the n-grams' hashes."""
    before = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams, hashes = [], words
    for length in range(1, order + 1):
        at = np.flatnonzero(before >= length - 1)
        grams.append((at, hashes[at]))
        longer = np.zeros_like(words)
        longer[1:] = (hashes[:-1] * _NEXT ^ hashes[:-1] >> np.uint64(29)) * _NEXT + words[1:]
        hashes = longer
    return grams


def n_grams(texts: list[bytes], order: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """``gram_hashes`` of texts, and the words per text."""
    words, places, sizes = hashed_words(texts)
    return gram_hashes(words[places], sizes, order), sizes


class Slice:
    """The words of some documents, and what is known of how often the corpus has their n-grams."""

    def __init__(self, row: pa.Table, answers: pa.Table | None, order: int, buckets: int):
        flat = lambda name: row[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        self.ids, self.sizes, self.buckets = row["ids"].combine_chunks().flatten(), flat("sizes").astype(np.int64), buckets
        self.grams = gram_hashes(flat("words").view(np.uint64)[flat("places")], self.sizes, order)
        #: Per length, how often the n-gram that ends at each word occurs; 1 where it was not asked for.
        self.counts = np.ones((order, self.sizes.sum()), np.int64)
        if answers is not None:
            answers = answers.sort_by([("length", "ascending"), ("bucket", "ascending")])
            lengths = answers["length"].to_numpy()
            for length in np.unique(lengths).tolist():
                totals = np.concatenate([x.values.to_numpy() for x in answers["totals"].filter(pa.array(lengths == length))])
                at, hashes = self.asked(length)
                # Buckets hold consecutive keys, so their answers are in the order of the keys.
                self.counts[length - 1, at] = totals[np.unique(hashes, return_inverse=True)[1]]

    def asked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams whose number must be looked up: from three words on, only those of which both shorter ones occur again."""
        at, hashes = self.grams[length - 1]
        if length < 3:
            return at, hashes
        again = (self.counts[length - 2, at] > 1) & (self.counts[length - 2, at - 1] > 1)
        return at[again], hashes[again]

    def questions(self, number: int, lengths: range) -> pa.Table:
        """Per length and bucket, the keys of the n-grams to look up and how often this slice has them."""
        out: dict[str, list] = {"asker": [], "length": [], "bucket": [], "keys": [], "counts": []}
        for length in lengths:
            keys, counts = np.unique(self.asked(length)[1], return_counts=True)
            # The leading bits choose the bucket, and the others are sent.
            bucket = (keys >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
            edges = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1], append=~bucket[-1:])).tolist()
            packed = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
            for start, end in zip(edges, edges[1:]):
                for name, value in zip(out, (number, length, int(bucket[start]), packed[start:end].tobytes(), counts[start:end])):
                    out[name].append(value)
        types = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int32()))
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), types)})


def add_up(table: pa.Table) -> pa.Table:
    """The answer of one bucket: for each slice's keys, how often all slices together have them."""
    sizes = [len(k) // KEY_BYTES for k in table["keys"].to_pylist()]
    wide = np.zeros((sum(sizes), 8), np.uint8)
    wide[:, :KEY_BYTES] = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
    _, places = np.unique(wide.view(np.uint64).reshape(-1), return_inverse=True)
    own = table["counts"].combine_chunks().flatten().to_numpy()
    totals = np.bincount(places, own)[places].astype(np.int64) if len(own) else own.astype(np.int64)
    ends = np.cumsum([0, *sizes])
    words = [int(own[a:b].sum()) if length == 1 else 0 for a, b, length in zip(ends, ends[1:], table["length"].to_pylist())]
    answer = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(totals))
    return pa.table({"asker": table["asker"], "length": table["length"], "bucket": table["bucket"], "totals": answer, "own_words": pa.array(words, pa.int64())})


def score_fluency(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` and ``mean_score`` of each whole text.

    ``log_score`` is the sum over words of log(count of the n-gram / count of it
    without its last word), for the longest n-gram of up to ``order`` words that
    ends there and that the corpus has more than once; a single word's count is
    divided by that of all words.  Each word fewer than ``order`` multiplies the
    quotient by 0.4.  ``mean_score`` is that per word.  Null and empty texts have
    no words, a sum of 0 and a null mean.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    space = workspace(docs, "fluency")
    given = docs.select(column(doc_id).cast("long").alias("doc_id"), F.coalesce(column(text).cast("binary"), F.lit(b"")).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                words, places, sizes = hashed_words(part.column(1).to_pylist())
                lists = [part.column(0), pa.array(sizes, pa.int32()), pa.array(words.view(np.int64)), pa.array(places, pa.int32())]
                row = [pa.array([number]), pa.array([part.column(1).nbytes]), *[pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists]]
                yield pa.RecordBatch.from_arrays(row, ["slice", "bytes", "ids", "sizes", "words", "places"])
                number += 1

    stored = store_bucketed(given.mapInArrow(read, "slice long, bytes long, ids array<long>, sizes array<int>, words array<long>, places array<int>"), space)
    buckets = (stored.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES + 1

    def ask(row: pa.Table, answers: pa.Table | None, lengths: range) -> pa.Table:
        return Slice(row, answers, lengths[-1], buckets).questions(row["slice"][0].as_py(), lengths) if len(row) else _NO_QUESTIONS

    def longer(length: int):
        return lambda row, answers: ask(row, answers, range(length, length + 1))

    # Single words and pairs first; each longer n-gram is asked for once the shorter ones are known.
    question, answer = "asker long, length int, bucket long, keys binary, counts array<int>", "asker long, length int, bucket long, totals array<long>, own_words long"
    asked = stored.groupBy("slice").applyInArrow(lambda row: ask(row, None, range(1, min(order, 2) + 1)), question)
    counted = space.stage(asked.groupBy("length", "bucket").applyInArrow(add_up, answer), "counts-2")
    all_words = counted.agg(F.sum("own_words")).first()[0] or 1
    for length in range(3, order + 1):
        asked = with_answers(stored, counted, longer(length), question)
        counted = counted.union(space.stage(asked.groupBy("length", "bucket").applyInArrow(add_up, answer), f"counts-{length}"))

    def finish(row: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(row):
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "log_score": pa.array([], pa.float64()), "mean_score": pa.array([], pa.float64())})
        found = Slice(row, answers, order, buckets)
        counts, sizes = found.counts, found.sizes
        chances = BACKOFF ** (order - 1) * counts[0] / all_words
        for length in range(2, order + 1):
            at = found.grams[length - 1][0]
            own, shorter = counts[length - 1, at], counts[length - 2, at - 1]
            chances[at] = np.where(own > 1, BACKOFF ** (order - length) * own / shorter, chances[at])
        ends = np.cumsum(sizes)
        sums = np.diff(np.concatenate([[0.0], np.cumsum(np.log(chances))])[np.concatenate([[0], ends])])
        means = [s / n if n else None for s, n in zip(sums.tolist(), sizes.tolist())]
        return pa.table({"doc_id": found.ids, "n_words": sizes, "log_score": np.where(sizes > 0, sums, 0.0), "mean_score": pa.array(means, pa.float64())})

    return with_answers(stored, counted, finish, "doc_id long, n_words long, log_score double, mean_score double")


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under the model of all documents."""
    return score_fluency(read_table(spark, folder, "documents"))
