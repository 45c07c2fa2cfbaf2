"""Finding benchmark texts inside training documents with suffix arrays.

Each task sorts the suffixes of its share of the documents, word by word, and
every suffix of a benchmark item is looked up there by binary search.  That
gives all places where ten words in a row of an item occur, and how far each
match goes on.  Documents with such places can then be removed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.batches import column, read_table, with_text_columns, workspace
from roastline.llm.toxicity import words_of

WINDOW = 10
#: Most bytes of benchmark texts that tasks hold at once; a larger benchmark is searched part by part.
BLOCK_BYTES = 64 << 20


class BenchmarkWords:
    """Benchmark items as word numbers from 1, with a 0 after each item."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.ids = [i for i, _ in items]
        texts = [words_of(t.encode() if t else None) for _, t in items]
        self.words = {w: n for n, w in enumerate(dict.fromkeys(w for t in texts for w in t), 1)}
        lengths = np.array([len(t) for t in texts], np.int64)
        self.text = np.array([n for t in texts for n in [*map(self.words.__getitem__, t), 0]] + [0], np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        #: Words in a window of each item.
        self.window = np.minimum(lengths, window)
        windows = np.where(lengths > 0, lengths - self.window + 1, 0)
        item = np.repeat(np.arange(len(texts)), windows)
        suffix = np.repeat(starts - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
        size = len(self.words) + 1
        need = self.window[item]
        same = need
        for depth in range(int(need.max(initial=0))):
            word = np.where(depth < need, self.text[np.minimum(suffix + depth, len(self.text) - 1)], 0)
            same = np.unique(same * size + word, return_inverse=True)[1]
        #: Distinct windows: their number of words, and the first suffix that begins with each.
        first = np.unique(same, return_index=True)[1]
        self.need, self.suffix = need[first], suffix[first]
        #: The distinct items of window w are ``self.item[self.owners[w] : self.owners[w + 1]]``.
        owned = np.unique(same * max(len(texts), 1) + item)
        self.item = owned % max(len(texts), 1)
        self.owners = np.searchsorted(owned // max(len(texts), 1), np.arange(len(first) + 1))
        self.longest_item, self.full = int(lengths.max(initial=0)), window
        #: Suffixes with a full window, in the order of all their words.
        full = suffix[need == window]
        self.sorted = full[np.argsort(self._ranks()[full], kind="stable")]
        self.shortest = int(self.window[lengths > 0].min(initial=window))
        self.pairs = np.unique(self.text[:-1] * size + self.text[1:])

    def _ranks(self) -> np.ndarray:
        """The place of every suffix of the items in their order, found by doubling the number of words compared."""
        rank, step = np.unique(self.text, return_inverse=True)[1], 1
        while step <= self.longest_item:
            after = np.zeros_like(rank)
            after[:-step] = rank[step:] + 1
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
            step *= 2
        return rank

    def _runs(self, text: np.ndarray) -> np.ndarray:
        """Places from which on the text has at least the shortest window's number of words in pairs that items have."""
        size, n = len(self.words) + 1, len(text)
        linked = np.zeros(n, bool)
        both = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0))
        keys = text[both] * size + text[both + 1]
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        linked[both[self.pairs[at] == keys]] = True
        ends = np.where(linked, n, np.arange(n))
        ends = np.minimum.accumulate(ends[::-1])[::-1]
        return np.flatnonzero((text > 0) & (ends - np.arange(n) + 1 >= self.shortest))

    def _suffix_array(self, text: np.ndarray, places: np.ndarray) -> np.ndarray:
        """``places`` in the order of the suffixes that start there, compared by as many words as a window has."""
        depth = int(self.window.max(initial=1))
        order = places
        keys = [text[np.minimum(places + d, len(text) - 1)] for d in range(depth)]
        return order[np.lexsort(keys[::-1])]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of distinct windows in ``text``: their place and the number of the window."""
        places = self._suffix_array(text, self._runs(text))
        low, high = np.zeros(len(self.suffix), np.int64), np.full(len(self.suffix), len(places), np.int64)
        for depth in range(int(self.need.max(initial=0))):
            live = np.flatnonzero((self.need > depth) & (low < high))
            word = self.text[self.suffix[live] + depth]
            first = self._bound(text, places, low[live], high[live], depth, word)
            high[live] = self._bound(text, places, first, high[live], depth, word + 1)
            low[live] = first
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        return places[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())], window

    def match_lengths(self, text: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How many words from each of ``places`` on are the same in some item, for places where a full window occurs."""
        length = np.zeros(len(places), np.int64)
        low, high = np.zeros(len(places), np.int64), np.full(len(places), len(self.sorted), np.int64)
        live, depth = np.arange(len(places)), 0
        while len(live):
            word = text[np.minimum(places[live] + depth, len(text) - 1)]
            first = self._bound(self.text, self.sorted, low[live], high[live], depth, word)
            high[live] = self._bound(self.text, self.sorted, first, high[live], depth, word + 1)
            low[live] = first
            live = live[(word > 0) & (low[live] < high[live])]
            depth += 1
            length[live] = depth
        return length

    @staticmethod
    def _bound(text, places, low, high, depth, word) -> np.ndarray:
        """The first suffix in each range whose word at ``depth`` is not below ``word``, by binary search."""
        low, high = low.copy(), high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            below = text[np.minimum(places[middle] + depth, len(text) - 1)] < word[open_]
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        return low

    def find(self, texts: list[bytes | None]) -> list[tuple[int, list[dict], list[str], int]]:
        """For each document: its number of words, the stretches hit, the items found, and the longest match."""
        rows = [words_of(t) for t in texts]
        bounds = np.cumsum([0, *[len(r) + 1 for r in rows]])
        get = self.words.get
        text = np.array([n for r in rows for n in [*[get(w, 0) for w in r], 0]] or [0], np.int64)
        out = [(len(r), [], [], 0) for r in rows]
        items: list[set[int]] = [set() for _ in rows]
        if not len(self.suffix):
            return out
        at, window = self.search(text)
        doc = np.searchsorted(bounds, at, "right") - 1
        cover = np.zeros(len(text) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + self.need[window], -1)
        edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False, append=False)).reshape(-1, 2)
        for (a, b), d in zip(edges.tolist(), (np.searchsorted(bounds, edges[:, 0], "right") - 1).tolist()):
            out[d][1].append({"start": a - int(bounds[d]), "end": b - int(bounds[d])})
        found = np.unique(doc * len(self.need) + window)
        for d, w in zip((found // len(self.need)).tolist(), (found % len(self.need)).tolist()):
            items[d].update(self.item[self.owners[w] : self.owners[w + 1]].tolist())
        longest = np.zeros(len(rows), np.int64)
        np.maximum.at(longest, doc, self.need[window])
        full = self.need[window] == self.full
        np.maximum.at(longest, doc[full], self.match_lengths(text, at[full]))
        return [(n, spans, [self.ids[i] for i in sorted(held)], int(best)) for (n, spans, _, _), held, best in zip(out, items, longest)]


def _search(docs: DataFrame, items: DataFrame, text: str, keep: list[str], window: int) -> DataFrame:
    found = [(r[0] or "", r[1]) for r in items.collect()]
    shared = docs.sparkSession.sparkContext.broadcast(BenchmarkWords(found, window))

    def annotate(texts: pa.StringArray) -> list[pa.Array]:
        n_words, spans, ids, longest = zip(*shared.value.find(texts.cast(pa.binary()).to_pylist()))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(ids, pa.list_(pa.string())), pa.array(longest, pa.int64())]

    return with_text_columns(docs, text, "n_words long, hits array<struct<start: long, end: long>>, items array<string>, longest long", annotate, keep)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with what they share with ``benchmark`` (item_id, text).

    Added columns: ``n_words``; ``hits``, the stretches of words covered by
    windows of items, with the end exclusive; ``items``, the distinct ids found,
    as sorted strings; ``longest``, the words of the longest verbatim match.
    Words are runs of letters and digits without regard to the case of A to Z.
    Null texts have no words, and items without words match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / block_bytes))
    keep = list(docs.columns) if keep is None else keep
    if blocks == 1:
        return _search(docs, items, text, keep, window).withColumn("items", F.array_sort(F.array_distinct("items")))
    given = workspace(docs, "contamination").stage(docs.withColumn("contamination_row", F.monotonically_increasing_id()), "documents")
    parts = [
        _search(given, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b), text, ["contamination_row"], window)
        for b in range(blocks)
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = found.groupBy("contamination_row").agg(
        F.max("n_words").alias("n_words"),
        _merged(F.array_sort(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max("longest").alias("longest"),
    )
    kept = [c for c in keep if c.lower() not in {"n_words", "hits", "items", "longest"}]
    return given.select("contamination_row", *map(column, kept)).join(found, "contamination_row").drop("contamination_row")


def _merged(spans):
    """Sorted spans with those that overlap or touch made one."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] < span["start"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.aggregate(spans, F.filter(spans, lambda _: F.lit(False)), add)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no window of a benchmark item."""
    found = find_contamination(docs.select(F.struct(*map(column, docs.columns)).alias("kept"), column(text).alias("text")), benchmark, keep=["kept"])
    return found.where(F.size("hits") == 0).select("kept.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, word by word."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "longest",
    )
