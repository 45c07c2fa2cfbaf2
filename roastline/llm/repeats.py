"""Removing passages that already occur earlier in the corpus, byte by byte.

A window is a string of ``length`` bytes.  Windows that share their least
32-byte hash form runs, and only runs whose hash occurs more than once in the
corpus can hold repeated windows.  A run that occurs earlier as a whole, by a
cryptographic digest, is removed at once.  For the others, the suffixes that start in the runs of one
hash are sorted: prefix polynomial hashes and a binary search give the common
extension of two suffixes, so a comparison in the merge sort takes a logarithm
of steps.  Equal neighbours are then verified byte by byte, and of each string
only the earliest stays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.batches import read_table, workspace
from roastline.llm.exchange import each_bucket, known, split_keys, store_slices, texts_of, with_answers

LENGTH = 100
_GRAM = 32
_BASE = 0xD6E8FEB86659FD93
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
#: What a run is told: nothing of it is repeated, all of it is, or its suffixes must be sorted.
NEW, REPEATED, UNDECIDED = 0, 1, 2


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text, from which that of any substring follows."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, text: np.ndarray):
        n = len(text) + 1
        if len(self._powers) < n:
            for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(PrefixHashes, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[text] * self._powers[: n - 1], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes of the substrings from ``starts`` to before ``ends``."""
        hashes = (self.sums[ends] - self.sums[starts]) * self._inverses[: len(self.sums)][starts]
        return (hashes ^ hashes >> np.uint64(32)) * _MIX


def runs(texts: list[bytes], length: int = LENGTH) -> dict[str, np.ndarray]:
    """The runs of windows of ``texts``.

    For each: text number, first start, start after the last, hash of the gram,
    and whether the string holds the gram twice.
    """
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    names = ("text", "start", "end", "gram", "twice")
    if len(text) < length:
        kinds = (np.int64, np.int64, np.int64, np.uint64, bool)
        return {name: np.zeros(0, kind) for name, kind in zip(names, kinds)}
    hashes = PrefixHashes(text)
    n = len(text) - _GRAM + 1
    least = grams = hashes.of(slice(0, n), slice(_GRAM, None))
    width, step = length - _GRAM + 1, 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[: step - width], least[width - step :])
    number = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    valid = np.arange(len(least)) + length <= ends[number]
    changed = np.ones(len(least), bool)
    changed[1:] = (least[1:] != least[:-1]) | (number[1:] != number[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(changed)
    after = np.append(first[1:], len(least))
    kept = valid[first]
    first, after = first[kept], after[kept]
    own = number[first]
    begin = (ends - sizes)[own]
    views = np.lib.stride_tricks.sliding_window_view(grams, width)
    leftmost = first + (views[first] == least[first, None]).argmax(axis=1)
    rightmost = after + width - 2 - (views[after - 1, ::-1] == least[first, None]).argmax(axis=1)
    return dict(zip(names, (own, first - begin, after - begin, least[first], leftmost < rightmost)))


def digests(texts: list[bytes], found: dict[str, np.ndarray], length: int) -> np.ndarray:
    """Two 64-bit halves of a digest of each run's string: unlike the hashes, patterned texts can't make unequal ones agree."""
    strings = zip(found["text"].tolist(), found["start"].tolist(), found["end"].tolist())
    halves = b"".join([hashlib.blake2b(texts[t][a : b + length - 1], digest_size=16).digest() for t, a, b in strings])
    return np.frombuffer(halves, np.int64).reshape(-1, 2)


def decide(gram: np.ndarray, whole: np.ndarray, rest: np.ndarray, doc: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """For runs in the order of documents and places: whether each is new, repeated or undecided."""
    order = np.lexsort((np.arange(len(gram)), doc, rest, whole, gram))
    gram, whole, rest, twice = gram[order], whole[order], rest[order], twice[order]
    new_gram = np.ones(len(gram), bool)
    new_gram[1:] = gram[1:] != gram[:-1]
    earliest = new_gram.copy()
    earliest[1:] |= (whole[1:] != whole[:-1]) | (rest[1:] != rest[:-1])
    group = np.cumsum(new_gram) - 1
    several = np.bincount(group, earliest)[group] > 1 if len(gram) else new_gram
    codes = np.empty(len(gram), np.int8)
    codes[order] = np.where(~earliest, REPEATED, np.where(several | twice, UNDECIDED, NEW))
    return codes


def common_extension(hashes: PrefixHashes, text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, up to ``length``, the suffixes at ``a`` and ``b`` share.

    The whole length is tried first, and equal hashes are verified byte by byte.
    Where they differ, a binary search over prefix hashes finds the place.
    """
    shared = np.full(len(a), length, np.int64)
    same = hashes.of(a, a + length) == hashes.of(b, b + length)
    equal = np.flatnonzero(same)
    words = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))
    verified = np.ones(len(equal), bool)
    for i in [*range(0, length - 8, 8), length - 8]:
        verified &= words[a[equal] + i] == words[b[equal] + i]
    for i in equal[~verified]:
        shared[i] = (text[a[i] : a[i] + length] != text[b[i] : b[i] + length]).argmax()
    live = np.flatnonzero(~same)
    a, b = a[live], b[live]
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length - 1, np.int64)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    # A common prefix found by hashes is verified too: its bytes agree, and the next one differs.
    verified = text[a + low] != text[b + low]
    for i in range(0, length - 8, 8):
        verified &= (i + 8 > low) | (words[a + i] == words[b + i])
    long = np.flatnonzero(low >= 8)
    verified[long] &= words[(a + low)[long] - 8] == words[(b + low)[long] - 8]
    for i in range(7):
        verified &= (low <= i) | (low >= 8) | (text[a + i] == text[b + i])
    for i in np.flatnonzero(~verified):
        low[i] = (text[a[i] : a[i] + length] != text[b[i] : b[i] + length]).argmax()
    shared[live] = low
    return shared


def repeated_suffixes(text: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts``: whether an earlier one of its group begins with the same ``length`` bytes.

    A merge sort of all groups at once.  The place of a suffix in the run that
    its own is merged with is found by binary search.  A suffix that meets its
    equal in an earlier run is repeated and leaves the sort, so runs hold
    distinct strings and many copies of one string cost little.
    """
    hashes = PrefixHashes(text)
    found = np.zeros(len(starts), bool)
    sizes = np.bincount(group)
    order = np.argsort(group, kind="stable")
    size = sizes[group[order]]
    begin = (np.cumsum(sizes) - sizes)[group[order]]
    run = np.arange(len(order)) - begin
    width = 1
    while len(order := order[size > width]):
        begin, run, size = (values[size > width] for values in (begin, run, size))
        key = begin + run
        own, other = np.searchsorted(key, key), np.searchsorted(key, begin + (run ^ 1))
        low, high = other.copy(), np.searchsorted(key, begin + (run ^ 1), "right")
        later = run % 2 == 1
        live = np.flatnonzero(low < high)
        while len(live):
            middle = (low[live] + high[live]) // 2
            mine, theirs = starts[order[live]], starts[order[middle]]
            shared = common_extension(hashes, text, mine, theirs, length)
            equal = shared == length
            at = np.minimum(shared, length - 1)
            before = np.where(equal, later[live], text[theirs + at] < text[mine + at])
            found[order[live[equal & later[live]]]] = True
            low[live] = np.where(before, middle + 1, np.where(equal, middle, low[live]))
            high[live] = np.where(equal, low[live], np.where(before, high[live], middle))
            live = live[low[live] < high[live]]
        merged = np.empty_like(order)
        merged[np.minimum(own, other) + np.arange(len(order)) - own + low - other] = np.arange(len(order))
        merged = merged[~found[order[merged]]]
        order, begin, run, size = order[merged], begin[merged], run[merged] // 2, size[merged]
        width *= 2
    return found


def repeated_starts(texts: list[bytes], gram: np.ndarray, length: int) -> np.ndarray:
    """For the starts of all windows of ``texts``, given in the order of the corpus: whether the same string starts earlier."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    windows = sizes - length + 1
    base = np.cumsum(sizes) - sizes
    starts = np.repeat(base - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    # Windows whose first halves differ can't be equal; telling them apart by hash keeps the groups small.
    head = PrefixHashes(text).of(starts, starts + length // 2)
    _, group, sizes = np.unique((np.repeat(gram.view(np.uint64), windows) * _MIX ^ head) * _MIX, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(sizes[group] > 1)
    found = np.zeros(len(starts), bool)
    found[shared] = repeated_suffixes(text, starts[shared], group[shared], length)
    return found


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` and ``kept`` of every text as UTF-8 bytes.

    Removed is each byte that a string of ``length`` bytes covers which also
    starts earlier, in a document with a smaller id or further up in the same
    one.  ``removed`` has the stretches as (start, end), with the end exclusive,
    and ``kept`` the remaining bytes.  Strings never span documents, so texts
    shorter than ``length`` stay whole; null texts are empty.
    """
    space = workspace(docs, "repeats")
    stored, buckets = store_slices(docs, text, doc_id, space)

    def ask(table: pa.Table) -> pa.Table:
        ids, texts = texts_of(table)
        found = runs(texts, length)
        _, used, rows = split_keys(found["gram"], buckets)
        whole = digests(texts, found, length)
        of = lambda values, kind: pa.array([values[row] for row in rows], pa.list_(kind))
        return pa.table({
            "asker": pa.array([table["slice"][0].as_py()] * len(used), pa.int64()),
            "bucket": pa.array(used, pa.int32()),
            "gram": of(found["gram"].view(np.int64), pa.int64()),
            "whole": of(whole[:, 0], pa.int64()),
            "rest": of(whole[:, 1], pa.int64()),
            "doc": of(ids[found["text"]], pa.int64()),
            "twice": of(found["twice"], pa.bool_()),
        })

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("asker")
        flat = {name: table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("gram", "whole", "rest", "doc", "twice")}
        codes = decide(*flat.values()).tobytes()
        ends = np.cumsum([0, *map(len, table["gram"])]).tolist()
        return pa.table({"asker": table["asker"], "bucket": table["bucket"], "codes": pa.array([codes[a:b] for a, b in zip(ends, ends[1:])], pa.binary())})

    asked = stored.groupBy("slice").applyInArrow(ask, "asker long, bucket int, gram array<long>, whole array<long>, rest array<long>, doc array<long>, twice array<boolean>")
    codes = each_bucket(asked, answer, "asker long, bucket int, codes binary")

    def tell(table: pa.Table, answers: pa.Table) -> pa.Table:
        """The repeated runs of a slice as stretches of window starts, and the undecided ones with their strings."""
        ids, texts = texts_of(table)
        found = runs(texts, length)
        order, _, _ = split_keys(found["gram"], buckets)
        code = np.empty(len(order), np.int8)
        code[order] = np.frombuffer(b"".join(answers.sort_by("bucket")["codes"].to_pylist()), np.int8)
        row, start, end = found["text"], found["start"], found["end"]
        joined = np.zeros(len(code), bool)
        joined[1:] = (code[1:] == REPEATED) & (code[:-1] == REPEATED) & (row[1:] == row[:-1]) & (start[1:] == end[:-1])
        first = np.flatnonzero(~joined)
        end = end[np.append(first[1:], len(code)) - 1] if len(code) else end
        told = code[first] != NEW
        first, end = first[told], end[told]
        strings = [
            texts[t][a : b + length - 1] if open_ else None
            for t, a, b, open_ in zip(row[first].tolist(), start[first].tolist(), end.tolist(), (code[first] == UNDECIDED).tolist())
        ]
        return pa.table({
            "asker": pa.array(np.full(len(first), table["slice"][0].as_py() if len(table) else 0), pa.int64()),
            "row": row[first],
            "start": start[first],
            "end": end,
            "doc": ids[row[first]],
            "gram": found["gram"][first].view(np.int64),
            "string": pa.array(strings, pa.binary()),
        })

    told = space.stage(with_answers(stored, codes, tell, "asker long, row long, start long, end long, doc long, gram long, string binary"), "told")
    parts = F.pmod(F.xxhash64("gram"), F.lit(buckets)).cast("int")

    def resolve(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("doc", "asker", "row", "start")])
        strings = table["string"].to_pylist()
        windows = np.fromiter(map(len, strings), np.int64, len(strings)) - length + 1
        found = repeated_starts(strings, table["gram"].to_numpy(), length)
        string = np.repeat(np.arange(len(strings)), windows)
        place = np.arange(len(string)) - np.repeat(np.cumsum(windows) - windows, windows) + table["start"].to_numpy()[string]
        change = np.ones(len(string), bool)
        change[1:] = (string[1:] != string[:-1]) | (found[1:] != found[:-1])
        first = np.flatnonzero(change)
        last = np.append(first[1:], len(string)) - 1
        kept = found[first] if len(string) else first
        first, last = first[kept], last[kept]
        return pa.table({"asker": table["asker"].to_numpy()[string[first]], "row": table["row"].to_numpy()[string[first]], "start": place[first], "end": place[last] + 1})

    stretch = "asker long, row long, start long, end long"
    resolved = told.where("string IS NOT NULL").withColumn("bucket", parts).groupBy("bucket").applyInArrow(resolve, stretch)
    repeated = told.where("string IS NULL").select("asker", "row", "start", "end").union(resolved)

    def finish(table: pa.Table, repeated: pa.Table) -> pa.Table:
        ids, texts = texts_of(table)
        base = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        place = base[repeated["row"].to_numpy()]
        cover = np.zeros(base[-1] + 1, np.int64)
        np.add.at(cover, place + repeated["start"].to_numpy(), 1)
        np.add.at(cover, place + repeated["end"].to_numpy() + length - 1, -1)
        gone = np.cumsum(cover)[:-1] > 0
        removed, kept = [], []
        for text, a, b in zip(texts, base.tolist(), base[1:].tolist()):
            edges = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).reshape(-1, 2)
            removed.append([{"start": s, "end": e} for s, e in edges.tolist()])
            kept.append(np.frombuffer(text, np.uint8)[~gone[a:b]].tobytes() if len(edges) else text)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table({"doc_id": known(ids), "n_bytes": np.diff(base), "removed": pa.array(removed, pa.list_(span)), "kept": pa.array(kept, pa.binary())})

    return with_answers(stored, repeated, finish, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every document as repeated, and a digest of the rest."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
