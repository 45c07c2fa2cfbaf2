"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A text is the set of its shingles.  One hash function orders all shingles, and
the smallest hashes of a set are its sketch.  Inverted lists hold the sets that
retain the same neighbouring hashes; inside a list, the sketch of the union
of two sets estimates their similarity, and sets that may be similar form
groups.  Inside a group the whole sets are compared, so every link is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.batches import column, read_table, with_text_columns, workspace
from roastline.llm.components import connected_components
from roastline.llm.fluency import n_grams
from roastline.llm.simhash import groups

SHINGLE_WORDS = 5
SIMILARITY = 80
#: Hashes that a sketch retains, and how many rare ones, the smallest first, open lists.
SKETCH, LISTED = 64, 32
#: How far an estimate may fall below the similarity asked for, as a share of the sketch.  At 0.8, one pair in a million falls further.
_DOUBT = 0.3
#: A hash retained by more sets than this is common; sets that retain enough others are listed by those alone.
COMMON = 256
_MOST_COMMON = 1 << 20
_FEW, _ENOUGH = SKETCH * 3 // 8, SKETCH * 5 // 8
#: Hashes that one task compares with each other; groups with more are dealt out in pairs of blocks.
BLOCK_VALUES = 1 << 21
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """The hashes of each text's distinct shingles in ascending order.

    Words are separated by white space, without regard to the case of A to Z.
    A text with fewer words than a shingle has one shingle of all of them.
    """
    grams, sizes = n_grams(texts, shingle_words)
    ends = np.cumsum(sizes)
    at, hashes = grams[-1]
    edges = np.searchsorted(at, np.concatenate([[0], ends]))
    short = {int(ends[i]) - 1: i for i in np.flatnonzero((sizes > 0) & (sizes < shingle_words))}
    sets = [hashes[a:b] for a, b in zip(edges, edges[1:])]
    for length, (at, hashes) in enumerate(grams[:-1], 1):
        for place in np.flatnonzero(np.isin(at, list(short))):
            if sizes[i := short[int(at[place])]] == length:
                sets[i] = hashes[place : place + 1] + np.uint64(length)
    return [np.unique((s ^ s >> np.uint64(31)) * _MIX) for s in sets]


def sketch(values: np.ndarray) -> np.ndarray:
    """The smallest hashes of a set, to 32 bits."""
    return np.unique((values[:SKETCH] >> np.uint64(32)).astype(np.uint32))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One key for every ``length`` neighbouring hashes."""
    count = max(len(hashes) - length + 1, 0)
    keys = np.full(count, length, np.uint64)
    for i in range(length):
        keys = (keys ^ keys >> np.uint64(29) ^ hashes[i : i + count]) * _MIX
    return keys


def list_keys(sketched: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The lists that a set belongs to, each for a run of neighbouring hashes in its sketch.

    Similar sets differ in so few hashes that neighbours of one are neighbours
    of the other too.  Two rare hashes make a short list.  Common ones would
    make long lists of unlike sets, so a set that retains enough others goes
    without them, and one that doesn't is listed by longer runs.
    """
    rare = sketched[~np.isin(sketched, common, assume_unique=True)]
    chosen = [runs(rare[:LISTED], 2)] if len(rare) >= _FEW else []
    if len(rare) < _ENOUGH:
        # If u hashes of a union have at most a fifth not shared, those leave a run of this length in one piece.
        unions = (len(sketched), len(sketched) * 5 // 4)
        chosen += [runs(sketched, length) for length in sorted({4 if u > 15 else 3 if u > 5 else 2 for u in unions})]
    return np.unique(np.concatenate(chosen))


def maybe_similar(found: np.ndarray, starts: np.ndarray, sizes: np.ndarray, own: int, similarity: int) -> np.ndarray:
    """Which sketches belong to sets that may be similar to one with ``own`` retained hashes.

    ``found`` has the place in that one's sketch of each hash of the others, or -1.
    A shared hash counts when it is among the smallest of the union.
    """
    hit = found >= 0
    before = np.cumsum(hit)
    shared = np.add.reduceat(hit, starts, dtype=np.int64)
    earlier = before - 1 - np.repeat(before[starts] - hit[starts], sizes)
    place = np.arange(len(found)) - np.repeat(starts, sizes)
    counted = np.add.reduceat(hit & (place + found - earlier < SKETCH), starts, dtype=np.int64)
    return counted >= (similarity / 100 - _DOUBT) * np.minimum(sizes + own - shared, SKETCH)


def surely_similar(found: np.ndarray, starts: np.ndarray, sizes: np.ndarray, own: int, similarity: int) -> np.ndarray:
    """Which whole sets have at least ``similarity`` percent of the union in common with one of ``own`` hashes."""
    shared = np.add.reduceat(found >= 0, starts, dtype=np.int64)
    return 100 * shared >= similarity * (sizes + own - shared)


def similar_links(sets: list[np.ndarray], similarity: int, similar: Callable) -> np.ndarray:
    """Pairs of places that connect all sets which are ``similar``, at most one fewer than sets.

    Sets that are connected already are not compared again.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    begin = np.cumsum(sizes) - sizes
    values = np.unique(np.concatenate(sets), return_inverse=True)[1]
    place = np.full(len(values) + 1, -1, np.int64)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        # Sets whose sizes differ too much can't be similar; a sketch hides the size of its set.
        if similar is surely_similar:
            small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
            rest = rest[100 * small >= similarity * large]
        if not len(rest):
            continue
        own = values[begin[i] : begin[i] + sizes[i]]
        place[own] = np.arange(len(own))
        taken = sizes[rest]
        starts = np.cumsum(taken) - taken
        found = place[values[np.repeat(begin[rest] - starts, taken) + np.arange(taken.sum())]]
        place[own] = -1
        near = rest[similar(found, starts, taken, len(own), similarity)]
        while len(near):
            links.append((i, int(near[0])))
            group[group == group[near[0]]] = group[i]
            near = near[group[near] != group[i]]
    return np.array(links, np.int64).reshape(-1, 2)


def links_within(members: DataFrame, read: Callable[[pa.Table], list[np.ndarray]], similarity: int, similar: Callable, block_values: int) -> DataFrame:
    """Links (a, b) that connect the similar nodes of each group of ``members`` (part, node, total, data).

    ``total`` is the number of hashes in the group.  A group with more than
    ``block_values`` is cut into blocks, and each pair of blocks is compared in
    a task of its own, so no group is held whole.
    """
    blocks = F.ceil(F.col("total") / block_values).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = members.select("part", "node", "data", own.alias("own"), other.alias("other")).select(
        "part", "node", "data", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    names = ["part", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, names):
            pairs = similar_links(read(group), similarity, similar)
            nodes = group.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(nodes[pairs[:, 0]]), pa.array(nodes[pairs[:, 1]])], ["a", "b"])

    return dealt.repartition(*names).sortWithinPartitions(*names).mapInArrow(run, "a long, b long")


def common_hashes(sketches: DataFrame) -> np.ndarray:
    """Hashes that very many of ``sketches`` retain, at most about a million whatever the number of sketches."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32))], ["hash"])

    counted = sketches.select("sketch").mapInArrow(unpack, "hash int").groupBy("hash").agg(F.count("*").alias("n"))
    least = max(COMMON, sketches.count() * SKETCH // _MOST_COMMON)
    return np.sort(counted.where(F.col("n") > least).select("hash").toPandas()["hash"].to_numpy(np.int32).view(np.uint32))


def jaccard_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    similarity: int = SIMILARITY,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked when their sets of shingles have at least
    ``similarity`` percent of their union in common.  A component holds all
    documents that a chain of links connects; its id is the smallest ``doc_id``
    in it, and the document with that id is kept.  Null texts and texts without
    words have no shingles and are linked with nothing.  A row without an id
    belongs to the component of its set, and is kept only if nothing there has
    an id.  All rows that share a component's smallest id are kept.
    """
    if not 80 <= similarity <= 100:
        raise ValueError(f"similarity must be from 80 to 100 percent, not {similarity}: less similar sets may share no list")
    space = workspace(docs, "minhash")

    def annotate(texts: pa.StringArray) -> list[pa.Array]:
        sets = shingle_sets(texts.cast(pa.binary()).fill_null(b"").to_pylist(), shingle_words)
        digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array([sketch(s).tobytes() for s in sets], pa.binary())]

    given = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).cast("string").alias("text"))
    read = with_text_columns(given, "text", "n_shingles long, digest binary, sketch binary", annotate)
    rows = space.stage(read.withColumn("row", F.monotonically_increasing_id()), "documents")

    # Equal texts share one node: the row of one of them.
    nodes = space.stage(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("sketch").alias("sketch")), "nodes")
    common = docs.sparkSession.sparkContext.broadcast(common_hashes(nodes))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list_keys(np.frombuffer(s, np.uint32), common.value) for s in batch.column(1).to_pylist()]
            flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(flat.view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys]))], ["part", "node"])

    entries = nodes.select("node", "sketch").mapInArrow(enter, "part long, node long")
    lists = entries.groupBy("part").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(20)")).alias("members")).where("n > 1")
    # Of lists with the same members, one is enough.
    lists = lists.groupBy("n", "members").agg(F.min("part").alias("part")).select("part", (F.col("n") * SKETCH).alias("total"))
    listed = entries.join(lists, "part").join(nodes.select("node", F.col("sketch").alias("data")), "node")
    sketches = lambda table: [np.frombuffer(s, np.uint32) for s in table.column("data").to_pylist()]
    maybe = connected_components(links_within(listed, sketches, similarity, maybe_similar, block_values), workspace(docs, "minhash"))

    whole = rows.join(maybe, rows["row"] == maybe["node"]).select(F.col("component").alias("part"), "node", "n_shingles", F.col("text").alias("data"))
    whole = space.stage(whole, "candidates")
    whole = whole.join(whole.groupBy("part").agg(F.sum("n_shingles").alias("total")), "part")
    full_sets = lambda table: shingle_sets(table.column("data").cast(pa.binary()).to_pylist(), shingle_words)
    linked = connected_components(links_within(whole, full_sets, similarity, surely_similar, block_values), workspace(docs, "minhash"))

    classes = nodes.join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("class"))
    classed = space.stage(rows.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").drop("digest"), "classes")
    first = classed.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("first"))
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    found = classed.join(first, "class", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_jaccard_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under pairs of words."""
    return jaccard_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
