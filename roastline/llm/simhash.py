"""Near-duplicate documents by SimHash fingerprints and covering hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's shingles.  Documents are linked when few bits differ.  To find all links
without comparing all pairs, documents are grouped by what some bit masks keep
of their fingerprints.  The masks are built so that at least one of them hides
all differing bits of any pair within the distance, and so groups the pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm.batches import column, read_table, with_text_columns, workspace
from roastline.llm.components import connected_components
from roastline.operators.joins import hot_key_left_join

SHINGLE_WORDS = 3
DISTANCE = 3
HASH_SEED = 42
#: Most fingerprints that are compared with each other at once; larger groups are dealt out in pairs of blocks.
BLOCK = 2048
#: Groups with more fingerprints than this get their size by broadcast.
HOT_GROUP = 100_000
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the hashes of a text's shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*[words[i:] for i in range(shingle_words)])))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK):
        part = hashes[start : start + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def covering_masks(distance: int = DISTANCE) -> list[int]:
    """Masks of which at least one hides all differing bits of any two values at most ``distance`` apart.

    Position i has the vector i mod (2^(distance+1) - 1) + 1.  The mask of v keeps
    the positions whose vector has an odd number of ones in common with v.  The
    vectors of ``distance`` positions span too little to leave no v without odd
    overlap, and that v's mask hides them all.
    """
    top = 1 << (distance + 1)
    vectors = [i % (top - 1) + 1 for i in range(64)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, top)]


def nearby_links(values: np.ndarray, distance: int) -> np.ndarray:
    """Pairs of places that connect all values at most ``distance`` bits apart, at most one fewer than values."""
    group = np.arange(len(values))
    links = []
    for i in range(len(values) - 1):
        near = np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= distance) + i + 1
        near = near[group[near] != group[i]]
        while len(near):
            links.append((i, int(near[0])))
            group[group == group[near[0]]] = group[i]
            near = near[group[near] != group[i]]
    return np.array(links, np.int64).reshape(-1, 2)


def link_fingerprints(distinct: DataFrame, distance: int = DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between the ids of ``distinct`` (id, bits) that connect all bits at most ``distance`` apart.

    Each table of the covering is a grouping by the masked bits.  A group with
    more than ``block`` rows is cut into blocks, and each pair of blocks is
    compared in a task of its own, so no group is skipped or held whole.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(distance)])
    tables = distinct.select("id", "bits", F.posexplode(masks).alias("table", "mask"))
    kept = F.struct("table", F.col("bits").bitwiseAND(F.col("mask")).alias("kept"))
    key = tables.select("id", "bits", kept.alias("key"))
    # Only groups of more than a block need their size; few are, and rows of the largest never meet for it.
    large = key.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > block)
    sized = hot_key_left_join(key, workspace(distinct, "simhash").stage(large, "large-groups"), "key", "n", hot_rows=HOT_GROUP)
    blocks = F.coalesce(F.ceil(F.col("n") / block), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = sized.select("id", "bits", "key.*", own.alias("own"), other.alias("other")).select(
        "id", "bits", "table", "kept", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    names = ["table", "kept", "low", "high"]
    sorted_ = dealt.repartition(*names).sortWithinPartitions(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, names):
            bits = group.column("bits").to_numpy().view(np.uint64)
            pairs = nearby_links(bits, distance)
            if len(pairs):
                ids = group.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])

    return sorted_.mapInArrow(run, "a long, b long")


def groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """The runs of equal values in the columns ``names`` of sorted batches, runs of one row left out."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])]).combine_chunks()
        same = np.ones(max(len(table) - 1, 0), bool)
        for name in names:
            values = table.column(name).to_numpy()
            same &= values[1:] == values[:-1]
        edges = np.concatenate([[0], np.flatnonzero(~same) + 1])
        sizes = np.diff(edges)
        for i in np.flatnonzero(sizes > 1):
            yield table.slice(edges[i], sizes[i])
        rest = table.slice(edges[-1])
    if rest is not None and len(rest) > 1:
        yield rest


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    A component holds all documents that a chain of fingerprints, each at most
    ``distance`` bits from the next, connects; its id is the smallest
    ``doc_id`` in it.  Words are separated by white space, without regard to
    the case of A to Z.  Null and empty texts have the fingerprint 0 and are
    linked like any other.  A row without an id belongs to the component of
    the rows with its own fingerprint, and links no others.
    """
    space = workspace(docs, "simhash")

    def annotate(texts: pa.StringArray) -> list[pa.Array]:
        values = [fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return [pa.array(np.array(values, np.uint64).view(np.int64))]

    given = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).alias("text"))
    prints = space.stage(with_text_columns(given, "text", "bits long", annotate, ["doc_id"]), "fingerprints")
    distinct = space.stage(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct")
    linked = connected_components(link_fingerprints(distinct.where("id IS NOT NULL"), distance), space)
    classes = space.stage(
        distinct.join(linked, distinct["id"] == linked["node"], "left").select("bits", F.coalesce("component", "id").alias("component_id")), "classes"
    )
    return prints.join(classes, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
