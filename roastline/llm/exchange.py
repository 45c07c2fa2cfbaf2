"""Asking about the keys of many texts without a row per key.

Documents are dealt to slices of a few megabytes.  A slice sends its distinct
keys in arrays, one per bucket of keys, the tasks of the buckets answer for all
slices, and each slice gets its answers back next to its texts.  The slices
are stored bucketed, so that only keys and answers are shuffled, never texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.batches import column, slices
from roastline.sources.storage import Workspace

SLICE_BYTES = 2 << 20
#: Text bytes per bucket of keys.
BUCKET_BYTES = 8 << 20
NO_ID = -(1 << 63)


def store_slices(docs: DataFrame, text: str, doc_id: str, space: Workspace, slice_bytes: int = SLICE_BYTES) -> tuple[DataFrame, int]:
    """``docs`` as a stored table (slice, doc_id, text), and the number of key buckets for its size.  Null texts become empty."""
    given = docs.select(column(doc_id).cast("long").alias("doc_id"), F.coalesce(column(text).cast("binary"), F.lit(b"")).alias("text"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in slices(batch, 1, slice_bytes):
                size = part.column(1).nbytes
                if filled and filled + size > 1.5 * slice_bytes:
                    place, filled = place + 1, 0
                filled += size
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), place)), *part.columns], ["slice", "doc_id", "text"])

    stored = store_bucketed(given.mapInArrow(number, "slice long, doc_id long, text binary"), space)
    size = stored.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return stored, size // BUCKET_BYTES + 1


def store_bucketed(rows: DataFrame, space: Workspace) -> DataFrame:
    """``rows`` stored in buckets by ``slice``, so that grouping by it needs no shuffle.

    Only a table can have buckets.  Its name leaves the catalog at once; the files stay in ``space``.
    """
    session = rows.sparkSession
    name = f"slices_{uuid.uuid4().hex}"
    parts = int(session.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(parts, "slice").option("compression", "zstd").option("path", space.path("slices")).saveAsTable(name)
    stored = session.table(name)
    session.sql(f"DROP TABLE {name}")
    return stored


def texts_of(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """The ids and texts of a slice in the order of the ids, the same each time; null ids come first, as ``NO_ID``."""
    table = table.set_column(table.schema.get_field_index("doc_id"), "doc_id", table["doc_id"].fill_null(NO_ID))
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return table["doc_id"].to_numpy(), table["text"].to_pylist()


def known(ids: np.ndarray) -> pa.Array:
    """``ids`` from ``texts_of`` as they were given, nulls included."""
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)


def split_keys(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """An order that puts keys of one bucket together, the buckets that have keys, and the places of each one's keys."""
    bucket = (keys >> np.uint64(8)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    return order, used.astype(np.int64), np.split(order, first[1:]) if len(used) else []


def each_bucket(asked: DataFrame, answer: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Let ``answer`` reply to all rows of a bucket at once."""
    return asked.groupBy("bucket").applyInArrow(answer, schema)


def with_answers(stored: DataFrame, answers: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Let ``finish`` work on each slice with its answers, whose slice is in the column ``asker``."""
    return stored.groupBy("slice").cogroup(answers.groupBy("asker")).applyInArrow(finish, schema)
