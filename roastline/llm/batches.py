"""Running a function over the texts of a table in slices of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roastline.sources.storage import Workspace
from roastline.sources.tables import table_path

SLICE_BYTES = 8 << 20


def column(name: str) -> Column:
    """The column called exactly ``name``, dots and back quotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A public tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batch: pa.RecordBatch, text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` so that the texts of a slice have about ``most`` bytes; one row is never cut."""
    sizes = batch.column(text).cast(pa.binary())
    lengths = np.diff(np.frombuffer(sizes.buffers()[1], np.int32)[sizes.offset : sizes.offset + len(sizes) + 1]) if len(sizes) else np.zeros(0)
    part = np.cumsum(lengths, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def with_text_columns(
    rows: DataFrame,
    text: str,
    fields: str,
    annotate: Callable[[pa.StringArray], Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``rows`` with the columns ``fields`` (a DDL string) that ``annotate`` computes from the texts.

    ``annotate`` gets the texts of a slice (nulls included) and returns one
    array per field.  ``keep`` names the input columns to return, by default
    all; an input column with the name of a new one is replaced by it.
    """
    added = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added}
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in taken]
    given = rows.select(F.struct(*map(column, kept)).alias("kept"), column(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, slice_bytes):
                yield pa.RecordBatch.from_arrays([part.column(0), *annotate(part.column(1))], names=["kept", *added.names])

    schema = StructType([StructField("kept", given.schema["kept"].dataType), *added])
    return given.mapInArrow(run, schema).select("kept.*", *map(column, added.names))


def smallest_hashes(hashed: DataFrame, label: str, most: int) -> DataFrame:
    """The ``most`` smallest distinct hashes of each label, from rows (label, hash).

    Hashes are spread evenly, so an estimate of their number tells below which
    value the smallest lie.  All others are dropped where they are read, and
    the rest is small however many rows a label has.
    """
    sizes = hashed.groupBy(label).agg(F.approx_count_distinct("hash").alias("size"))
    share = F.col("hash").cast("double") / 2.0**64 + 0.5
    near = hashed.join(F.broadcast(sizes), label).where(share * F.col("size") <= 1.5 * most + 20).select(label, "hash").distinct()
    order = Window.partitionBy(label).orderBy("hash")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).drop("rank")


def workspace(rows: DataFrame, job: str) -> Workspace:
    """A new folder for the intermediate tables of one run, in the shared checkpoint folder."""
    return Workspace(rows.sparkSession, f"llm/{job}")
