"""Order-dependent operators that must not funnel a whole table through one task.

A plain ``lag`` or running sum over a window without a partition key sorts the
entire table in one task.  These operators instead work on range partitions,
which Spark draws from the data, and carry what is needed from one to the next
in a small table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_ranges(df: DataFrame, order: list[Column], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` in partitions of consecutive rows, each with its number in ``__part``.

    ``stage`` writes them, so that every later pass sees the same partitions.
    """
    return stage(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()))


def previous_in_order(df: DataFrame, order: str, columns: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds ``prev_<c>`` for each of ``columns``: the value on the row just before in ``order``.

    ``order`` must be a unique column, whatever gaps its values have.  The
    first row overall gets nulls.
    """
    parts = in_ranges(df, [F.col(order)], stage)
    inside = Window.partitionBy("__part").orderBy(order)
    with_lag = parts.withColumns(
        {"__first": F.row_number().over(inside) == 1} | {f"__lag_{c}": F.lag(F.col(c)).over(inside) for c in columns}
    )
    lasts = parts.groupBy("__part").agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("__last"))
    carried = lasts.select("__part", F.lag("__last").over(Window.orderBy("__part")).alias("__carried"))
    joined = with_lag.join(F.broadcast(carried), "__part")
    prev = {f"prev_{c}": F.when(F.col("__first"), F.col("__carried")[c]).otherwise(F.col(f"__lag_{c}")) for c in columns}
    return joined.withColumns(prev).drop("__part", "__first", "__carried", *[f"__lag_{c}" for c in columns])


def running_totals(
    df: DataFrame, order: list[Column], totals: dict[str, Column], stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Adds running sums over the whole table in ``order``, up to and including each row.

    ``totals`` names the sums and what they add up; a sum of ones numbers the
    rows.  ``order`` must tell all rows apart.  Range partitions hold
    consecutive rows: sums run inside each partition, and the partitions
    before it are added from a table with one row per partition.  ``stage``
    writes the partitioned rows (see :func:`in_ranges`).
    """
    parts = in_ranges(df, order, stage)
    inside = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("__part").agg(*[F.sum(value).alias(f"__{name}") for name, value in totals.items()])
    offsets = sums.select(
        "__part", *[F.coalesce(F.sum(f"__{name}").over(earlier), F.lit(0)).alias(f"__{name}") for name in totals]
    )
    joined = parts.join(F.broadcast(offsets), "__part")
    running = {name: F.sum(value).over(inside) + F.col(f"__{name}") for name, value in totals.items()}
    return joined.select("*", *[c.alias(name) for name, c in running.items()]).drop("__part", *[f"__{name}" for name in totals])
