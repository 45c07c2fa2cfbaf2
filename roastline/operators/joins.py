"""Joining the large sales table to dimension tables.

Sales are heavily skewed: one house-blend SKU can carry a large share of all
lines.  A plain shuffle join would send that SKU to one task.  The dimension
side is therefore broadcast when its measured size is under a limit; beyond
the limit every key is split over several salt values, so that no task gets
all lines of one SKU.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roastline.config import DEFAULT, Settings

SALT = "__salt"


def table_bytes(df: DataFrame) -> int:
    """Size of ``df`` in memory: its text, and eight bytes for every field."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    row = F.lit(8 * len(df.columns)).cast("bigint")
    for name in texts:
        row = row + F.coalesce(F.octet_length(name), F.lit(0))
    return df.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]


def checked_broadcast_join(
    large: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    small_bytes: int,
    spread: list[Column],
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Join ``large`` to ``small`` on ``keys``, broadcasting ``small`` only when it is small.

    ``small_bytes`` is the size of ``small`` from :func:`table_bytes`.  When it
    exceeds the broadcast limit, each row of ``large`` gets a salt drawn from
    ``spread`` (columns that vary between rows with the same key), and the
    rows of ``small`` are repeated once per salt value.  ``spread`` must be
    columns of the data, so that a repeated task deals its rows out alike.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if small_bytes <= settings.broadcast_byte_limit:
        return large.join(F.broadcast(small), keys, how)
    buckets = settings.join_salt_buckets
    salted_large = large.withColumn(SALT, F.pmod(F.xxhash64(*spread), F.lit(buckets)))
    salted_small = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>")))
    return salted_large.join(salted_small, [*keys, SALT], how).drop(SALT)


def hot_key_left_join(
    large: DataFrame,
    per_key: DataFrame,
    key: str,
    rows_col: str,
    *,
    hot_rows: int,
    max_hot_keys: int = 100_000,
) -> DataFrame:
    """Left-join ``large`` to ``per_key`` (one row per key, with its row count in ``large``).

    Keys holding more than ``hot_rows`` rows are joined by broadcast.  The
    threshold rises with the table, so that no more than ``max_hot_keys`` keys
    can ever exceed it.  All other keys go through an ordinary shuffle join,
    where each has a small share of the rows.  Rows with a null key match
    nothing and skip the join, so they never pile up in one task.
    """
    total = per_key.agg(F.coalesce(F.sum(rows_col), F.lit(0))).first()[0]
    threshold = max(hot_rows, total // max_hot_keys)
    hot = per_key.where(F.col(rows_col) > threshold)
    keys_only = hot.select(key)
    matched = large.where(F.col(key).isNotNull())
    without_key = large.where(F.col(key).isNull())
    extra = [c for c in per_key.columns if c != key]
    null_side = without_key.select("*", *[F.lit(None).cast(per_key.schema[c].dataType).alias(c) for c in extra])
    if total <= threshold:
        return matched.join(per_key, key, "left").unionByName(null_side)
    hot_side = matched.join(F.broadcast(hot), key)
    cold_side = matched.join(F.broadcast(keys_only), key, "left_anti").join(per_key.where(F.col(rows_col) <= threshold), key, "left")
    return hot_side.unionByName(cold_side).unionByName(null_side)
