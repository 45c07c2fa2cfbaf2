"""Sales channels.

* ``b2c``: consumer sales, source exactly ``DTC`` or ``Retail``;
* ``b2b``: wholesale to outside accounts, source ``Wholesale`` and an account
  type other than ``Internal`` (a missing account type counts as outside);
* ``retail``: wholesale to the roaster's own cafes, source ``Wholesale`` and
  account type ``Internal``.

Matching is exact, so ``wholesale`` or ``Wholesale `` belong to no channel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roastline.functions.lookup import map_lookup


def channel_of(source: Column, unit_type: Column) -> Column:
    """Channel name of a sale, or null when it fits none."""
    internal = unit_type.eqNullSafe("Internal")
    return (
        F.when(source.isin("DTC", "Retail"), F.lit("b2c"))
        .when((source == "Wholesale") & ~internal, F.lit("b2b"))
        .when((source == "Wholesale") & internal, F.lit("retail"))
    )


def in_channel(channel: str, source: Column, unit_type: Column) -> Column:
    """True for sales of ``channel``, as plain comparisons a Parquet scan can use to skip data."""
    internal = unit_type.eqNullSafe("Internal")
    if channel == "b2c":
        return source.isin("DTC", "Retail")
    if channel == "b2b":
        return (source == "Wholesale") & ~internal
    if channel == "retail":
        return (source == "Wholesale") & internal
    raise ValueError(f"unknown channel {channel!r}; expected b2c, b2b or retail")


def relabel_source(source: Column, labels: dict) -> Column:
    """Dashboard label of a consumer source (``DTC`` -> ``Online``); null for others."""
    return map_lookup(labels, source)
