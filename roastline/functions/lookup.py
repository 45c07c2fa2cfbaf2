"""Literal lookups as map expressions, folded to constants by Catalyst."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(mapping: dict, key: Column) -> Column:
    """Value of ``key`` in a literal map, or null when the key is absent or null."""
    if not mapping:
        return F.lit(None)
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.when(key.isNotNull(), F.try_element_at(literal, key))
