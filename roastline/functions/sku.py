"""Decoding of SKU strings: size code, pounds per unit and four-packs.

A SKU reads ``PREFIX.SERIAL.SIZE.GRIND``.  With the dots removed, the fourth-
and third-last characters are the size code; the grind is never interpreted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roastline import config
from roastline.functions.lookup import map_lookup


def extract_size_code(sku: Column) -> Column:
    """The two characters before the last two, once every '.' is removed.

    For SKUs shorter than four characters this is whatever precedes the last
    two characters, possibly empty, as a negative slice would give.
    """
    return F.substring(F.replace(sku, F.lit("."), F.lit("")), -4, 2)


def resolve_lb_or_oz(item_name: Column) -> Column:
    """Pounds for the ambiguous ``25`` code: 2.5 lb when the name says 'lb', else 2.5 oz."""
    name = F.coalesce(item_name, F.lit("Unknown"))
    return F.when(name.contains("lb"), F.lit(config.AMBIGUOUS_SIZE_LB)).otherwise(
        F.lit(config.AMBIGUOUS_SIZE_OZ)
    )


def decode_unit_weight(size_code: Column, item_name: Column, pounds: dict | None = None, strict: bool = False) -> Column:
    """Pounds per unit from the size code; unknown codes give null, or fail the job when ``strict``."""
    table = config.SIZE_CODE_POUNDS if pounds is None else pounds
    weight = F.when(size_code == config.AMBIGUOUS_SIZE_CODE, resolve_lb_or_oz(item_name)).otherwise(
        map_lookup(table, size_code)
    )
    if strict:
        message = F.concat(F.lit("unknown size code: "), F.coalesce(size_code, F.lit("null")))
        weight = F.when(weight.isNull(), F.raise_error(message).cast("double")).otherwise(weight)
    return weight


def is_multipack(sku_index: Column) -> Column:
    """A catalog prefix longer than the ordinary five characters and ending in 4 is a four-pack."""
    return (F.char_length(sku_index) > config.PREFIX_LENGTH) & sku_index.endswith(F.lit("4"))


def apply_multipack(weight: Column, sku_index: Column) -> Column:
    """Multiply the unit weight by four for four-pack prefixes only."""
    return F.when(is_multipack(sku_index), weight * 4).otherwise(weight)
