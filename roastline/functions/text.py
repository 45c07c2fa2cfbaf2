"""Text clean-up rules for catalog keys, costs and item names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roastline.config import KEY_WHITESPACE

# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_key(col: Column) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` alone keeps tabs)."""
    return F.btrim(col, F.lit(KEY_WHITESPACE))


def parse_currency(col: Column) -> Column:
    """Read a cost such as ``$4.00`` or `` $3.10 `` as a double; anything else is null."""
    text = strip_key(F.replace(col, F.lit("$"), F.lit("")))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def first_word(col: Column) -> Column:
    """Text before the first space; all of it when there is none, empty when it starts with one."""
    return F.substring_index(col, " ", 1)
