"""Column expressions: the business rules applied row by row, all built-in Spark functions."""

from roastline.functions.lookup import map_lookup
from roastline.functions.text import first_word, parse_currency, strip_key
from roastline.functions.timestamps import in_window, month_end, parse_timestamp
from roastline.functions.sku import (
    apply_multipack,
    decode_unit_weight,
    extract_size_code,
    is_multipack,
    resolve_lb_or_oz,
)
from roastline.functions.channel import channel_of, in_channel, relabel_source

__all__ = [
    "apply_multipack",
    "channel_of",
    "in_channel",
    "decode_unit_weight",
    "extract_size_code",
    "first_word",
    "in_window",
    "is_multipack",
    "map_lookup",
    "month_end",
    "parse_currency",
    "parse_timestamp",
    "relabel_source",
    "resolve_lb_or_oz",
    "strip_key",
]
