"""Business constants of the roastery's sales analytics, gathered in one place.

Every operator takes its constants from a :class:`Settings` object so a job can
change the analysis window, the lookups or the broadcast limits without
touching operator code.  The defaults below are the values the dashboards and
the wholesale forecast have always used.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Analysis window of the sales fact and the customer series: start inclusive, end exclusive.
WINDOW_START = dt.datetime(2015, 1, 1)
WINDOW_END = dt.datetime(2017, 9, 1)

# Green-bean prices per pound used when the catalog and the origin mean give no cost.
FALLBACK_COSTS = {"Yemen": 6.81, "Zambia": 2.58, "Guatemala, Brazil ": 2.545}

# Origins recognised as the first word of an item name.
ORIGINS = [
    "Brazil", "Burundi", "Colombia", "Congo", "Ecuador", "Ethiopia", "Guatemala", "Haiti",
    "Kenya", "Madagascar", "Mexico", "Nepal", "Nicaragua", "Panama", "Rwanda", "Tanzania",
    "Thailand", "Uganda",
]

# First words of item names that stand for an origin under another spelling.
ORIGIN_ALIASES = {"Costa": "Costa Rica", "Mexican": "Mexico", "Ethiopian": "Ethiopia", "Nyampinga": "Rwanda"}

# Pounds per sold unit by the two-character size code of a SKU.  Code "25" is
# 2.5 lb or 2.5 oz depending on the item name, so it is decided separately.
SIZE_CODE_POUNDS = {
    "01": 2.5 / 16, "05": 5.0, "08": 8 / 16, "10": 10 / 16, "12": 12 / 16,
    "50": 5 / 16, "70": 7 / 16, "HB": 12 / 16, "WB": 12 / 16,
}
AMBIGUOUS_SIZE_CODE = "25"
AMBIGUOUS_SIZE_LB = 2.5
AMBIGUOUS_SIZE_OZ = 2.5 / 16

# Length of an ordinary SKU prefix (category + class + subclass).
PREFIX_LENGTH = 5

# Labels the consumer dashboard shows for the two consumer sources.
SOURCE_LABELS = {"DTC": "Online", "Retail": "In Store"}

CHANNELS = ["b2c", "b2b", "retail"]

# Characters stripped from catalog key parts (space, tab, newline, carriage return, form feed, vertical tab).
KEY_WHITESPACE = " \t\n\r\f\x0b"

# Target year of the forecasts.
FORECAST_YEAR = 2018


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the jobs; the defaults are the production values."""

    window_start: dt.datetime = WINDOW_START
    window_end: dt.datetime = WINDOW_END
    fallback_costs: dict = field(default_factory=lambda: dict(FALLBACK_COSTS))
    origins: list = field(default_factory=lambda: list(ORIGINS))
    origin_aliases: dict = field(default_factory=lambda: dict(ORIGIN_ALIASES))
    size_code_pounds: dict = field(default_factory=lambda: dict(SIZE_CODE_POUNDS))
    source_labels: dict = field(default_factory=lambda: dict(SOURCE_LABELS))
    forecast_year: int = FORECAST_YEAR
    # Spark datetime patterns accepted for sale times besides ISO text, e.g. ("M/d/yyyy",).
    timestamp_formats: tuple = ()
    # Fail instead of leaving the weight null when a SKU has an unknown size code.
    strict_size_codes: bool = False
    # Dimension tables up to this many bytes are broadcast to the fact scan;
    # larger ones go through a salted shuffle join.
    broadcast_byte_limit: int = 128 << 20
    # Number of salt values per SKU in the shuffle join, so one hot SKU is split
    # over this many tasks.
    join_salt_buckets: int = 32
    # SKU lines per block of the stored dimension; a refresh rewrites whole blocks.
    refresh_block_rows: int = 100_000
    # A join key with more rows than this is joined by broadcast instead of by shuffle.
    hot_key_rows: int = 1_000_000
    # Relative standard error of the approximate distinct counts.
    approx_distinct_rsd: float = 0.01
    # Accuracy of approximate percentiles (rank error about 1 / accuracy of the group size).
    percentile_accuracy: int = 10_000


DEFAULT = Settings()
