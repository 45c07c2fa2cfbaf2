"""Sale-time parsing and calendar helpers.

Times are exported as text.  Only ISO dates and date-times are trusted; every
other spelling (US dates, spreadsheet errors, zero dates, padded text) becomes
null rather than being guessed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally followed by a space or "T", HH:MM:SS (hours 00-23) and up to six fraction digits.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"


def parse_timestamp(col: Column, extra_formats: tuple[str, ...] = ()) -> Column:
    """Parse text into a wall-clock ``timestamp_ntz``; impossible dates and other forms give null.

    ``extra_formats`` are Spark datetime patterns (such as ``M/d/yyyy``)
    tried, in order, for text that is not ISO; they are read through the
    session time zone, which should be UTC for exact wall-clock values.
    """
    iso = F.when(col.rlike(ISO_TIMESTAMP), col.try_cast("timestamp_ntz"))
    if not extra_formats:
        return iso
    others = [F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz") for fmt in extra_formats]
    return F.coalesce(iso, *others)


def in_window(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """True inside ``[start, end)``, false outside, null for a null time."""
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def _date_text(value: dt.datetime, round_up: bool) -> str:
    day = value.date()
    if round_up and value != dt.datetime.combine(day, dt.time()):
        day += dt.timedelta(days=1)
    return day.isoformat()


def text_in_window(text: Column, start: dt.datetime, end: dt.datetime, extra_formats: tuple[str, ...] = ()) -> Column:
    """True for sale-time text that parses (see :func:`parse_timestamp`) and lies in ``[start, end)``.

    ISO text sorts like the time it names, so a comparison of the text with
    the window's dates comes first: it is cheap, holds for every parsable
    text in the window, and a Parquet scan can use it to skip row groups.
    The full parse check then runs once per remaining row.  With extra
    formats the text order no longer follows time, so the parsed value is
    compared instead.
    """
    if extra_formats:
        return in_window(parse_timestamp(text, extra_formats), start, end)
    ts = text.try_cast("timestamp_ntz")
    return (
        (text >= F.lit(_date_text(start, round_up=False)))
        & (text < F.lit(_date_text(end, round_up=True)))
        & text.rlike(ISO_TIMESTAMP)
        & in_window(ts, start, end)
    )


def parsed_in_window(text: Column, extra_formats: tuple[str, ...] = ()) -> Column:
    """The timestamp of text already accepted by :func:`text_in_window` (no second pattern check)."""
    if extra_formats:
        return parse_timestamp(text, extra_formats)
    return text.try_cast("timestamp_ntz")


def month_end(ts: Column) -> Column:
    """Last day of the calendar month of a timestamp."""
    return F.last_day(ts.cast("date"))
