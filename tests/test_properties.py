"""Generated inputs checked against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roastline.config import WINDOW_END, WINDOW_START
from roastline.functions import extract_size_code, parse_timestamp
from roastline.functions.timestamps import text_in_window

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?")


def python_parse(text):
    if text is None or not ISO.fullmatch(text):
        return None
    date, _, rest = text.replace("T", " ").partition(" ")
    try:
        day = dt.date.fromisoformat(date)
    except ValueError:
        return None
    if not rest:
        return dt.datetime.combine(day, dt.time())
    clock, _, fraction = rest.partition(".")
    h, m, s = (int(x) for x in clock.split(":"))
    micros = int((fraction + "000000")[:6]) if fraction else 0
    return dt.datetime(day.year, day.month, day.day, h, m, s, micros)


digits = st.text(alphabet="0123456789", min_size=1, max_size=2)
sale_times = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d}"
        + ("" if sep is None else f"{sep}{h:02d}:{mi:02d}:{s:02d}" + ("" if frac is None else f".{frac}")),
        st.integers(2013, 2019), st.integers(0, 13), st.integers(0, 32),
        st.sampled_from([None, " ", "T", "t"]), st.integers(0, 24), st.integers(0, 60), st.integers(0, 60),
        st.one_of(st.none(), st.text(alphabet="0123456789", min_size=1, max_size=7)),
    ),
    st.text(alphabet="0123456789-: T./", max_size=22),
    st.none(),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(sale_times, min_size=1, max_size=60))
def test_timestamp_parse_and_window(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(
        "v",
        parse_timestamp(F.col("v")).alias("ts"),
        F.coalesce(text_in_window(F.col("v"), WINDOW_START, WINDOW_END), F.lit(False)).alias("inside"),
    ).collect()
    for r in rows:
        expect = python_parse(r["v"])
        assert r["ts"] == expect, r["v"]
        assert r["inside"] == (expect is not None and WINDOW_START <= expect < WINDOW_END), r["v"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ABC.-0125WH", max_size=16), min_size=1, max_size=60))
def test_size_code_is_the_slice_before_the_last_two(spark, skus):
    df = spark.createDataFrame([(s,) for s in skus], "v string")
    got = [r["c"] for r in df.select(extract_size_code(F.col("v")).alias("c")).collect()]
    assert got == [s.replace(".", "")[-4:-2] for s in skus]
