"""Business rules and operators on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from golden import DETAIL, HEADER, OBSERVED, write_tables
from roastline.config import Settings
from roastline.functions import channel_of, extract_size_code, parse_currency, parse_timestamp, strip_key
from roastline.operators import regression, windows
from roastline.plans import jobs
from roastline.plans.model import SalesModel
from roastline.sources.storage import write_table


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_parse_timestamp(spark):
    cases = {
        "2016-01-02": dt.datetime(2016, 1, 2),
        "2016-01-02 03:04:05": dt.datetime(2016, 1, 2, 3, 4, 5),
        "2016-01-02T03:04:05": dt.datetime(2016, 1, 2, 3, 4, 5),
        "2016-01-02 03:04:05.123456": dt.datetime(2016, 1, 2, 3, 4, 5, 123456),
        "2016-01-02T03:04:05.5": dt.datetime(2016, 1, 2, 3, 4, 5, 500000),
        "2016-13-45 10:00:00": None,
        "0000-00-00 00:00:00": None,
        "2015-02-29": None,
        "2016-02-29 24:00:00": None,
        " 2016-01-02": None,
        "2016-01-02 ": None,
        "2016-01-02 03:04:05.1234567": None,
        "12/31/2016": None,
        "not recorded": None,
        "#VALUE!": None,
        "": None,
        "2016-1-2": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("v", parse_timestamp(F.col("v")).alias("t")).collect()
    assert {r["v"]: r["t"] for r in rows} == cases


def test_parse_currency_and_strip(spark):
    cases = {"$4.00": 4.0, "4.25": 4.25, " $3.10 ": 3.1, "$6": 6.0, "TBD": None, "": None, None: None, "\t$2\t": 2.0}
    rows = one_column(spark, list(cases)).select("v", parse_currency(F.col("v")).alias("c")).collect()
    assert {r["v"]: r["c"] for r in rows} == cases
    stripped = one_column(spark, ["\tC ", " B", "x"]).select(strip_key(F.col("v")).alias("s")).collect()
    assert [r["s"] for r in stripped] == ["C", "B", "x"]


def test_size_code_matches_slicing(spark):
    skus = ["CBKEN.00001.12.WB", "CBKEN-0001-70-WB", "ABC", "AB", "A", "", "C.B.", "CBX.25.GR", "x.y.z.w.v"]
    rows = one_column(spark, skus).select("v", extract_size_code(F.col("v")).alias("c")).collect()
    assert {r["v"]: r["c"] for r in rows} == {s: s.replace(".", "")[-4:-2] for s in skus}


def test_channels_are_exact_and_disjoint(spark):
    pairs = [
        ("DTC", None, "b2c"), ("Retail", "Internal", "b2c"), ("Wholesale", None, "b2b"),
        ("Wholesale", "Cafe", "b2b"), ("Wholesale", "Internal", "retail"), ("Wholesale", "internal", "b2b"),
        ("wholesale", "Cafe", None), ("Wholesale ", "Internal", None), (None, None, None), ("Marketplace", None, None),
    ]
    df = spark.createDataFrame([(s, u) for s, u, _ in pairs], "s string, u string")
    got = [r["c"] for r in df.select(channel_of(F.col("s"), F.col("u")).alias("c")).collect()]
    assert got == [c for _, _, c in pairs]


def test_overlapping_long_keys_last_header_line_wins(spark, tmp_path):
    header = HEADER + [(7, "C", "B", "XYZP", "short key"), (8, "C", "B", "XYZP4", "long key")]
    detail = DETAIL + [(6, "XYZP", "Kenya", "Light", None, None, "$3"), (7, "XYZP4", "Peru", "Dark", None, None, "$5")]
    observed = OBSERVED + [("CBXYZP4.01.WB", "Kenya", 8), ("CBXYZP9.01.WB", "Kenya", 9)]
    folder = write_tables(spark, str(tmp_path / "a"), {"sku_header": header, "sku_detail": detail, "observed_skus": observed})
    got = {r["sku"]: r["sku_index"] for r in jobs.resolve_sku_prefix(spark, folder).collect()}
    assert got["CBXYZP4.01.WB"] == "CBXYZP4" and got["CBXYZP9.01.WB"] == "CBXYZP"
    swapped = HEADER + [(7, "C", "B", "XYZP4", "long key"), (8, "C", "B", "XYZP", "short key")]
    folder = write_tables(spark, str(tmp_path / "b"), {"sku_header": swapped, "sku_detail": detail, "observed_skus": observed})
    got = {r["sku"]: r for r in jobs.resolve_sku_prefix(spark, folder).collect()}
    assert got["CBXYZP4.01.WB"]["sku_index"] == "CBXYZP"  # the later header line wins, though shorter
    assert got["CBXYZP4.01.WB"]["sku_index_length"] == 6
    assert got["CBXXX.12.WB"]["sku_index_length"] == 5 and got["CBXXX.12.WB"]["documented"] is False


def test_undocumented_origin_matching_is_exact(spark, tmp_path):
    observed = [
        ("CBAAA.1.12.WB", "kenya lot", 1), ("CBBBB.1.12.WB", "Kenya, AA", 2), ("CBCCC.1.12.WB", " Kenya", 3),
        ("CBDDD.1.12.WB", "Nyampinga", 4), ("CBEEE.1.12.WB", "Perú lot", 5), ("CBFFF.1.12.WB", "Mexican lot", 6),
    ]
    folder = write_tables(spark, str(tmp_path), {"observed_skus": observed})
    got = {r["sku_index"]: r["origin"] for r in jobs.undocumented_sku_inference(spark, folder).collect()}
    assert got == {"CBAAA": "Unknown", "CBBBB": "Unknown", "CBCCC": "Unknown", "CBDDD": "Rwanda",
                   "CBEEE": "Unknown", "CBFFF": "Mexico"}


def test_repeated_observed_sku_fans_out(spark, tmp_path):
    observed = OBSERVED + [("CBKEN.12.WB", "Kenya AA 12oz again", 8)]
    folder = write_tables(spark, str(tmp_path), {"observed_skus": observed})
    row = jobs.join_coverage(spark, folder).collect()[0]
    assert (row["input_rows"], row["matched_rows"]) == (6, 7)
    assert row["matched_pct"] > 100


def test_empty_sales_give_null_rate(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"transaction_lines": []})
    row = jobs.join_coverage(spark, folder).collect()[0]
    assert (row["input_rows"], row["matched_rows"], row["matched_pct"]) == (0, 0, None)
    assert jobs.monthly_b2b_lbs(spark, folder).count() == 0
    counts = {r["channel"]: r["n"] for r in jobs.channel_row_counts(spark, folder).collect()}
    assert counts == {"b2c": 0, "b2b": 0, "retail": 0}


def test_salted_join_equals_broadcast_join(spark):
    from folders import data_folder

    folder = data_folder("sf0.001")
    broadcast = SalesModel(spark, folder, Settings(), job="test").fact
    salted = SalesModel(spark, folder, Settings(broadcast_byte_limit=0, join_salt_buckets=4), job="test").fact
    assert "__salt" in salted._jdf.queryExecution().analyzed().toString()
    assert "__salt" not in broadcast._jdf.queryExecution().analyzed().toString()
    assert sorted(map(tuple, broadcast.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)


def test_results_do_not_depend_on_partitioning(spark):
    from folders import data_folder
    from roastline.operators import rollups
    from roastline.sources import tables

    folder = data_folder("sf0.001")
    lines = tables.read_transactions(spark, folder)
    plain = rollups.monthly_rollup(SalesModel(spark, folder, job="test").fact, "b2b").collect()
    shuffled = SalesModel(spark, folder, job="test", transaction_lines=lines.repartition(7, F.rand(3))).fact
    again = rollups.monthly_rollup(shuffled, "b2b").collect()
    def key(r):
        return tuple(r[:6])

    a, b = sorted(plain, key=key), sorted(again, key=key)
    assert [key(r) for r in a] == [key(r) for r in b]
    for x, y in zip(a, b):
        assert x["sales"] == pytest.approx(y["sales"]) and x["unit_price"] == pytest.approx(y["unit_price"])


def brute_fit(x, y):
    pairs = [(a, b) for a, b in zip(x, y) if a is not None and b is not None]
    n = len(pairs)
    if n < 2:
        return n, None, None, None, None
    xs, ys = np.array([p[0] for p in pairs], float), np.array([p[1] for p in pairs], float)
    if xs.min() == xs.max():
        slope = 0.0
    else:
        slope = ((xs - xs.mean()) * (ys - ys.mean())).sum() / ((xs - xs.mean()) ** 2).sum()
    intercept = ys.mean() - slope * xs.mean()
    ss_res = ((ys - intercept - slope * xs) ** 2).sum()
    ss_tot = ((ys - ys.mean()) ** 2).sum()
    r2 = (1.0 if ss_res == 0 else 0.0) if ys.min() == ys.max() else 1 - ss_res / ss_tot
    return n, slope, intercept, ss_res / n, r2


def test_fit_ols_against_brute_force(spark):
    rng = random.Random(7)
    groups = {
        "random": [(rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(40)],
        "const_x": [(2.0, rng.uniform(0, 1)) for _ in range(5)],
        "const_y": [(float(i), 3.0) for i in range(5)],
        "single": [(1.0, 2.0)],
        "with_nulls": [(1.0, None), (None, 2.0), (1.0, 1.0), (2.0, 3.0), (4.0, 2.5)],
    }
    rows = [(g, x, y) for g, pts in groups.items() for x, y in pts]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    fits = {r["g"]: r for r in regression.fit_ols(df, "x", "y", ["g"]).collect()}
    for g, pts in groups.items():
        n, slope, intercept, mse, r2 = brute_fit([p[0] for p in pts], [p[1] for p in pts])
        got = fits[g]
        assert got["n"] == n
        for a, b in [(got["slope"], slope), (got["intercept"], intercept), (got["mse"], mse), (got["r2"], r2)]:
            assert (a is None) == (b is None) and (b is None or a == pytest.approx(b, rel=1e-9, abs=1e-9)), g


def test_histogram_and_kde_against_brute_force(spark):
    values = [1.0, 2.0, 2.0, 3.5, 7.0, -1.0, None]
    df = one_column(spark, values, "double")
    hist = regression.residual_histogram(df, "v").orderBy("bin").collect()
    clean = [v for v in values if v is not None]
    lo, hi = min(clean), max(clean)
    w = (hi - lo) / 10
    counts = [0] * 10
    for v in clean:
        counts[min(int(math.floor((v - lo) / w)) + 1, 10) - 1] += 1
    assert [r["count"] for r in hist] == counts
    assert sum(r["density"] * w for r in hist) == pytest.approx(1.0)
    same = regression.residual_histogram(one_column(spark, [2.0, 2.0], "double"), "v").orderBy("bin").collect()
    assert sum(r["count"] for r in same) == 2 and same[0]["bin_low"] == pytest.approx(1.5)
    kde = {r["i"]: r for r in regression.residual_kde(df, "v").collect()}
    s = float(np.std(clean, ddof=1))
    h = s * len(clean) ** -0.2
    for i in (0, 37, 99):
        x = (lo - 3 * h) + i * (hi - lo + 6 * h) / 99
        expect = sum(math.exp(-(((x - r) / h) ** 2) / 2) for r in clean) / (len(clean) * h * math.sqrt(2 * math.pi))
        assert kde[i]["x"] == pytest.approx(x) and kde[i]["density"] == pytest.approx(expect)
    assert regression.residual_kde(one_column(spark, [1.0], "double"), "v").count() == 0


@pytest.mark.parametrize("widest", [200, 1 << 60])
def test_previous_in_order_matches_a_plain_lag(spark, tmp_path, widest):
    rng = random.Random(11)
    ids = rng.sample(range(1, widest), 60)
    rows = [(i, rng.choice([None, rng.randint(0, 50)])) for i in ids]
    df = spark.createDataFrame(rows, "log_id long, v long")
    got = {r["log_id"]: r["prev_v"] for r in windows.previous_in_order(df, "log_id", ["v"], lambda rows: write_table(rows, str(tmp_path / "rows"))).collect()}
    ordered = sorted(rows)
    expect = {ordered[0][0]: None} | {b[0]: a[1] for a, b in zip(ordered, ordered[1:])}
    assert got == expect


def test_no_python_in_batch_plans(spark):
    from folders import data_folder

    folder = data_folder("sf0.001")
    for name in ["sales_fact", "b2b_monthly_rollup", "transaction_quality_report", "b2b_forecast"]:
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_hot_key_join_matches_plain_join(spark):
    from roastline.operators.joins import hot_key_left_join

    rows = [(i, 1 if i % 3 == 0 else (None if i % 7 == 0 else i % 5)) for i in range(200)]
    large = spark.createDataFrame(rows, "id long, k long")
    per_key = large.where("k IS NOT NULL").groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    plain = large.join(per_key, "k", "left")
    for hot_rows, max_hot_keys in [(10, 100), (1000, 100), (10, 3)]:
        split = hot_key_left_join(large, per_key, "k", "n", hot_rows=hot_rows, max_hot_keys=max_hot_keys)
        got = split.select(*plain.columns).collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_text_window_filter_equals_parse_then_compare(spark):
    from roastline.config import WINDOW_END, WINDOW_START
    from roastline.functions import in_window
    from roastline.functions.timestamps import parsed_in_window, text_in_window

    texts = [
        "2014-12-31 23:59:59", "2014-12-31T23:59:59.999999", "2015-01-01", "2015-01-01 00:00:00",
        "2015-01-01T00:00:00.5", "2016-02-29", "2017-02-29", "2017-08-31T23:59:59", "2017-08-31 23:59:59.999999",
        "2017-09-01", "2017-09-01 00:00:00", "2017-09-01T00:00:01", "2016-13-45 10:00:00", " 2016-01-01",
        "2016-01-01 ", "2016-1-1", "12/31/2016", "", None, "2016-06-15 24:00:00", "2016-06-15T12:00:00.1234567",
    ]
    df = one_column(spark, texts)
    ts = parse_timestamp(F.col("v"))
    rows = df.select(
        "v",
        F.coalesce(in_window(ts, WINDOW_START, WINDOW_END), F.lit(False)).alias("expected"),
        F.coalesce(text_in_window(F.col("v"), WINDOW_START, WINDOW_END), F.lit(False)).alias("got"),
        ts.alias("ts"),
        parsed_in_window(F.col("v")).alias("parsed"),
    ).collect()
    for r in rows:
        assert r["got"] == r["expected"], r["v"]
        if r["got"]:
            assert r["parsed"] == r["ts"], r["v"]


def test_extra_timestamp_formats_are_opt_in(spark):
    from roastline.config import Settings
    from roastline.operators.transactions import dated_in_window

    rows = [(1, "12/31/2016"), (2, "2016-12-31"), (3, "1/5/2015"), (4, "13/45/2016"), (5, "1/5/2014")]
    df = spark.createDataFrame(rows, "line_id long, created_at string")
    plain = {r["line_id"] for r in dated_in_window(df).collect()}
    assert plain == {2}
    us = Settings(timestamp_formats=("M/d/yyyy",))
    got = {r["line_id"]: r["created_at"] for r in dated_in_window(df, us).collect()}
    assert got == {1: dt.datetime(2016, 12, 31), 2: dt.datetime(2016, 12, 31), 3: dt.datetime(2015, 1, 5)}


def test_strict_size_codes_fail_on_unknown_codes(spark):
    from roastline.functions import decode_unit_weight

    df = spark.createDataFrame([("12", "x"), ("99", "y")], "code string, name string")
    lenient = [r["w"] for r in df.select(decode_unit_weight(F.col("code"), F.col("name")).alias("w")).collect()]
    assert lenient == [0.75, None]
    strict = df.select(decode_unit_weight(F.col("code"), F.col("name"), strict=True).alias("w"))
    with pytest.raises(Exception, match="unknown size code: 99"):
        strict.collect()


def test_unknown_channel_name_is_rejected():
    from roastline.functions import in_channel

    with pytest.raises(ValueError):
        in_channel("wholesale", F.col("source"), F.col("unit_type"))
