"""Reports on the hand-checked tables of ``golden.py``, with values worked out by hand, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest

from folders import data_folder
from golden import GB, OBSERVED, TRANSACTIONS, write_tables
from roastline.operators import rollups
from roastline.plans import jobs
from roastline.plans.model import SalesModel

JAN, MAR = dt.date(2015, 1, 31), dt.date(2015, 3, 31)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("reports")))


# Lines 1 to 5 reach the fact, with 3, 6, 5, 2 and -5 pounds.
EXPECTED = {
    "catalog_costs": [
        ("CBKEN", "Kenya", "$4.00", 4.0, "listed"), ("CBKEG", "Kenya", None, 5.0, "origin_mean"),
        ("CBKEP", "Kenya", "$6.00", 6.0, "listed"), ("CBHSE", GB, None, 2.545, "fallback"),
        ("CBHSEP4", GB, None, 2.545, "fallback"),
    ],
    "catalog_duplicate_keys": [("CBKEN", 2, 2, 1, 1, 1)],
    "sku_documentation_summary": [
        ("documented", 4, 4, 0, 1, 4 / 7), ("inferred_origin", 2, 1, 0, 0, 2 / 7), ("unknown_origin", 1, 1, 0, 0, 1 / 7),
    ],
    "unmatched_skus": [("NOSKU", 1, 1.0, False)],
    "green_cost_of_sales": [
        ("b2b", 2015, 1, 9.0, 9.0, 36.0, 0), ("b2b", 2015, 3, 5.0, None, None, 1),
        ("b2c", 2015, 1, 2.0, 2.0, 5.09, 0), ("retail", 2015, 1, -5.0, -5.0, -12.725, 0),
    ],
    "sku_sales_monthly": [
        ("CBKEN.12.WB", "b2b", 2015, 1, 2, 12.0, 9.0), ("CBCRI.25.WB", "b2b", 2015, 3, 1, 2.0, 5.0),
        ("CBHSEP4.08.WB", "b2c", 2015, 1, 1, 1.0, 2.0), ("CBHSE.05.WB", "retail", 2015, 1, 1, -1.0, -5.0),
    ],
    "undocumented_family_sales": [
        ("CBCRI", "Costa Rica", 2, 2, 1, 5.0, dt.datetime(2015, 3, 5), dt.datetime(2015, 3, 5)),
        ("CBXXX", "Unknown", 1, 1, 0, 0.0, None, None),
    ],
    "customer_log_quality_report": [
        ("total", 5), ("bad_date", 0), ("outside_window", 1), ("null_customer", 0),
        ("repeat_customer", 2), ("earlier_repeat", 1), ("late_row", 1),
    ],
    "b2b_seasonal_profile": [(m, 1, lbs, None, None, None) for m, lbs in [(1, 9.0), (2, 0.0), (3, 5.0)]],
    "channel_seasonal_profile": [
        (c, m, 1, lbs, None, None, None)
        for c, m, lbs in [("b2b", 1, 9.0), ("b2b", 2, 0.0), ("b2b", 3, 5.0), ("b2c", 1, 2.0), ("retail", 1, -5.0)]
    ],
    "origin_seasonal_profile": [
        (o, m, 1, lbs, None, None, None)
        for o, lbs_by_month in [("Kenya", (9.0, 0.0, 0.0)), ("Costa Rica", (0.0, 0.0, 5.0))]
        for m, lbs in enumerate(lbs_by_month, 1)
    ],
    "wholesale_account_ranking": [
        (10, 1, 8.0, 8 / 14, 8 / 14, 2, dt.datetime(2015, 1, 1), dt.datetime(2015, 3, 5)),
        (11, 2, 6.0, 6 / 14, 1.0, 1, dt.datetime(2015, 1, 20), dt.datetime(2015, 1, 20)),
    ],
    "customer_retention": [
        ("b2b", JAN, i, 2, buyers, buyers / 2, lbs)
        for i, (buyers, lbs) in enumerate([(2, 9.0), (0, 0.0), (1, 5.0)] + [(0, 0.0)] * 29)
    ],
    "rejected_lines": [(*TRANSACTIONS[i - 1], reason, None) for i, reason in
                       [(6, "zero_quantity"), (7, "outside_window"), (8, "bad_date"), (9, "unknown_sku")]],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_has_the_values_worked_out_by_hand(spark, folder, name):
    got = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=str)
    expected = sorted(EXPECTED[name], key=str)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a == pytest.approx(b) if all(isinstance(x, (int, float)) for x in b) else len(a) == len(b)
        for x, y in zip(a, b):
            assert x == (pytest.approx(y) if isinstance(y, float) else y), (a, b)


def test_affinity_counts_each_consumer_once(spark, tmp_path):
    bought = [(1, "CBKEN.12.WB"), (1, "CBHSE.05.WB"), (1, "CBKEN.12.WB"), (2, "CBKEN.12.WB"), (3, "CBCRI.25.WB"), (3, "CBKEN.12.WB")]
    lines = [(i, "2016-01-01", sku, 1.0, 9.0, 9.0, "DTC", None, who) for i, (who, sku) in enumerate(bought)]
    lines += [(9, "2016-01-01", "CBHSE.05.WB", -1.0, 9.0, -9.0, "DTC", None, 2), (10, "2016-01-01", "CBHSE.05.WB", 1.0, 9.0, 9.0, "DTC", None, None)]
    folder = write_tables(spark, str(tmp_path), {"transaction_lines": lines})
    got = sorted(map(tuple, jobs.coffee_affinity(spark, folder).collect()))
    assert got == [("CBCRI", "CBKEN", 1, 1, 3, 1.0), ("CBHSE", "CBKEN", 1, 1, 3, 1.0)]


def test_rejected_line_names_the_only_similar_sku(spark, tmp_path):
    skus = ["cbken 12\twb", "CB-HSE05WB", "CBVZZ12WB", "-. "]
    lines = [(i, "2016-01-01", sku, 1.0, 9.0, 9.0, "DTC", None, None) for i, sku in enumerate(skus)]
    observed = OBSERVED + [("CBVZZ.12.WB", "x", 8), ("CBVZZ12.WB", "x", 9)]
    folder = write_tables(spark, str(tmp_path), {"transaction_lines": lines, "observed_skus": observed})
    got = {r["sku"]: r["suggested_sku"] for r in jobs.rejected_lines(spark, folder).collect()}
    assert got == {"cbken 12\twb": "CBKEN.12.WB", "CB-HSE05WB": "CBHSE.05.WB", "CBVZZ12WB": None, "-. ": None}


def test_every_line_is_rejected_or_in_the_fact(spark):
    folder = data_folder("odd")
    rejected = jobs.rejected_lines(spark, folder).select("line_id").distinct()
    fact = SalesModel(spark, folder, job="test").fact.select("line_id").distinct()
    ids = spark.read.parquet(f"{folder}/transaction_lines.parquet").select("line_id").distinct()
    assert rejected.intersect(fact).count() == 0 and rejected.count() + fact.count() == ids.count()


def test_dashboard_changes_swap_with_their_inputs(spark):
    columns = "channel string, year int, month int, origin string, source string, blend string, roast_level string, type string, sales double, unit_price double"
    key = ("b2b", 2016, 1, "Kenya", None, "Single", "light")
    before = spark.createDataFrame([(*key, "A", 1.0, 2.0), (*key, "B", 5.0, 2.0), (*key, "C", 1.0, 1.0)], columns)
    after = spark.createDataFrame([(*key, "A", 1.0 + 1e-12, 2.0), (*key, "B", 6.0, 2.0), (*key, "D", 1.0, 1.0)], columns)

    def changes(a, b):
        return {tuple(r)[7:] for r in rollups.dashboard_changes(a, b).collect()}

    assert changes(before, after) == {
        ("B", "changed", 5.0, 6.0, 2.0, 2.0), ("C", "removed", 1.0, None, 1.0, None), ("D", "added", None, 1.0, None, 1.0),
    }
    assert changes(after, before) == {
        ("B", "changed", 6.0, 5.0, 2.0, 2.0), ("C", "added", None, 1.0, None, 1.0), ("D", "removed", 1.0, None, 1.0, None),
    }
    assert changes(before, before) == set()


def test_return_scores_beat_the_mean_and_ignore_later_sales(spark, tmp_path):
    folder = data_folder("sf0.01")
    rows = jobs.customer_return_scores(spark, folder).collect()
    rate = sum(r["returned"] for r in rows) / len(rows)
    error = sum((r["score"] - r["returned"]) ** 2 for r in rows) / len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert error <= 0.9 * rate * (1 - rate)
    past = str(tmp_path)
    for name in ("sku_header", "sku_detail", "observed_skus", "transaction_lines"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        (table.where("created_at < '2017-06-01'") if name == "transaction_lines" else table).write.parquet(f"{past}/{name}.parquet")
    again = {r["customer_id"]: r["score"] for r in jobs.customer_return_scores(spark, past).collect()}
    assert again == pytest.approx({r["customer_id"]: r["score"] for r in rows})


def test_outliers_compare_a_sku_with_its_siblings(spark, tmp_path):
    observed = [("CBKEN.1.12.WB", "Kenya", 1), ("CBKEN.2.12.WB", "Kenya", 2), ("CBKEN.3.05.WB", "Kenya", 3)]
    # The SKU that sells most has the wrong weight: 15 dollars for what is read as five pounds.
    lines = [(i, "2016-01-01", "CBKEN.3.05.WB", 1.0, 15.0, 15.0, "DTC", None, None) for i in range(20)]
    lines += [(30 + i, "2016-01-01", f"CBKEN.{i}.12.WB", 1.0, 15.0, 15.0, "DTC", None, None) for i in (1, 2)]
    folder = write_tables(spark, str(tmp_path), {"observed_skus": observed, "transaction_lines": lines})
    assert [r["sku"] for r in jobs.unit_weight_outliers(spark, folder).collect()] == ["CBKEN.3.05.WB"]


def test_published_files_are_where_the_caller_wants_them(spark, folder, tmp_path):
    fact = jobs.sales_fact(spark, folder, str(tmp_path / "fact"))
    assert sorted(map(str, spark.read.parquet(str(tmp_path / "fact" / "sales_fact")).collect())) == sorted(map(str, fact.collect()))
    assert spark.read.parquet(str(tmp_path / "fact" / "join_coverage")).first()["input_rows"] == 6
    jobs.channel_dashboards(spark, folder, str(tmp_path / "boards"))
    for channel in ("b2c", "b2b", "retail"):
        [file] = (tmp_path / "boards" / "web" / channel).glob("*.csv")
        heading = file.read_text(encoding="utf-8").splitlines()[0].split(",")
        assert heading == (rollups.B2C_KEYS if channel == "b2c" else rollups.ROLLUP_KEYS) + ["sales", "unit_price"]
    with pytest.raises(Exception, match="exists"):
        jobs.sales_fact(spark, folder, str(tmp_path / "fact"))  # earlier results are never replaced
