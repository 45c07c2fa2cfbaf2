"""End-to-end values on the hand-checked tables of ``golden.py``."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import GB, OBSERVED, write_tables
from roastline.plans import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_documented_catalog(spark, folder):
    cat = by_key(jobs.documented_catalog(spark, folder).collect(), "sku_index")
    assert set(cat) == {"CBKEN", "CBKEG", "CBKEP", "CBHSE", "CBHSEP4"}
    assert cat["CBKEN"]["sub_name"] == "Kenya AA"  # first header line wins over the duplicate
    assert cat["CBKEG"]["cost"] == pytest.approx(5.0)  # mean of listed Kenya costs 4 and 6
    assert cat["CBHSE"]["cost"] == pytest.approx(2.545)  # fallback price of the blend
    assert cat["CBHSE"]["type"] == "Evergreen" and cat["CBHSE"]["blend"] == "Blend"
    assert cat["CBKEN"]["type"] == "Seasonal" and cat["CBKEN"]["microlot"] is True
    assert cat["CBKEG"]["geisha"] is True and cat["CBKEG"]["roast_level"] == "light"
    assert cat["CBHSEP4"]["sku_index_length"] == 7


def test_sku_dimension(spark, folder):
    dim = {r["sku"]: r for r in jobs.sku_dimension(spark, folder).collect()}
    assert len(dim) == len(OBSERVED)
    expect = {
        "CBKEN.12.WB": ("Kenya", "Single", "Seasonal", "light", 4.0, False, True, 0.75),
        "CBKEG.25.WB": ("Kenya", "Single", "Seasonal", "light", 5.0, True, False, 0.15625),
        "CBHSE.05.WB": (GB, "Blend", "Evergreen", "dark", 2.545, False, False, 5.0),
        "CBHSEP4.08.WB": (GB, "Blend", "Evergreen", "dark", 2.545, False, False, 2.0),
        "CBCRI.25.WB": ("Costa Rica", "Single", None, None, None, None, None, 2.5),
        # The family's first item name says lb, so the oz SKU is read as 2.5 lb too.
        "CBCRI.25.GR": ("Costa Rica", "Single", None, None, None, None, None, 2.5),
        "CBXXX.12.WB": ("Unknown", "Blend", None, None, None, None, None, 0.75),
    }
    for sku, values in expect.items():
        r = dim[sku]
        got = (r["origin"], r["blend"], r["type"], r["roast_level"], r["cost"], r["geisha"], r["microlot"], r["unit_lbs"])
        assert got[:4] == values[:4], sku
        assert (got[4] is None) == (values[4] is None) and (values[4] is None or got[4] == pytest.approx(values[4]))
        assert got[5:] == values[5:], sku


def test_four_pack_weight_does_not_depend_on_row_order(spark, tmp_path):
    moved = [("CBHSEP4.08.WB", "House pack", 0)] + [r for r in OBSERVED if r[0] != "CBHSEP4.08.WB"]
    folder = write_tables(spark, str(tmp_path), {"observed_skus": moved})
    weights = {r["sku"]: r["unit_lbs"] for r in jobs.sku_unit_weights(spark, folder).collect()}
    assert weights["CBHSEP4.08.WB"] == 2.0
    assert weights["CBHSE.05.WB"] == 5.0
    assert weights["CBXXX.12.WB"] == 0.75


def test_join_coverage(spark, folder):
    row = jobs.join_coverage(spark, folder).collect()[0]
    assert (row["input_rows"], row["matched_rows"], row["unmatched_rows"]) == (6, 5, 1)
    assert row["matched_pct"] == pytest.approx(500 / 6)


def test_rollups(spark, folder):
    b2b = [tuple(r) for r in jobs.b2b_monthly_rollup(spark, folder).collect()]
    assert b2b == [(2015, 1, "Kenya", "Single", "light", "Seasonal", 9.0, 18.0)]
    b2c = [tuple(r) for r in jobs.b2c_monthly_rollup(spark, folder).collect()]
    assert b2c == [(2015, 1, GB, "Online", "Blend", "dark", "Evergreen", 2.0, 18.0)]
    retail = [tuple(r) for r in jobs.retail_monthly_rollup(spark, folder).collect()]
    assert retail == [(2015, 1, GB, "Blend", "dark", "Evergreen", -5.0, 10.0)]
    dash = jobs.channel_dashboards(spark, folder).collect()
    assert sorted(r["channel"] for r in dash) == ["b2b", "b2c", "retail"]


def test_series_and_models(spark, folder):
    series = [tuple(r) for r in jobs.sales_vs_customers(spark, folder).orderBy("month_end").collect()]
    assert series == [
        (dt.date(2015, 1, 31), 9.0, 1, 1),
        (dt.date(2015, 2, 28), 0.0, 1, 2),
        (dt.date(2015, 3, 31), 5.0, 3, 3),
    ]
    fits = by_key(jobs.b2b_model_fits(spark, folder).collect(), "model")
    c, lbs = fits["customers_on_month"], fits["lbs_on_customers"]
    assert c["slope"] == pytest.approx(1.0) and c["intercept"] == pytest.approx(-1 / 3)
    assert lbs["slope"] == pytest.approx(0.25) and lbs["intercept"] == pytest.approx(4.25)
    assert lbs["mse"] == pytest.approx(13.5) and lbs["r2"] == pytest.approx(0.004098, abs=1e-6)
    residuals = [r["residual"] for r in jobs.b2b_residuals(spark, folder).orderBy("month_end").collect()]
    assert residuals == pytest.approx([4.5, -4.5, 0.0])


def test_forecast(spark, folder):
    rows = jobs.b2b_forecast(spark, folder, 2016).orderBy("month_number").collect()
    assert [r["month"] for r in rows][:3] == ["Jan", "Feb", "Mar"]
    assert rows[0]["elapsed_month"] == 13
    assert rows[0]["monthly_sales_forecast"] == pytest.approx(7.416667, abs=1e-6)
    assert rows[-1]["monthly_sales_forecast"] == pytest.approx(10.166667, abs=1e-6)
    steps = [b["monthly_sales_forecast"] - a["monthly_sales_forecast"] for a, b in zip(rows, rows[1:])]
    assert steps == pytest.approx([0.25] * 11)


def test_customers(spark, folder):
    months = [tuple(r) for r in jobs.monthly_new_customers(spark, folder).orderBy("month_end").collect()]
    assert months == [(dt.date(2015, 1, 31), 1, 1), (dt.date(2015, 2, 28), 0, 1), (dt.date(2015, 3, 31), 2, 3)]
    first = by_key(jobs.customer_first_seen(spark, folder).collect(), "customer_id")
    assert first[3]["log_id"] == 3 and first[3]["repeats"] == 2  # log order wins over the earlier date
    assert first[1]["log_id"] == 5  # the 2014 row is never carried in


def test_quality_report(spark, folder):
    checks = {r["check"]: r["rows"] for r in jobs.transaction_quality_report(spark, folder).collect()}
    assert checks["total"] == 9 and checks["bad_date"] == 1 and checks["zero_quantity"] == 1
    assert checks["price_filled"] == 1 and checks["unknown_sku"] == 1 and checks["repeated_row"] == 0
    assert checks["outside_window"] == 1 and checks["negative_quantity"] == 1


def test_golden_from_spreadsheet_csv_exports(spark, tmp_path):
    """The same tables as CSV exports with the spreadsheet headers, read end to end."""
    import csv as pycsv

    from golden import CUSTOMERS, DETAIL, HEADER, OBSERVED, TRANSACTIONS
    from roastline.operators import rollups
    from roastline.plans.model import SalesModel
    from roastline.sources.csv import read_csv_inputs

    def write(name, header, rows):
        path = tmp_path / f"{name}.csv"
        with open(path, "w", newline="", encoding="utf-8") as f:
            w = pycsv.writer(f)
            w.writerow(header)
            w.writerows([["" if v is None else v for v in r] for r in rows])
        return str(path)

    skus = write("skus", ["sku", "item_name", "first_seen"], [(s, n, "x") for s, n, _ in OBSERVED])
    header = write("header", ["Category", "Class", "Subclass", "Subclass Name"], [r[1:] for r in HEADER])
    detail = write(
        "detail",
        ["Subclass", "Origin (if not described)", "Roast Level ", "Type", "Blend vs. Single", "Green Cost/lb"],
        [r[1:] for r in DETAIL],
    )
    sales = write(
        "sales",
        ["created_at", "sku", "quantity", "price", "line_item_net_sales", "source", "unit_type", "customer_id"],
        [r[1:] for r in TRANSACTIONS],
    )
    customers = write("customers", ["customer_id", "created_at"], [r[1:] for r in CUSTOMERS])
    frames = read_csv_inputs(spark, skus, header, detail, sales, customers)
    model = SalesModel(spark, None, job="test", frames=frames)
    b2b = [tuple(r) for r in rollups.monthly_rollup(model.fact, "b2b").collect()]
    assert b2b == [(2015, 1, "Kenya", "Single", "light", "Seasonal", 9.0, 18.0)]
    weights = {r["sku"]: r["unit_lbs"] for r in model.dimension.collect()}
    assert weights["CBHSEP4.08.WB"] == 2.0 and weights["CBCRI.25.GR"] == 2.5
    series = [r["customers"] for r in model.series.orderBy("month_end").collect()]
    assert series == [1, 1, 3]


@pytest.mark.parametrize("siblings", [[], ["CBCRI.05.WB"], ["CBCRI.05.WB", "CBCRI.12.WB"], ["CBCRI.05.WB", "CBCRI.12.WB", "CBCRI.08.WB"]])
def test_unit_weight_outliers_name_a_misread_size(spark, tmp_path, siblings):
    from golden import OBSERVED, TRANSACTIONS

    # The 2.5 oz grind of the Costa Rica family is weighed as 2.5 lb (its family's first name says lb),
    # so priced like an ounce bag it shows a price per pound far below the family's.
    pounds = {"CBCRI.25.WB": 2.5, "CBCRI.05.WB": 5.0, "CBCRI.12.WB": 0.75, "CBCRI.08.WB": 0.5}
    family = ["CBCRI.25.WB", *siblings]
    extra = [(20 + i, "2015-02-01", sku, 1.0, 12 * pounds[sku], 30.0, "Wholesale", "Cafe", 10) for i, sku in enumerate(family)]
    extra.append((30, "2015-02-03", "CBCRI.25.GR", 1.0, 2.0, 2.0, "DTC", None, None))
    observed = OBSERVED + [(sku, "Costa Rica", 20 + i) for i, sku in enumerate(siblings)]
    folder = write_tables(spark, str(tmp_path), {"transaction_lines": TRANSACTIONS + extra, "observed_skus": observed})
    rows = {r["sku"]: r for r in jobs.unit_weight_outliers(spark, folder).collect()}
    assert rows["CBCRI.25.GR"]["ratio"] == pytest.approx(0.8 / 12)
    # Of two SKUs, either may be misread.  With one more, the right ones lie near the mean of the other two.
    assert set(rows) == {"CBCRI.25.GR"} | ({"CBCRI.25.WB"} if not siblings else set())
