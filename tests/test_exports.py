"""The sales run from CSV exports."""

from __future__ import annotations

from golden import CUSTOMERS, DETAIL, HEADER, OBSERVED, TRANSACTIONS, write_tables
from roastline.plans import jobs
from roastline.plans.publish import forecast_run_from_exports, publish_dashboards, sales_run_from_exports
from roastline.sources import csv


def exports(tmp_path, sales: str) -> dict[str, str]:
    """CSV files of the golden catalog, with the family names in the detail file, and of ``sales``."""
    def cell(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    names = {r[3]: r[4] for r in reversed(HEADER)}
    files = {
        "sku_header": [("Category", "Class", "Subclass")] + [r[1:4] for r in HEADER],
        "sku_detail": [("Subclass", "Subclass Name", "Origin (if not described)", "Roast Level ", "Type", "Green Cost/lb")]
        + [(r[1], names[r[1]], r[2], r[3], r[4], r[6]) for r in DETAIL],
        "observed_skus": [("sku", "item_name")] + [r[:2] for r in OBSERVED],
    }
    for name, rows in files.items():
        (tmp_path / name).write_text("\n".join(",".join(map(cell, r)) for r in rows) + "\n", encoding="utf-8")
    (tmp_path / "transactions").write_text(sales, encoding="utf-8")
    return {name: str(tmp_path / name) for name in [*files, "transactions"]}


def test_run_keeps_line_ids_unknown_columns_and_text(spark, tmp_path):
    # Made-up lines: one exported twice, one with a line break and quotes in its note.
    sales = (
        "line_id,created_at,sku,quantity,price,line_item_net_sales,source,unit_type,customer_id,order.note\n"
        '7,2015-01-01,CBKEN.12.WB,4.0,15.0,60.0,Wholesale,NA,10," two\nlines, ""quoted"" "\n'
        "8,2015-01-02,CBKEN.12.WB,1.0,n/a,15.0,DTC,,,\n"
        "8,2015-01-02,CBKEN.12.WB,1.0,n/a,15.0,DTC,,,\n"
    )
    output = str(tmp_path / "out")
    paths = exports(tmp_path, sales)
    fact = sales_run_from_exports(spark, output, **paths)
    rows = sorted((r["line_id"], r["price"], r["unit_type"], r["customer_id"], r["sub_name"], r["order.note"]) for r in fact.collect())
    assert rows[0] == (7, 15.0, None, 10, "Kenya AA", ' two\nlines, "quoted" ')
    assert rows[1:] == [(8, 15.0, None, None, "Kenya AA", None)] * 2
    assert spark.read.parquet(f"{output}/join_coverage").first()["matched_rows"] == 3
    assert spark.read.option("header", True).csv(f"{output}/web/b2b").first()["sales"] == "3.0"


def test_catalog_columns_may_stand_in_either_file(spark, tmp_path):
    frames = csv.read_csv_inputs(spark, **{k: v for k, v in exports(tmp_path, "line_id\n").items() if k != "transactions"})
    from roastline.operators.catalog import documented_catalog

    got = documented_catalog(frames["sku_header"], frames["sku_detail"]).collect()
    expect = jobs.documented_catalog(spark, write_tables(spark, str(tmp_path / "tables"))).collect()
    assert sorted(got, key=str) == sorted(expect, key=str)


def test_large_exports_without_line_breaks_are_split(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("line_id,sku\n" + "".join(f"{i},S{i}\n" for i in range(20_000)), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        lines = csv.read_export(spark, str(path), number="line_id", line_breaks=False)
        assert lines.rdd.getNumPartitions() > 1 and lines.distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_forecast_from_files_alone(spark, tmp_path):
    names = "line_id,created_at,sku,quantity,price,line_item_net_sales,source,unit_type,customer_id"
    sales = "\n".join([names, *(",".join("" if v is None else str(v) for v in r) for r in TRANSACTIONS)]) + "\n"
    # The log's numbers are left out: the order of the lines stands for them.
    (tmp_path / "customers").write_text("customer_id,created_at\n" + "".join(f"{r[1]},{r[2]}\n" for r in CUSTOMERS), encoding="utf-8")
    output = str(tmp_path / "out")
    got = forecast_run_from_exports(spark, output, **exports(tmp_path, sales), customers=str(tmp_path / "customers"), year=2019)
    expect = jobs.b2b_forecast(spark, write_tables(spark, str(tmp_path / "tables")), 2019)
    assert got.count() == 12 and sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))
    assert spark.read.parquet(f"{output}/model_fits").count() == 2
    assert spark.read.parquet(f"{output}/join_coverage").first()["matched_rows"] == 5
    assert [r["customers"] for r in spark.read.parquet(f"{output}/monthly_series").orderBy("month_end").collect()] == [1, 1, 3]


def test_dashboard_files_are_in_order(spark, tmp_path):
    rows = [("b2b", 2015 + i % 3, 1 + i * 7 % 12, f"O{i * 5 % 11}", None, "Single", "light", "Seasonal", 1.0, 2.0) for i in range(300)]
    schema = "channel string, year int, month int, origin string, source string, blend string, roast_level string, type string, sales double, unit_price double"
    publish_dashboards(spark.createDataFrame(rows, schema).repartition(5), str(tmp_path / "out"))
    (file,) = (tmp_path / "out" / "web" / "b2b").glob("*.csv")
    keys = [(int(y), int(m), o) for y, m, o in (line.split(",")[:3] for line in file.read_text().splitlines()[1:])]
    assert len(keys) == 300 and keys == sorted(keys)


def test_written_files_are_bounded_and_keep_the_order_of_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "FILE_LINES", 10)
    # Made-up notes with line breaks.
    rows = spark.range(0, 95, 1, 2).selectExpr("id", "concat('note\n', id) AS note")
    path = str(tmp_path / "notes")
    csv.write_csv(rows, path)
    assert len(list((tmp_path / "notes").glob("*.csv"))) == 10
    got = sorted((r["row_ord"], r["id"], r["note"]) for r in csv.read_export(spark, path).collect())
    assert [r[1:] for r in got] == [(str(i), f"note\n{i}") for i in range(95)]
