"""Streams stopped and restarted over shuffled input, the dimension refresh, and CSV round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from folders import data_folder
from golden import DETAIL, OBSERVED, write_tables
from roastline.plans import jobs
from roastline.plans.model import SalesModel
from roastline.sources import csv, tables
from roastline.streaming import incremental
from roastline.streaming.jobs import refresh_sku_dimension


def split_into_files(df, folder: str, parts: int, seed: int):
    """Write ``df`` in ``parts`` files of shuffled rows, to be fed to a stream one file per batch."""
    shuffled = df.withColumn("__part", F.floor(F.rand(seed) * parts).cast("int"))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p:03d}")
        shuffled.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(spark, paths, inbox: str):
    """Link batches of files this test wrote into the folder a stream watches."""
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(inbox, f"{os.path.basename(path)}-{name}"))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def small():
    return data_folder("sf0.001")


def test_sales_fact_stream_survives_restarts(spark, small, tmp_path):
    model = SalesModel(spark, small, job="test")
    lines = tables.read_transactions(spark, small)
    parts = split_into_files(lines, str(tmp_path / "parts"), 6, seed=5)
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(inbox)
    for chunk in (parts[:2], parts[2:5], parts[5:]):
        feed(spark, chunk, inbox)
        stream = spark.readStream.schema(tables.TRANSACTION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
        incremental.run_sales_fact_stream(stream, model.dimension_detail, model.dimension_bytes, out, ck)
    got = spark.read.parquet(out)
    expect = model.fact
    assert_same_rows(got.columns, rows_of(got), expect.columns, rows_of(expect), "sales_fact_stream")


def test_rollup_stream_counts_late_lines_in_their_month(spark, small, tmp_path):
    model = SalesModel(spark, small, job="test")
    lines = tables.read_transactions(spark, small)
    # Newest lines first, so every later batch reopens older months.
    late_first = [
        lines.where(F.col("created_at") >= "2016-06"),
        lines.where((F.col("created_at") < "2016-06") | F.col("created_at").isNull()),
    ]
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(inbox)
    for i, part in enumerate(late_first):
        paths = split_into_files(part, str(tmp_path / f"p{i}"), 2, seed=i)
        feed(spark, paths, inbox)
        stream = spark.readStream.schema(tables.TRANSACTION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
        incremental.run_b2b_rollup_stream(stream, model.dimension_detail, model.dimension_bytes, out, ck)
    got = incremental.read_b2b_rollup(spark, out)
    expect = jobs.b2b_monthly_rollup(spark, small)
    assert_same_rows(got.columns, rows_of(got), expect.columns, rows_of(expect), "b2b_rollup_stream")


def test_new_customer_stream_takes_lower_log_ids_arriving_late(spark, tmp_path):
    folder = data_folder("odd")
    log = tables.read_customer_log(spark, folder)
    inbox, out, ck = str(tmp_path / "inbox"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(inbox)
    # Highest log ids arrive first: each later batch holds earlier rows of known customers.
    for i, part in enumerate([log.where("log_id > 1000"), log.where("log_id <= 1000 AND log_id > 300"), log.where("log_id <= 300")]):
        feed(spark, split_into_files(part, str(tmp_path / f"p{i}"), 2, seed=i), inbox)
        stream = spark.readStream.schema(tables.CUSTOMER_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(inbox)
        incremental.run_new_customers_stream(stream, out, ck)
    got = incremental.read_new_customers(spark, out)
    expect = jobs.monthly_new_customers(spark, folder)
    assert_same_rows(got.columns, rows_of(got), expect.columns, rows_of(expect), "new_customers_stream")


def test_customer_state_has_no_row_per_customer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "CUSTOMER_GROUPS", 4)
    rows = [(i, i % 300 or None, f"2016-0{1 + i % 7}-03") for i in range(900)]
    folder = str(tmp_path / "customer_log.parquet")
    spark.createDataFrame(rows, tables.CUSTOMER_LOG_SCHEMA).write.parquet(folder)
    stream = spark.readStream.schema(tables.CUSTOMER_LOG_SCHEMA).parquet(folder)
    query = incremental.run_new_customers_stream(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 5
    got, expect = incremental.read_new_customers(spark, str(tmp_path / "out")), jobs.monthly_new_customers(spark, str(tmp_path))
    assert_same_rows(got.columns, rows_of(got), expect.columns, rows_of(expect), "new_customers_stream")


def test_dimension_refresh_merges_edits_and_deletes(spark, tmp_path):
    store = str(tmp_path / "store")
    first = write_tables(spark, str(tmp_path / "in1"))
    stored, counts = refresh_sku_dimension(spark, first, store)
    assert counts == {"insert": len(OBSERVED)}
    # A catalog edit, one SKU gone, one new.
    detail = [(1, "KEN", "Kenya", "Dark", "Microlot", None, "$4.50")] + DETAIL[1:]
    observed = [r for r in OBSERVED if r[0] != "CBXXX.12.WB"] + [("CBKEP.70.WB", "Kenya Peaberry 7oz", 9)]
    second = write_tables(spark, str(tmp_path / "in2"), {"sku_detail": detail, "observed_skus": observed})
    stored, counts = refresh_sku_dimension(spark, second, store)
    assert counts["insert"] == 1 and counts["delete"] == 1 and counts["update"] >= 1
    expect = jobs.sku_dimension(spark, second)
    assert_same_rows(stored.columns, rows_of(stored), expect.columns, rows_of(expect), "refresh")
    written = sorted(os.listdir(store))
    again, counts = refresh_sku_dimension(spark, second, store)
    assert set(counts) == {"same"}
    assert sorted(os.listdir(store)) == written  # nothing changed, so nothing was written
    assert_same_rows(again.columns, rows_of(again), expect.columns, rows_of(expect), "rerun")


def test_dimension_refresh_rewrites_only_changed_blocks(spark, tmp_path):
    from roastline.config import Settings
    from roastline.sources.versioned import VersionedTable

    store, blocks = str(tmp_path / "store"), Settings(refresh_block_rows=3)
    refresh_sku_dimension(spark, write_tables(spark, str(tmp_path / "in1")), store, blocks)
    before = VersionedTable(spark, store).latest()
    observed = [r for r in OBSERVED if r[2] < 6] + [("CBKEP.70.WB", "Kenya Peaberry 7oz", 9)]
    second = write_tables(spark, str(tmp_path / "in2"), {"observed_skus": observed})
    stored, counts = refresh_sku_dimension(spark, second, store, blocks)
    assert counts == {"same": 5, "delete": 2, "insert": 1}
    after = VersionedTable(spark, store).latest()
    assert set(before.folders) & set(after.folders) == {f for f in before.folders if f.endswith(("=0", "=1"))}
    expect = jobs.sku_dimension(spark, second)
    assert_same_rows(stored.columns, rows_of(stored), expect.columns, rows_of(expect), "blocks")


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up text chosen to stress quoting, white space and encodings.
    rows = [
        (" lead", "trail ", "\ttab\t", 'say "hi", ok', "Perú — Ñandú", "", None, 0.1 + 0.2, True),
        ("line\nbreak", "a,b", '""', "\\back", "x", " ", "null", 1e-300, False),
        (None, None, None, None, None, None, None, None, None),
    ]
    schema = "a string, b string, c string, d string, e string, f string, g string, x double, flag boolean"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "csv")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, df.schema)
    assert sorted(rows_of(back), key=str) == sorted(rows, key=str)


def test_sku_dimension_csv_reads_back_equal(spark, small):
    back = jobs.sku_dimension_csv(spark, small)
    dim = jobs.sku_dimension(spark, small).drop("row_ord")
    assert_same_rows(back.columns, rows_of(back), dim.columns, rows_of(dim), "sku_dimension_csv")


def test_export_reader_numbers_lines_in_file_order(spark, tmp_path):
    path = tmp_path / "skus.csv"
    lines = ["sku,item_name,extra"] + [f"S{i:04d},name {i},x" for i in range(500)]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    df = csv.read_export(spark, str(path), first_columns=2)
    got = sorted((r["row_ord"], r["sku"]) for r in df.collect())
    assert got == [(i + 1, f"S{i:04d}") for i in range(500)]
    assert df.columns == ["sku", "item_name", "row_ord"]


def test_sales_fact_stream_with_salted_dimension_join(spark, small, tmp_path):
    from roastline.config import Settings

    # A zero broadcast limit forces the salted shuffle join on the stream side.
    salted = Settings(broadcast_byte_limit=0, join_salt_buckets=3)
    model = SalesModel(spark, small, salted, job="test")
    lines = incremental.read_table_stream(spark, small, "transaction_lines", tables.TRANSACTION_SCHEMA)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    incremental.run_sales_fact_stream(lines, model.dimension_detail, model.dimension_bytes, out, ck, salted)
    got = spark.read.parquet(out)
    expect = SalesModel(spark, small, job="test").fact
    assert_same_rows(got.columns, rows_of(got), expect.columns, rows_of(expect), "salted stream")


def test_export_reader_orders_several_files_by_path_then_line(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "b.csv").write_text("sku,item_name\nB1,x\nB2,y\n", encoding="utf-8")
    (folder / "a.csv").write_text("sku,item_name\nA1,x\nA2,NA\nA3,z\n", encoding="utf-8")
    rows = sorted((r["row_ord"], r["sku"], r["item_name"]) for r in csv.read_export(spark, str(folder)).collect())
    assert [r[1] for r in rows] == ["A1", "A2", "A3", "B1", "B2"]
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[1][2] is None  # a missing-value token becomes null


def test_versioned_table_keeps_what_readers_see(spark, tmp_path):
    from roastline.sources.versioned import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.latest() is None and table.read() is None
    first = table.commit(spark.createDataFrame([(1,)], "x int"), 0)
    # A run that stopped after writing its rows but before committing them.
    table.write(spark.createDataFrame([(99,)], "x int"))
    assert [r["x"] for r in table.read().collect()] == [1]
    # The committed batch runs again: earlier readers keep their rows.
    table.commit(spark.createDataFrame([(1,)], "x int"), 0)
    assert [r["x"] for r in first.collect()] == [1] and [r["x"] for r in table.read().collect()] == [1]
    table.commit(spark.createDataFrame([(2,)], "x int"), 1)
    assert table.latest().number == 1
    assert [r["x"] for r in table.read().collect()] == [2]
