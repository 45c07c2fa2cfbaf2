"""The demand forecast per SKU: what it may look at, and whether it helps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from folders import data_folder
from roastline.operators.demand import sku_demand_forecast
from roastline.plans import jobs
from roastline.plans.model import SalesModel

MONTH = dt.date(2017, 8, 1)


def test_forecast_beats_the_last_month(spark):
    rows = jobs.sku_demand_forecast(spark, data_folder("sf0.1")).collect()
    off = lambda name: sum(abs(r[name] - r["actual_lbs"]) for r in rows)
    assert len(rows) > 1000 and off("forecast_lbs") <= 0.85 * off("lbs_before")
    assert abs(sum(r["forecast_lbs"] for r in rows) / sum(r["actual_lbs"] for r in rows) - 1) <= 0.2


def test_later_sales_change_no_forecast(spark):
    fact = SalesModel(spark, data_folder("sf0.001")).fact.select("sku", "created_at", "lbs")
    with_later = fact.unionByName(spark.createDataFrame([("NEW", dt.datetime(2017, 8, 3), 5.0)], "sku string, created_at timestamp_ntz, lbs double"))
    before = fact.where(F.col("created_at") < F.lit(MONTH).cast("timestamp_ntz"))
    results = [{r["sku"]: (r["lbs_before"], r["forecast_lbs"]) for r in sku_demand_forecast(rows, MONTH).collect()} for rows in (with_later, before)]
    assert results[0] == results[1] and len(results[0]) == before.select("sku").distinct().count()


def test_steady_sales_are_expected_to_go_on(spark):
    rows = [("a", dt.datetime(2016 + m // 12, m % 12 + 1, 5), 10.0) for m in range(19)] + [("a", dt.datetime(2017, 6, 5), None), ("b", dt.datetime(2017, 7, 1), 4.0), ("b", dt.datetime(2017, 7, 2), -1.0)]
    fact = spark.createDataFrame(rows, "sku string, created_at timestamp_ntz, lbs double")
    assert sorted(map(tuple, sku_demand_forecast(fact, MONTH).collect())) == [("a", 10.0, 10.0, 0.0), ("b", 3.0, 3.0, 0.0)]
    assert sku_demand_forecast(fact.where("false"), MONTH).collect() == []
