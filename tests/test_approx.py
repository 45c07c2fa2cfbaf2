"""Approximate reports against exact answers computed from the same sales fact."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from folders import data_folder
from roastline.functions import in_channel, month_end
from roastline.operators.transactions import with_channel
from roastline.plans import jobs
from roastline.plans.model import SalesModel


def test_active_customers_close_to_exact(spark):
    folder = data_folder("odd")
    approx = {r["month_end"]: r for r in jobs.b2b_active_customers_approx(spark, folder).collect()}
    fact = SalesModel(spark, folder, job="test").fact
    exact = (
        fact.where(in_channel("b2b", F.col("source"), F.col("unit_type")) & F.col("customer_id").isNotNull())
        .groupBy(month_end(F.col("created_at")).alias("month_end"))
        .agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines"))
        .collect()
    )
    assert set(approx) == {r["month_end"] for r in exact}
    errors = []
    for r in exact:
        a = approx[r["month_end"]]
        assert a["lines"] == r["lines"]
        errors.append(abs(a["customers"] - r["customers"]) / r["customers"])
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def test_price_percentiles_rank_within_tolerance(spark):
    folder = data_folder("sf0.001")
    approx = {(r["channel"], r["origin"]): r for r in jobs.unit_price_percentiles_approx(spark, folder).collect()}
    fact = with_channel(SalesModel(spark, folder, job="test").fact)
    groups = (
        fact.where(F.col("channel").isNotNull() & F.col("origin").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("channel", "origin")
        .agg(F.sort_array(F.collect_list("unit_price")).alias("values"))
        .collect()
    )
    assert set(approx) == {(g["channel"], g["origin"]) for g in groups}
    for g in groups:
        values, a = g["values"], approx[(g["channel"], g["origin"])]
        n = len(values)
        assert a["n"] == n
        for q, got in ((0.5, a["p50"]), (0.9, a["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (g["channel"], g["origin"], q)
