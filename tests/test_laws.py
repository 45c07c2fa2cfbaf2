"""Invariants of the reports on real tables (the odd copy, with nulls and repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folders import data_folder
from roastline.plans import jobs
from roastline.sources import tables


@pytest.fixture(scope="module")
def folder():
    return data_folder("odd")


def months_apart(a, b):
    return (b.year - a.year) * 12 + b.month - a.month


def test_calendars_have_no_gaps(spark, folder):
    months = [r["month_end"] for r in jobs.monthly_b2b_lbs(spark, folder).orderBy("month_end").collect()]
    assert all(months_apart(a, b) == 1 for a, b in zip(months, months[1:]))
    by_channel = {}
    for r in jobs.monthly_lbs_by_channel(spark, folder).orderBy("channel", "month_end").collect():
        by_channel.setdefault(r["channel"], []).append(r["month_end"])
    for series in by_channel.values():
        assert all(months_apart(a, b) == 1 for a, b in zip(series, series[1:]))


def test_running_customers_never_fall_and_end_at_distinct_count(spark, folder):
    rows = jobs.monthly_new_customers(spark, folder).orderBy("month_end").collect()
    totals = [r["customers"] for r in rows]
    assert totals == sorted(totals)
    distinct = jobs.customer_first_seen(spark, folder).count()
    assert totals[-1] == distinct


def test_residuals_sum_to_zero(spark, folder):
    residuals = [r["residual"] for r in jobs.b2b_residuals(spark, folder).collect() if r["residual"] is not None]
    scale = max(abs(x) for x in residuals)
    assert abs(sum(residuals)) <= 1e-9 * scale * len(residuals)


def test_dimension_keeps_every_observed_row_and_families_agree(spark, folder):
    dim = jobs.sku_dimension(spark, folder)
    assert dim.count() == tables.read_observed_skus(spark, folder).count()
    resolved = jobs.resolve_sku_prefix(spark, folder).select("row_ord", "sku_index", "documented")
    undocumented = dim.join(resolved, "row_ord").where(~F.col("documented"))
    spread = undocumented.groupBy("sku_index").agg(
        F.count_distinct("origin").alias("origins"), F.count_distinct("blend").alias("blends")
    )
    assert spread.where((F.col("origins") > 1) | (F.col("blends") > 1)).count() == 0


def test_channels_partition_the_fact(spark, folder):
    labelled = jobs.channel_assignment(spark, folder)
    fact_rows = jobs.sales_fact(spark, folder).count()
    assert labelled.count() == fact_rows
    counts = {r["channel"]: r["n"] for r in jobs.channel_row_counts(spark, folder).collect()}
    unlabelled = labelled.where(F.col("channel").isNull()).count()
    assert sum(counts.values()) + unlabelled == fact_rows


def test_dashboard_rows_equal_each_channel_rollup(spark, folder):
    from compare import assert_same_rows

    dash = jobs.channel_dashboards(spark, folder)
    for channel, job in [("b2b", jobs.b2b_monthly_rollup), ("retail", jobs.retail_monthly_rollup)]:
        mine = dash.where(F.col("channel") == channel).drop("channel", "source")
        theirs = job(spark, folder)
        assert_same_rows(mine.columns, [tuple(r) for r in mine.collect()],
                         theirs.columns, [tuple(r) for r in theirs.collect()], channel)
