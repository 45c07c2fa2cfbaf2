"""Next month's demand for every SKU, learned from its own past months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months that a forecast may average over, and months in a row on which the choice is judged.
SPANS, JUDGED = (1, 2, 3, 4, 6, 9, 12), 4


def _mean(months: Column, end: int, span: int) -> Column:
    """Mean pounds of ``span`` months, the last of them ``end`` months back, without those before the SKU's first sale."""
    counted = F.greatest(F.least(F.lit(span), F.col("age") - end + 1), F.lit(1))
    return F.aggregate(F.slice(months, end, span), F.lit(0.0), lambda total, x: total + x) / counted


def sku_demand_forecast(fact: DataFrame, month: dt.date) -> DataFrame:
    """Pounds of every SKU sold before ``month``: in the month before, forecast for ``month``, and sold in it.

    A SKU's forecast is the mean of its last months, times a trend that all
    SKUs share.  How many months to average is learned: the number that would
    have served best in each of the months just before.  The trend is what the
    sales of those months were, compared with such forecasts.  Sales from
    ``month`` on change only ``actual_lbs``.
    """
    start = F.lit(month.replace(day=1))
    back = F.year(start) * 12 + F.month(start) - F.year("created_at") * 12 - F.month("created_at")
    longest = JUDGED + max(SPANS)
    # One row per SKU and month before the months are laid side by side.
    monthly = fact.select("sku", back.alias("back"), "lbs").where("back >= 0").groupBy("sku", "back").agg(F.coalesce(F.sum("lbs"), F.lit(0.0)).alias("lbs"))
    ago = lambda n: F.coalesce(F.sum(F.when(F.col("back") == n, F.col("lbs"))), F.lit(0.0))
    skus = monthly.groupBy("sku").agg(
        F.array(*map(ago, range(1, longest + 1))).alias("months"), ago(0).alias("actual_lbs"), F.max("back").alias("age")
    ).where("age > 0")
    errors, shares = {}, {}
    for span in SPANS:
        rows = [(F.col("months")[n - 1], _mean(F.col("months"), n + 1, span), F.col("age") > n) for n in range(1, JUDGED + 1)]
        errors[span] = sum((F.sum(F.when(known, F.abs(sold - expected))) for sold, expected, known in rows), F.lit(0.0))
        shares[span] = [F.struct(F.sum(F.when(known, sold)).alias("sold"), F.sum(F.when(known, expected)).alias("expected")) for sold, expected, known in rows]
    judged = skus.agg(*[errors[s].alias(f"error_{s}") for s in SPANS], *[F.array(*shares[s]).alias(f"share_{s}") for s in SPANS]).first()
    known = {s: judged[f"error_{s}"] for s in SPANS if judged[f"error_{s}"] is not None}
    span = min(known, key=known.get) if known else SPANS[0]
    trends = sorted(r["sold"] / r["expected"] for r in judged[f"share_{span}"] if r["expected"] and r["sold"] is not None)
    trend = min(max(trends[len(trends) // 2], 0.5), 2.0) if trends else 1.0
    return skus.select("sku", F.col("months")[0].alias("lbs_before"), (_mean(F.col("months"), 1, span) * trend).alias("forecast_lbs"), "actual_lbs")
