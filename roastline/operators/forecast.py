"""The wholesale forecast and trend fits over monthly series.

The wholesale forecast chains two one-feature models fitted on the monthly
series: month number -> cumulative customers, then customers -> pounds.  Both
fits come from one aggregation of the series, and the twelve forecast months
are generated from that single result row, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.functions import in_channel, month_end
from roastline.operators.regression import expanding_fit, fit_ols, ols_aggregates, ols_results

CUSTOMERS_ON_MONTH = "customers_on_month"
LBS_ON_CUSTOMERS = "lbs_on_customers"


def chained_fits(series: DataFrame) -> DataFrame:
    """One row: both wholesale models (``c_*`` and ``l_*``) and the series' first month."""
    month = F.col("elapsed_month").cast("double")
    customers = F.col("customers").cast("double")
    lbs = F.col("lbs").cast("double")
    stats = series.agg(
        *ols_aggregates(month, customers, "c"),
        *ols_aggregates(customers, lbs, "l"),
        F.min("month_end").alias("first_month"),
    )
    return stats.select(*ols_results("c", "c_"), *ols_results("l", "l_"), "first_month")


def b2b_model_fits(series: DataFrame) -> DataFrame:
    """The two wholesale models as rows: customers on month number, pounds on customers."""
    row = chained_fits(series)

    def model(name: str, p: str) -> Column:
        return F.struct(
            F.lit(name).alias("model"),
            *[F.col(f"{p}{c}").alias(c) for c in ("n", "slope", "intercept", "mse", "r2")],
        )

    return row.select(F.inline(F.array(model(CUSTOMERS_ON_MONTH, "c_"), model(LBS_ON_CUSTOMERS, "l_"))))


def _target_months(first: Column, year: int) -> list[Column]:
    number = F.col("month_number")
    elapsed = (
        F.lit(12) * (F.lit(year) - F.year(first)) + (number - F.month(first)) + F.lit(1)
    ).cast("bigint")
    name = F.date_format(F.make_date(F.lit(year), number, F.lit(1)), "MMM")
    return [number.cast("int").alias("month_number"), name.alias("month"), elapsed.alias("elapsed_month")]


def b2b_forecast(series: DataFrame, year: int) -> DataFrame:
    """Wholesale pounds for each month of ``year``: month number -> customers -> pounds.

    Months are numbered from the first month of the fitted series.  Values
    are neither rounded nor clamped; a null fit gives null forecasts.
    """
    row = chained_fits(series).withColumn("month_number", F.explode(F.sequence(F.lit(1), F.lit(12))))
    months = row.select("*", *_target_months(F.col("first_month"), year)[1:])
    customers = F.col("c_intercept") + F.col("c_slope") * F.col("elapsed_month")
    lbs = F.col("l_intercept") + F.col("l_slope") * F.col("predicted_customers")
    return months.withColumn("predicted_customers", customers).select(
        F.col("month_number").cast("int").alias("month_number"),
        "month",
        "elapsed_month",
        "predicted_customers",
        lbs.alias("monthly_sales_forecast"),
    )


def b2b_residuals(series: DataFrame) -> DataFrame:
    """Actual minus fitted pounds per month for the pounds-on-customers model."""
    fit = fit_ols(series, "customers", "lbs")
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    predicted = intercept + slope * F.col("customers")
    return series.select(
        "month_end", "lbs", "customers",
        predicted.alias("predicted_lbs"),
        (F.col("lbs") - predicted).alias("residual"),
    )


def b2b_forecast_backtest(series: DataFrame, min_train: int = 12) -> DataFrame:
    """Refit the chained models on each prefix of the series and predict the next month.

    For each k from ``min_train`` to N - 1 the models are fitted on months
    1..k (running window aggregates over the monthly rows) and month k + 1 is
    forecast.
    """
    fitted = expanding_fit(series, "elapsed_month", "elapsed_month", "customers", "c", "c_")
    fitted = expanding_fit(fitted, "elapsed_month", "customers", "lbs", "l", "l_")
    order = Window.orderBy("elapsed_month")
    nxt = fitted.select(
        "*",
        F.lead("month_end").over(order).alias("next_month"),
        F.lead("lbs").over(order).alias("next_lbs"),
    )
    k = F.col("elapsed_month")
    customers = F.col("c_intercept") + F.col("c_slope") * (k + 1)
    forecast = F.col("l_intercept") + F.col("l_slope") * customers
    return nxt.where((k >= min_train) & F.col("next_month").isNotNull()).select(
        F.col("next_month").alias("month_end"),
        k.cast("bigint").alias("train_months"),
        F.col("next_lbs").alias("actual_lbs"),
        forecast.alias("forecast_lbs"),
        (F.col("next_lbs") - forecast).alias("error"),
    )


def channel_trend_fits(channel_monthly: DataFrame) -> DataFrame:
    """Linear trend of monthly pounds on month position for each channel."""
    position = F.row_number().over(Window.partitionBy("channel").orderBy("month_end"))
    rows = channel_monthly.withColumn("__x", position)
    stats = rows.groupBy("channel").agg(
        F.min("month_end").alias("first_month"),
        *ols_aggregates(F.col("__x").cast("double"), F.col("lbs").cast("double")),
    )
    return stats.select("channel", "first_month", *ols_results())


def channel_trend_forecast(fits: DataFrame, year: int) -> DataFrame:
    """Twelve forecast months of ``year`` per channel from its trend."""
    rows = fits.withColumn("month_number", F.explode(F.sequence(F.lit(1), F.lit(12))))
    months = rows.select("*", *_target_months(F.col("first_month"), year)[1:])
    return months.select(
        "channel",
        F.col("month_number").cast("int").alias("month_number"),
        "month",
        "elapsed_month",
        (F.col("intercept") + F.col("slope") * F.col("elapsed_month")).alias("forecast_lbs"),
    )


def b2b_lbs_by_origin(fact: DataFrame) -> DataFrame:
    """Wholesale pounds per origin and month with sales."""
    b2b = fact.where(in_channel("b2b", F.col("source"), F.col("unit_type")))
    return b2b.groupBy("origin", month_end(F.col("created_at")).alias("month_end")).agg(F.sum("lbs").alias("lbs"))


def origin_monthly_b2b(monthly: DataFrame) -> DataFrame:
    """Wholesale pounds per origin for every month of the wholesale sales (zero where none).

    ``monthly`` is the result of :func:`b2b_lbs_by_origin`.  ``x`` numbers the
    months.  Each origin's few dozen months are held in a map, from which the
    calendar is filled.
    """
    first = monthly.agg(F.trunc(F.min("month_end"), "month")).scalar()
    last = monthly.agg(F.trunc(F.max("month_end"), "month")).scalar()
    origins = monthly.where(F.col("origin").isNotNull()).groupBy("origin").agg(
        F.map_from_entries(F.collect_list(F.struct("month_end", "lbs"))).alias("__sold")
    )
    calendar = origins.select("*", F.posexplode(F.sequence(first, last, F.expr("interval 1 month"))).alias("__i", "__start"))
    return calendar.select(
        "origin",
        F.last_day("__start").alias("month_end"),
        (F.col("__i") + 1).alias("x"),
        F.coalesce(F.try_element_at("__sold", F.last_day("__start")), F.lit(0.0)).alias("lbs"),
    )


def origin_trend_fits(monthly: DataFrame) -> DataFrame:
    """Linear trend of monthly wholesale pounds per origin over the shared wholesale months.

    Every origin is measured on all months of the wholesale series (zero where
    it sold nothing), numbered from the first wholesale month.
    """
    stats = origin_monthly_b2b(monthly).groupBy("origin").agg(
        F.sum("lbs").alias("lbs"),
        *ols_aggregates(F.col("x").cast("double"), F.col("lbs")),
    )
    return stats.select("origin", "lbs", *ols_results())


def green_purchase_plan(monthly: DataFrame, forecast: DataFrame, catalog: DataFrame) -> DataFrame:
    """The wholesale forecast split over origins by their share of the season, and priced.

    ``monthly`` is the result of :func:`b2b_lbs_by_origin`.  An origin's share
    of a month of the year is its part of all pounds sold in that month, all
    years together; its price is the mean cost of its coffees in the catalog.
    """
    per_month = monthly.where(F.col("origin").isNotNull()).groupBy("origin", F.month("month_end").alias("month_number")).agg(
        F.sum("lbs").alias("lbs")
    )
    sold = per_month.groupBy("origin").agg(F.map_from_entries(F.collect_list(F.struct("month_number", "lbs"))).alias("sold"))
    months = sold.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_number")).select(
        "month_number", "origin", F.coalesce(F.try_element_at("sold", F.col("month_number")), F.lit(0.0)).alias("lbs")
    )
    total = F.sum("lbs").over(Window.partitionBy("month_number"))
    shares = months.select("month_number", "origin", F.when(total > 0, F.col("lbs") / total).alias("share"))
    costs = catalog.groupBy("origin").agg(F.avg("cost").alias("cost_per_lb"))
    planned = shares.join(forecast.select("month_number", "monthly_sales_forecast"), "month_number", "left").join(costs, "origin", "left")
    lbs = F.col("monthly_sales_forecast") * F.col("share")
    return planned.select(
        "month_number", "origin", "share", lbs.alias("planned_lbs"), "cost_per_lb",
        (lbs * F.col("cost_per_lb")).alias("planned_cost"),
    )


def channel_trend_backtest(channel_monthly: DataFrame, min_train: int = 12) -> DataFrame:
    """Refit each channel's trend on its first k months and predict month k + 1.

    One row per channel and k from ``min_train`` to the channel's month count
    minus one: the month forecast, the actual pounds and the error.
    """
    per_channel = Window.partitionBy("channel").orderBy("month_end")
    series = channel_monthly.withColumn("__x", F.row_number().over(per_channel))
    fitted = expanding_fit(series, "__x", "__x", "lbs", "t", "t_", ["channel"])
    nxt = fitted.select(
        "*", F.lead("month_end").over(per_channel).alias("__next"), F.lead("lbs").over(per_channel).alias("__next_lbs")
    )
    k = F.col("__x")
    forecast = F.col("t_intercept") + F.col("t_slope") * (k + 1)
    return nxt.where((k >= min_train) & F.col("__next").isNotNull()).select(
        "channel",
        F.col("__next").alias("month_end"),
        k.cast("bigint").alias("train_months"),
        F.col("__next_lbs").alias("actual_lbs"),
        forecast.alias("forecast_lbs"),
        (F.col("__next_lbs") - forecast).alias("error"),
    )
