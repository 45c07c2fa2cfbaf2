"""Monthly series: gap-filled pounds, new and cumulative customers, seasonal profiles.

Series are built from monthly aggregates, which have one row per month (a few
dozen over the analysis window) whatever the size of the sales.  Calendars
are generated from each series' first and last month, so an empty month
appears with zero pounds instead of vanishing.  Windows without a partition
key run only over these monthly rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastline.config import DEFAULT, Settings
from roastline.functions import in_channel, in_window, month_end, parse_timestamp
from roastline.functions.timestamps import parsed_in_window, text_in_window
from roastline.operators.transactions import with_channel
from roastline.operators.joins import hot_key_left_join
from roastline.operators.windows import previous_in_order


def gap_filled_monthly_sum(rows: DataFrame, ts: str, value: str, keys: list[str] | None = None) -> DataFrame:
    """Sum of ``value`` per calendar month (and ``keys``), every month from first to last present.

    Returns ``keys..., month_end, <value>, lines``; empty months have a zero
    sum and zero lines.
    """
    keys = keys or []
    monthly = rows.groupBy(*keys, month_end(F.col(ts)).alias("__month")).agg(
        F.sum(value).alias("__sum"), F.count(F.lit(1)).alias("__lines")
    )
    # Each month also stands for the empty months up to the next one present.
    first = F.trunc("__month", "month")
    following = F.lead("__month").over(Window.partitionBy(*keys).orderBy("__month"))
    last = F.coalesce(F.add_months(F.trunc(following, "month"), -1), first)
    filled = monthly.where(F.col("__month").isNotNull()).select("*", F.sequence(first, last, F.expr("interval 1 month")).alias("__starts"))
    filled = filled.select("*", F.explode("__starts").alias("__start"))
    present = F.col("__start") == first
    return filled.select(
        *keys,
        F.last_day("__start").alias("month_end"),
        F.when(present & F.col("__sum").isNotNull(), F.col("__sum")).otherwise(0.0).alias(value),
        F.when(present, F.col("__lines")).otherwise(0).cast("bigint").alias("lines"),
    )


def monthly_b2b_lbs(fact: DataFrame) -> DataFrame:
    """Wholesale pounds per month, empty months as zero (rows without roast or type included)."""
    b2b = fact.where(in_channel("b2b", F.col("source"), F.col("unit_type")))
    return gap_filled_monthly_sum(b2b, "created_at", "lbs").select("month_end", "lbs")


def monthly_lbs_by_channel(fact: DataFrame) -> DataFrame:
    """Gap-filled monthly pounds and fact lines for each channel over its own span."""
    rows = with_channel(fact).where(F.col("channel").isNotNull())
    return gap_filled_monthly_sum(rows, "created_at", "lbs", ["channel"]).select("channel", "month_end", "lbs", "lines")


def in_window_customer_rows(log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Customer-log rows whose time parses and lies in the window, with ``created_ts``."""
    text = F.col("created_at")
    formats = settings.timestamp_formats
    kept = log.where(text_in_window(text, settings.window_start, settings.window_end, formats))
    return kept.withColumn("created_ts", parsed_in_window(text, formats))


def customer_first_seen(log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each customer's first in-window log row by log order, and how many in-window rows they have.

    The first row is the lowest ``log_id`` even when a later row carries an
    earlier date; rows before the window are never carried in.
    """
    rows = in_window_customer_rows(log, settings).where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.min_by(F.struct("log_id", "created_ts"), F.col("log_id")).alias("first"),
        F.count(F.lit(1)).alias("repeats"),
    ).select("customer_id", "first.log_id", "first.created_ts", "repeats")


def monthly_new_customers(log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """New customers per month and their running total over the analysis window.

    The first in-window row of each customer (and of the rows without a
    customer id, which count for the calendar span only) is placed in its
    month; months between the first and last are filled with zero.
    """
    rows = in_window_customer_rows(log, settings)
    first = rows.groupBy("customer_id").agg(F.min_by("created_ts", F.col("log_id")).alias("created_ts"))
    counted = first.withColumn("__new", F.col("customer_id").isNotNull().cast("long"))
    series = gap_filled_monthly_sum(counted, "created_ts", "__new")
    return running_customers(series.select("month_end", F.col("__new").cast("bigint").alias("new_customers")))


def running_customers(series: DataFrame) -> DataFrame:
    """Adds ``customers``, the running total of ``new_customers`` in month order (monthly rows only)."""
    running = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumn("customers", F.sum("new_customers").over(running).cast("bigint"))


def sales_vs_customers(monthly_lbs: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly wholesale pounds, the cumulative customer count of that month and a month number.

    Months outside the customer series get a null count (no forward fill).
    """
    joined = monthly_lbs.join(customers.select("month_end", "customers"), "month_end", "left")
    number = F.row_number().over(Window.orderBy("month_end")).cast("bigint")
    return joined.select("month_end", "lbs", "customers", number.alias("elapsed_month"))


def seasonal_profile(series: DataFrame, value: str, keys: list[str] | None = None) -> DataFrame:
    """Mean of a monthly measure per month of year, with sample spread and a 95% interval."""
    keys = keys or []
    stats = series.groupBy(*keys, F.month("month_end").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean_lbs"),
        F.stddev_samp(value).alias("sd_lbs"),
    )
    half = F.lit(1.96) * F.col("sd_lbs") / F.sqrt(F.col("n"))
    return stats.select(
        *keys, "month_of_year", "n", "mean_lbs", "sd_lbs",
        (F.col("mean_lbs") - half).alias("ci_low"), (F.col("mean_lbs") + half).alias("ci_high"),
    )


CUSTOMER_CHECKS = ["total", "bad_date", "outside_window", "null_customer", "repeat_customer", "earlier_repeat", "late_row"]


def customer_log_quality_report(
    log: DataFrame, stage: Callable[[DataFrame], DataFrame], settings: Settings = DEFAULT
) -> DataFrame:
    """Customer-log rows by each defect that shapes the customer series; one row per check.

    Rows meet their customer's first row through a join that broadcasts the
    few customers with very many rows, so a hot customer is not one task.
    ``stage`` writes the log in order (see :func:`previous_in_order`).

    * ``repeat_customer``: a customer already seen at a lower log id;
    * ``earlier_repeat``: a repeat dated before the customer's first row;
    * ``late_row``: dated before the row just before it in log order.
    """
    ts = parse_timestamp(F.col("created_at"), settings.timestamp_formats)
    rows = log.withColumn("created_ts", ts)
    firsts = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min_by(F.struct("log_id", "created_ts"), F.col("log_id")).alias("__first"),
        F.count(F.lit(1)).alias("__rows"),
    )
    with_first = hot_key_left_join(rows, firsts, "customer_id", "__rows", hot_rows=settings.hot_key_rows)
    repeat = F.col("customer_id").isNotNull() & (F.col("log_id") > F.col("__first.log_id"))
    earlier = repeat & (F.col("created_ts") < F.col("__first.created_ts"))
    per_row = with_first.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("created_ts").isNull()).alias("bad_date"),
        F.count_if(~in_window(F.col("created_ts"), settings.window_start, settings.window_end)).alias("outside_window"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(repeat).alias("repeat_customer"),
        F.count_if(earlier).alias("earlier_repeat"),
    )
    lagged = previous_in_order(rows.select("log_id", "created_ts"), "log_id", ["created_ts"], stage)
    late = lagged.agg(F.count_if(F.col("created_ts") < F.col("prev_created_ts")).alias("late_row"))
    wide = per_row.unionByName(late, allowMissingColumns=True)
    totals = wide.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in CUSTOMER_CHECKS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in CUSTOMER_CHECKS)
    return totals.selectExpr(f"stack({len(CUSTOMER_CHECKS)}, {pairs}) as (`check`, `rows`)")
