"""The analytics jobs, one function per report, each taking ``(spark, folder)``.

``folder`` holds the input tables (see :mod:`roastline.sources.tables`).
Each job returns a DataFrame.  Jobs that publish tables or files take the new
folder to write as ``output``; without it they write under the shared folder
(``spark.checkpoint.dir``).  They return the result read back from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roastline.config import DEFAULT, Settings
from roastline.operators import catalog as cat
from roastline.operators import customers, demand, forecast, regression, rollups, skus, timeseries, transactions
from roastline.plans.history import SalesHistory
from roastline.plans.model import SalesModel
from roastline.plans.publish import publish_dashboards, publish_fact
from roastline.sources import csv, tables
from roastline.sources.storage import write_table


def _model(spark: SparkSession, folder: str, job: str, settings: Settings = DEFAULT) -> SalesModel:
    return SalesModel(spark, folder, settings, job=job)


def _model_with_next_catalog(spark: SparkSession, folder: str, job: str) -> SalesModel:
    following = tables.read_next_catalog(spark, folder)
    frames = {"sku_header": following.header, "sku_detail": following.detail, "observed_skus": following.observed}
    return SalesModel(spark, folder, job=job, frames=frames)


def _output(m: SalesModel, output: str | None) -> str:
    return output.rstrip("/") if output else m.workspace.path("results")


# Catalog --------------------------------------------------------------------


def documented_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned catalog row per SKU prefix with blend, seasonality, flags and green cost."""
    return cat.documented_catalog(tables.read_sku_header(spark, folder), tables.read_sku_detail(spark, folder))


def catalog_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Listed cost text, cost used and the rule that supplied it, per prefix."""
    return cat.catalog_costs(tables.read_sku_header(spark, folder), tables.read_sku_detail(spark, folder))


def catalog_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Prefixes built from several spreadsheet rows, and which row was kept."""
    return cat.catalog_duplicate_keys(tables.read_sku_header(spark, folder), tables.read_sku_detail(spark, folder))


# SKU dimension ----------------------------------------------------------------


def resolve_sku_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog prefix, prefix length and documented flag of every observed SKU row."""
    m = _model(spark, folder, "resolve_sku_prefix")
    return m.resolved.select("row_ord", "sku", "sku_index", "sku_index_length", "documented")


def undocumented_sku_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Origin and blend of each undocumented SKU family from its first item name."""
    m = _model(spark, folder, "undocumented_sku_inference")
    return m.families.select("sku_index", "first_row_ord", "item_name", "origin", "blend")


def sku_unit_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Size code and pounds per unit of every observed SKU row."""
    return skus.sku_unit_weights(_model(spark, folder, "sku_unit_weights").dimension_detail)


def sku_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The SKU dimension, written as a table under the shared folder and read back."""
    return _model(spark, folder, "sku_dimension").dimension


def sku_documentation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Observed SKU rows that are documented, inferred or unknown, with weight gaps."""
    return skus.sku_documentation_summary(_model(spark, folder, "sku_documentation_summary").dimension_detail)


def sku_dimension_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Export the SKU dimension as one CSV folder and return the folder read back."""
    m = _model(spark, folder, "sku_dimension_csv")
    columns = [c for c in skus.SKU_DIMENSION_COLUMNS if c != "row_ord"]
    export = m.dimension.select(*columns)
    path = f"{_output(m, output)}/sku_dimension"
    csv.write_csv(export, path)
    return csv.read_csv(spark, path, export.schema)


# Transactions -------------------------------------------------------------------


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction lines without zero quantities and with filled prices."""
    return transactions.clean_transactions(tables.read_transactions(spark, folder))


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Sale time of every line as a timestamp, and whether it is in the analysis window."""
    return transactions.parse_created_at(tables.read_transactions(spark, folder))


def sales_fact(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the sales fact, publish it as a table with its join coverage, and return it."""
    m = _model(spark, folder, "sales_fact")
    return publish_fact(m, _output(m, output))


def rejected_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Lines that do not reach the sales fact, with the reason and the SKU probably meant, as a table."""
    m = _model(spark, folder, "rejected_lines")
    lines = spark.read.parquet(tables.table_path(folder, "transaction_lines"))
    rejected = transactions.rejected_lines(lines, m.dimension_detail, m.dimension_bytes, m.settings)
    return write_table(rejected, f"{_output(m, output)}/rejected_lines")


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned in-window lines that found a weighted SKU in the dimension."""
    return _model(spark, folder, "join_coverage").coverage()


def unmatched_skus(spark: SparkSession, folder: str) -> DataFrame:
    """SKU texts of in-window lines that did not reach the fact."""
    m = _model(spark, folder, "unmatched_skus")
    return transactions.unmatched_skus(m.lines, m.dimension_detail, m.settings)


def transaction_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines by each defect the fact build handles."""
    m = _model(spark, folder, "transaction_quality_report")
    return transactions.transaction_quality_report(m.lines, m.inputs.observed, m.dimension_detail, m.settings)


def channel_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Sales channel of every fact row."""
    return transactions.channel_assignment(_model(spark, folder, "channel_assignment").fact)


def channel_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per sales channel."""
    return rollups.channel_row_counts(_model(spark, folder, "channel_row_counts").fact)


def green_cost_of_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Green-bean cost of pounds sold per channel and month."""
    return rollups.green_cost_of_sales(_model(spark, folder, "green_cost_of_sales").fact)


def sku_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, quantity and pounds per SKU, channel and month."""
    return rollups.sku_sales_monthly(_model(spark, folder, "sku_sales_monthly").fact)


def sku_demand_forecast(spark: SparkSession, folder: str, month: dt.date = dt.date(2017, 8, 1)) -> DataFrame:
    """Pounds of every SKU expected in ``month``, to plan roasting and packing, next to what was sold."""
    m = _model(spark, folder, "sku_demand_forecast")
    return demand.sku_demand_forecast(m.workspace.stage(m.fact.select("sku", "created_at", "lbs"), "sales"), month)


def coffee_margins(spark: SparkSession, folder: str) -> DataFrame:
    """What each coffee family earns per channel and year, to set prices and drop loss makers."""
    m = _model(spark, folder, "coffee_margins")
    return rollups.coffee_margins(m.fact_detail, m.catalog)


def sales_history_restatement(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the fact by month at ``store``, restate it under the next catalog, and return each month's changes.

    Reports read the stored months through :class:`roastline.plans.history.SalesHistory`.
    """
    m = _model(spark, folder, "sales_history_restatement")
    history = SalesHistory(spark, store or m.workspace.path("history"))
    history.restate(m.fact)
    return history.restate(_model_with_next_catalog(spark, folder, "sales_history_restatement").fact)


def undocumented_family_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Undocumented SKU families with what they sell, to decide which to document first."""
    m = _model(spark, folder, "undocumented_family_sales")
    return rollups.undocumented_family_sales(m.fact_detail, m.dimension_detail, m.families)


def unit_weight_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs whose price per pound is far from their family's: likely misread unit weights."""
    m = _model(spark, folder, "unit_weight_outliers")
    return rollups.unit_weight_outliers(m.fact_detail, m.workspace)


# Dashboards -------------------------------------------------------------------


def b2b_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Wholesale dashboard: monthly pounds and mean price per pound by coffee attributes."""
    return rollups.monthly_rollup(_model(spark, folder, "b2b_monthly_rollup").fact, "b2b")


def retail_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Internal wholesale (own cafes) dashboard table."""
    return rollups.monthly_rollup(_model(spark, folder, "retail_monthly_rollup").fact, "retail")


def b2c_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer dashboard table, split by Online and In Store."""
    return rollups.monthly_rollup_by_source(_model(spark, folder, "b2c_monthly_rollup").fact)


def channel_dashboards(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole dashboard job: dimension, fact, coverage, and one CSV output per channel.

    The three rollups come from one aggregation.
    """
    m = _model(spark, folder, "channel_dashboards")
    output = _output(m, output)
    # Coverage reads only the SKU, quantity and time columns, which is cheaper
    # than writing the whole fact just to count from it.
    write_table(m.coverage(), f"{output}/join_coverage")
    return publish_dashboards(m.dashboards(), output)


def channel_dashboard_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard groups that the next catalog would change, to review its edits before they are used.

    Nothing is published: both dashboards are only compared.
    """
    after = _model_with_next_catalog(spark, folder, "channel_dashboard_diff")
    return rollups.dashboard_changes(_model(spark, folder, "channel_dashboard_diff").dashboards(), after.dashboards())


# Series and customers --------------------------------------------------------


def monthly_b2b_lbs(spark: SparkSession, folder: str) -> DataFrame:
    """Wholesale pounds per month with empty months as zero."""
    return _model(spark, folder, "monthly_b2b_lbs").b2b_monthly


def monthly_lbs_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-filled monthly pounds per channel."""
    return _model(spark, folder, "monthly_lbs_by_channel").channel_monthly


def b2b_seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean wholesale pounds per month of year, with spread and a 95% interval."""
    return timeseries.seasonal_profile(_model(spark, folder, "b2b_seasonal_profile").b2b_monthly, "lbs")


def channel_seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal profile of monthly pounds for every channel."""
    monthly = _model(spark, folder, "channel_seasonal_profile").channel_monthly
    return timeseries.seasonal_profile(monthly, "lbs", ["channel"])


def customer_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First in-window appearance of every customer, by log order."""
    return timeseries.customer_first_seen(tables.read_customer_log(spark, folder))


def monthly_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """New customers per month and their running total."""
    return timeseries.monthly_new_customers(tables.read_customer_log(spark, folder))


def customer_log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-log rows by each defect that shapes the customer series."""
    m = _model(spark, folder, "customer_log_quality_report")
    return timeseries.customer_log_quality_report(m.customer_log, lambda rows: m.workspace.stage(rows, "log"))


def sales_vs_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly wholesale pounds, cumulative customers and month number."""
    return _model(spark, folder, "sales_vs_customers").series


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """New buyers of each month and channel, and how many still buy in later months."""
    return customers.customer_retention(_model(spark, folder, "customer_retention").fact)


def wholesale_account_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Wholesale accounts by pounds bought, with running share and last sale."""
    m = _model(spark, folder, "wholesale_account_ranking")
    return customers.wholesale_account_ranking(m.fact, lambda rows: m.workspace.stage(rows, "accounts"))


def customer_dimension(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One record per customer from the log and the sales, written as a table."""
    m = _model(spark, folder, "customer_dimension")
    return write_table(customers.customer_dimension(m.fact, m.customer_log), f"{_output(m, output)}/customer_dimension")


def wholesale_order_rhythm(spark: SparkSession, folder: str, date: dt.date = dt.date(2017, 9, 1)) -> DataFrame:
    """Wholesale accounts' silence on ``date`` against their usual time between orders, to call them before they are lost."""
    return customers.wholesale_order_rhythm(_model(spark, folder, "wholesale_order_rhythm").fact, date)


def coffee_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Coffee families that the same consumers buy, to recommend a further coffee."""
    m = _model(spark, folder, "coffee_affinity")
    return customers.coffee_affinity(m.fact_detail, lambda rows: m.workspace.stage(rows, "baskets"))


def customer_return_scores(spark: SparkSession, folder: str, date: dt.date = dt.date(2017, 6, 1)) -> DataFrame:
    """How likely each customer is to buy again within three months from ``date``."""
    m = _model(spark, folder, "customer_return_scores")
    return customers.customer_return_scores(m.fact, date, lambda rows: m.workspace.stage(rows, "customers"))


def b2b_active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct wholesale customers per month."""
    return rollups.b2b_active_customers_approx(_model(spark, folder, "b2b_active_customers_approx").fact)


def unit_price_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile price per pound by channel and origin."""
    return rollups.unit_price_percentiles_approx(_model(spark, folder, "unit_price_percentiles_approx").fact)


# Models and forecasts ------------------------------------------------------


def b2b_model_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Customers on month number and pounds on customers, with MSE and R squared."""
    return forecast.b2b_model_fits(_model(spark, folder, "b2b_model_fits").series)


def b2b_forecast(spark: SparkSession, folder: str, year: int = DEFAULT.forecast_year) -> DataFrame:
    """Wholesale pounds forecast for each month of ``year``."""
    return forecast.b2b_forecast(_model(spark, folder, "b2b_forecast").series, year)


def b2b_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Actual minus fitted monthly wholesale pounds."""
    return forecast.b2b_residuals(_model(spark, folder, "b2b_residuals").series)


def _residuals(spark: SparkSession, folder: str, job: str) -> DataFrame:
    m = _model(spark, folder, job)
    return m.workspace.stage(forecast.b2b_residuals(m.series), "residuals")


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin density histogram of the monthly residuals."""
    return regression.residual_histogram(_residuals(spark, folder, "residual_histogram"), "residual")


def residual_normal_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Normal fit of the monthly residuals."""
    return regression.residual_normal_fit(_residuals(spark, folder, "residual_normal_fit"), "residual")


def residual_kde(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density curve of the monthly residuals."""
    return regression.residual_kde(_residuals(spark, folder, "residual_kde"), "residual")


def b2b_forecast_backtest(spark: SparkSession, folder: str, min_train: int = 12) -> DataFrame:
    """Out-of-sample check of the chained forecast, one month ahead."""
    return forecast.b2b_forecast_backtest(_model(spark, folder, "b2b_forecast_backtest").series, min_train)


def channel_trend_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Linear trend of monthly pounds per channel."""
    return forecast.channel_trend_fits(_model(spark, folder, "channel_trend_fits").channel_monthly)


def channel_trend_forecast(spark: SparkSession, folder: str, year: int = DEFAULT.forecast_year) -> DataFrame:
    """Monthly pounds of ``year`` per channel from its trend."""
    fits = forecast.channel_trend_fits(_model(spark, folder, "channel_trend_forecast").channel_monthly)
    return forecast.channel_trend_forecast(fits, year)


def origin_trend_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Linear trend of monthly wholesale pounds per origin."""
    return forecast.origin_trend_fits(_model(spark, folder, "origin_trend_fits").b2b_by_origin)


def origin_seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean monthly wholesale pounds per origin and month of year, with a 95% interval.

    Every origin is measured on all wholesale months (zero where it sold
    nothing), so a coffee that sells only in winter shows zero summers.
    """
    monthly = forecast.origin_monthly_b2b(_model(spark, folder, "origin_seasonal_profile").b2b_by_origin)
    return timeseries.seasonal_profile(monthly, "lbs", ["origin"])


def green_purchase_plan(spark: SparkSession, folder: str, year: int = DEFAULT.forecast_year) -> DataFrame:
    """Green coffee to buy for each month of ``year``: the wholesale forecast by origin, priced."""
    m = _model(spark, folder, "green_purchase_plan")
    pounds = timeseries.gap_filled_monthly_sum(m.b2b_by_origin, "month_end", "lbs").select("month_end", "lbs")
    series = m.workspace.stage(timeseries.sales_vs_customers(pounds, m.new_customers), "series")
    return forecast.green_purchase_plan(m.b2b_by_origin, forecast.b2b_forecast(series, year), m.catalog)


def channel_trend_backtest(spark: SparkSession, folder: str, min_train: int = 12) -> DataFrame:
    """Out-of-sample check of each channel's linear trend, one month ahead."""
    return forecast.channel_trend_backtest(_model(spark, folder, "channel_trend_backtest").channel_monthly, min_train)
