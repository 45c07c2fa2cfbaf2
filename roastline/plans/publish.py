"""Writing the results that others read: the sales fact, its coverage and the dashboard files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.config import DEFAULT
from roastline.operators import forecast, rollups
from roastline.plans.model import SalesModel
from roastline.sources import csv
from roastline.sources.storage import write_table


def publish_fact(m: SalesModel, output: str) -> DataFrame:
    """Write the tables ``sales_fact`` and ``join_coverage`` to ``output``; return the written fact.

    The coverage reads only the SKU, quantity and time columns of the lines.
    """
    write_table(m.coverage(), f"{output}/join_coverage")
    return write_table(m.fact, f"{output}/sales_fact")


def publish_dashboards(rolled: DataFrame, output: str) -> DataFrame:
    """Write the CSV folders ``web/b2c``, ``web/b2b`` and ``web/retail`` to ``output``, each in order.

    ``rolled`` is written first, as the table ``dashboards``, so that it is
    computed once; only b2c has a ``source``.  Returns the written table.
    """
    rolled = write_table(rolled, f"{output}/dashboards")
    for channel in ("b2c", "b2b", "retail"):
        keys = rollups.B2C_KEYS if channel == "b2c" else rollups.ROLLUP_KEYS
        rows = rolled.where(F.col("channel") == channel).select(*keys, "sales", "unit_price")
        # Few rows whatever the sales, so one file can hold them; sorted where they are written.
        csv.write_csv(rows.repartition(1).sortWithinPartitions(*keys), f"{output}/web/{channel}")
    return rolled


def sales_run_from_exports(
    spark: SparkSession,
    output: str,
    *,
    transactions: str,
    observed_skus: str,
    sku_header: str,
    sku_detail: str,
    line_breaks: bool = True,
) -> DataFrame:
    """The whole sales job from CSV exports: fact, coverage and dashboards, written to ``output``.

    ``output`` is a folder without earlier results.  Returns the fact, with
    the sales columns that the analytics does not know as text at its end.
    """
    frames = csv.read_csv_inputs(
        spark, observed_skus, sku_header, sku_detail, transactions=transactions, line_breaks=line_breaks
    )
    m = SalesModel(spark, None, job="sales_run", frames=frames)
    output = output.rstrip("/")
    fact = publish_fact(m, output)
    publish_dashboards(rollups.channel_dashboards(fact, m.settings), output)
    return fact


def forecast_run_from_exports(
    spark: SparkSession,
    output: str,
    *,
    transactions: str,
    observed_skus: str,
    sku_header: str,
    sku_detail: str,
    customers: str,
    year: int = DEFAULT.forecast_year,
    line_breaks: bool = True,
) -> DataFrame:
    """The whole wholesale forecast from CSV exports: the twelve months of ``year``.

    Writes the tables ``join_coverage``, ``monthly_series``, ``model_fits`` and
    ``forecast`` to ``output``, a folder without earlier results, and returns
    the last.  Where the customer export numbers no lines, their order decides
    which one of a customer is the first.
    """
    frames = csv.read_csv_inputs(
        spark, observed_skus, sku_header, sku_detail, transactions=transactions, customers=customers, line_breaks=line_breaks
    )
    m = SalesModel(spark, None, job="forecast_run", frames=frames)
    output = output.rstrip("/")
    write_table(m.coverage(), f"{output}/join_coverage")
    series = write_table(m.series, f"{output}/monthly_series")
    write_table(forecast.b2b_model_fits(series), f"{output}/model_fits")
    return write_table(forecast.b2b_forecast(series, year), f"{output}/forecast")
