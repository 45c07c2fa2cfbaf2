"""One run of the sales analytics over a folder of input tables.

:class:`SalesModel` wires the operators together in the order the analytics
needs them and stages the intermediate tables that grow with the data (SKU
families, SKU dimension, monthly series) under the shared folder.  Staging
cuts the lineage, so a lost executor recomputes from the staged copy, gives
the broadcast decisions a measured size, and lets several reports reuse
one computation.  The large tables (transaction lines, customer log) are only
scanned, never staged, except where a job is asked to publish the fact.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roastline.config import DEFAULT, Settings
from roastline.operators import catalog as cat
from roastline.operators import forecast, rollups, skus, timeseries, transactions
from roastline.operators.joins import table_bytes
from roastline.sources import tables
from roastline.sources.storage import Workspace


class SalesModel:
    """Lazily built, staged pieces of one analytics run over ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        settings: Settings = DEFAULT,
        job: str = "sales",
        workspace: Workspace | None = None,
        transaction_lines: DataFrame | None = None,
        frames: dict[str, DataFrame] | None = None,
    ):
        """``frames`` may supply any input table, or ``sales_fact``, by name instead of reading or building it."""
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.workspace = workspace or Workspace(spark, job)
        self._frames = dict(frames or {})
        if transaction_lines is not None:
            self._frames["transaction_lines"] = transaction_lines

    # Raw inputs -----------------------------------------------------------
    @cached_property
    def inputs(self) -> tables.Catalog:
        f = self._frames
        if {"sku_header", "sku_detail", "observed_skus"} <= set(f):
            return tables.Catalog(f["sku_header"], f["sku_detail"], f["observed_skus"])
        return tables.read_catalog(self.spark, self.folder)

    @property
    def lines(self) -> DataFrame:
        if "transaction_lines" in self._frames:
            return tables.normalize_transactions(self._frames["transaction_lines"])
        return tables.read_transactions(self.spark, self.folder)

    @property
    def customer_log(self) -> DataFrame:
        if "customer_log" in self._frames:
            return self._frames["customer_log"].select(*tables.CUSTOMER_LOG_COLUMNS)
        return tables.read_customer_log(self.spark, self.folder)

    # Catalog and SKU dimension ---------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        """Cleaned catalog with lineage columns.

        Built from the two catalog spreadsheets, which do not grow with sales,
        so it stays small; it is staged once for the several joins that use it.
        """
        return self.workspace.stage(
            cat.catalog_with_lineage(self.inputs.header, self.inputs.detail, self.settings).coalesce(1), "catalog"
        )

    @cached_property
    def catalog_bytes(self) -> int:
        return table_bytes(self.catalog)

    @cached_property
    def resolved(self) -> DataFrame:
        return skus.resolve_sku_prefix(self.inputs.observed, self.catalog, self.catalog_bytes, self.settings)

    @cached_property
    def families(self) -> DataFrame:
        """Undocumented SKU families and their inferred origin, staged."""
        return self.workspace.stage(skus.undocumented_sku_inference(self.resolved, self.settings), "families")

    @cached_property
    def family_bytes(self) -> int:
        return table_bytes(self.families)

    @cached_property
    def dimension_detail(self) -> DataFrame:
        """Every observed SKU row with attributes, weight and documentation facts, staged."""
        detail = skus.sku_dimension_detail(
            self.resolved, self.catalog, self.catalog_bytes, self.families, self.family_bytes, self.settings
        )
        return self.workspace.stage(detail, "sku_dimension")

    @cached_property
    def dimension_bytes(self) -> int:
        return table_bytes(self.dimension_detail)

    @property
    def dimension(self) -> DataFrame:
        return skus.sku_dimension(self.dimension_detail)

    # Sales fact ------------------------------------------------------------
    @property
    def fact_detail(self) -> DataFrame:
        """The sales fact, with the SKU family keys, as a lazy plan over the transaction lines."""
        return transactions.sales_fact_detail(self.lines, self.dimension_detail, self.dimension_bytes, self.settings)

    @property
    def fact(self) -> DataFrame:
        """The sales fact: as given in ``frames``, for example from a stored history, or built from the lines."""
        if "sales_fact" in self._frames:
            return self._frames["sales_fact"]
        return transactions.sales_fact(self.fact_detail)

    # Series ------------------------------------------------------------------
    @cached_property
    def b2b_monthly(self) -> DataFrame:
        """Gap-filled monthly wholesale pounds (one row per month)."""
        return timeseries.monthly_b2b_lbs(self.fact)

    @cached_property
    def b2b_by_origin(self) -> DataFrame:
        """Wholesale pounds per origin and month, staged."""
        return self.workspace.stage(forecast.b2b_lbs_by_origin(self.fact), "b2b_by_origin")

    @cached_property
    def channel_monthly(self) -> DataFrame:
        """Gap-filled monthly pounds per channel, staged."""
        return self.workspace.stage(timeseries.monthly_lbs_by_channel(self.fact), "monthly_lbs_by_channel")

    @cached_property
    def new_customers(self) -> DataFrame:
        return timeseries.monthly_new_customers(self.customer_log, self.settings)

    @cached_property
    def series(self) -> DataFrame:
        """Monthly wholesale pounds, cumulative customers and month number, staged."""
        return self.workspace.stage(
            timeseries.sales_vs_customers(self.b2b_monthly, self.new_customers), "sales_vs_customers"
        )

    def coverage(self) -> DataFrame:
        return transactions.join_coverage(self.lines, self.dimension_detail, self.settings)

    def dashboards(self) -> DataFrame:
        return rollups.channel_dashboards(self.fact, self.settings)
