"""Raw input tables of the sales analytics.

The five inputs are stored as Parquet, one table per name under a folder:

* ``sku_header``: catalog lines (category, class, subclass, family name);
* ``sku_detail``: family attributes (origin, roast, type, green cost);
* ``observed_skus``: every SKU seen in sales, with its item name;
* ``transaction_lines``: point-of-sale lines;
* ``customer_log``: customer appearances.

Readers of the small tables select the columns the jobs use; sales lines may
have further columns, which only the sales fact reads.  Readers also turn NaN measures into null, since one NaN would poison a Spark average.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKU_HEADER_COLUMNS = ["row_ord", "category", "class", "subclass", "sub_name"]
SKU_DETAIL_COLUMNS = ["row_ord", "subclass", "origin", "roast_level", "type", "blend", "cost"]
OBSERVED_SKU_COLUMNS = ["row_ord", "sku", "item_name"]
TRANSACTION_COLUMNS = [
    "line_id", "created_at", "sku", "quantity", "price", "line_item_net_sales",
    "source", "unit_type", "customer_id",
]
CUSTOMER_LOG_COLUMNS = ["log_id", "customer_id", "created_at"]

TRANSACTION_MEASURES = ["quantity", "price", "line_item_net_sales"]

TRANSACTION_SCHEMA = (
    "line_id bigint, created_at string, sku string, quantity double, price double, "
    "line_item_net_sales double, source string, unit_type string, customer_id bigint"
)
CUSTOMER_LOG_SCHEMA = "log_id bigint, customer_id bigint, created_at string"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def null_nan(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by null in double columns."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def read_sku_header(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "sku_header")).select(*SKU_HEADER_COLUMNS)


def read_sku_detail(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "sku_detail")).select(*SKU_DETAIL_COLUMNS)


def read_observed_skus(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "observed_skus")).select(*OBSERVED_SKU_COLUMNS)


def normalize_transactions(df: DataFrame) -> DataFrame:
    """The known columns first, then any others, with NaN measures as null."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in TRANSACTION_COLUMNS]
    return null_nan(df.select(*TRANSACTION_COLUMNS, *others), TRANSACTION_MEASURES)


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_transactions(spark.read.parquet(table_path(folder, "transaction_lines")))


def read_customer_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "customer_log")).select(*CUSTOMER_LOG_COLUMNS)


@dataclass(frozen=True)
class Catalog:
    """The two catalog spreadsheets and the export of observed SKUs."""

    header: DataFrame
    detail: DataFrame
    observed: DataFrame


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """The catalog in use."""
    return Catalog(
        read_sku_header(spark, folder),
        read_sku_detail(spark, folder),
        read_observed_skus(spark, folder),
    )


def read_next_catalog(spark: SparkSession, folder: str) -> Catalog:
    """The catalog as its owners want it next, with the same observed SKUs."""
    return Catalog(
        spark.read.parquet(table_path(folder, "sku_header_next")).select(*SKU_HEADER_COLUMNS),
        spark.read.parquet(table_path(folder, "sku_detail_next")).select(*SKU_DETAIL_COLUMNS),
        read_observed_skus(spark, folder),
    )
