"""CSV exchange: spreadsheet exports in, dashboard and dimension files out.

Spark's CSV defaults do not round-trip business text: the writer trims
spaces, quotes are escaped with a backslash and every value is trimmed again
on read.  These helpers fix the options so that leading and trailing spaces,
tabs, commas, doubled quotes, line breaks and non-ASCII text survive, a null
is an empty unquoted field and an empty string is a quoted empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roastline.operators.windows import running_totals
from roastline.sources.storage import Workspace

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

#: Lines per written file.  A file whose fields may hold line breaks is read by one task, so no file may grow with the table.
FILE_LINES = 500_000

# On read, an unquoted empty field is handed over as ``nullValue`` and a quoted
# empty one as ``emptyValue``; a marker that never occurs in text keeps the two
# apart, so only the unquoted empty field becomes null.
NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

# Spreadsheet headers of the catalog and their column names in the analytics.
CATALOG_HEADER_NAMES = {
    "Subclass Name": "sub_name",
    "Origin (if not described)": "origin",
    "Roast Level ": "roast_level",
    "Green Cost/lb": "cost",
    "Blend vs. Single": "blend",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new CSV folder with header lines, text kept exactly, in files of at most ``FILE_LINES`` rows."""
    df.write.options(**WRITE_OPTIONS).option("maxRecordsPerFile", FILE_LINES).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with its types."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def normalize_column_names(df: DataFrame, renames: dict | None = None) -> DataFrame:
    """Rename known spreadsheet headers, then lower-case every column name.

    Applied straight after the scan, so headers with dots or trailing spaces
    never reach an expression.
    """
    renames = CATALOG_HEADER_NAMES if renames is None else renames
    return df.toDF(*[renames.get(c, c).lower() for c in df.columns])


# Cell texts that spreadsheet exports use for a missing value.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan"]


def null_missing_tokens(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Turn cells that hold exactly a missing-value token into null; other text is untouched."""
    tokens = MISSING_TOKENS if tokens is None else tokens
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) for c in df.columns])


def read_export(
    spark: SparkSession,
    path: str,
    first_columns: int | None = None,
    missing: list[str] | None = None,
    number: str = "row_ord",
    line_breaks: bool = True,
) -> DataFrame:
    """Read a spreadsheet or database export with a header; every column as text.

    The column ``number`` gives the order of the lines, since the first of
    several rows with the same key is the one the analytics keeps.  An export
    without it gets the position of each line, files ordered by path.
    ``first_columns`` keeps only that many leading columns besides.  Cells
    holding only a missing-value token (``NA``, ``#N/A``, ``null``, ...) become
    null; pass ``missing=[]`` to keep them as text.

    Fields may hold line breaks, for which one task reads a whole file.  With
    ``line_breaks=False``, for exports without any, large files are split.
    """
    options = READ_OPTIONS | {"multiLine": str(line_breaks).lower()}
    raw = normalize_column_names(spark.read.options(**options).option("inferSchema", "false").csv(path))
    if first_columns is not None:
        leading = raw.columns[:first_columns]
        raw = raw.select(*leading, *[c for c in raw.columns if c == number and c not in leading])
    raw = null_missing_tokens(raw, missing)
    if number in raw.columns:
        return raw.withColumn(number, F.col(number).try_cast("bigint"))
    place = F.struct(
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.file_block_start").alias("b"),
        F.monotonically_increasing_id().alias("i"),
    )
    space = Workspace(spark, "csv_import")
    numbered = running_totals(
        raw.withColumn("__place", place), [F.col("__place")], {number: F.lit(1)}, lambda rows: space.stage(rows, "lines")
    )
    return numbered.drop("__place")


def read_csv_inputs(
    spark: SparkSession,
    observed_skus: str,
    sku_header: str,
    sku_detail: str,
    transactions: str | None = None,
    customers: str | None = None,
    line_breaks: bool = True,
) -> dict[str, DataFrame]:
    """The analytics inputs from CSV exports, shaped like the Parquet tables.

    Catalog spreadsheets keep their headers (``Subclass Name``,
    ``Origin (if not described)``, ``Roast Level `` ...), each in either file;
    the SKU export's first two columns are SKU and item name.  Line order
    becomes ``row_ord`` (``line_id`` and ``log_id`` for sales and customers)
    where an export has no such column; numbers that do not read as numbers
    become null.  Further columns of the sales stay, as text.  Pass
    ``line_breaks=False`` when no field of the sales or customers has one.
    """
    out = {
        "observed_skus": read_export(spark, observed_skus, first_columns=2).select("row_ord", "sku", "item_name"),
        "sku_header": read_export(spark, sku_header),
        "sku_detail": read_export(spark, sku_detail),
    }
    if transactions is not None:
        lines = read_export(spark, transactions, number="line_id", line_breaks=line_breaks)
        if "customer_id" not in lines.columns:
            lines = lines.withColumn("customer_id", F.lit(None))
        doubles = {c: F.col(c).try_cast("double") for c in ("quantity", "price", "line_item_net_sales")}
        out["transaction_lines"] = lines.withColumns(doubles | {"customer_id": F.col("customer_id").try_cast("bigint")})
    if customers is not None:
        log = read_export(spark, customers, number="log_id", line_breaks=line_breaks)
        out["customer_log"] = log.withColumn("customer_id", F.col("customer_id").try_cast("bigint"))
    return out
