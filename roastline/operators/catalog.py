"""Cleaning of the product catalog into one row per SKU prefix.

The catalog is kept as two spreadsheets: header lines name a family
(category, class, subclass) and detail lines give its origin, roast, type and
green cost.  The cleaned catalog is keyed by ``sku_index``, the stripped
``category || class || subclass``, which is the prefix of every SKU of that
family.  When spreadsheet rows collide on a key, the first header line wins,
then the first detail line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastline.config import DEFAULT, Settings
from roastline.functions import map_lookup, parse_currency, strip_key

DOCUMENTED_CATALOG_COLUMNS = [
    "sku_index", "sku_index_length", "category", "class", "subclass", "sub_name", "origin",
    "roast_level", "type", "blend", "cost", "geisha", "microlot",
]

# Columns taken from each spreadsheet, besides the subclass that joins them.
HEADER_COLUMNS = ["category", "class", "sub_name"]
DETAIL_COLUMNS = ["origin", "roast_level", "type", "cost"]


def joined_catalog_rows(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Header lines left-joined to detail lines on exact subclass text, with their key.

    Header lines without a subclass are dropped; keys are compared with SQL
    equality, so a null never matches a null.  A column that its own
    spreadsheet lacks is taken from the other one.
    """
    in_header = [c for c in HEADER_COLUMNS if c in header.columns]
    in_header += [c for c in DETAIL_COLUMNS if c not in detail.columns]
    in_detail = [c for c in [*HEADER_COLUMNS, *DETAIL_COLUMNS] if c not in in_header]
    h = header.where(F.col("subclass").isNotNull()).select(F.col("row_ord").alias("header_row"), "subclass", *in_header)
    d = detail.where(F.col("subclass").isNotNull()).select(
        F.col("row_ord").alias("detail_row"), F.col("subclass").alias("detail_subclass"), *in_detail
    )
    joined = h.join(d, h.subclass == d.detail_subclass, "left").select(
        "header_row", "subclass", *HEADER_COLUMNS, "detail_row", *DETAIL_COLUMNS
    )
    key = F.concat(strip_key(F.col("category")), strip_key(F.col("class")), strip_key(F.col("subclass")))
    return joined.withColumn("sku_index", key).where(F.col("sku_index").isNotNull())


def keep_first_per_key(rows: DataFrame) -> DataFrame:
    """One row per ``sku_index``: lowest header line, then lowest detail line."""
    order = F.struct(F.col("header_row"), F.col("detail_row"))
    payload = F.struct(*[F.col(c) for c in rows.columns if c != "sku_index"])
    kept = rows.groupBy("sku_index").agg(F.min_by(payload, order).alias("kept"))
    return kept.select("sku_index", "kept.*")


def derive_attributes(kept: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Blend, specialty flags, seasonality, roast and cost of kept catalog rows.

    * blend: ``Blend`` when the origin lists several countries (has a comma);
    * geisha / microlot: exact type labels, false when the type is missing;
    * type: ``Evergreen`` when listed so or a blend, all else ``Seasonal``;
    * roast_level: lower-cased only;
    * cost: listed cost, else the mean listed cost of the same origin text,
      else a fixed market price for a few origins.
    """
    origin = F.col("origin")
    blend = F.when(origin.contains(","), F.lit("Blend")).when(origin.isNotNull(), F.lit("Single"))
    listed = parse_currency(F.col("cost_text"))
    origin_mean = F.when(origin.isNotNull(), F.avg(listed).over(Window.partitionBy(origin)))
    fallback = map_lookup(settings.fallback_costs, origin)
    out = (
        kept.withColumnRenamed("cost", "cost_text")
        .withColumn("blend", blend)
        .withColumn("geisha", F.col("type").eqNullSafe("Geisha"))
        .withColumn("microlot", F.col("type").eqNullSafe("Microlot"))
        .withColumn(
            "type",
            F.when(F.col("type").eqNullSafe("Evergreen") | F.col("blend").eqNullSafe("Blend"), F.lit("Evergreen"))
            .otherwise(F.lit("Seasonal")),
        )
        .withColumn("roast_level", F.lower(F.col("roast_level")))
        .withColumn("listed_cost", listed)
        .withColumn("origin_mean_cost", origin_mean)
        .withColumn("fallback_cost", fallback)
        .withColumn("cost", F.coalesce("listed_cost", "origin_mean_cost", "fallback_cost"))
        .withColumn("sku_index_length", F.char_length("sku_index"))
    )
    return out


def catalog_with_lineage(header: DataFrame, detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cleaned catalog plus the kept source rows and the cost inputs, for audits."""
    return derive_attributes(keep_first_per_key(joined_catalog_rows(header, detail)), settings)


def documented_catalog(header: DataFrame, detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One cleaned row per SKU prefix (see module docstring)."""
    return catalog_with_lineage(header, detail, settings).select(*DOCUMENTED_CATALOG_COLUMNS)


def catalog_costs(header: DataFrame, detail: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per prefix: the listed cost text, the cost used and which rule supplied it."""
    full = catalog_with_lineage(header, detail, settings)
    source = (
        F.when(F.col("cost").isNull(), F.lit(None))
        .when(F.col("listed_cost").isNotNull(), F.lit("listed"))
        .when(F.col("origin_mean_cost").isNotNull(), F.lit("origin_mean"))
        .when(F.col("fallback_cost").isNotNull(), F.lit("fallback"))
    )
    return full.select("sku_index", "origin", "cost_text", "cost", source.alias("cost_source"))


def catalog_duplicate_keys(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Prefixes built from more than one joined spreadsheet row, with the row that was kept."""
    rows = joined_catalog_rows(header, detail)
    order = F.struct(F.col("header_row"), F.col("detail_row"))
    kept = F.min_by(F.struct("header_row", "detail_row"), order)
    return (
        rows.groupBy("sku_index")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("header_row").alias("header_rows"),
            F.count_distinct("detail_row").alias("detail_rows"),
            kept.alias("kept"),
        )
        .where(F.col("rows") > 1)
        .select(
            "sku_index", "rows", "header_rows", "detail_rows",
            F.col("kept.header_row").alias("kept_header_row"),
            F.col("kept.detail_row").alias("kept_detail_row"),
        )
    )
