"""From observed SKUs to the SKU dimension.

Every SKU seen in sales is matched to its catalog prefix.  Prefixes with a
catalog origin are *documented*; the rest form *undocumented families* whose
origin and blend are inferred from the item name of the family's first SKU.
The unit weight in pounds is decoded from the SKU's size code, the lb/oz
wording of the name and the four-pack prefix.

The catalog is small and does not grow with sales, so it is broadcast after
its row count is checked; observed SKUs and families are joined with the
same checked strategy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline import config
from roastline.config import DEFAULT, Settings
from roastline.functions import (
    apply_multipack,
    decode_unit_weight,
    extract_size_code,
    first_word,
    is_multipack,
    map_lookup,
)
from roastline.operators.joins import checked_broadcast_join

ATTRIBUTES = ["sub_name", "origin", "roast_level", "type", "blend", "cost", "geisha", "microlot"]
SKU_DIMENSION_COLUMNS = ["row_ord", "sku", *ATTRIBUTES, "unit_lbs"]


def resolve_sku_prefix(observed: DataFrame, catalog: DataFrame, catalog_bytes: int, settings: Settings = DEFAULT) -> DataFrame:
    """Catalog prefix of every observed SKU row.

    The prefix is the first five characters of the SKU unless a longer
    catalog key is a prefix of it; among several such keys, the one from the
    latest header line wins.  Long keys are grouped by their first five
    characters, so each SKU meets only the few candidates that share its
    first five characters, through an equi-join rather than a theta join.

    Adds ``sku_index``, ``sku_index_length`` (5 when the prefix is not a
    catalog key) and ``documented`` (the prefix has a catalog origin).
    """
    n = config.PREFIX_LENGTH
    long_keys = (
        catalog.where(F.col("sku_index_length") > n)
        .groupBy(F.substring("sku_index", 1, n).alias("__head"))
        .agg(F.sort_array(F.collect_list(F.struct(-F.col("header_row"), F.col("sku_index")))).alias("__candidates"))
    )
    with_head = observed.withColumn("__head", F.substring("sku", 1, n))
    spread = [F.col("row_ord")]
    matched = checked_broadcast_join(with_head, long_keys, ["__head"], "left", small_bytes=catalog_bytes, spread=spread, settings=settings)
    fitting = F.filter("__candidates", lambda c: F.startswith(F.col("sku"), c["sku_index"]))
    winner = F.try_element_at(fitting, F.lit(1))["sku_index"]
    resolved = matched.withColumn("sku_index", F.coalesce(winner, F.col("__head"))).drop("__head", "__candidates")
    keys = catalog.select(
        "sku_index",
        F.col("sku_index_length").alias("__catalog_length"),
        F.col("origin").isNotNull().alias("documented"),
    )
    out = checked_broadcast_join(resolved, keys, ["sku_index"], "left", small_bytes=catalog_bytes, spread=spread, settings=settings)
    return out.withColumn("sku_index_length", F.coalesce("__catalog_length", F.lit(n))).withColumn(
        "documented", F.coalesce("documented", F.lit(False))
    ).drop("__catalog_length")


def infer_origin(name: str, settings: Settings = DEFAULT):
    """Origin named by the first word of an item name, or ``Unknown``."""
    word = first_word(F.col(name))
    known = F.when(word.isin(*settings.origins), word)
    return F.coalesce(known, map_lookup(settings.origin_aliases, word), F.lit("Unknown"))


def undocumented_sku_inference(resolved: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per undocumented prefix: its first observed row, item name, inferred origin and blend.

    The first row is the lowest ``row_ord``; a missing item name reads as
    ``Unknown``.  The aggregation is partial per task, so a family with many
    SKUs never gathers its rows in one place.
    """
    first = (
        resolved.where(~F.col("documented"))
        .groupBy("sku_index")
        .agg(F.min_by(F.struct("row_ord", "item_name"), F.col("row_ord")).alias("first"))
        .select(
            "sku_index",
            F.col("first.row_ord").alias("first_row_ord"),
            F.coalesce(F.col("first.item_name"), F.lit("Unknown")).alias("item_name"),
        )
    )
    origin = infer_origin("item_name", settings)
    return first.withColumn("origin", origin).withColumn(
        "blend", F.when(F.col("origin") == "Unknown", F.lit("Blend")).otherwise(F.lit("Single"))
    )


def sku_dimension_detail(
    resolved: DataFrame,
    catalog: DataFrame,
    catalog_bytes: int,
    families: DataFrame,
    family_bytes: int,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Every observed SKU row with its attributes, unit weight and the facts behind them.

    Documented rows take the catalog attributes of their prefix.  Undocumented
    rows take origin and blend from their family's inference; their other
    attributes come from the catalog row of the prefix when one exists
    without an origin.  The ``25`` size code reads the row's own item name
    when documented, and the family's first item name otherwise.
    """
    attrs = catalog.select("sku_index", *[F.col(c).alias(f"__cat_{c}") for c in ATTRIBUTES])
    fam = families.select(
        "sku_index",
        F.col("item_name").alias("__family_name"),
        F.col("origin").alias("__family_origin"),
        F.col("blend").alias("__family_blend"),
    )
    spread = [F.col("row_ord")]
    rows = checked_broadcast_join(resolved, attrs, ["sku_index"], "left", small_bytes=catalog_bytes, spread=spread, settings=settings)
    rows = checked_broadcast_join(rows, fam, ["sku_index"], "left", small_bytes=family_bytes, spread=spread, settings=settings)
    documented = F.col("documented")
    picked = {c: F.col(f"__cat_{c}") for c in ATTRIBUTES}
    picked["origin"] = F.when(documented, F.col("__cat_origin")).otherwise(F.col("__family_origin"))
    picked["blend"] = F.when(documented, F.col("__cat_blend")).otherwise(F.col("__family_blend"))
    weight_name = F.when(documented, F.coalesce(F.col("item_name"), F.lit("Unknown"))).otherwise(F.col("__family_name"))
    size_code = extract_size_code(F.col("sku"))
    base = decode_unit_weight(size_code, weight_name, settings.size_code_pounds, settings.strict_size_codes)
    return rows.select(
        "row_ord", "sku", "item_name", "sku_index", "sku_index_length", "documented",
        *[picked[c].alias(c) for c in ATTRIBUTES],
        size_code.alias("size_code"),
        (is_multipack(F.col("sku_index")) & base.isNotNull()).alias("four_pack"),
        apply_multipack(base, F.col("sku_index")).alias("unit_lbs"),
    )


def sku_dimension(detail: DataFrame) -> DataFrame:
    """The published SKU dimension: one row per observed SKU row."""
    return detail.select(*SKU_DIMENSION_COLUMNS)


def sku_unit_weights(detail: DataFrame) -> DataFrame:
    return detail.select("row_ord", "sku", "size_code", "unit_lbs")


def sku_documentation_summary(detail: DataFrame) -> DataFrame:
    """Observed SKU rows by documentation status, to track catalog upkeep."""
    status = (
        F.when(F.col("documented"), F.lit("documented"))
        .when(F.col("origin") == "Unknown", F.lit("unknown_origin"))
        .otherwise(F.lit("inferred_origin"))
    )
    counts = detail.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_distinct("sku_index").alias("families"),
        F.count_if(F.col("unit_lbs").isNull()).alias("no_weight"),
        F.count_if(F.col("four_pack")).alias("four_pack"),
    )
    spark = detail.sparkSession
    statuses = spark.createDataFrame([("documented",), ("inferred_origin",), ("unknown_origin",)], "status string")
    filled = statuses.join(counts, "status", "left").select(
        "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["skus", "families", "no_weight", "four_pack"]],
    )
    total = detail.agg(F.count(F.lit(1)).cast("double")).scalar()
    return filled.withColumn("share", F.try_divide(F.col("skus").cast("double"), total))
