"""Point-of-sale lines: cleaning, dating, the sales fact and its validation.

The sales fact is the large table of the analytics.  It is built with one scan
of the transaction lines: a projection that cleans and dates each line, a
filter on the analysis window and one join to the SKU dimension.  Reports
over lines that miss the dimension first aggregate the lines per SKU text, so
the join and the shuffle behind them carry one row per distinct SKU rather
than one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.config import DEFAULT, Settings
from roastline.functions import channel_of, in_window, parse_timestamp
from roastline.functions.timestamps import parsed_in_window, text_in_window
from roastline.operators.joins import checked_broadcast_join

TRANSACTION_COLUMNS = [
    "line_id", "created_at", "sku", "quantity", "price", "line_item_net_sales",
    "source", "unit_type", "customer_id",
]
SALES_FACT_COLUMNS = [
    *TRANSACTION_COLUMNS, "sub_name", "origin", "roast_level", "type", "blend", "cost",
    "geisha", "microlot", "unit_lbs", "lbs", "unit_price",
]
FAMILY_COLUMNS = ["sku_index", "documented"]


def other_columns(lines: DataFrame) -> list[Column]:
    """Columns of an export that the analytics does not know; those named like a fact column are left out."""
    known = {*SALES_FACT_COLUMNS, *FAMILY_COLUMNS}
    return [F.col(f"`{c}`") for c in lines.columns if c not in known]


def is_zero_quantity(quantity: Column) -> Column:
    """Exactly zero; null and negative quantities are real lines and are kept."""
    return quantity.eqNullSafe(0)


def filled_price(price: Column, net_sales: Column, quantity: Column) -> Column:
    """Per-item price, filled from net sales / quantity when missing (null if either is)."""
    return F.coalesce(price, F.try_divide(net_sales, quantity))


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Drop zero-quantity lines and fill missing prices; everything else passes through."""
    return lines.where(~is_zero_quantity(F.col("quantity"))).withColumn(
        "price", filled_price(F.col("price"), F.col("line_item_net_sales"), F.col("quantity"))
    )


def parse_created_at(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each line's sale time parsed from text, and whether it lies in the analysis window."""
    ts = parse_timestamp(F.col("created_at"), settings.timestamp_formats)
    return lines.select(
        "line_id", "created_at", ts.alias("created_ts"),
        in_window(ts, settings.window_start, settings.window_end).alias("in_window"),
    )


def dated_in_window(cleaned: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cleaned lines whose sale time parses and lies in the window, with ``created_at`` as a timestamp."""
    text = F.col("created_at")
    formats = settings.timestamp_formats
    kept = cleaned.where(text_in_window(text, settings.window_start, settings.window_end, formats))
    return kept.withColumn("created_at", parsed_in_window(text, formats))


def sales_fact_detail(
    lines: DataFrame,
    dimension: DataFrame,
    dimension_bytes: int,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """The sales fact with the dimension's ``sku_index`` and ``documented`` kept for reports.

    A line joins every dimension row with its exact SKU text and a unit weight;
    a SKU listed twice in the dimension yields two fact rows.  Further columns
    of the lines pass through unchanged, last.
    """
    dated = dated_in_window(clean_transactions(lines), settings)
    weighted = dimension.where(F.col("unit_lbs").isNotNull()).select(
        "sku", "sub_name", "origin", "roast_level", "type", "blend", "cost", "geisha", "microlot",
        "unit_lbs", "sku_index", "documented",
    )
    joined = checked_broadcast_join(
        dated, weighted, ["sku"], "inner", small_bytes=dimension_bytes,
        spread=[F.col("line_id"), F.col("created_at")], settings=settings,
    )
    return joined.select(
        *TRANSACTION_COLUMNS,
        "sub_name", "origin", "roast_level", "type", "blend", "cost", "geisha", "microlot", "unit_lbs",
        (F.col("unit_lbs") * F.col("quantity")).alias("lbs"),
        F.try_divide(F.col("price"), F.col("unit_lbs")).alias("unit_price"),
        *FAMILY_COLUMNS,
        *other_columns(lines),
    )


def sales_fact(detail: DataFrame) -> DataFrame:
    return detail.select(*SALES_FACT_COLUMNS, *other_columns(detail))


def with_channel(fact: DataFrame) -> DataFrame:
    return fact.withColumn("channel", channel_of(F.col("source"), F.col("unit_type")))


def channel_assignment(fact: DataFrame) -> DataFrame:
    """Each fact row labelled b2c, b2b, retail or null."""
    return with_channel(fact).select("line_id", "sku", "source", "unit_type", "channel")


def dimension_weights_per_sku(dimension: DataFrame) -> DataFrame:
    """Per SKU text: dimension rows with and without a unit weight."""
    return dimension.groupBy("sku").agg(
        F.count("unit_lbs").alias("weighted_rows"),
        F.count_if(F.col("unit_lbs").isNull()).alias("unweighted_rows"),
    )


def _window_lines_per_sku(lines: DataFrame, settings: Settings) -> DataFrame:
    dated = dated_in_window(clean_transactions(lines), settings)
    return dated.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
    )


def join_coverage(lines: DataFrame, dimension: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """How many cleaned in-window lines reach a weighted dimension row.

    A line matching k weighted dimension rows counts k times, so a SKU listed
    twice can push the match rate past 100%.
    """
    return _coverage(_window_lines_per_sku(lines, settings), dimension)


def _coverage(per_sku: DataFrame, dimension: DataFrame) -> DataFrame:
    weights = dimension_weights_per_sku(dimension)
    joined = per_sku.join(weights, "sku", "left")
    matched = F.col("lines") * F.coalesce(F.col("weighted_rows"), F.lit(0))
    unmatched = F.col("lines") * F.when(F.col("weighted_rows").isNull(), F.lit(1)).otherwise(F.col("unweighted_rows"))
    totals = joined.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce(F.sum(matched), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.sum(unmatched), F.lit(0)).cast("bigint").alias("unmatched_rows"),
    )
    return totals.withColumn(
        "matched_pct", F.try_divide(F.col("matched_rows") * F.lit(100.0), F.col("input_rows").cast("double"))
    )


def unmatched_skus(lines: DataFrame, dimension: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """SKU texts of in-window lines that reach no weighted dimension row, with line counts."""
    per_sku = _window_lines_per_sku(lines, settings)
    weights = dimension_weights_per_sku(dimension)
    joined = per_sku.join(weights, "sku", "left")
    return joined.where(F.coalesce(F.col("weighted_rows"), F.lit(0)) == 0).select(
        "sku", "lines", "quantity", F.col("weighted_rows").isNotNull().alias("in_dimension")
    )


QUALITY_CHECKS = [
    "total", "repeated_row", "bad_date", "outside_window", "zero_quantity", "null_quantity",
    "negative_quantity", "price_filled", "price_missing", "unknown_sku", "no_weight", "no_channel",
]


def transaction_quality_report(
    lines: DataFrame, observed: DataFrame, dimension: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Lines by each defect the fact build handles; one row per check, repeats counted.

    Per-line checks are counted per SKU text in one aggregation, so the
    SKU-level checks need only a join of distinct SKUs.  Repeated lines are
    lines beyond the first with the same ``line_id``, since lines sharing an
    id are exact copies of each other.
    """
    # Parse once per line; the checks below read the parsed column.
    parsed = lines.select("sku", "quantity", "price", "line_item_net_sales", "source", "unit_type",
                          parse_timestamp(F.col("created_at"), settings.timestamp_formats).alias("__ts"))
    ts = F.col("__ts")
    q = F.col("quantity")
    price_null = F.col("price").isNull()
    fill = F.try_divide(F.col("line_item_net_sales"), q)
    per_sku = parsed.groupBy("sku").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ts.isNull()).alias("bad_date"),
        F.count_if(~in_window(ts, settings.window_start, settings.window_end)).alias("outside_window"),
        F.count_if(q == 0).alias("zero_quantity"),
        F.count_if(q.isNull()).alias("null_quantity"),
        F.count_if(q < 0).alias("negative_quantity"),
        F.count_if(price_null & fill.isNotNull()).alias("price_filled"),
        F.count_if(price_null & fill.isNull()).alias("price_missing"),
        F.count_if(channel_of(F.col("source"), F.col("unit_type")).isNull()).alias("no_channel"),
    )
    known = observed.select("sku").distinct().withColumn("__known", F.lit(True))
    weights = dimension_weights_per_sku(dimension)
    sku_flags = per_sku.join(known, "sku", "left").join(weights, "sku", "left")
    unknown = F.col("__known").isNull()
    no_weight = F.col("__known").isNotNull() & (F.coalesce(F.col("weighted_rows"), F.lit(0)) == 0)
    line_counts = sku_flags.agg(
        *[F.sum(c).alias(c) for c in ["total", "bad_date", "outside_window", "zero_quantity", "null_quantity",
                                      "negative_quantity", "price_filled", "price_missing", "no_channel"]],
        F.sum(F.when(unknown, F.col("total")).otherwise(0)).alias("unknown_sku"),
        F.sum(F.when(no_weight, F.col("total")).otherwise(0)).alias("no_weight"),
    )
    repeats = (
        lines.groupBy("line_id").count().agg(F.sum(F.col("count") - 1).alias("repeated_row"))
    )
    wide = line_counts.unionByName(repeats, allowMissingColumns=True)
    totals = wide.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_CHECKS])
    pairs = ", ".join(f"'{c}', `{c}`" for c in QUALITY_CHECKS)
    return totals.selectExpr(f"stack({len(QUALITY_CHECKS)}, {pairs}) as (`check`, `rows`)")


def _loose_sku(sku: Column) -> Column:
    """SKU text without letter case (A to Z), spaces, tabs, dots and dashes; null when nothing is left."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.nullif(F.translate(sku, upper + " \t.-", upper.lower()), F.lit(""))


def rejected_lines(lines: DataFrame, dimension: DataFrame, dimension_bytes: int, settings: Settings = DEFAULT) -> DataFrame:
    """Lines that give no fact row, as exported, with the first reason that holds.

    A line with an unknown SKU gets the one weighted SKU that differs from it
    only in letter case, spaces, tabs, dots or dashes, if there is exactly one.
    """
    status = dimension.groupBy("sku").agg(F.max(F.col("unit_lbs").isNotNull()).alias("weighted"))
    spread = [F.col("line_id"), F.col("created_at")]
    rows = checked_broadcast_join(
        lines.select(*TRANSACTION_COLUMNS), status, ["sku"], "left", small_bytes=dimension_bytes, spread=spread, settings=settings
    )
    ts = parse_timestamp(F.col("created_at"), settings.timestamp_formats)
    reason = (
        F.when(is_zero_quantity(F.col("quantity")), "zero_quantity")
        .when(ts.isNull(), "bad_date")
        .when(~in_window(ts, settings.window_start, settings.window_end), "outside_window")
        .when(F.col("weighted").isNull(), "unknown_sku")
        .when(~F.col("weighted"), "no_weight")
    )
    rejected = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    similar = (
        dimension.where(F.col("unit_lbs").isNotNull())
        .groupBy(_loose_sku(F.col("sku")).alias("loose"))
        .agg(F.min("sku").alias("suggested_sku"), F.max("sku").alias("other"))
        .where(F.col("loose").isNotNull() & (F.col("suggested_sku") == F.col("other")))
        .drop("other")
    )
    rejected = rejected.withColumn("loose", F.when(F.col("reason") == "unknown_sku", _loose_sku(F.col("sku"))))
    suggested = checked_broadcast_join(
        rejected, similar, ["loose"], "left", small_bytes=dimension_bytes, spread=spread, settings=settings
    )
    return suggested.select(*TRANSACTION_COLUMNS, "reason", "suggested_sku")
