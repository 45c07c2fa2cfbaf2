"""Monthly dashboard rollups and per-channel sales reports over the sales fact.

Every report here is one partial-plus-final aggregation: each task combines
its own rows per group before the shuffle, so a hot SKU or origin costs no
more shuffle than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastline.config import CHANNELS, DEFAULT, Settings
from roastline.functions import in_channel, relabel_source
from roastline.operators.joins import checked_broadcast_join, table_bytes
from roastline.operators.transactions import with_channel
from roastline.operators.windows import running_totals
from roastline.sources.storage import Workspace

ROLLUP_REQUIRED = ["created_at", "source", "origin", "blend", "roast_level", "type", "unit_price", "lbs"]
ROLLUP_KEYS = ["year", "month", "origin", "blend", "roast_level", "type"]
B2C_KEYS = ["year", "month", "origin", "source", "blend", "roast_level", "type"]
DASHBOARD_COLUMNS = [
    "channel", "year", "month", "origin", "source", "blend", "roast_level", "type", "sales", "unit_price",
]


def _complete_rows(fact: DataFrame) -> DataFrame:
    """Rows with every rollup field present; drops every SKU without catalog roast and type."""
    return fact.dropna(subset=ROLLUP_REQUIRED)


def _rollup(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (
        rows.withColumns({"year": F.year("created_at"), "month": F.month("created_at")})
        .groupBy(*keys)
        .agg(F.sum("lbs").alias("sales"), F.avg("unit_price").alias("unit_price"))
    )


def monthly_rollup(fact: DataFrame, channel: str) -> DataFrame:
    """Pounds (``sales``) and the plain mean price per pound by month and coffee attributes."""
    rows = _complete_rows(fact.where(in_channel(channel, F.col("source"), F.col("unit_type"))))
    return _rollup(rows, ROLLUP_KEYS).select(*ROLLUP_KEYS, "sales", "unit_price")


def monthly_rollup_by_source(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The consumer rollup, split by ``Online`` and ``In Store``."""
    rows = _complete_rows(fact.where(in_channel("b2c", F.col("source"), F.col("unit_type"))))
    rows = rows.withColumn("source", relabel_source(F.col("source"), settings.source_labels)).where(
        F.col("source").isNotNull()
    )
    return _rollup(rows, B2C_KEYS).select(*B2C_KEYS, "sales", "unit_price")


def channel_dashboards(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """All three dashboard rollups from one scan and one aggregation.

    ``source`` is a grouping key only for consumer rows and null elsewhere,
    so each channel's rows equal its own rollup.
    """
    rows = _complete_rows(with_channel(fact).where(F.col("channel").isNotNull()))
    source = F.when(F.col("channel") == "b2c", relabel_source(F.col("source"), settings.source_labels))
    rows = rows.withColumn("source", source).where((F.col("channel") != "b2c") | F.col("source").isNotNull())
    return _rollup(rows, ["channel", *B2C_KEYS]).select(*DASHBOARD_COLUMNS)


def dashboard_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Groups whose values differ between two results of :func:`channel_dashboards`.

    ``change`` is ``added`` or ``removed`` when only one result has the group,
    and ``changed`` when pounds or price differ by more than ``tolerance``,
    relative to the larger value or to one.
    """
    keys = ["channel", *B2C_KEYS]
    values = F.struct("sales", "unit_price")
    sides = before.select(*keys, values.alias("before")).unionByName(
        after.select(*keys, values.alias("after")), allowMissingColumns=True
    )
    groups = sides.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))

    def differs(name: str) -> Column:
        a, b = F.col(f"before.{name}"), F.col(f"after.{name}")
        return F.abs(a - b) > tolerance * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))

    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(differs("sales") | differs("unit_price"), "changed")
    )
    return groups.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *keys, "change",
        F.col("before.sales").alias("sales_before"), F.col("after.sales").alias("sales_after"),
        F.col("before.unit_price").alias("unit_price_before"), F.col("after.unit_price").alias("unit_price_after"),
    )


def channel_row_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per channel; all three channels appear, zero when empty."""
    counts = with_channel(fact).groupBy("channel").count()
    channels = fact.sparkSession.createDataFrame([(c,) for c in CHANNELS], "channel string")
    return channels.join(counts, "channel", "left").select(
        "channel", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("n")
    )


def green_cost_of_sales(fact: DataFrame) -> DataFrame:
    """Green-bean cost of the pounds sold, per channel and month."""
    costed = F.col("lbs").isNotNull() & F.col("cost").isNotNull()
    return (
        with_channel(fact)
        .where(F.col("channel").isNotNull())
        .groupBy("channel", F.year("created_at").alias("year"), F.month("created_at").alias("month"))
        .agg(
            F.sum("lbs").alias("lbs"),
            F.sum(F.when(costed, F.col("lbs"))).alias("costed_lbs"),
            F.sum(F.when(costed, F.col("lbs") * F.col("cost"))).alias("green_cost"),
            F.count_if(~costed).alias("uncosted_rows"),
        )
    )


def coffee_margins(fact_detail: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each coffee family earns per channel and year, after discounts and green coffee.

    Of list value (price times quantity) and net value, one stands in for the
    other where it is missing; the catalog's mean cost of an origin stands in
    for a missing cost.  The margin covers only rows with both a net value and
    a green cost, whose sales are ``costed_sales``.
    """
    # The catalog has few origins, however much is sold.
    means = catalog.where(F.col("origin").isNotNull()).groupBy("origin").agg(F.avg("cost").alias("mean_cost"))
    rows = with_channel(fact_detail).where(F.col("channel").isNotNull()).join(F.broadcast(means), "origin", "left")
    listed, net = F.col("price") * F.col("quantity"), F.col("line_item_net_sales")
    rows = rows.withColumns({"list": F.coalesce(listed, net), "net": F.coalesce(net, listed), "green": F.col("lbs") * F.coalesce("cost", "mean_cost")})
    costed = F.col("net").isNotNull() & F.col("green").isNotNull()
    sums = rows.groupBy("channel", F.year("created_at").alias("year"), "sku_index").agg(
        F.sum("lbs").alias("lbs"), F.sum("list").alias("list_sales"), F.sum("net").alias("net_sales"),
        F.sum(F.when(costed, F.col("net"))).alias("costed_sales"), F.sum(F.when(costed, F.col("green"))).alias("green_cost"),
    )
    return sums.withColumn("margin", F.col("costed_sales") - F.col("green_cost"))


def sku_sales_monthly(fact: DataFrame) -> DataFrame:
    """Lines, quantity and pounds per SKU, channel and month."""
    return (
        with_channel(fact)
        .where(F.col("channel").isNotNull())
        .groupBy("sku", "channel", F.year("created_at").alias("year"), F.month("created_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("lbs").alias("lbs"),
        )
    )


def undocumented_family_sales(fact_detail: DataFrame, dimension_detail: DataFrame, families: DataFrame) -> DataFrame:
    """SKU families missing from the catalog, with what they sell.

    Fact rows are first summed per SKU text, then matched to the families of
    undocumented SKUs, so the join carries one row per SKU.
    """
    undocumented = dimension_detail.where(~F.col("documented"))
    members = undocumented.groupBy("sku_index").agg(
        F.count(F.lit(1)).alias("skus"),
        F.count("unit_lbs").alias("weighted_skus"),
    )
    sku_family = undocumented.select("sku", "sku_index").distinct()
    per_sku = fact_detail.where(~F.col("documented")).groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("lbs").alias("lbs"),
        F.min("created_at").alias("first_sale"),
        F.max("created_at").alias("last_sale"),
    )
    sales = per_sku.join(sku_family, "sku").groupBy("sku_index").agg(
        F.sum("lines").alias("lines"),
        F.sum("lbs").alias("lbs"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )
    return (
        families.select("sku_index", "origin")
        .join(members, "sku_index", "left")
        .join(sales, "sku_index", "left")
        .select(
            "sku_index", "origin",
            F.coalesce("skus", F.lit(0)).cast("bigint").alias("skus"),
            F.coalesce("weighted_skus", F.lit(0)).cast("bigint").alias("weighted_skus"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("lbs", F.lit(0.0)).alias("lbs"),
            "first_sale", "last_sale",
        )
    )


def b2b_active_customers_approx(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Approximate distinct wholesale customers per month (HyperLogLog++), with exact line counts."""
    from roastline.functions import month_end

    return (
        fact.where(in_channel("b2b", F.col("source"), F.col("unit_type")) & F.col("customer_id").isNotNull())
        .groupBy(month_end(F.col("created_at")).alias("month_end"))
        .agg(
            F.approx_count_distinct("customer_id", settings.approx_distinct_rsd).alias("customers"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def unit_price_percentiles_approx(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Approximate median and 90th percentile price per pound by channel and origin."""
    return (
        with_channel(fact)
        .where(F.col("channel").isNotNull() & F.col("origin").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("channel", "origin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("unit_price", [0.5, 0.9], settings.percentile_accuracy).alias("__p"),
        )
        .select("channel", "origin", "n", F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"))
    )


def unit_weight_outliers(fact_detail: DataFrame, space: Workspace, factor: float = 4.0, settings: Settings = DEFAULT) -> DataFrame:
    """SKUs whose price per pound is far from their siblings', a sign of a misread weight.

    A unit weight decoded wrongly (2.5 oz read as 2.5 lb, a missed four-pack)
    moves a SKU's price per pound by the same factor.  The median price of
    every SKU is compared with the median over the other SKUs of its family,
    each counted once however much it sells; SKUs at least ``factor`` off
    either way are returned.  Of two SKUs that disagree both are, since either
    may be misread; a SKU without siblings never is.  A SKU's own median is
    approximate (bounded memory per SKU), that of the siblings is exact.
    """
    per_sku = fact_detail.where(F.col("unit_price").isNotNull()).groupBy("sku", "sku_index", "documented", "unit_lbs").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("unit_price", 0.5, settings.percentile_accuracy).alias("sku_price"),
    )
    order = [F.col(c).asc() for c in ("sku_index", "sku_price", "sku", "unit_lbs")]
    ranked = running_totals(per_sku, order, {"place": F.lit(1)}, lambda rows: space.stage(rows, "sku_prices"))
    families = ranked.groupBy("sku_index").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("skus")).where("skus > 1")
    # Without one SKU, a family's median lies among the three prices around its middle.
    half = F.floor(F.col("skus") / 2)
    near = ranked.join(families, "sku_index").withColumn("nth", F.col("place") - F.col("first") - half).where("nth BETWEEN -1 AND 1")
    middle = space.stage(
        near.groupBy("sku_index").agg(
            (F.first("skus") % 2 == 0).alias("even"), F.first("first").alias("first"), F.first(half).alias("half"),
            *[F.max(F.when(F.col("nth") == n, F.col("sku_price"))).alias(name) for n, name in ((-1, "below"), (0, "at"), (1, "above"))],
        ),
        "family_prices",
    )
    rows = checked_broadcast_join(ranked, middle, ["sku_index"], small_bytes=table_bytes(middle), spread=[F.col("sku")], settings=settings)
    nth = F.col("place") - F.col("first") - F.col("half")
    family = F.when(F.col("even"), F.when(nth < 0, F.col("at")).otherwise(F.col("below"))).otherwise(
        F.when(nth < 0, F.col("at") + F.col("above")).when(nth == 0, F.col("below") + F.col("above")).otherwise(F.col("below") + F.col("at")) / 2
    )
    ratio = F.try_divide(F.col("sku_price"), F.col("family_price"))
    return rows.withColumn("family_price", family).withColumn("ratio", ratio).where(
        (F.col("ratio") >= factor) | (F.col("ratio") <= 1.0 / factor)
    ).select("sku", "sku_index", "documented", "unit_lbs", "lines", "sku_price", "family_price", "ratio")
