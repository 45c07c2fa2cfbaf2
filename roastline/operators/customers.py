"""What customers buy and whether they come back: retention, accounts, order rhythm, baskets and return scores.

All reports start from one aggregation of the sales fact per customer (and
month or coffee family), so a customer with very many purchases is reduced in
each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.config import CHANNELS, DEFAULT, Settings
from roastline.functions import in_channel, parse_timestamp
from roastline.operators.transactions import with_channel
from roastline.operators.windows import running_totals


def purchases(fact: DataFrame) -> DataFrame:
    """Fact rows of a known customer who bought something (no refunds)."""
    return fact.where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))


def _month_number(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def customer_retention(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per channel and month of first purchase: how many customers still buy in each later month.

    A customer of two channels belongs to a cohort in each.  Every cohort has
    a row for each month up to the last one of the analysis window.
    """
    last_day = settings.window_end - dt.timedelta(microseconds=1)
    last = F.lit(last_day.year * 12 + last_day.month - 1)
    bought = with_channel(purchases(fact)).where(F.col("channel").isNotNull())
    active = bought.groupBy("channel", "customer_id", _month_number(F.col("created_at")).alias("month")).agg(
        F.sum("lbs").alias("lbs")
    )
    cohort = F.min("month").over(Window.partitionBy("channel", "customer_id"))
    per_month = active.withColumn("cohort", cohort).groupBy("channel", "cohort", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("lbs").alias("lbs")
    )
    # A cohort has at most one entry per month of the window.
    cohorts = per_month.groupBy("channel", "cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("buyers", "lbs")))).alias("seen")
    )
    rows = cohorts.select("*", F.explode(F.sequence(F.col("cohort"), last)).alias("month"))
    rows = rows.select("*", F.try_element_at("seen", F.col("month")).alias("now"), F.col("seen")[F.col("cohort")]["buyers"].alias("customers"))
    buyers = F.coalesce("now.buyers", F.lit(0))
    start = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
    return rows.select(
        "channel",
        F.last_day(start).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        "customers",
        buyers.alias("buyers"),
        (buyers / F.col("customers")).alias("retention"),
        F.coalesce("now.lbs", F.lit(0.0)).alias("lbs"),
    )


def wholesale_account_ranking(fact: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All wholesale accounts from most to least pounds, with the running share of the total.

    ``stage`` writes the accounts in order (see :func:`running_totals`), so
    that ranking them is not the work of one task.
    """
    b2b = fact.where(in_channel("b2b", F.col("source"), F.col("unit_type")) & F.col("customer_id").isNotNull())
    accounts = b2b.groupBy("customer_id").agg(
        F.coalesce(F.sum("lbs"), F.lit(0.0)).alias("lbs"),
        F.size(F.collect_set(_month_number(F.col("created_at")))).cast("bigint").alias("active_months"),
        F.min("created_at").alias("first_sale"),
        F.max("created_at").alias("last_sale"),
    )
    order = [F.col("lbs").desc(), F.col("customer_id").asc()]
    ranked = running_totals(accounts, order, {"rank": F.lit(1), "running": F.col("lbs")}, stage)
    total = ranked.agg(F.sum("lbs")).scalar()
    return ranked.select(
        "customer_id", "rank", "lbs",
        F.when(total > 0, F.col("lbs") / total).alias("share"),
        F.when(total > 0, F.col("running") / total).alias("running_share"),
        "active_months", "first_sale", "last_sale",
    )


def coffee_affinity(fact_detail: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pairs of coffee families that the same consumers buy, with the lift over chance.

    ``stage`` writes each consumer's set of families, which the counts of
    pairs, of families and of consumers all read.
    """
    b2c = purchases(fact_detail).where(in_channel("b2c", F.col("source"), F.col("unit_type")))
    baskets = stage(b2c.groupBy("customer_id").agg(F.sort_array(F.collect_set("sku_index")).alias("families")))
    first = baskets.select("families", F.posexplode("families").alias("i", "family_a"))
    later = F.slice("families", F.col("i") + 2, F.size("families"))
    both = first.select("family_a", F.explode(later).alias("family_b")).groupBy("family_a", "family_b").agg(
        F.count(F.lit(1)).alias("customers_both")
    )
    buyers = baskets.select(F.explode("families").alias("family")).groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    rows = both.join(buyers.select(F.col("family").alias("family_a"), F.col("n").alias("customers_a")), "family_a").join(
        buyers.select(F.col("family").alias("family_b"), F.col("n").alias("customers_b")), "family_b"
    )
    everyone = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col("customers_both") * everyone / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return rows.select("family_a", "family_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))


def customer_return_scores(
    fact: DataFrame, date: dt.date, stage: Callable[[DataFrame], DataFrame], horizon_months: int = 3, prior_rows: int = 20
) -> DataFrame:
    """How likely each customer is to buy within ``horizon_months`` from ``date``, learned from earlier sales.

    Customers are put into classes by how often (powers of two) and how
    recently they bought.  The score is the share of the same class, one
    horizon earlier, that did return; small classes are drawn to the share of
    all customers by ``prior_rows`` rows.  Sales from ``date`` on only decide
    ``returned``.
    """
    day = F.lit(date).cast("timestamp_ntz")
    before = F.add_months(F.lit(date), -horizon_months).cast("timestamp_ntz")
    after = F.add_months(F.lit(date), horizon_months).cast("timestamp_ntz")
    ts = F.col("created_at")
    customers = stage(
        purchases(fact).groupBy("customer_id").agg(
            F.count_if(ts < day).alias("purchases"),
            F.max(F.when(ts < day, ts)).alias("last_purchase"),
            F.coalesce(F.max((ts >= day) & (ts < after)), F.lit(False)).alias("returned"),
            F.count_if(ts < before).alias("past_purchases"),
            F.max(F.when(ts < before, ts)).alias("past_last"),
            F.coalesce(F.max((ts >= before) & (ts < day)), F.lit(False)).alias("past_returned"),
        )
    )

    def classes(count: str, last: str, now: Column) -> dict[str, Column]:
        months = F.months_between(now, F.col(last))
        return {
            "often": F.floor(F.log2(F.col(count))).cast("int"),
            "recent": F.when(months <= 1, 0).when(months <= 3, 1).when(months <= 6, 2).otherwise(3),
        }

    past = customers.where(F.col("past_purchases") > 0)
    share = F.avg(F.col("past_returned").cast("double"))
    overall = F.coalesce(past.agg(share).scalar(), F.lit(0.5))
    learned = past.withColumns(classes("past_purchases", "past_last", before)).groupBy("often", "recent").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("past_returned").alias("returns")
    )
    scored = customers.where(F.col("purchases") > 0).withColumns(classes("purchases", "last_purchase", day)).join(
        F.broadcast(learned), ["often", "recent"], "left"
    )
    rows, returns = F.coalesce("rows", F.lit(0)), F.coalesce("returns", F.lit(0))
    score = (returns + prior_rows * overall) / (rows + prior_rows)
    return scored.select("customer_id", "purchases", "last_purchase", score.alias("score"), "returned")


def customer_dimension(fact: DataFrame, log: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per customer of the log or the sales: when seen, what and where they buy.

    ``first_logged`` is the earliest readable time in the log, ``main_channel``
    the channel of most purchases (of equals the first by name), and
    ``logged_late`` tells that the log has the customer only after the day of
    their first purchase.  Both tables are reduced to one row per customer
    before they meet.
    """
    logged = log.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.lit(True).alias("in_log"), F.min(parse_timestamp(F.col("created_at"), settings.timestamp_formats)).alias("first_logged")
    )
    bought = F.col("quantity") > 0
    by_channel = {c: F.count_if(bought & (F.col("channel") == c)) for c in sorted(CHANNELS)}
    sales = with_channel(fact).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_if(bought).alias("purchases"),
        F.min(F.when(bought, F.col("created_at"))).alias("first_purchase"),
        F.max(F.when(bought, F.col("created_at"))).alias("last_purchase"),
        F.coalesce(F.sum("lbs"), F.lit(0.0)).alias("lbs"),
        *[n.alias(f"in_{c}") for c, n in by_channel.items()],
    )
    most = F.greatest(*[F.col(f"in_{c}") for c in by_channel])
    main = F.coalesce(*[F.when((F.col(f"in_{c}") == most) & (most > 0), c) for c in by_channel])
    return logged.join(sales, "customer_id", "full").select(
        "customer_id",
        F.coalesce("in_log", F.lit(False)).alias("in_log"),
        "first_logged",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        "first_purchase", "last_purchase",
        main.alias("main_channel"),
        F.coalesce("lbs", F.lit(0.0)).alias("lbs"),
        (F.to_date("first_logged") > F.to_date("first_purchase")).alias("logged_late"),
    )


def wholesale_order_rhythm(fact: DataFrame, date: dt.date) -> DataFrame:
    """How long every wholesale account has been silent on ``date``, against its usual time between orders.

    Lines of one day are one order.  An account's order days are gathered in
    its row: there are at most as many as days in the analysis window.
    """
    b2b = purchases(fact).where(in_channel("b2b", F.col("source"), F.col("unit_type")) & (F.col("created_at") < F.lit(date).cast("timestamp_ntz")))
    days = b2b.groupBy("customer_id", F.to_date("created_at").alias("day")).agg(F.sum("lbs").alias("lbs"))
    accounts = days.groupBy("customer_id").agg(F.sort_array(F.collect_list("day")).alias("days"), F.sum("lbs").alias("lbs"))
    later = F.slice("days", 2, F.greatest(F.size("days") - 1, F.lit(0)))
    gaps = F.sort_array(F.transform(later, lambda day, i: F.date_diff(day, F.get("days", i))))
    last, n = F.element_at("days", -1), F.size("gaps")
    middle = (F.get("gaps", F.floor((n - 1) / 2).cast("int")) + F.get("gaps", F.floor(n / 2).cast("int"))) / 2
    rows = accounts.withColumn("gaps", gaps).withColumns({"usual_gap": middle, "days_silent": F.date_diff(F.lit(date), last)})
    return rows.select(
        "customer_id",
        F.size("days").cast("bigint").alias("order_days"),
        last.alias("last_order"),
        "usual_gap",
        F.try_element_at("gaps", F.lit(-1)).alias("longest_gap"),
        "days_silent",
        (F.col("days_silent") / F.col("usual_gap")).alias("lateness"),
        (F.col("lbs") / F.size("days")).alias("lbs_per_order_day"),
    )
