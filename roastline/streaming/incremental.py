"""Incremental jobs: the sales fact, the wholesale rollup and the customer series as streams.

Transaction lines and customer-log rows are read with Structured Streaming,
in any order and any batching.  Progress and operator state live in the
query's checkpoint folder, and every output is either an exactly-once file
sink or a versioned table keyed by the micro-batch id, so a job stopped at any
point resumes from its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roastline.config import DEFAULT, Settings
from roastline.functions import in_channel
from roastline.operators import rollups, timeseries, transactions
from roastline.sources import tables
from roastline.sources.versioned import VersionedTable


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, whether it is one file or a folder of part files.

    A file source takes a plain path for a folder; written as a pattern, the
    same path also matches a single file.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Sales fact ------------------------------------------------------------------


def run_sales_fact_stream(
    lines: DataFrame,
    dimension: DataFrame,
    dimension_bytes: int,
    output: str,
    checkpoint: str,
    settings: Settings = DEFAULT,
    available_now: bool = True,
):
    """Append each micro-batch's fact rows to Parquet at ``output``.

    The file sink records committed files in its own log, so a restarted
    query neither repeats nor loses a batch; readers of ``output`` see only
    committed files.
    """
    stream = tables.normalize_transactions(lines)
    fact = transactions.sales_fact(transactions.sales_fact_detail(stream, dimension, dimension_bytes, settings))
    writer = fact.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option(
        "path", output
    )
    return _run(writer, available_now)


# Wholesale rollup --------------------------------------------------------------


def _publish_whole(table: VersionedTable):
    """A sink that publishes the whole result after each micro-batch, under the batch's number."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, batch_id)

    return publish


def run_b2b_rollup_stream(
    lines: DataFrame,
    dimension: DataFrame,
    dimension_bytes: int,
    output: str,
    checkpoint: str,
    settings: Settings = DEFAULT,
    available_now: bool = True,
):
    """Keep the wholesale monthly rollup current as lines stream in.

    Group sums live in the streaming state store, and each micro-batch
    publishes all of them: there are only as many as months times coffees,
    however many lines arrive.  Lines arriving months late still land in their
    own month, since no month is ever closed.  The mean price is kept as a sum and a count, so it is a
    mean over all rows, not of batch means.
    """
    stream = tables.normalize_transactions(lines)
    fact = transactions.sales_fact(transactions.sales_fact_detail(stream, dimension, dimension_bytes, settings))
    rows = fact.where(in_channel("b2b", F.col("source"), F.col("unit_type"))).dropna(subset=rollups.ROLLUP_REQUIRED)
    sums = rows.withColumns({"year": F.year("created_at"), "month": F.month("created_at")}).groupBy(*rollups.ROLLUP_KEYS).agg(
        F.sum("lbs").alias("sales"), F.sum("unit_price").alias("price_sum"), F.count("unit_price").alias("price_rows")
    )
    table = VersionedTable(lines.sparkSession, output)
    writer = sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        _publish_whole(table)
    )
    return _run(writer, available_now)


def read_b2b_rollup(spark: SparkSession, output: str) -> DataFrame:
    stored = VersionedTable(spark, output).read()
    columns = [*rollups.ROLLUP_KEYS, "sales", "unit_price"]
    if stored is None:
        return spark.createDataFrame([], "year int, month int, origin string, blend string, roast_level string, "
                                         "type string, sales double, unit_price double").select(*columns)
    return stored.select(
        *rollups.ROLLUP_KEYS, "sales", (F.col("price_sum") / F.col("price_rows")).alias("unit_price")
    )


# New customers ---------------------------------------------------------------


#: Customers are kept in so many groups, each looked up and changed as a whole.
CUSTOMER_GROUPS = 1 << 14


def _lowest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per customer of each batch, that with the lowest log id, so that frequent customers send few rows."""
    for batch in batches:
        ordered = batch.sort_by([("customer_id", "ascending"), ("log_id", "ascending"), ("month_key", "ascending")])
        customers = ordered.column("customer_id").to_numpy()
        known = ordered.column("known").to_numpy(zero_copy_only=False)
        first = np.ones(len(ordered), bool)
        first[1:] = (customers[1:] != customers[:-1]) | (known[1:] != known[:-1])
        yield ordered.filter(pa.array(first))


def _month_changes(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new rows of a group of customers change in the month counts; the state has each one's id, lowest log id and month."""
    before = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, 3)
    both = np.concatenate([before, *(part[["customer_id", "log_id", "month_key"]].to_numpy(np.int64) for part in rows)])
    both = both[np.lexsort(both.T[::-1])]
    after = both[np.append(True, both[1:, 0] != both[:-1, 0])]
    if not np.array_equal(after, before):
        state.update((after.tobytes(),))
        months, place = np.unique(np.concatenate([after[:, 2], before[:, 2]]), return_inverse=True)
        firsts = np.bincount(place[: len(after)], minlength=len(months)) - np.bincount(place[len(after) :], minlength=len(months))
        changed = firsts != 0
        yield pd.DataFrame({"month_key": months[changed], "firsts": firsts[changed], "new": firsts[changed] * int(key[0])})


def run_new_customers_stream(
    log: DataFrame, output: str, checkpoint: str, settings: Settings = DEFAULT, available_now: bool = True
):
    """Keep each customer's first row in streaming state, and the stored month counts current.

    The first row is the one with the lowest log id, whenever it arrives; a
    lower one moves its customer to the other month.  Customers are kept in
    many small groups.  A micro-batch looks up only the groups of its customers
    and adds what they change to the month counts.
    Rows without a customer id are treated as one customer that counts for the
    calendar only.
    """
    month = (F.year("created_ts") * 12 + F.month("created_ts") - 1).cast("int").alias("month_key")
    customer = F.coalesce("customer_id", F.lit(0)).cast("long").alias("customer_id")
    rows = timeseries.in_window_customer_rows(log, settings).select(F.col("customer_id").isNotNull().alias("known"), customer, "log_id", month)
    group = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_GROUPS)).alias("group")
    changes = rows.mapInArrow(_lowest_rows, rows.schema).select("*", group).groupBy("known", "group").applyInPandasWithState(
        _month_changes, "month_key int, firsts long, new long", "customers binary", "update", GroupStateTimeout.NoTimeout
    )
    table = VersionedTable(log.sparkSession, output)

    def add(batch: DataFrame, batch_id: int) -> None:
        latest = table.latest()
        if latest is not None and latest.number >= batch_id:
            return  # A restart repeats a micro-batch whose counts are stored already.
        counts = batch if latest is None else batch.unionByName(table.read(latest))
        months = counts.groupBy("month_key").agg(F.sum("firsts").alias("firsts"), F.sum("new").alias("new"))
        table.commit(months.where("firsts > 0"), batch_id)

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(add)
    return _run(writer, available_now)


def read_new_customers(spark: SparkSession, output: str) -> DataFrame:
    """The monthly new-customer series from the stored month counts."""
    stored = VersionedTable(spark, output).read()
    if stored is None:
        return spark.createDataFrame([], "month_end date, new_customers bigint, customers bigint")
    months = stored.select(
        F.last_day(F.make_date((F.col("month_key") / 12).cast("int"), F.col("month_key") % 12 + 1, F.lit(1))).alias(
            "month_end"
        ),
        F.col("new").alias("__new"),
    )
    series = timeseries.gap_filled_monthly_sum(months, "month_end", "__new")
    return timeseries.running_customers(series.select("month_end", F.col("__new").cast("bigint").alias("new_customers")))
