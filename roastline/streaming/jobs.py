"""Incremental jobs taking ``(spark, folder)``: streams over the input tables and the dimension refresh.

Each job keeps its checkpoint and output under a run folder in the shared
folder, runs until the available input is consumed, and returns the output
table.  A deployment that restarts a job passes the same ``output`` and
``checkpoint`` to the ``run_*`` functions of :mod:`roastline.streaming.incremental`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.config import DEFAULT, Settings
from roastline.operators.skus import SKU_DIMENSION_COLUMNS
from roastline.plans.model import SalesModel
from roastline.sources import tables
from roastline.sources.storage import Workspace, shared_folder
from roastline.sources.versioned import VersionedTable
from roastline.streaming import incremental


def sales_fact_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact maintained from a stream of transaction lines; returns the sink's committed rows."""
    m = SalesModel(spark, folder, job="sales_fact_stream")
    lines = incremental.read_table_stream(spark, folder, "transaction_lines", tables.TRANSACTION_SCHEMA)
    output, checkpoint = m.workspace.path("fact"), m.workspace.path("checkpoint")
    incremental.run_sales_fact_stream(lines, m.dimension_detail, m.dimension_bytes, output, checkpoint, m.settings)
    return spark.read.parquet(output)


def b2b_rollup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Wholesale monthly rollup kept current from a stream of transaction lines."""
    m = SalesModel(spark, folder, job="b2b_rollup_stream")
    lines = incremental.read_table_stream(spark, folder, "transaction_lines", tables.TRANSACTION_SCHEMA)
    output, checkpoint = m.workspace.path("rollup"), m.workspace.path("checkpoint")
    incremental.run_b2b_rollup_stream(lines, m.dimension_detail, m.dimension_bytes, output, checkpoint, m.settings)
    return incremental.read_b2b_rollup(spark, output)


def new_customers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly new-customer series kept current from a stream of customer-log rows."""
    ws = Workspace(spark, "new_customers_stream")
    log = incremental.read_table_stream(spark, folder, "customer_log", tables.CUSTOMER_LOG_SCHEMA)
    output, checkpoint = ws.path("months"), ws.path("checkpoint")
    incremental.run_new_customers_stream(log, output, checkpoint)
    return incremental.read_new_customers(spark, output)


def refresh_sku_dimension(
    spark: SparkSession, folder: str, store: str, settings: Settings = DEFAULT
) -> tuple[DataFrame, dict[str, int]]:
    """Merge the SKU dimension of the current inputs into the stored dimension at ``store``.

    Rows are matched by observed ``row_ord``: new ones are inserted, changed
    ones (a catalog edit, a new first row of an undocumented family) updated,
    vanished ones deleted.  The store keeps its rows in blocks of consecutive
    ``row_ord``; only blocks with a change are written, and a refresh without
    one writes nothing.  The merged table becomes visible only when its version
    is committed, so a run stopped midway leaves the previous version in place
    and a rerun starts again from it.  Returns the stored table and the number
    of SKU rows per change: insert, update, delete and same.
    """
    m = SalesModel(spark, folder, settings, job="sku_dimension_refresh")
    current = m.dimension.select(*SKU_DIMENSION_COLUMNS)
    table = VersionedTable(spark, store)
    latest = table.latest()
    block = F.floor(F.col("row_ord") / settings.refresh_block_rows).cast("bigint")
    sides = current.withColumn("side", F.lit(1))
    if latest is not None:
        sides = sides.unionByName(table.read(latest).withColumn("side", F.lit(-1)))
    # A row that is in both tables sums to zero.
    rows = sides.groupBy(*SKU_DIMENSION_COLUMNS).agg(F.sum("side").alias("more"))
    keys = rows.groupBy("row_ord").agg(F.max(F.col("more") > 0).alias("gained"), F.max(F.col("more") < 0).alias("lost"))
    change = (
        F.when(F.col("gained") & F.col("lost"), "update").when(F.col("gained"), "insert").when(F.col("lost"), "delete")
    ).otherwise("same")
    per_block = keys.groupBy(block.alias("block"), change.alias("change")).count().collect()
    counts: dict[str, int] = {}
    for r in per_block:
        counts[r["change"]] = counts.get(r["change"], 0) + r["count"]
    changed = {r["block"] for r in per_block if r["change"] != "same"}
    if latest is not None and not changed:
        return table.read(latest), counts
    filled = {r["block"] for r in per_block if r["change"] != "delete"}
    kept = [f for f in latest.folders if "block=" in f and int(f.rsplit("=", 1)[1]) not in changed] if latest else []
    blocks = current.withColumn("block", block)
    if not filled:
        folders = [table.write(current)]
    elif changed & filled:
        written = table.write(blocks.where(F.col("block").isin(*changed)).repartition("block"), partition="block")
        folders = kept + [f"{written}/block={b}" for b in sorted(changed & filled)]
    else:
        folders = kept
    return table.publish(0 if latest is None else latest.number + 1, folders), counts


def sku_dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the SKU dimension of the inputs in ``folder`` into its stored copy and return it.

    The store is kept under the shared folder, one per input folder, so each
    run merges into what the previous run left.  A deployment may instead call
    :func:`refresh_sku_dimension` with a store path of its own.
    """
    key = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]
    store = f"{shared_folder(spark)}/roastline/sku_dimension_store/{key}"
    result, _ = refresh_sku_dimension(spark, folder, store)
    return result
