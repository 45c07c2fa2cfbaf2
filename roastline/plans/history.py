"""The sales fact as a stored history by calendar month, restated when the catalog changes.

Reports that need a few months read only their folders, and none has to build
the fact from raw lines again.  A restatement compares the months by digests,
replaces those whose rows change and leaves the files of all others alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.functions import month_end
from roastline.sources.versioned import VersionedTable

MONTH = "month_end"
CHANGES = "month_end date, rows_before bigint, rows_after bigint, removed bigint, added bigint, lbs_before double, lbs_after double"
#: The only column that holds a computed mean; its last digits depend on the order of the catalog's rows.
_AVERAGED = "cost"


def _row_digest(columns: list[str], seed: int) -> Column:
    """A 64-bit digest of a row; nulls, which Spark's hash passes over, are told apart by their places."""
    values = [F.round(F.col(c), 9) if c == _AVERAGED else F.col(f"`{c}`") for c in columns]
    nulls = [F.when(F.col(f"`{c}`").isNull(), F.lit(i)) for i, c in enumerate(columns)]
    return F.xxhash64(F.lit(seed), *values, F.array_compact(F.array(*nulls)))


def _per_month(fact: DataFrame) -> DataFrame:
    """Rows, pounds and a digest of every month, whatever the order of its rows."""
    columns = [c for c in fact.columns if c != MONTH]
    digests = [F.sum(_row_digest(columns, seed).cast("decimal(20)")).alias(f"digest_{seed}") for seed in (0, 1)]
    return fact.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("lbs"), F.lit(0.0)).alias("lbs"), *digests)


class SalesHistory:
    """A stored sales fact under ``path``, one folder per calendar month and restatement."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def fact(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """The stored rows of the months from that of ``first`` to that of ``last``; other months are not read."""
        rows = self._stored()
        if rows is None:
            raise ValueError(f"no sales history is stored at {self.table.path}")
        if first is not None:
            rows = rows.where(F.col(MONTH) >= F.lit(first))
        if last is not None:
            rows = rows.where(F.col(MONTH) <= F.last_day(F.lit(last)))
        return rows.drop(MONTH)

    def _stored(self) -> DataFrame | None:
        version = self.table.latest()
        if version is None:
            return None
        rows = self.table.read_partitions(version)
        return rows if MONTH in rows.columns else rows.withColumn(MONTH, F.lit(None).cast("date"))

    def restate(self, fact: DataFrame) -> DataFrame:
        """Make ``fact`` the stored history, and return what changed in each month that has rows before or after.

        ``removed`` counts stored rows that are no longer there and ``added``
        those that were not there before; a row with a changed value counts in
        both.  Costs that differ only beyond the ninth decimal are equal.

        The new history is visible as a whole or not at all, so a run that
        stops can be repeated.  One restatement may run at a time.
        """
        current = fact.withColumn(MONTH, month_end(F.col("created_at")))
        stored = self._stored()
        # One row per calendar month.
        after = {r[MONTH]: r for r in _per_month(current).collect()}
        before = {r[MONTH]: r for r in _per_month(stored).collect()} if stored is not None else {}
        changed = [m for m in sorted({*before, *after}) if m not in before or m not in after or _differ(before[m], after[m])]
        counts = self._replace(current, stored, changed, after) if changed or stored is None else {}
        rows = []
        for month in sorted({*before, *after}):
            old, new = before.get(month), after.get(month)
            removed, added = counts.get(month, (0, 0))
            rows.append((month, old["rows"] if old else 0, new["rows"] if new else 0, removed, added, old["lbs"] if old else 0.0, new["lbs"] if new else 0.0))
        return self.spark.createDataFrame(rows, CHANGES)

    def _replace(self, current: DataFrame, stored: DataFrame | None, changed: list[dt.date], after: dict) -> dict[dt.date, tuple[int, int]]:
        """Write the ``changed`` months, count their changed rows, and only then make them visible."""
        latest = self.table.latest()
        named = {f"{MONTH}={m}" for m in changed}
        kept = [f for f in latest.folders if "/" in f and f.rsplit("/", 1)[1] not in named] if latest else []
        filled = [m for m in changed if m in after]
        counts: dict[dt.date, tuple[int, int]] = {}
        sides = []
        folders = kept
        if filled:
            # Balanced by Spark at run time: large months are split and small ones written whole.
            written = self.table.write(current.where(F.col(MONTH).isin(filled)).hint("rebalance", MONTH), partition=MONTH)
            folders = kept + [f"{written}/{MONTH}={m}" for m in filled]
            sides.append((self.spark.read.parquet(f"{self.table.path}/{written}"), 1))
        elif not kept:
            folders = [self.table.write(current.drop(MONTH).limit(0))]
        if stored is not None and changed:
            sides.append((stored.where(F.col(MONTH).isin(changed)), -1))
        if sides:
            columns = [c for c in current.columns if c != MONTH]
            digests = [_row_digest(columns, seed).alias(f"digest_{seed}") for seed in (0, 1)]
            rows = [side.select(MONTH, *digests, F.lit(sign).alias("side")) for side, sign in sides]
            more = (rows[0].union(rows[1]) if len(rows) > 1 else rows[0]).groupBy(MONTH, "digest_0", "digest_1").agg(F.sum("side").alias("more"))
            totals = more.groupBy(MONTH).agg(F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed"), F.sum(F.greatest("more", F.lit(0))).alias("added"))
            counts = {r[MONTH]: (r["removed"], r["added"]) for r in totals.collect()}
        self.table.publish(0 if latest is None else latest.number + 1, folders)
        return counts


def _differ(old, new) -> bool:
    return any(old[name] != new[name] for name in ("rows", "digest_0", "digest_1"))
