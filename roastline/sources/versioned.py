"""A table kept as numbered versions under one folder, each made visible by a commit record.

Incremental jobs (stream sinks, the dimension refresh) must never expose a
half-written table and must be able to redo a step after a crash.  Each step
writes its rows to a new folder of its own and only then appends a commit
record that names the folders of its version; readers take the highest
committed version.  A version may keep folders of the one before it, so a step
writes only the part that changed.  Nothing is ever overwritten: redoing a
step leaves the rows that others are reading in place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Version:
    """A committed version: its number and the folders, relative to the table, that hold its rows."""

    number: int
    folders: list[str]


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def latest(self) -> Version | None:
        """The highest committed version; None for a table without one."""
        try:
            log = self.spark.read.schema("version long, folders array<string>").json(self._commits)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        row = log.agg(F.max(F.struct("version", "folders")).alias("last")).first()["last"]
        return None if row is None else Version(row["version"], list(row["folders"]))

    def read(self, version: Version | None = None) -> DataFrame | None:
        version = version or self.latest()
        if version is None:
            return None
        return self.spark.read.parquet(*[f"{self.path}/{folder}" for folder in version.folders])

    def read_partitions(self, version: Version) -> DataFrame:
        """The rows of ``version`` with the partition column that their folders are named by, so that filters on it skip folders."""
        rows = self.spark.read.option("basePath", self.path).parquet(*[f"{self.path}/{folder}" for folder in version.folders])
        return rows.drop("write")

    def write(self, df: DataFrame, partition: str | None = None) -> str:
        """Write ``df`` to a new folder, not visible to readers yet, and return the folder's name."""
        # Named like a partition, so that folders within it can be read as partitions of the whole table.
        folder = f"write=w{uuid.uuid4().hex}"
        writer = df.write.partitionBy(partition) if partition else df.write
        writer.parquet(f"{self.path}/{folder}")
        return folder

    def publish(self, number: int, folders: list[str]) -> DataFrame:
        """Record ``folders`` as version ``number`` and return its rows."""
        record = self.spark.createDataFrame([(number, folders)], "version long, folders array<string>")
        record.coalesce(1).write.mode("append").json(self._commits)
        return self.read(Version(number, folders))

    def commit(self, df: DataFrame, number: int) -> DataFrame:
        """Make ``df`` the whole table as version ``number``."""
        return self.publish(number, [self.write(df)])
