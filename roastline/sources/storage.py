"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs never pick a machine-local folder.  They read ``spark.checkpoint.dir``
from the session; only a local-mode session without that setting gets a fresh
scratch folder, which is what tests and laptop runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Scratch folder of each local-mode application that names no shared folder.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without the setting, the folder given to ``setCheckpointDir`` is used.  On
    a cluster one of the two must exist, because a local folder would not be
    visible to the executors.  A local-mode session without either gets one
    scratch folder, the same for all its jobs.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder and sc.applicationId in _LOCAL_FOLDERS:
        folder = _LOCAL_FOLDERS[sc.applicationId]
    if not folder and sc.getCheckpointDir():
        # Spark adds a folder of its own for each application.
        folder = sc.getCheckpointDir().rsplit("/", 1)[0]
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        folder = _LOCAL_FOLDERS[sc.applicationId] = tempfile.mkdtemp(prefix="roastline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/roastline/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, which must be new, and return the table read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Workspace:
    """Intermediate tables of one job run, written under the shared folder.

    Staging a table cuts the lineage (a lost executor recomputes from the
    written copy, not from the raw inputs), lets Spark plan later joins from
    real file sizes, and makes row counts a metadata read.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else run_folder(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, self.path(name))
