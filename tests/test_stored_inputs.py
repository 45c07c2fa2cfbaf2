"""Inputs as large tables are stored: folders of part files; and times with stray line breaks."""

from __future__ import annotations

import shutil

from folders import data_folder
from pyspark.sql import functions as F

from roastline.functions.timestamps import parse_timestamp
from roastline.sources.tables import TRANSACTION_SCHEMA
from roastline.streaming.incremental import read_table_stream


def streamed_rows(spark, folder, scratch):
    lines = read_table_stream(spark, folder, "transaction_lines", TRANSACTION_SCHEMA)
    query = lines.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/log").option("path", f"{scratch}/out").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(f"{scratch}/out").count()


def test_stream_reads_single_file_and_folder(spark, tmp_path):
    source = f"{data_folder('sf0.001')}/transaction_lines.parquet"
    rows = spark.read.parquet(source).count()
    (tmp_path / "file").mkdir()
    shutil.copy(source, tmp_path / "file" / "transaction_lines.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / "folder" / "transaction_lines.parquet"))
    for kind in ("file", "folder"):
        assert streamed_rows(spark, str(tmp_path / kind), str(tmp_path / f"{kind}-run")) == rows


def test_time_with_trailing_line_break_is_not_read(spark):
    rows = spark.createDataFrame([("2016-01-02",), ("2016-01-02\n",), ("2016-01-02 10:00:00\r\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp(F.col("t"))).collect()] == [False, True, True]
