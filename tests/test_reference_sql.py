"""Each job against its DuckDB reference statement, on the small tables and the odd ones.

The odd tables carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from folders import data_folder
from roastline.plans import jobs, reference_sql
from roastline.streaming import jobs as streaming_jobs


def job(name):
    return getattr(jobs, name, None) or getattr(streaming_jobs, name)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.reports())
def test_matches_reference(spark, name, folder_name):
    folder = data_folder(folder_name)
    df = job(name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(folder, reference_sql.statement(name))
    assert_same_rows(df.columns, rows, cols, ref, name)
