"""Physical plans of every batch job: no Python evaluation and no nested-loop or cartesian joins."""

from __future__ import annotations

import inspect

import pytest

from folders import data_folder
from roastline.plans import jobs

BATCH_JOBS = sorted(
    name for name, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not name.startswith("_")
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_is_jvm_only_and_join_free_of_pairs(spark, name):
    df = getattr(jobs, name)(spark, data_folder("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}"
