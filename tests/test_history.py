"""The stored sales history: months are restated only where rows change, and reports read only the months they need."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from compare import assert_same_rows, close
from folders import data_folder
from roastline.operators import rollups
from roastline.plans import jobs
from roastline.plans.history import SalesHistory
from roastline.plans.model import SalesModel


def by_month(fact):
    months = defaultdict(list)
    for row in fact.collect():
        months[row["created_at"].year, row["created_at"].month].append(row)
    return months


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changes_equal_a_comparison_of_all_rows(spark, name):
    folder = data_folder(name)
    before = by_month(SalesModel(spark, folder).fact)
    after = by_month(jobs._model_with_next_catalog(spark, folder, "test").fact)
    digits = lambda rows: Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)
    got = jobs.sales_history_restatement(spark, folder).collect()
    assert {(r["month_end"].year, r["month_end"].month) for r in got} == {*before, *after}
    for r in got:
        old, new = (side.get((r["month_end"].year, r["month_end"].month), []) for side in (before, after))
        removed, added = digits(old) - digits(new), digits(new) - digits(old)
        assert (r["rows_before"], r["rows_after"], r["removed"], r["added"]) == (len(old), len(new), removed.total(), added.total())
        assert close(r["lbs_before"], float(sum(x["lbs"] or 0 for x in old))) and close(r["lbs_after"], float(sum(x["lbs"] or 0 for x in new)))
    assert any(r["removed"] for r in got)


@pytest.fixture
def small(spark):
    return SalesModel(spark, data_folder("sf0.001"))


def test_only_changed_months_are_written(spark, small, tmp_path):
    history, fact = SalesHistory(spark, str(tmp_path / "history")), small.workspace.stage(small.fact, "fact")
    history.restate(fact)
    first = history.table.latest()
    again = history.restate(fact)
    assert history.table.latest() == first and again.where("removed + added > 0").isEmpty()
    # May 2016 loses its refunds, and June 2016 is gone.
    edited = fact.where("NOT (created_at >= '2016-05-01' AND created_at < '2016-06-01' AND quantity < 0)").where("created_at < '2016-06-01' OR created_at >= '2016-07-01'")
    changes = {str(r["month_end"]): r for r in history.restate(edited).where("removed + added > 0").collect()}
    assert set(changes) == {"2016-05-31", "2016-06-30"} and changes["2016-06-30"]["rows_after"] == 0
    kept = set(first.folders) & set(history.table.latest().folders)
    assert len(kept) == len(first.folders) - 2
    assert_same_rows(fact.columns, [*map(tuple, history.fact().collect())], edited.columns, [*map(tuple, edited.collect())])


def test_a_stopped_restatement_leaves_the_history_as_it_was(spark, small, tmp_path, monkeypatch):
    history, fact = SalesHistory(spark, str(tmp_path / "history")), small.workspace.stage(small.fact, "fact")
    history.restate(fact)
    with monkeypatch.context() as patch:
        patch.setattr(history.table, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            history.restate(fact.where("quantity > 1"))
    assert history.fact().count() == fact.count()
    history.restate(fact.where("quantity > 1"))
    assert history.fact().count() == fact.where("quantity > 1").count()


def test_reports_read_only_their_months(spark, small, tmp_path):
    history = SalesHistory(spark, str(tmp_path / "history"))
    with pytest.raises(ValueError, match="no sales history"):
        history.fact()
    history.restate(small.fact)
    stored = SalesModel(spark, None, frames={"sales_fact": history.fact()})
    for report in (lambda fact: rollups.monthly_rollup(fact, "b2b"), rollups.sku_sales_monthly):
        got, expect = report(stored.fact), report(small.fact)
        assert_same_rows(got.columns, [*map(tuple, got.collect())], expect.columns, [*map(tuple, expect.collect())])
        part = report(history.fact(dt.date(2016, 2, 10), dt.date(2016, 3, 1)))
        months = expect.where("year = 2016 AND month IN (2, 3)")
        assert_same_rows(part.columns, [*map(tuple, part.collect())], months.columns, [*map(tuple, months.collect())])
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(month_end" in plan and "2016-03-31" in plan


def test_an_empty_history(spark, small, tmp_path):
    history = SalesHistory(spark, str(tmp_path / "history"))
    assert history.restate(small.fact.where("false")).collect() == []
    assert history.fact().columns == small.fact.columns and history.fact().isEmpty()
    assert history.restate(small.fact).agg({"added": "sum"}).first()[0] == small.fact.count()
