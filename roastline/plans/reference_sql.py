"""Reference statements in DuckDB SQL that state what each report returns.

They are an independent reading of the same rules, written as plain SQL over
the input tables registered as views under their names, and serve as test
oracles for the Spark jobs.  Each statement is the shared CTE chain of
``sql/base_ctes.sql`` followed by the report's own ``sql/<report>.sql``.
Streaming and refresh jobs must end equal to their batch report, so they share
its statement.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose final table equals another report's result on the same inputs.
SAME_RESULT_AS = {
    "sales_fact_stream": "sales_fact",
    "b2b_rollup_stream": "b2b_monthly_rollup",
    "new_customers_stream": "monthly_new_customers",
    "sku_dimension_refresh": "sku_dimension",
}


def _text(name: str) -> str:
    return resources.files("roastline.plans").joinpath("sql", name).read_text(encoding="utf-8")


def statement(report: str) -> str:
    """The full DuckDB statement for ``report``."""
    own = _text(f"{SAME_RESULT_AS.get(report, report)}.sql")
    return f"WITH\n{_text('base_ctes.sql')}\n{own}"


def reports() -> list[str]:
    names = [
        p.name[: -len(".sql")]
        for p in resources.files("roastline.plans").joinpath("sql").iterdir()
        if p.name.endswith(".sql") and p.name != "base_ctes.sql"
    ]
    return sorted(names + [k for k, v in SAME_RESULT_AS.items() if v in names])


def reference_statements() -> dict[str, str]:
    return {name: statement(name) for name in reports()}
