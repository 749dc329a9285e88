"""Each job with a SQL statement of its result returns exactly the rows DuckDB computes."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from pricebook.plans import book_jobs, pricing_jobs
from pricebook.plans.reference_sql import reference_sql

TABLES = (
    "mort_10_13", "dd_table", "pre_add_exp_ratio", "pricing_basis", "prem_std_real",
    "claim_info", "policy_benefit", "policy_client", "policy_surrender", "area", "prem_cv_real", "policy_cover", "events",
)
STATEMENTS = reference_sql()


def _job(name):
    for module in (pricing_jobs, book_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    return str(v)


def _rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_equals_statement(spark, request, tmp_path, name, folder):
    root = request.getfixturevalue(folder)
    job = _job(name)
    kwargs = {}
    if "warehouse" in job.__code__.co_varnames:
        from pricebook.sources.warehouse import Warehouse

        kwargs["warehouse"] = Warehouse(spark, str(tmp_path / "wh"))
    got = _rows(job(spark, root, **kwargs).collect())
    want = _rows(_duck(root).execute(STATEMENTS[name]).fetchall())
    assert got == want
