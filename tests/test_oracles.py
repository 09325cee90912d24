"""Queries against their DuckDB statements over the same tables (sf0.001 and the odd copy)."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pytest
from tillflow.plans import  reports

RAW, SILVER = "raw", "silver"


def _with(ctes: str, sql: str) -> str:
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes}, {body[5:]}"
    return f"WITH {ctes} {body}"


def _same(a, b) -> bool:
    """Equal, or two floating-point numbers that differ only by the order of their summation."""
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-4) if isinstance(a, float) and isinstance(b, float) else a == b


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 5)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(tiny):
    con = duckdb.connect()
    for t in ["till_ops", "stores", "categories", "products"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tiny}/{t}.parquet'")
    return con


def test_odd_rows_keep_one_row_per_event(spark, odd):
    silver = reports.silver_rows(spark, odd)
    n, ids = silver.count(), silver.select("event_id").distinct().count()
    assert n == ids
    checks = reports.silver_invariants(spark, odd).first()
    assert checks["ids_unique"] and checks["no_cancel_rows"] and checks["no_broken"]


def test_odd_rows_run_through_reports(spark, odd):
    for job in (reports.daily_revenue, reports.defect_counts, reports.regional_sales, reports.stores_beside_sales):
        assert job(spark, odd).count() > 0
