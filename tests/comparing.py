"""Comparison of Spark results with DuckDB over the same raw tables."""

from __future__ import annotations

import math

import duckdb

RAW = ("purchase_prices", "purchases", "vendor_invoice", "retail_sales")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in (*RAW, "price_history"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    if v is not None and type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, folder: str, *, columns=None):
    """Compare a Spark result with DuckDB over the same raw tables, ignoring row order."""
    cols = columns or spark_df.columns
    got = normalized_rows([tuple(r[c] for c in cols) for r in spark_df.collect()])
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = normalized_rows([tuple(r[i] for i in idx) for r in res.fetchall()])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
