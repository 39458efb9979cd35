"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb

from wearlytics.schemas import RAW_TABLES


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` with the raw exports of ``folder`` as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row: tuple):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    """Equal as multisets of rows, floats compared with a relative tolerance."""
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    a = sorted(got, key=_key)
    b = sorted(want, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y), f"{x} vs {y}"
        assert all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
