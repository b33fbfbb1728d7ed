"""Helpers comparing Spark results with SQL evaluated by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("locations", "sales_monthly", "projects", "cannibalization", "reinvestment_factors",
          "price_changes", "sales_restatements")


def duck_rows(folder: str, sql: str, tables=TABLES) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if hasattr(v, "as_tuple") and not isinstance(v, (int, str)):  # Decimal
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _is_float(v) -> bool:
    return isinstance(v, float) or (hasattr(v, "as_tuple") and not isinstance(v, (int, str)))


def _rows(cols: list, rows, order: list) -> list:
    idx = [cols.index(c) for c in order]
    return [tuple(r[i] for i in idx) for r in rows]


def _split(row, digits: int):
    key, vals = [], []
    for v in row:
        if _is_float(v):
            f = float(v)
            key.append("float")
            vals.append(f)
        else:
            key.append(_norm(v, digits))
    return tuple(key), vals


def _close(a: float, b: float, tol: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def compare_rows(expected: list, got: list, tol: float = 1e-9, digits: int = 6) -> list:
    """Problems found comparing two row lists as multisets; floats compare
    with a tolerance, everything else exactly."""
    problems = []
    if len(expected) != len(got):
        problems.append(f"{len(expected)} expected rows, {len(got)} got")
    groups: dict = {}
    for side, rows in ((0, expected), (1, got)):
        for r in rows:
            key, vals = _split(r, digits)
            groups.setdefault(key, ([], []))[side].append(vals)
    for key, (e, g) in groups.items():
        if len(e) != len(g):
            problems.append(f"key {key}: {len(e)} expected, {len(g)} got")
            continue
        def order(v):
            return [round(x, digits) if not math.isnan(x) else float("inf") for x in v]
        for ve, vg in zip(sorted(e, key=order), sorted(g, key=order)):
            if not all(_close(a, b, tol) for a, b in zip(ve, vg)):
                problems.append(f"key {key}: values {ve} expected, {vg} got")
                break
        if len(problems) > 10:
            break
    return problems


def assert_same(df, folder: str, sql: str, columns: list | None = None, tol: float = 1e-9):
    cols, rows = duck_rows(folder, sql)
    order = columns or df.columns
    expected = _rows(cols, rows, order)
    got = [tuple(r) for r in df.select(*order).collect()]
    problems = compare_rows(expected, got, tol)
    if problems:
        raise AssertionError("results differ:\n" + "\n".join(problems[:10]))
