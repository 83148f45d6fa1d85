"""Helpers shared by the tests: the data folder, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from millrace.sources.tables import LAB_TABLES, table_path


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets (environment TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with the folder's tables registered as views named after them."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAB_TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, tuple):
            out.append((1, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((2, round(float(v), 6)))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def compare_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
                 tol: float = 1e-6) -> list[str]:
    """Multiset comparison of (columns, rows); returns the problems found (empty when equal)."""
    (acols, arows), (ecols, erows) = actual, expected
    if acols != ecols:
        return [f"columns {acols} != {ecols}"]
    problems = []
    if len(arows) != len(erows):
        problems.append(f"row count {len(arows)} != {len(erows)}")
    a = sorted((tuple(_norm(v) for v in r) for r in arows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in erows), key=_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, tol) for x, y in zip(ra, rb)):
            problems.append(f"first difference: {ra} != {rb}")
            break
    return problems
