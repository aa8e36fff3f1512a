"""Compare a Spark result with rows computed another way (DuckDB SQL, brute force).

Rows are compared as multisets: both sides are sorted on their text and
integer columns and on rounded floats, then compared column by column, floats
within a relative tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import pandas as pd

TABLES = ("corpus_lines", "documents", "abstracts", "tokenized_docs", "curated_pairs")


def duckdb_rows(sql: str, tables_dir: str, tables: Iterable[str] = TABLES) -> pd.DataFrame:
    """Run `sql` in DuckDB with each table of `tables_dir` registered as a view under its name."""
    con = duckdb.connect()
    try:
        for name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
        return con.execute(sql).df()
    finally:
        con.close()


def _normal(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "asDict"):
        return _normal(value.asDict())
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _normal(v)) for k, v in value.items())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def _sort_key(row, float_places: int):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, float_places)))
        else:
            key.append((2, repr(v)))
    return key


def _records(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_normal(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def differences(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12,
                float_places: int = 6, limit: int = 5) -> list[str]:
    """Human-readable differences between two row sets (empty when they match)."""
    if sorted(actual.columns) != sorted(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    columns = list(expected.columns)
    a = sorted(_records(actual, columns), key=lambda r: _sort_key(r, float_places))
    e = sorted(_records(expected, columns), key=lambda r: _sort_key(r, float_places))
    if len(a) != len(e):
        return [f"row counts differ: {len(a)} vs {len(e)}"]
    problems = []
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)):
            problems.append(f"{ra} != {re_}")
            if len(problems) >= limit:
                break
    return problems
