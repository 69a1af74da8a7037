"""Helpers to compare a Spark result with an SQL statement run by DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import numpy as np
import pandas as pd

# Tables a DuckDB check may read, registered as views under their names.
CHECK_TABLES = ["storm_details", "detail_files", "tier_models", "labelled_events", "tier_predictions"]


def duckdb_frame(sql: str, data_dir: str, tables: Iterable[str] = CHECK_TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    try:
        for name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, np.generic):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if value is pd.NaT:
        return None
    return value


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else "", v if isinstance(v, (int, float)) and not isinstance(v, bool) else 0)
                 for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Equal as multisets, floats within tolerance; rows matched by key when given."""
    columns = list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    a_rows, e_rows = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a_rows) == len(e_rows), f"row count {len(a_rows)} != {len(e_rows)}"
    if key:
        idx = [columns.index(k) for k in key]
        a_map = {tuple(r[i] for i in idx): r for r in a_rows}
        assert len(a_map) == len(a_rows), "duplicate keys in result"
        for e in e_rows:
            k = tuple(e[i] for i in idx)
            assert k in a_map, f"key {k} missing"
            a = a_map[k]
            for c, x, y in zip(columns, a, e):
                assert _close(x, y, rel, abs_tol), f"key {k} column {c}: {x!r} != {y!r}"
    else:
        a_sorted, e_sorted = sorted(a_rows, key=_sort_key), sorted(e_rows, key=_sort_key)
        for a, e in zip(a_sorted, e_sorted):
            for c, x, y in zip(columns, a, e):
                assert _close(x, y, rel, abs_tol), f"row {e} column {c}: {x!r} != {y!r}"
