"""Order-free comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

REL = 1e-9
ABS = 1e-9


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (str, bytes, list, tuple)) and pd.isna(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S") if (pd.Timestamp(v).hour or pd.Timestamp(v).minute) else pd.Timestamp(v).strftime("%Y-%m-%d")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else ((1, round(v, 6)) if isinstance(v, float) else (1, str(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(ABS, REL * max(abs(a), abs(b)))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, label: str = "") -> None:
    columns = list(columns or expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"{label}: missing columns {missing}"
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"{label}: row {i} differs:\n got      {ra}\n expected {re_}")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for name in (
        "air_visit_data", "air_reserve", "hpg_reserve", "air_store_info", "hpg_store_info",
        "store_id_relation", "date_info", "sample_submission",
    ):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()
