"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("readings", "notifications", "devices", "sites", "subscriptions", "recipe_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object:
            out[c] = s.map(_scalar)
    return out


def _scalar(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return v
    if isinstance(v, pd.Timestamp):
        return int(v.value // 1000)
    if isinstance(v, datetime.datetime):
        return int(pd.Timestamp(v).value // 1000)
    if isinstance(v, datetime.date):
        return int(pd.Timestamp(v).value // 1000)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_scalar(x) for x in v)
    return v


def _sort_key(row) -> tuple:
    key = []
    for v in row:
        if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
            key.append((0, ""))
        elif isinstance(v, (float, np.floating)):
            key.append((1, f"{float(v):.9g}"))
        else:
            key.append((1, str(v)))
    return tuple(key)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = _normalize(pdf[list(columns)])
    rows = [tuple(None if (x is pd.NaT or x is pd.NA) else x for x in r)
            for r in pdf.itertuples(index=False)]
    rows.sort(key=_sort_key)
    return rows


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        a_nan = a is None or (isinstance(a, float) and math.isnan(a))
        b_nan = b is None or (isinstance(b, float) and math.isnan(b))
        return a is None and b is None or (a_nan and b_nan and (a is None) == (b is None))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b or (hasattr(a, "item") and a.item() == b) or str(a) == str(b)


def _py_rows(rows) -> list[tuple]:
    out = [tuple(_scalar(v) for v in r) for r in rows]
    out.sort(key=_sort_key)
    return out


def assert_matches(spark_df, con, sql: str, rel: float = 1e-9, columns=None):
    """Same multiset of rows (floats to a relative tolerance), same column names.

    Both sides are compared as Python values, so NULL and NaN stay distinct.
    """
    columns = list(columns or spark_df.columns)
    rel_sql = con.sql(sql)
    assert list(rel_sql.columns) == columns, (list(rel_sql.columns), columns)
    g = _py_rows(tuple(r) for r in spark_df.select(*columns).collect())
    w = _py_rows(rel_sql.fetchall())
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, rel) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
