"""Comparison of job results with DuckDB reference SQL, and dataset locations.

The dataset root comes from the TEST_DATA_DIR environment variable; it holds the
folders sf0.001, sf0.01 and sf0.1 of Parquet tables.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from importlib import resources

import duckdb
import pandas as pd


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1")
    return root


def tables_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


def reference_sql(name: str) -> str:
    return resources.files("feedkiln.plans").joinpath(f"{name}.sql").read_text()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    out = sorted((tuple(_norm(r[c]) for c in range(len(cols))) for r in rows), key=repr)
    return cols, out


def assert_matches_sql(df, sql: str, folder: str, float_tol: float = 1e-6):
    cols, got = spark_rows(df)
    con = duck(folder)
    ref = con.execute(sql).fetchdf()
    assert cols == list(ref.columns), f"columns {cols} != {list(ref.columns)}"
    want = rows_of(ref)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        if g != w:
            for a, b in zip(g, w):
                if isinstance(a, float) and isinstance(b, float):
                    assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
                else:
                    assert a == b, (g, w)
