"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["order_lines", "checkouts", "subsidies", "parcels", "device_logins", "seller_accounts", "seller_profiles",
          "rule_decisions", "order_labels", "enforcements"]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if type(v).__name__ == "NaTType":
        return None
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df: pd.DataFrame, ref: pd.DataFrame, tol: float = 1e-6) -> None:
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(ref.columns), (cols, list(ref.columns))
    a, b = rows(spark_df, cols), rows(ref, cols)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, ra, rb)
                if x is not None:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
