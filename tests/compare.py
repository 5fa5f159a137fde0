"""Bag comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import numbers

import duckdb
import pandas as pd

TABLES = ["forest_sightings", "grassland_sightings", "park_units"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, numbers.Number):
        return ("num", float(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("ts", dt.datetime(v.year, v.month, v.day).isoformat())
    return ("str", str(v) if pd.api.types.is_scalar(v) else repr(list(v)))


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_canon(None if pd.api.types.is_scalar(v) and pd.isna(v) else v) for v in rec))
    return sorted(out, key=repr)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a == b:
        return True
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return False


def assert_same_bag(spark_df, reference: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(reference.columns), (list(got.columns), list(reference.columns))
    a, b = _rows(got), _rows(reference)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)), f"\n spark {x}\n   ref {y}"
