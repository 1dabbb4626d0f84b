"""Run reference SQL on DuckDB over the same Parquet tables and compare results as multisets."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["bucket_lines", "arrivals", "wx_store", "stats_store", "crop_store", "lookup_requests"]


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        return (2, float(v))
    if hasattr(v, "isoformat"):
        v = pd.Timestamp(v).tz_localize(None).isoformat() if hasattr(v, "hour") else v.isoformat()
    return (3, str(v))


def rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return sorted(tuple(_cell(v) for v in r) for r in df.itertuples(index=False))


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = rows(got), rows(want)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u[0] == 2 and v[0] == 2:
                assert math.isclose(u[1], v[1], rel_tol=1e-9, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
