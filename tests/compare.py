"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except Exception:
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    return v


def rows_of(values: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rows_of(rel.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    sc, sr = spark_rows(df)
    dc, dr = duck_rows(con, sql)
    if [c.lower() for c in sc] != [c.lower() for c in dc]:
        return f"columns differ: {sc} vs {dc}"
    if sr == dr:
        return None
    s_only = [r for r in sr if r not in set(dr)][:limit]
    d_only = [r for r in dr if r not in set(sr)][:limit]
    return f"rows: spark {len(sr)} duckdb {len(dr)}\n spark only: {s_only}\n duckdb only: {d_only}"
