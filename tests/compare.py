"""Compare a Spark DataFrame with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["chains", "tokens", "token_transfers", "message_events", "token_prices"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.generic):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, key: list[str] | None = None,
         rtol: float = 1e-6, atol: float = 1e-6, limit: int = 5) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    problems = []
    missing = [c for c in got.columns if c not in want.columns]
    if missing:
        return [f"columns missing from SQL result: {missing}"]
    cols = list(got.columns)
    g = _rows(got, cols)
    w = _rows(want, cols)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        w.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        g.sort(key=_sort_key)
        w.sort(key=_sort_key)
    for rg, rw in zip(g, w):
        bad = [cols[i] for i in range(len(cols)) if not _close(rg[i], rw[i], rtol, atol)]
        if bad:
            problems.append(f"differ in {bad}: spark={rg} sql={rw}")
            if len(problems) >= limit:
                break
    return problems
