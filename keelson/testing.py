"""Result comparison used by the test suite: Spark job output against DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("train_passengers", "test_passengers", "test_outcomes", "submissions", "model_runs", "param_grid")


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm_value(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, places) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(rows, places: int = 6):
    out = [tuple(_norm_value(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(spark_df, con, sql: str, places: int = 6):
    """Return (ok, message) comparing a Spark result with a DuckDB query."""
    rel = con.execute(sql)
    d_cols = [c[0] for c in rel.description]
    d_rows = rel.fetchall()
    s_cols = spark_df.columns
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a = normalise(spark_rows(spark_df), places)
    b = normalise(d_rows, places)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: {x} vs {y}"
    return True, f"{len(a)} rows equal"
