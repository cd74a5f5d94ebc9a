"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("sources", "listing_files", "listings", "profiles", "quotes",
          "crypto_files", "crypto_lines", "store_files", "store_lines", "stored_bars", "trading_days")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    out = []
    for r in con.execute(sql).fetchall():
        out.append(tuple(_norm(x.tolist() if hasattr(x, "tolist") else x) for x in r))
    return out


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, sql_rows, limit=5):
    """Multiset difference with float tolerance; returns (only_spark, only_sql)."""
    left, right = Counter(spark_rows), Counter(sql_rows)
    only_left = list((left - right).elements())
    rest = list((right - left).elements())
    unmatched = []
    for r in only_left:
        for i, s in enumerate(rest):
            if _close(r, s):
                del rest[i]
                break
        else:
            unmatched.append(r)
    return unmatched[:limit], rest[:limit]
