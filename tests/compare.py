"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ward_readings", "resident_feed", "subscription_feed", "alert_ledger",
          "delivery_receipts", "model_runs", "model_versions", "band_scale", "send_log")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return round(f, places)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if hasattr(v, "asDict"):
        return canon(v.asDict(), places)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x, places)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df, columns):
    return [tuple(canon(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(canon(rec[c]) for c in columns))
    return out


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    a = Counter(rows_of_spark(spark_df, columns))
    b = Counter(rows_of_duck(con, sql, columns))
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}")
