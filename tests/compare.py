"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("raw_stops", "timetable_pages", "railway_nodes", "weather_daily",
                "wrap_overrides", "station_aliases")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    if isinstance(v, str) and v.startswith("{") and v.endswith("}"):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return cols, [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql, cols, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i], digits) for i in idx) for row in data]


def compare(df, con, sql, digits=6):
    """``(ok, message)``: whether both sides hold the same rows, counted with repeats."""
    cols, left = rows_of_spark(df, digits)
    try:
        right = rows_of_duck(con, sql, cols, digits)
    except ValueError as e:
        return False, f"column mismatch: {e}"
    a, b = Counter(left), Counter(right)
    if a == b:
        return True, f"{len(left)} rows equal"
    only_l = list((a - b).elements())[:3]
    only_r = list((b - a).elements())[:3]
    return False, (f"spark {len(left)} rows, duckdb {len(right)} rows; "
                   f"only spark: {only_l}; only duckdb: {only_r}")
