"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["sensor_messages", "raw_readings", "minute_aggregates", "anomaly_events"]


def duck_connection(root: str, as_views: bool = False) -> duckdb.DuckDBPyConnection:
    # Tables are loaded rather than viewed: filters pushed into the Parquet
    # scan mishandle NaN values.
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        kind = "VIEW" if as_views else "TABLE"
        con.execute(f"CREATE {kind} {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64().astype("datetime64[us]").astype("int64").item()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (int,)):
        return int(v)
    return v


def normalize_rows(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r))


def rows_match(a: list[tuple], b: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> tuple[bool, str]:
    a, b = normalize_rows(a), normalize_rows(b)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"row {i} width differs"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i}: {x} != {y}"
            elif isinstance(v, float) and isinstance(u, int):
                if not math.isclose(float(u), v, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i}: {x} != {y}"
            elif u != v:
                return False, f"row {i}: {x} != {y}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]
