"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

RAW_TABLES = ["circuits", "drivers", "races", "lap_timings", "session_laps",
              "car_samples", "weather_samples", "pit_stops", "race_results",
              "pit_plans", "run_checkpoints"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()),
                  key=repr)


def assert_same(df, root: str, sql: str, digits: int = 6):
    con = duck(root)
    names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert names == df.columns, (names, df.columns)
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def bind(name: str, inner: str, outer: str) -> str:
    """``outer`` with ``inner`` bound as the CTE ``name`` (merging a leading WITH)."""
    body = "\n".join(line for line in outer.splitlines() if not line.startswith("--")).lstrip()
    head = f"WITH {name} AS (\n{inner}\n)"
    if body[:5].upper() == "WITH ":
        return head + ",\n" + body[5:]
    return head + "\n" + body
