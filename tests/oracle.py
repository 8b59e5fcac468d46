"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "post_snapshots", "post_pages", "repo_snapshots", "repo_pages", "coin_snapshots", "coin_pages",
    "check_history", "lexicon",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = set(spark_rows), set(duck_rows)
    only_s = [r for r in spark_rows if r not in b][:limit]
    only_d = [r for r in duck_rows if r not in a][:limit]
    return f"spark={len(spark_rows)} duck={len(duck_rows)}\nonly spark: {only_s}\nonly duck: {only_d}"
