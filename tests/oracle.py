"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["districts", "geo_posts", "films", "film_ratings", "mail_lines", "digit_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalize(rows, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def assert_same(spark_df, con, sql: str, places: int = 6) -> int:
    got = normalize(spark_df.collect(), places)
    want = normalize(con.execute(sql).fetchall(), places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
    return len(got)
