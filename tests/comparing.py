"""Sample data and comparison of results with DuckDB's.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("advertiser_ids", "catalogs", "product_views", "ads_views", "reco_history")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _order(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    key = _order
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=key)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=key)
    return a == b


def assert_same(df, sql: str, folder: str):
    got = spark_rows(df)
    want = duck_rows(sql, folder)
    if not same_rows(got, want):
        a = {tuple(_norm(x) for x in r) for r in got}
        b = {tuple(_norm(x) for x in r) for r in want}
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in result: {sorted(a - b, key=str)[:5]}; "
            f"only expected: {sorted(b - a, key=str)[:5]}"
        )
