"""Compare a Spark result with DuckDB SQL run over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "products", "terms", "ratings", "reviews", "review_terms", "baskets", "wishlists",
    "matrix_entries", "landing_lines", "customer", "supplier", "part", "orders", "lineitem",
    "documents", "embeddings", "nation", "region",
]


def data_dir(name: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1) or the odd-rows copy."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df, digits: int = 7) -> list:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def sql_rows(folder: str, sql: str, digits: int = 7) -> list:
    con = duck(folder)
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, folder: str, sql: str, digits: int = 7) -> None:
    got = rows_of(df, digits)
    want = sql_rows(folder, sql, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
