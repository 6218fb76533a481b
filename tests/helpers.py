"""Comparison helpers: Spark results against DuckDB reference SQL and plain rows."""

from __future__ import annotations

import math

import duckdb

from draftwise.sources.tables import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalise(tuple(r) for r in df.collect())


def sql_rows(data_dir: str, sql: str) -> list:
    return normalise(duck(data_dir).execute(sql).fetchall())


def assert_same(df, data_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = sql_rows(data_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
