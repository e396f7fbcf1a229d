"""Comparing a DataFrame with a SQL statement that DuckDB runs over the same tables."""

from __future__ import annotations

from collections import Counter

import duckdb

FEED_TABLES = ("result_lines", "day_payloads", "results_history", "publish_runs")


def duck(folder: str):
    con = duckdb.connect()
    for name in FEED_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_bag(rows) -> Counter:
    return Counter(_norm(tuple(r)) for r in rows)


def assert_same_rows(df, folder: str, sql: str) -> None:
    got = as_bag(df.collect())
    want = as_bag(duck(folder).execute(sql).fetchall())
    only_spark, only_sql = got - want, want - got
    assert not only_spark and not only_sql, (
        f"spark-only {sum(only_spark.values())}: {list(only_spark)[:3]}; sql-only {sum(only_sql.values())}: "
        f"{list(only_sql)[:3]}"
    )
