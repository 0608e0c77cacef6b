"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLE_NAMES = ["db_instances", "query_log", "statement_stats", "table_catalog", "table_stats",
               "index_stats", "plan_captures", "plan_lines", "shop_customers", "shop_products",
               "shop_orders", "finding_log", "replication_stats"]


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, folder: str):
    cols, expected = duckdb_rows(sql, folder)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got), normalized(expected)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark: {only_spark}; "
                             f"only in DuckDB: {only_duck}")
