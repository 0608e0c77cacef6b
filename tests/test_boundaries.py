"""Rows on both sides of every threshold of the diagnostic checks."""

import datetime as dt

from pyspark.sql import functions as F

from dbvitals import schemas
from dbvitals.operators import  orders, quality, statements
from tests.builders import (
    AS_OF,
    SNAP,
    order,
    statement,
    statements_df,
    table,
)


def test_slow_queries_thresholds(spark):
    rows = [statement(1, "four calls", 4, 4000), statement(1, "at threshold", 5, 500),
            statement(1, "just below", 5, "499.980"), statement(1, "zero calls", 0, 0)]
    got = {r["query_preview"] for r in statements.slow_queries(statements_df(spark, rows)).collect()}
    assert got == {"at threshold"}


def test_slow_queries_limit_and_newest_snapshot(spark):
    old = dt.datetime(2026, 11, 1)
    rows = [statement(1, f"q{i:02d}", 10, 2000 + i) for i in range(16)]
    rows.append(statement(1, "old only", 10, 99999, snapshot_at=old))
    rows.append(statement(1, "after as_of", 10, 99999, snapshot_at=dt.datetime(2026, 12, 2)))
    got = statements.slow_queries(statements_df(spark, rows)).orderBy("rank").collect()
    assert len(got) == 15
    assert got[0]["query_preview"] == "q15" and got[-1]["query_preview"] == "q01"
    assert [r["rank"] for r in got] == list(range(1, 16))


def test_slow_query_grades_on_rounded_mean(spark):
    rows = [statement(1, "a", 1, 500), statement(1, "b", 1, "500.010"),
            statement(1, "c", 1, "1000.004"), statement(1, "d", 1, "1000.005")]
    slow = statements.slow_queries(statements_df(spark, rows), min_calls=1)
    got = {r["finding"]: r["severity"] for r in statements.slow_query_findings(slow).collect()}
    assert got == {"Query averaging 500.00ms over 1 calls": "OK",
                   "Query averaging 500.01ms over 1 calls": "WARN",
                   "Query averaging 1000.00ms over 1 calls": "WARN",
                   "Query averaging 1000.01ms over 1 calls": "CRITICAL"}


def test_slow_query_advice_by_cache_hit(spark):
    rows = [statement(1, "hit95", 5, 1000, hit=95, read=5), statement(1, "hit9499", 5, 1000, hit=9499, read=501),
            statement(1, "noblocks", 5, 1000, hit=0, read=0)]
    slow = statements.slow_queries(statements_df(spark, rows))
    got = {r["query_preview"]: r for r in slow.collect()}
    assert got["noblocks"]["cache_hit_pct"] is None
    advice = {r["check_name"]: r["recommendation"] for r in statements.slow_query_findings(slow).collect()}
    ranks = {r["query_preview"]: r["rank"] for r in got.values()}
    assert advice[f"slow_query_{ranks['hit95']}"] == statements.INDEX_ADVICE
    assert advice[f"slow_query_{ranks['hit9499']}"] == statements.LOW_CACHE_ADVICE
    assert advice[f"slow_query_{ranks['noblocks']}"] == statements.LOW_CACHE_ADVICE


def test_customer_orders_window_edges(spark):
    rows = [order(1, order_date=AS_OF), order(2, order_date=AS_OF - dt.timedelta(days=90)),
            order(3, order_date=AS_OF - dt.timedelta(days=90, microseconds=1)),
            order(4, order_date=AS_OF + dt.timedelta(microseconds=1)), order(5, product_id=None),
            order(6, status="delivered"), order(7, customer_id=99)]
    o = table(spark, schemas.SHOP_ORDERS, rows)
    c = table(spark, schemas.SHOP_CUSTOMERS, [{"customer_id": 1, "email": "a@x", "full_name": "A",
                                               "country": "X"}])
    p = table(spark, schemas.SHOP_PRODUCTS, [{"product_id": 1, "name": "P", "category": "C"}])
    got = [r["order_id"] for r in orders.customer_orders(o, c, p, as_of=AS_OF).collect()]
    assert got == [1, 2]


def test_order_history_null_dates_first(spark):
    o = table(spark, schemas.SHOP_ORDERS, [order(1, order_date=SNAP), order(2, order_date=None),
                                           order(3, order_date=AS_OF)])
    got = [r["order_id"] for r in orders.customer_order_history(o, 1).collect()]
    assert got == [2, 3, 1]


def test_check_constraints_counts_planted_faults(spark):
    c = table(spark, schemas.SHOP_CUSTOMERS, [
        {"customer_id": 1, "email": "a@x", "full_name": "A", "country": "X"},
        {"customer_id": 2, "email": "a@x", "full_name": "B", "country": "X"},
        {"customer_id": 3, "email": "A@x", "full_name": "C" * 101, "country": None}])
    p = table(spark, schemas.SHOP_PRODUCTS, [{"product_id": 1, "name": "P", "category": "C",
                                              "price": None, "stock_qty": 1}])
    o = table(spark, schemas.SHOP_ORDERS, [order(1, status="RETURNED"), order(2, customer_id=-1),
                                           order(3, status=None, customer_id=None, product_id=None),
                                           order(4, product_id=9)])
    got = {(r["table_name"], r["rule"], r["column_name"]): r["violations"]
           for r in quality.check_constraints(c, p, o).collect()}
    assert len(got) == 23
    assert got[("shop_customers", "unique", "email")] == 1
    assert got[("shop_customers", "length", "full_name")] == 1
    assert got[("shop_customers", "not_null", "country")] == 1
    assert got[("shop_products", "not_null", "price")] == 1
    assert got[("shop_orders", "enumeration", "status")] == 1
    assert got[("shop_orders", "foreign_key", "customer_id")] == 1
    assert got[("shop_orders", "foreign_key", "product_id")] == 1
    assert got[("shop_orders", "primary_key", "order_id")] == 0


def test_fleet_equals_union_of_instances(spark):
    rows = [statement(i, f"q{j}", 10, 1000 * (j + 1) + i) for i in (1, 2, 3) for j in range(4)]
    fleet = statements.slow_queries(statements_df(spark, rows))
    for i in (1, 2, 3):
        single = statements.slow_queries(statements_df(spark, [r for r in rows if r["instance_id"] == i]))
        assert sorted(map(tuple, single.collect())) == sorted(
            map(tuple, fleet.where(F.col("instance_id") == i).collect()))
