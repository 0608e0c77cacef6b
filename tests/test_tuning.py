"""Slow statements, load incidents, monitoring gaps, cache sizes and merged accounts on made-up rows."""

import datetime as dt
from decimal import Decimal

from dbvitals import schemas
from dbvitals.operators.incidents import SOURCE_TIMES, load_incidents, monitoring_gaps
from dbvitals.session import fresh_path
from dbvitals.sources.customers import merge_duplicate_customers
from tests.builders import AS_OF, SNAP, order, table

HOUR = dt.timedelta(hours=1)


def log(spark, rows):
    """query_log rows from (exec_id, instance, hours after the start, query, ms, error)."""
    return table(spark, schemas.QUERY_LOG, [
        {"exec_id": i, "instance_id": inst, "executed_at": SNAP + HOUR * h, "logged_at": SNAP + HOUR * h, "query": q,
         "exec_us": ms * 1000, "rows": 1, "shared_blks_hit": 94, "shared_blks_read": 6 if inst == 1 else 0, "error": err}
        for i, inst, h, q, ms, err in rows])


def calls(first, instance, query, *ms):
    return [(first + k, instance, 0, query.format(k), t, None) for k, t in enumerate(ms)]


def test_load_incidents(spark):
    # Ten hours with 100 ms in all: over 30 ms is busy, exactly 30 ms is not.
    rows = [(1, 1, 0, "a 1", 2, None), (2, 1, 3, "b 1", 16, None), (3, 1, 3, "a 2", 15, "timeout"), (4, 1, 4, "a 3", 31, None),
            (5, 1, 6, "c", 30, None), (6, 1, 9, "c", 6, None), (7, 2, 0, "only", 5, None), (8, 1, 9, "c", -1, None)]
    got = load_incidents(log(spark, rows + rows[:4])).collect()
    assert [tuple(r) for r in got] == [
        (1, SNAP + 3 * HOUR, SNAP + 5 * HOUR, 3, Decimal("62.000"), "a ?", 46 / 62)]
    assert len(load_incidents(log(spark, rows), factor=2.5).collect()) == 2


def test_monitoring_gaps(spark):
    edge = AS_OF - dt.timedelta(days=21)
    at = {"query_log": [(1, AS_OF), (2, AS_OF + HOUR)], "statement_stats": [(1, edge)],
          "table_stats": [(1, edge - HOUR), (1, edge - 2 * HOUR)], "index_stats": [(1, AS_OF - HOUR)], "replication_stats": [(1, AS_OF)]}
    sources = {name: table(spark, schemas.TABLES[name], [
        {"instance_id": i, time: t, **({"primary_instance_id": 4} if name == "replication_stats" else {})} for i, t in at[name] * 2])
        for name, time in SOURCE_TIMES.items()}
    got = monitoring_gaps(table(spark, schemas.DB_INSTANCES, [{"instance_id": 1}, {"instance_id": 3}]), sources).collect()
    assert sorted(map(str, got)) == sorted(map(str, [got[0].__class__(**dict(zip(got[0].asDict(), r))) for r in (
        [(1, "table_stats", edge - HOUR, True)] + [(i, s, None, i == 3) for i in (2, 3, 4) for s in SOURCE_TIMES])]))


def test_merge_duplicate_customers(spark):
    old = AS_OF - HOUR
    people = [(5, " Ann@x.org", "Ann B", "DE", AS_OF, None), (3, "ann@X.org ", "Ann", "FR", None, False), (9, "ann@x.org", "A", "IT", old, True),
              (1, " ", "No mail", "DE", None, None), (2, "", "None either", "DE", AS_OF, False), (4, "bob@x.org", "Bob", "DE", AS_OF, False)]
    customers = table(spark, schemas.SHOP_CUSTOMERS, [dict(zip(
        ("customer_id", "email", "full_name", "country", "created_at", "is_premium"), p)) for p in people])
    orders = [order(i, c) for i, c in enumerate([5, 5, 3, 9, 2, None, 77])]
    path = fresh_path(spark, "merged")
    got = merge_duplicate_customers(customers, table(spark, schemas.SHOP_ORDERS, orders), path).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, "", "No mail", "DE", None, False, 1, 0), (2, "", "None either", "DE", AS_OF, False, 1, 1),
        (3, "ann@x.org", "Ann", "FR", old, True, 3, 4), (4, "bob@x.org", "Bob", "DE", AS_OF, False, 1, 0)]
    moved = spark.read.parquet(f"{path}/orders")
    assert sorted((r["order_id"], r["customer_id"]) for r in moved.collect()) == [(0, 3), (1, 3), (2, 3), (3, 3), (4, 2), (5, None), (6, 77)]
