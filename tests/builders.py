"""Small hand-built tables for unit tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dbvitals import schemas

AS_OF = dt.datetime(2026, 12, 1)
SNAP = dt.datetime(2026, 11, 29, 12, 0)


def table(spark, schema, rows: list[dict]):
    names = schema.names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def statement(instance_id, query, calls, total_ms, rows=0, hit=100, read=0, snapshot_at=SNAP,
              stat_id=None, queryid=None):
    return {"stat_id": stat_id or abs(hash((instance_id, query, snapshot_at))) % 10**9,
            "instance_id": instance_id, "snapshot_at": snapshot_at,
            "queryid": queryid if queryid is not None else abs(hash(query)) % 10**9,
            "query": query, "calls": calls, "total_exec_time": Decimal(str(total_ms)),
            "rows": rows, "shared_blks_hit": hit, "shared_blks_read": read}


def table_row(instance_id, relname, seq_scan=0, idx_scan=0, live=1000, dead=0, schemaname="public",
              last_vacuum=None, last_autovacuum=None, total_bytes=8192, hit=100, read=0,
              snapshot_at=SNAP):
    return {"instance_id": instance_id, "snapshot_at": snapshot_at, "relid": abs(hash(relname)) % 10**6,
            "schemaname": schemaname, "relname": relname, "seq_scan": seq_scan, "idx_scan": idx_scan,
            "n_live_tup": live, "n_dead_tup": dead, "last_vacuum": last_vacuum,
            "last_autovacuum": last_autovacuum, "total_bytes": total_bytes,
            "heap_blks_hit": hit, "heap_blks_read": read}


def index_row(instance_id, indexrelname, idx_scan=0, relname="t", index_bytes=8192, hit=None,
              read=None, schemaname="public", snapshot_at=SNAP):
    return {"instance_id": instance_id, "snapshot_at": snapshot_at, "schemaname": schemaname,
            "relname": relname, "indexrelname": indexrelname, "idx_scan": idx_scan,
            "idx_tup_read": 4 * idx_scan, "idx_tup_fetch": 3 * idx_scan, "index_bytes": index_bytes,
            "idx_blks_hit": hit, "idx_blks_read": read}


def order(order_id, customer_id=1, product_id=1, status="DELIVERED", order_date=AS_OF, quantity=1,
          price="10.00"):
    p = Decimal(price)
    return {"order_id": order_id, "customer_id": customer_id, "product_id": product_id,
            "quantity": quantity, "unit_price": p, "total_amount": p * quantity, "status": status,
            "order_date": order_date}


def statements_df(spark, rows):
    return table(spark, schemas.STATEMENT_STATS, rows)


def tables_df(spark, rows):
    return table(spark, schemas.TABLE_STATS, rows)


def indexes_df(spark, rows):
    return table(spark, schemas.INDEX_STATS, rows)
