"""More hand-built edge cases (all rows made up for the tests)."""

import datetime as dt

from dbvitals import schemas
from tests.builders import  table

T0 = dt.datetime(2026, 10, 1)
DAY = dt.timedelta(days=1)


def _capture(cid, qid, phase, at, error=None):
    return {"capture_id": cid, "instance_id": 1, "query_id": qid, "captured_at": at,
            "phase": phase, "query": f"SELECT {cid}", "error": error}


def test_order_quarantine_lists_every_broken_rule(spark, tmp_path):
    from dbvitals.sources import ingest
    from tests.builders import order

    customers = table(spark, schemas.SHOP_CUSTOMERS, [{"customer_id": 1, "email": "a@x",
                                                       "full_name": "A", "country": "X"}])
    products = table(spark, schemas.SHOP_PRODUCTS, [{"product_id": 1, "name": "P", "category": "C"}])
    orders = table(spark, schemas.SHOP_ORDERS, [
        order(1), order(2, status="delivered", customer_id=9, product_id=9),
        order(3, status=None, customer_id=None, product_id=None), order(4, customer_id=-1)])
    good = ingest.ingest_order_tables(customers, products, orders, str(tmp_path))
    assert sorted(r["order_id"] for r in good.collect()) == [1, 3]
    quarantined = {r["order_id"]: sorted(r["broken_rules"]) for r in
                   ingest.read_ingested_order_tables(spark, str(tmp_path))["quarantine"].collect()}
    assert quarantined == {2: ["enumeration:status", "foreign_key:customer_id", "foreign_key:product_id"],
                           4: ["foreign_key:customer_id"]}
