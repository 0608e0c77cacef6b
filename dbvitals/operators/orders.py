"""Lookups over the shop's order tables.

These are the queries the diagnosed instances serve. Filters sit on bare columns
so Spark pushes them into the Parquet scan; on a copy written by
``dbvitals.operators.layout.cluster_orders`` the customer filter also skips whole
files and row groups by their min/max statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.exprs import ntz_lit

DEFAULT_AS_OF = dt.datetime(2026, 12, 1)


def customer_orders(orders: DataFrame, customers: DataFrame, products: DataFrame,
                    customer_ids: Sequence[int] | None = None,
                    as_of: dt.datetime = DEFAULT_AS_OF, days: int = 90,
                    status: str = "DELIVERED") -> DataFrame:
    """Orders of the chosen customers in ``[as_of - days, as_of]`` with one status.

    Each order is joined to its customer (name, email) and product (name); orders
    with a NULL or unmatched customer or product drop out, as inner joins do. The
    result is newest first, ties by ``order_id``. ``customer_ids=None`` means all.

    The fact side is filtered before the joins. Both dimensions are joined on
    their keys; with AQE a dimension small at run time is broadcast, otherwise
    the join stays sort-merge with skew splitting for a hot customer.
    """
    start = as_of - dt.timedelta(days=days)
    o = orders.where((F.col("status") == status)
                     & F.col("order_date").between(ntz_lit(start), ntz_lit(as_of)))
    if customer_ids is not None:
        o = o.where(F.col("customer_id").isin(list(customer_ids)))
    c = customers.select("customer_id", "full_name", "email")
    p = products.select("product_id", F.col("name").alias("product_name"))
    return (o.select("order_id", "order_date", "total_amount", "status",
                     "customer_id", "product_id")
            .join(c, "customer_id", "inner")
            .join(p, "product_id", "inner")
            .select("order_id", "order_date", "total_amount", "status",
                    "full_name", "email", "product_name")
            .orderBy(F.col("order_date").desc_nulls_first(), F.col("order_id")))


def customer_order_history(orders: DataFrame, customer_id: int,
                           status: str = "DELIVERED") -> DataFrame:
    """All orders of one customer with one status, newest first, NULL dates first."""
    return (orders.where((F.col("customer_id") == customer_id) & (F.col("status") == status))
            .orderBy(F.col("order_date").desc_nulls_first(), F.col("order_id")))


def orders_by_customer(orders: DataFrame, customer_ids: Sequence[int],
                       status: str | None = None) -> DataFrame:
    """Unordered lookup of the given customers' orders, optionally of one status."""
    out = orders.where(F.col("customer_id").isin(list(customer_ids)))
    if status is not None:
        out = out.where(F.col("status") == status)
    return out
