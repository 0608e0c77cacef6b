"""Synthetic shop data (customers, products, orders) and defaults for new rows.

Randomness is a hash of (seed, column, row id) mapped to [0, 1), so generated rows
are the same however the work is split across partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbvitals.functions.exprs import global_row_number, ntz_lit
from dbvitals.schemas import TABLES

DEFAULT_AS_OF = dt.datetime(2026, 12, 1)
# Order statuses in the order the generator draws them from.
SEED_STATUSES = ["PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED"]
# Countries given to generated customers in rotation.
SEED_COUNTRIES = ["USA", "India", "Germany", "Brazil", "Japan"]
# Categories given to generated products in rotation.
SEED_CATEGORIES = ["Electronics", "Books", "Home", "Beauty", "Sports", "Toys", "Fashion", "Grocery"]
# Share of generated customers that are premium.
PREMIUM_SHARE = 0.22
# Largest product catalogue that is broadcast to the generated orders.
MAX_BROADCAST_PRODUCTS = 2_000_000


def uniform(seed: int, column: str, row_id) -> F.Column:
    """A uniform draw from [0, 1) that depends only on seed, column name and row id."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.lit(column), row_id), F.lit(1 << 32))
    return h.cast("double") / F.lit(float(1 << 32))


def _round_half_up(x: F.Column) -> F.Column:
    return F.floor(x + F.lit(0.5)).cast("long")


def _days_before(as_of: dt.datetime, days: F.Column) -> F.Column:
    return (ntz_lit(as_of) - F.make_dt_interval(days.cast("int"))).cast("timestamp_ntz")


def seed_customers(spark: SparkSession, n: int = 10_000, as_of: dt.datetime = DEFAULT_AS_OF,
                   seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` synthetic customers with ids 1..n.

    Numbered e-mails and names, the five countries in rotation, created up to
    365 days before ``as_of`` and premium with probability 0.22. Rows depend
    only on seed and id, so any split of ``spark.range`` gives the same table.
    """
    ids = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "customer_id")
    countries = F.array(*[F.lit(c) for c in SEED_COUNTRIES])
    cid = F.col("customer_id")
    return ids.select(
        "customer_id",
        F.concat(F.lit("customer"), cid.cast("string"), F.lit("@example.com")).alias("email"),
        F.concat(F.lit("Customer "), cid.cast("string")).alias("full_name"),
        F.element_at(countries, (F.pmod(cid - 1, F.lit(len(SEED_COUNTRIES))) + 1).cast("int"))
        .alias("country"),
        _days_before(as_of, _round_half_up(uniform(seed, "created_at", cid) * 365)).alias("created_at"),
        (uniform(seed, "is_premium", cid) < F.lit(PREMIUM_SHARE)).alias("is_premium"))


def seed_products(spark: SparkSession, n: int = 500, as_of: dt.datetime = DEFAULT_AS_OF,
                  seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` synthetic products with ids 1..n.

    The eight categories in rotation, a price from 5 to 1000 rounded half up to
    cents, stock from 10 to 500 (a rounded uniform) and a creation time up to
    365 days before ``as_of``.
    """
    ids = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "product_id")
    categories = F.array(*[F.lit(c) for c in SEED_CATEGORIES])
    pid = F.col("product_id")
    price = F.round((F.lit(5.0) + uniform(seed, "price", pid) * 995).cast("decimal(12,6)"), 2)
    return ids.select(
        "product_id",
        F.concat(F.lit("Product "), pid.cast("string")).alias("name"),
        F.element_at(categories, (F.pmod(pid - 1, F.lit(len(SEED_CATEGORIES))) + 1).cast("int"))
        .alias("category"),
        price.cast("decimal(10,2)").alias("price"),
        (10 + _round_half_up(uniform(seed, "stock_qty", pid) * 490)).cast("int").alias("stock_qty"),
        _days_before(as_of, _round_half_up(uniform(seed, "created_at", pid) * 365)).alias("created_at"))


def seed_orders(spark: SparkSession, products: DataFrame, n: int = 50_000,
                n_customers: int = 10_000, as_of: dt.datetime = DEFAULT_AS_OF,
                seed: int = 42) -> DataFrame:
    """``n`` synthetic orders of random customers and existing products.

    Customer ids are 1..n_customers; products are drawn uniformly from the
    catalogue and priced from it; quantity is 1..5 and status one of five, both
    with the end values half as likely (a rounded uniform); order dates fall in
    the 180 days and 86400 seconds up to ``as_of``. The catalogue is numbered
    densely without a single-partition window, and it is broadcast only when its
    counted size is under ``MAX_BROADCAST_PRODUCTS``.
    """
    catalogue = global_row_number(products.select("product_id", "price"),
                                  [F.col("product_id")], name="_idx", sort_result=False)
    n_products = catalogue.count()
    if n_products == 0:
        raise ValueError("seed_orders needs at least one product")
    if n_products <= MAX_BROADCAST_PRODUCTS:
        catalogue = F.broadcast(catalogue)
    ids = spark.range(1, n + 1).withColumnRenamed("id", "order_id")

    def u(name: str) -> F.Column:
        return uniform(seed, name, F.col("order_id"))

    statuses = F.array(*[F.lit(s) for s in SEED_STATUSES])
    orders = ids.select(
        "order_id",
        (1 + _round_half_up(u("customer_id") * (n_customers - 1))).alias("customer_id"),
        (1 + F.floor(u("product_id") * n_products)).cast("long").alias("_idx"),
        (1 + _round_half_up(u("quantity") * 4)).cast("int").alias("quantity"),
        F.element_at(statuses, (1 + _round_half_up(u("status") * 4)).cast("int")).alias("status"),
        (ntz_lit(as_of)
         - F.make_dt_interval(_round_half_up(u("order_days") * 180).cast("int"))
         - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                              _round_half_up(u("order_seconds") * 86400).cast("decimal(18,6)")))
        .cast("timestamp_ntz").alias("order_date"))
    return (orders.join(catalogue, "_idx", "inner")
            .select("order_id", "customer_id", "product_id", "quantity",
                    F.col("price").alias("unit_price"),
                    (F.col("price") * F.col("quantity")).cast("decimal(10,2)").alias("total_amount"),
                    "status", "order_date"))


# Serial key and column defaults of each shop table, applied to omitted columns.
TABLE_DEFAULTS = {
    "shop_customers": ("customer_id", {"created_at": "as_of", "is_premium": False}),
    "shop_products": ("product_id", {"stock_qty": 0, "created_at": "as_of"}),
    "shop_orders": ("order_id", {"order_date": "as_of"}),
}


def dense_ids(rows: DataFrame, name: str, start_id: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows start_id .. start_id + n - 1, each id once.

    Each input partition takes a block of ids starting after the rows of the
    partitions before it (a table with one row per partition, broadcast), and
    rows are numbered inside their partition, so no single task sees all rows.
    The input must be deterministic (a scan) because both passes read it.
    """
    tagged = rows.select("*", F.spark_partition_id().alias("_part"),
                         F.monotonically_increasing_id().alias("_pos"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"),
                                         F.min("_pos").alias("_first"))
    offsets = counts.select("_part", "_first", F.coalesce(
        F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (F.lit(start_id) + F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long")
    ).drop("_part", "_pos", "_first", "_offset")


def apply_defaults(rows: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, start_id: int = 1,
                   table: str = "shop_customers") -> DataFrame:
    """Fill the columns new rows of ``table`` omitted with the schema's defaults.

    The serial key gets fresh ids start_id .. start_id + n - 1; for customers
    ``created_at`` is ``as_of`` and ``is_premium`` false, for products
    ``stock_qty`` is 0 and ``created_at`` ``as_of``, for orders ``order_date``
    is ``as_of``. Only missing columns are added: a column present with NULLs
    keeps its NULLs. Columns come out in the table's declared order.
    """
    key, defaults = TABLE_DEFAULTS[table]
    out = rows if key in rows.columns else dense_ids(rows, key, start_id)
    for col, value in defaults.items():
        if col not in out.columns:
            out = out.withColumn(col, ntz_lit(as_of).cast("timestamp_ntz") if value == "as_of"
                                 else F.lit(value))
    declared = TABLES[table]
    return out.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
