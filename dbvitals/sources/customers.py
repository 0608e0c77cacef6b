"""Merging shopper accounts that were opened twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.schemas import SHOP_ORDERS


def merge_duplicate_customers(customers: DataFrame, orders: DataFrame, out_path: str) -> DataFrame:
    """Write one account per shopper and all orders, moved to it; return the accounts.

    Accounts belong together if their emails are equal in lower case and without
    outer spaces; one without an email stays alone. The smallest id survives with its
    name and country, the earliest ``created_at`` and any premium status. In
    ``<out>/orders`` only ``customer_id`` changes; orders of unknown or no customers
    are kept as they are. Only accounts that go away are joined to the orders.
    """
    spark = orders.sparkSession
    email = F.lower(F.trim("email"))
    accounts = customers.dropDuplicates().withColumn("email", email).withColumn(
        "_alone", F.when(F.coalesce(email, F.lit("")) == "", F.col("customer_id")))
    shoppers = accounts.groupBy("email", "_alone").agg(
        F.min("customer_id").alias("survivor"), F.min_by("full_name", "customer_id").alias("full_name"),
        F.min_by("country", "customer_id").alias("country"), F.min("created_at").alias("created_at"),
        F.coalesce(F.max("is_premium"), F.lit(False)).alias("is_premium"), F.count(F.lit(1)).alias("accounts"))
    merged = shoppers.where((F.col("accounts") > 1) & F.col("_alone").isNull()).select("email", "survivor")
    moved = (accounts.select("customer_id", "email").join(merged, "email").where(F.col("customer_id") != F.col("survivor"))
             .groupBy("customer_id").agg(F.min("survivor").alias("survivor")))
    (orders.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("survivor", "customer_id"))
     .select(*SHOP_ORDERS.names).write.parquet(f"{out_path}/orders"))
    counts = (spark.read.schema(SHOP_ORDERS).parquet(f"{out_path}/orders").groupBy(F.col("customer_id").alias("survivor"))
              .agg(F.count(F.lit(1)).alias("orders")))
    result = shoppers.join(counts, "survivor", "left").select(
        F.col("survivor").alias("customer_id"), "email", "full_name", "country", "created_at", "is_premium", "accounts",
        F.coalesce("orders", F.lit(0)).alias("orders"))
    result.write.parquet(f"{out_path}/customers")
    return spark.read.schema(result.schema).parquet(f"{out_path}/customers")
