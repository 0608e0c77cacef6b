"""A key holding a third of all rows: results stay whole and the work stays split."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dbvitals import schemas
from dbvitals.operators import layout, statements
from dbvitals.session import fresh_path

AS_OF = dt.datetime(2026, 12, 1)


def _orders(spark, n=6000):
    # Made-up orders: customer 1 places a third of them.
    ids = spark.range(1, n + 1)
    return ids.select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2).cast("long").alias("customer_id"),
        (F.col("id") % 7 + 1).alias("product_id"),
        F.lit(1).alias("quantity"),
        F.lit(10).cast("decimal(10,2)").alias("unit_price"),
        F.lit(10).cast("decimal(10,2)").alias("total_amount"),
        F.lit("SHIPPED").alias("status"),
        (F.lit(AS_OF) - F.make_dt_interval(F.col("id") % 180)).cast("timestamp_ntz").alias("order_date"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.SHOP_ORDERS.fields])


def test_hot_customer_spreads_over_several_files(spark):
    orders = _orders(spark)
    path = fresh_path(spark, "skewed_orders")
    copy = layout.cluster_orders(orders, path, files=8)
    assert copy.count() == orders.count()
    holding = 0
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            ids = pq.read_table(os.path.join(path, f), columns=["customer_id"]).column(0).to_pylist()
            holding += 1 in ids
    assert holding >= 3


def _log(spark, n=9000):
    # Made-up executions: instance 1 and one statement carry a third of the rows,
    # and every tenth execution is delivered twice.
    base = spark.range(1, n + 1).select(
        F.col("id").alias("exec_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5 + 2).cast("long").alias("instance_id"),
        (F.lit(AS_OF) - F.make_dt_interval(F.col("id") % 20, F.col("id") % 24)).cast("timestamp_ntz")
        .alias("executed_at"),
        F.lit(None).cast("timestamp_ntz").alias("logged_at"),
        F.lit("app").alias("db_user"),
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("SELECT * FROM hot WHERE id = "), F.col("id")))
        .otherwise(F.concat(F.lit("SELECT * FROM t_"), (F.col("id") % 11).cast("string"),
                            F.lit(" WHERE id = "), F.col("id"))).alias("query"),
        (F.col("id") % 1000 * 100).alias("exec_us"),
        F.lit(1).cast("long").alias("rows"),
        F.lit(10).cast("long").alias("shared_blks_hit"),
        F.lit(1).cast("long").alias("shared_blks_read"),
        F.lit(None).cast("string").alias("error"))
    base = base.withColumn("logged_at", F.col("executed_at"))
    return base.unionByName(base.where(F.col("exec_id") % 10 == 0))


def test_rollup_of_hot_statement_is_whole(spark):
    log = _log(spark)
    got = {(r["instance_id"], r["query"]): r["calls"]
           for r in statements.statement_fingerprints(log).collect()}
    assert got[(1, "SELECT * FROM hot WHERE id = ?")] == 3000
    assert sum(got.values()) == 9000
