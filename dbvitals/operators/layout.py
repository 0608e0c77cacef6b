"""Physical layouts of the order table that make customer lookups read little data.

Parquet has no secondary index. Instead the copy is range-partitioned and sorted
by customer, so each file and row group covers a narrow customer range and a
lookup skips the rest by min/max statistics (and page indexes within a group).
The range key includes the order date, so a customer with a third of all orders
is spread over several files instead of one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.schemas import SHOP_ORDERS

ACTIVE_STATUSES = ["PENDING", "PROCESSING"]
# Row-group size of the clustered copy: small enough that one customer's
# lookup touches few groups, large enough for efficient scans.
DEFAULT_ROW_GROUP_BYTES = 16 * 1024 * 1024
# Rows that one task sorts and one file holds: more orders get more range
# partitions, and a partition that turns out larger is split into several files.
MAX_ROWS_PER_FILE = 5_000_000


def _write_clustered(orders: DataFrame, path: str, sort_cols, files: int | None,
                     row_group_bytes: int) -> DataFrame:
    spark = orders.sparkSession
    n = files or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     -(-orders.count() // MAX_ROWS_PER_FILE))
    (orders.repartitionByRange(n, F.col("customer_id").asc_nulls_last(),
                               F.col("order_date").desc_nulls_last())
     .sortWithinPartitions(*sort_cols)
     .write.mode("overwrite")
     .option("parquet.block.size", str(row_group_bytes))
     .option("maxRecordsPerFile", str(MAX_ROWS_PER_FILE))
     .parquet(path))
    return spark.read.schema(SHOP_ORDERS).parquet(path)


def cluster_orders(orders: DataFrame, path: str, files: int | None = None,
                   row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES) -> DataFrame:
    """Write every order to ``path`` sorted by customer, newest first, then status.

    Returns the copy read back. ``files`` sets the number of range partitions
    (default: the session's shuffle partitions, or more if a partition would exceed
    ``MAX_ROWS_PER_FILE``); NULL customers sort last.
    """
    sort_cols = [F.col("customer_id").asc_nulls_last(), F.col("order_date").desc_nulls_last(),
                 F.col("status").asc_nulls_last()]
    return _write_clustered(orders, path, sort_cols, files, row_group_bytes)


def active_orders(orders: DataFrame, path: str, files: int | None = None,
                  row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES) -> DataFrame:
    """Write only PENDING and PROCESSING orders, clustered by customer and newest first.

    The filtered copy plays the part of a partial index: lookups of open orders
    read only open orders.
    """
    sort_cols = [F.col("customer_id").asc_nulls_last(), F.col("order_date").desc_nulls_last()]
    active = orders.where(F.col("status").isin(ACTIVE_STATUSES))
    return _write_clustered(active, path, sort_cols, files, row_group_bytes)
