"""Declared schemas of every table the package reads or writes.

Tables are always read with these schemas, never inferred, so a stray file cannot
change a column's type. Timestamps are ``timestamp_ntz`` holding UTC.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
EXEC_MS = DecimalType(20, 3)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DB_INSTANCES = _schema(
    ("instance_id", LongType()),
    ("host_name", StringType()),
    ("cluster_name", StringType()),
    ("engine_version", StringType()),
    ("region_code", StringType()),
    ("shared_buffers_mb", IntegerType()),
    ("started_at", TimestampNTZType()),
    ("is_replica", BooleanType()),
)

QUERY_LOG = _schema(
    ("exec_id", LongType()),
    ("instance_id", LongType()),
    ("executed_at", TimestampNTZType()),
    ("logged_at", TimestampNTZType()),
    ("db_user", StringType()),
    ("query", StringType()),
    ("exec_us", LongType()),
    ("rows", LongType()),
    ("shared_blks_hit", LongType()),
    ("shared_blks_read", LongType()),
    ("error", StringType()),
)

STATEMENT_STATS = _schema(
    ("stat_id", LongType()),
    ("instance_id", LongType()),
    ("snapshot_at", TimestampNTZType()),
    ("queryid", LongType()),
    ("query", StringType()),
    ("calls", LongType()),
    ("total_exec_time", EXEC_MS),
    ("rows", LongType()),
    ("shared_blks_hit", LongType()),
    ("shared_blks_read", LongType()),
)

TABLE_CATALOG = _schema(
    ("instance_id", LongType()),
    ("schemaname", StringType()),
    ("tablename", StringType()),
    ("tableowner", StringType()),
    ("hasindexes", BooleanType()),
)

TABLE_STATS = _schema(
    ("instance_id", LongType()),
    ("snapshot_at", TimestampNTZType()),
    ("relid", LongType()),
    ("schemaname", StringType()),
    ("relname", StringType()),
    ("seq_scan", LongType()),
    ("idx_scan", LongType()),
    ("n_live_tup", LongType()),
    ("n_dead_tup", LongType()),
    ("last_vacuum", TimestampNTZType()),
    ("last_autovacuum", TimestampNTZType()),
    ("total_bytes", LongType()),
    ("heap_blks_hit", LongType()),
    ("heap_blks_read", LongType()),
)

INDEX_STATS = _schema(
    ("instance_id", LongType()),
    ("snapshot_at", TimestampNTZType()),
    ("schemaname", StringType()),
    ("relname", StringType()),
    ("indexrelname", StringType()),
    ("idx_scan", LongType()),
    ("idx_tup_read", LongType()),
    ("idx_tup_fetch", LongType()),
    ("index_bytes", LongType()),
    ("idx_blks_hit", LongType()),
    ("idx_blks_read", LongType()),
)

PLAN_CAPTURES = _schema(
    ("capture_id", LongType()),
    ("instance_id", LongType()),
    ("query_id", LongType()),
    ("captured_at", TimestampNTZType()),
    ("phase", StringType()),
    ("query", StringType()),
    ("error", StringType()),
)

PLAN_LINES = _schema(
    ("capture_id", LongType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("email", StringType()),
    ("full_name", StringType()),
    ("country", StringType()),
    ("created_at", TimestampNTZType()),
    ("is_premium", BooleanType()),
)

SHOP_PRODUCTS = _schema(
    ("product_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("stock_qty", IntegerType()),
    ("created_at", TimestampNTZType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("total_amount", MONEY),
    ("status", StringType()),
    ("order_date", TimestampNTZType()),
)

FINDING_LOG = _schema(
    ("log_id", LongType()),
    ("run_id", StringType()),
    ("instance_id", LongType()),
    ("check_name", StringType()),
    ("severity", StringType()),
    ("finding", StringType()),
    ("recommendation", StringType()),
    ("checked_at", TimestampNTZType()),
)

REPLICATION_STATS = _schema(
    ("instance_id", LongType()),
    ("primary_instance_id", LongType()),
    ("sampled_at", TimestampNTZType()),
    ("last_commit_at", TimestampNTZType()),
)

# A finding before it is stamped into the log.
FINDINGS = _schema(
    ("instance_id", LongType()),
    ("check_name", StringType()),
    ("severity", StringType()),
    ("finding", StringType()),
    ("recommendation", StringType()),
)

TABLES = {
    "db_instances": DB_INSTANCES,
    "query_log": QUERY_LOG,
    "statement_stats": STATEMENT_STATS,
    "table_catalog": TABLE_CATALOG,
    "table_stats": TABLE_STATS,
    "index_stats": INDEX_STATS,
    "plan_captures": PLAN_CAPTURES,
    "plan_lines": PLAN_LINES,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "finding_log": FINDING_LOG,
    "replication_stats": REPLICATION_STATS,
}
