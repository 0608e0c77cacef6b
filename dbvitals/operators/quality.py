"""Data-quality checks: declared constraints of the order schema and column profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.functions.exprs import tasks_for

# Allowed order statuses (exact spelling and case).
ORDER_STATUSES = ["PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED"]

# Declared maximum lengths, in characters.
MAX_LENGTHS = {
    "shop_customers": {"email": 255, "full_name": 100, "country": 50},
    "shop_products": {"name": 200, "category": 50},
    "shop_orders": {"status": 20},
}
NOT_NULL = {
    "shop_customers": ["email", "full_name", "country"],
    "shop_products": ["name", "category", "price", "stock_qty"],
    "shop_orders": ["quantity", "unit_price", "total_amount"],
}
PRIMARY_KEYS = {"shop_customers": "customer_id", "shop_products": "product_id",
                "shop_orders": "order_id"}


def _rows(table: str, df: DataFrame, checks: list[tuple[str, str, F.Column]]) -> DataFrame:
    """One aggregate pass over ``df`` turned into (table, rule, column, violations) rows."""
    agg = df.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                 F.lit(col).alias("column_name"), F.col(f"c{i}").alias("violations"))
        for i, (rule, col, _) in enumerate(checks)])).alias("r")).select("r.*")


def _orphans(child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Count non-NULL foreign keys of ``child`` without a row in ``parent``."""
    missing = (child.select(key).where(F.col(key).isNotNull())
               .join(parent.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti"))
    return missing.agg(F.count(F.lit(1)).alias("violations"))


def _table_checks(table: str, df: DataFrame) -> list[tuple[str, str, F.Column]]:
    pk = PRIMARY_KEYS[table]
    checks = [("primary_key", pk,
               F.count(F.lit(1)) - F.count_distinct(pk) + F.count_if(F.col(pk).isNull()))]
    if table == "shop_customers":
        checks.append(("unique", "email", F.count(F.lit(1)) - F.count_distinct("email")))
    checks += [("not_null", c, F.count_if(F.col(c).isNull())) for c in NOT_NULL[table]]
    if table == "shop_orders":
        checks.append(("enumeration", "status",
                       F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(ORDER_STATUSES))))
    checks += [("length", c, F.count_if(F.length(c) > n)) for c, n in MAX_LENGTHS[table].items()]
    return checks


def check_constraints(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Violations of every declared constraint, one row per (table, rule, column).

    Rows appear even with a count of 0. NULL never violates a rule other than
    not-null; comparisons are exact (case and spaces matter). Each table is
    scanned by one aggregate; foreign keys are anti joins against the distinct
    parent keys.
    """
    parts = [_rows(t, df, _table_checks(t, df)) for t, df in
             (("shop_customers", customers), ("shop_products", products), ("shop_orders", orders))]
    for col, parent in (("customer_id", customers), ("product_id", products)):
        parts.append(_orphans(orders, col, parent).select(
            F.lit("shop_orders").alias("table_name"), F.lit("foreign_key").alias("rule"),
            F.lit(col).alias("column_name"), F.col("violations").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _basic_profile(df: DataFrame, cols: Sequence[str], distinct=None) -> DataFrame:
    """Rows, NULLs, minimum and maximum (and optionally a distinct count) per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.min(c).cast("string").alias(f"lo{i}"), F.max(c).cast("string").alias(f"hi{i}")]
        if distinct is not None:
            aggs.append(distinct(c).alias(f"d{i}"))
    one = df.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                 F.col(f"n{i}").cast("long").alias("null_count"),
                 (F.col(f"d{i}").cast("long") if distinct is not None else F.lit(None).cast("long"))
                 .alias("distinct_count"),
                 F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
        for i, c in enumerate(cols)])).alias("p")).select("p.*")


PROFILE_COLUMNS = ["column_name", "row_count", "null_count", "distinct_count", "min_value",
                   "max_value"]


WHOLE_NUMBERS = ("byte", "short", "integer", "long")


def _distinct_numbers(df: DataFrame, c: str) -> DataFrame:
    """The exact number of distinct values of a whole-number column, from a bitmap per 32,768 neighbours."""
    value = F.col(c).cast("long")
    pages = (df.where(value.isNotNull()).groupBy(F.bitmap_bucket_number(value).alias("page"))
             .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(value))).alias("n")))
    return pages.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("distinct_count")).select(F.lit(c).alias("column_name"), "distinct_count")


def _distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The exact number of distinct values of each column, each from a scan of that column alone; runs at once.

    Repeats are dropped before the shuffle, whose number of partitions only the session
    can set: it is raised for this count if the table is long, and then set back.
    """
    conf, name = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(name)
    conf.set(name, str(max(int(usual), tasks_for(df.count()))))
    try:
        counts = reduce(DataFrame.unionByName, (
            df.agg(F.count_distinct(c).alias("distinct_count")).select(F.lit(c).alias("column_name"), "distinct_count")
            for c in cols)).collect()
    finally:
        conf.set(name, usual)
    return df.sparkSession.createDataFrame(counts, "column_name string, distinct_count long")


def profile_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum per column.

    Minimum and maximum use each column's own ordering (strings by code point)
    and are shown as the column's standard text. Counts, minima and maxima are
    one partial aggregate. Distinct values are counted column by column, each from a
    scan of that column alone: whole numbers with bitmaps, others after repeats are
    dropped on the map side. The one-row-per-column results join on the column name.
    """
    cols = list(columns) if columns is not None else df.columns
    basic = _basic_profile(df, cols).drop("distinct_count")
    whole = [c for c in cols if df.schema[c].dataType.typeName() in WHOLE_NUMBERS]
    parts = [_distinct_numbers(df, c) for c in whole]
    if others := [c for c in cols if c not in whole]:
        parts.append(_distinct_values(df, others))
    return basic.join(reduce(DataFrame.unionByName, parts), "column_name").select(*PROFILE_COLUMNS)


def _sketch_input(df: DataFrame, c: str):
    """A column the HyperLogLog sketch accepts: integers and strings as they are, else text."""
    kind = df.schema[c].dataType.typeName()
    return F.col(c) if kind in ("integer", "long", "string", "binary") else F.col(c).cast("string")


def approx_distinct(df: DataFrame, c: str, lg_k: int = 14) -> F.Column:
    """Approximate distinct non-NULL values of column ``c`` (HyperLogLog, about 0.8% error).

    The sketch is an object-backed aggregate that merges partial sketches, so many
    columns can be counted in one pass without a wide aggregation buffer.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_k))


def approx_column_profile(df: DataFrame, columns: Sequence[str] | None = None,
                          lg_k: int = 14) -> DataFrame:
    """``profile_table`` with approximate distinct counts, all in one aggregate pass."""
    cols = list(columns) if columns is not None else df.columns
    return _basic_profile(df, cols, lambda c: approx_distinct(df, c, lg_k)).select(*PROFILE_COLUMNS)
