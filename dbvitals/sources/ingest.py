"""Ingestion jobs: raw exports in, clean tables and quarantines out.

``ingest_query_log`` is a Structured Streaming job over the arriving files: the
checkpoint records which files each micro-batch took, and every batch writes its
own partitions, so a stopped job resumes where it left off and a replayed batch
replaces its own output instead of doubling it.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from dbvitals.functions.exprs import dealt_by, fingerprint
from dbvitals.operators.quality import ORDER_STATUSES
from dbvitals.plans.analysis import normalized_phase, unique_lines
from dbvitals.schemas import (
    PLAN_CAPTURES,
    QUERY_LOG,
    SHOP_CUSTOMERS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
)
from dbvitals.sources import statement_totals, storage

CLEAN_EXECUTIONS = StructType(QUERY_LOG.fields + [StructField("fingerprint", StringType()),
                                                  StructField("exec_date", DateType()),
                                                  StructField("batch_id", LongType())])
REQUIRED_EXECUTION_COLUMNS = ["exec_id", "instance_id", "executed_at", "query", "exec_us", "rows"]
EXECUTION_COLUMNS = [f.name for f in QUERY_LOG.fields]
# Input that one micro-batch takes at most (and at least one file), so a first run
# over a long backlog works through it in steps that can be resumed.
MAX_BATCH_BYTES = 64 << 30
# Merged days lie here, each merge in a folder of its own; plain reads of the table skip it.
MERGED = "_merged"


def execution_problems(df: DataFrame) -> F.Column:
    """Why an execution row is broken, as text; NULL for a good row."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in REQUIRED_EXECUTION_COLUMNS]
    reasons += [F.when(F.col("exec_us") < 0, F.lit("exec_us is negative")),
                F.when(F.col("rows") < 0, F.lit("rows is negative"))]
    text = F.concat_ws("; ", *reasons)
    return F.when(text != "", text)


def _ingest_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str,
                  totals_path: str | None = None) -> None:
    spark = batch.sparkSession
    checked = batch.withColumn("_reason", execution_problems(batch)).persist()
    try:
        (checked.where(F.col("_reason").isNotNull())
         .select(*EXECUTION_COLUMNS, F.col("_reason").alias("reason"),
                 F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(quarantine_path))

        good = checked.where(F.col("_reason").isNull()).select(*EXECUTION_COLUMNS)
        per_date = dict(good.groupBy(F.to_date("executed_at")).count().collect())
        # The fingerprint is stored once here so analytics over the clean table
        # never mask the statement text again.
        good = (dealt_by(good, "exec_id", rows=sum(per_date.values()))
                .dropDuplicates(["exec_id"])
                .withColumn("exec_date", F.to_date("executed_at"))
                .withColumn("fingerprint", fingerprint("query")))
        # Repeats are identical rows, so an earlier copy sits in the same date
        # partition; only the folders of the dates this batch touches are listed and read.
        dates = list(per_date)
        stored = set(storage.child_dirs(spark, table_path))
        known = [date for date in dates if f"exec_date={date}" in stored]
        if known:
            earlier = (_stored_executions(spark, table_path, known)
                       .where(F.col("batch_id") < batch_id)
                       .select(F.col("exec_id").alias("_id"), F.col("exec_date").alias("_date")))
            # Rows already lie by exec_id; a date among the join's keys would shuffle them again.
            good = good.join(earlier, (F.col("exec_id") == F.col("_id"))
                             & (F.datediff("exec_date", "_date") == 0), "left_anti")
        # Rebalancing on the date gives about one file per date and batch while
        # AQE still splits a date that holds most of the batch.
        (good.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .hint("rebalance", "exec_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("exec_date", "batch_id").parquet(table_path))
        if totals_path and dates:
            touched = [f"{table_path}/exec_date={date}" for date in dates]
            own = spark.read.schema(CLEAN_EXECUTIONS).option("basePath", table_path).parquet(*touched)
            statement_totals.add_batch(own.where(F.col("batch_id") == batch_id), totals_path)
    finally:
        checked.unpersist()


def single_file_glob(path: str) -> str:
    """A glob that matches exactly the file ``path``, so it can feed a file stream.

    File streams watch folders or globs; a lone exported file is streamed through
    a one-file glob together with ``basePath`` set to its folder.
    """
    return f"{path[:-1]}[{path[-1]}]"


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                 base_path: str | None = None) -> DataFrame:
    """A streaming scan of Parquet files at ``path`` (a folder or a glob) under ``schema``.

    A micro-batch takes ``max_files_per_trigger`` files, or else ``MAX_BATCH_BYTES``;
    what is left waits for the next one.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.load(path)


def ingest_query_log(spark: SparkSession, source: str, table_path: str, quarantine_path: str,
                     checkpoint_path: str, max_files_per_trigger: int | None = None,
                     base_path: str | None = None, totals_path: str | None = None) -> DataFrame:
    """Load shipped executions into a clean, de-duplicated table partitioned by date.

    Broken rows (a required column NULL, or a negative ``exec_us`` or ``rows``)
    go to the quarantine with their reason. Good rows are de-duplicated on
    ``exec_id`` within a batch and against earlier batches, late rows included,
    and the query text is kept byte for byte. Runs until the files present now
    are consumed (``availableNow``), then returns the clean table.

    A batch is checked against the ``exec_id``s already stored for the dates it
    touches, which is exact whatever order files arrive in. With a ``totals_path``
    each batch also adds its statement counters there (see ``statement_totals``).
    """
    stream = stream_files(spark, source, QUERY_LOG, max_files_per_trigger, base_path)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: _ingest_batch(df, bid, table_path, quarantine_path, totals_path))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_clean_executions(spark, table_path)


def _merged_days(spark: SparkSession, table_path: str) -> dict[dt.date, str]:
    """The folder of the latest finished merge of each day that has one."""
    found = {}
    for merge in sorted(storage.child_dirs(spark, f"{table_path}/{MERGED}")):
        if storage.committed(spark, f"{table_path}/{MERGED}/{merge}"):
            for day in storage.child_dirs(spark, f"{table_path}/{MERGED}/{merge}"):
                found[dt.date.fromisoformat(day.removeprefix("exec_date="))] = merge
    return found


def _last_batch(merge: str) -> int:
    return int(merge.removeprefix("merge=").split("-")[0])


def _stored_executions(spark: SparkSession, table_path: str, days: list[dt.date] | None = None) -> DataFrame:
    """Clean executions of ``days`` (all by default): merged days, and the batches after each merge.

    Both sides are chosen by folder, so batches that a merge holds aren't opened.
    """
    folders = [table_path] if days is None else [f"{table_path}/exec_date={day}" for day in days]
    batches = spark.read.schema(CLEAN_EXECUTIONS).option("basePath", table_path).parquet(*folders)
    merged = {day: merge for day, merge in _merged_days(spark, table_path).items() if days is None or day in days}
    if not merged:
        return batches
    for merge in set(merged.values()):
        own = [day for day, name in merged.items() if name == merge]
        batches = batches.where(~F.col("exec_date").isin(own) | (F.col("batch_id") > _last_batch(merge)))
    root = f"{table_path}/{MERGED}"
    schema = StructType([*(f for f in CLEAN_EXECUTIONS if f.name != "batch_id"), StructField("merge", StringType())])
    whole = (spark.read.schema(schema).option("basePath", root)
             .parquet(*(f"{root}/{merge}/exec_date={day}" for day, merge in merged.items()))
             .withColumn("batch_id", F.substring_index("merge", "-", 1).cast("long")))
    return batches.unionByName(whole.select(*CLEAN_EXECUTIONS.names))


def merge_clean_executions(spark: SparkSession, table_path: str, min_batches: int = 8) -> list[dt.date]:
    """Merge the files of each day that at least ``min_batches`` new batches wrote to; return these days.

    Loading adds a file per day and batch, late rows included, so old days end up
    in many small files. Later loads and reads take the merged copy of a day and only
    the batches after it. The newest batch is left out, as a stopped load may write it
    again; it can be merged once another follows. Nothing is deleted, and readers see a
    merge only when it is complete.
    """
    if not storage.exists(spark, table_path):
        return []
    parts = spark.read.schema(CLEAN_EXECUTIONS).parquet(table_path).select("exec_date", "batch_id").distinct()
    counted = storage.written(parts, "batches")
    newest = counted.agg(F.max("batch_id")).first()[0]
    merged = _merged_days(spark, table_path)
    batches = {r["exec_date"]: r["ids"] for r in counted.where(F.col("batch_id") < newest)
               .groupBy("exec_date").agg(F.collect_list("batch_id").alias("ids")).collect()}
    days = sorted(day for day, ids in batches.items()
                  if sum(i > (_last_batch(merged[day]) if day in merged else -1) for i in ids) >= min_batches)
    if days:
        (_stored_executions(spark, table_path, days).where(F.col("batch_id") < newest).drop("batch_id")
         .hint("rebalance", "exec_date").write.partitionBy("exec_date")
         .parquet(f"{table_path}/{MERGED}/merge={newest - 1:012d}-{uuid4().hex}"))
    return days


def read_clean_executions(spark: SparkSession, table_path: str,
                          with_fingerprint: bool = False) -> DataFrame:
    """The clean execution table written by ``ingest_query_log``.

    ``with_fingerprint=True`` keeps the stored fingerprint column, which the
    workload operators pick up instead of masking the text again.
    """
    cols = EXECUTION_COLUMNS + (["fingerprint"] if with_fingerprint else [])
    if not storage.exists(spark, table_path):
        return spark.createDataFrame([], StructType([CLEAN_EXECUTIONS[c] for c in cols]))
    return _stored_executions(spark, table_path).select(*cols)


def ingest_order_tables(customers: DataFrame, products: DataFrame, orders: DataFrame,
                        out_path: str) -> DataFrame:
    """Write customers, products and the orders that pass the schema's rules.

    An order fails on a status outside the five allowed values (exact, NULL
    allowed) or on a non-NULL customer or product id without a parent row. Each
    failing order goes to ``<out>/quarantine`` with every rule it breaks. The
    parent keys are joined as distinct key sets; AQE broadcasts them when small
    and splits a hot customer's partition otherwise.
    """
    spark = orders.sparkSession
    cust_keys = customers.select("customer_id").where(F.col("customer_id").isNotNull()) \
        .distinct().withColumn("_has_customer", F.lit(True))
    prod_keys = products.select("product_id").where(F.col("product_id").isNotNull()) \
        .distinct().withColumn("_has_product", F.lit(True))
    checked = (orders.join(cust_keys, "customer_id", "left").join(prod_keys, "product_id", "left")
               .withColumn("broken_rules", F.array_compact(F.array(
                   F.when(F.col("status").isNotNull() & ~F.col("status").isin(ORDER_STATUSES),
                          F.lit("enumeration:status")),
                   F.when(F.col("customer_id").isNotNull() & F.col("_has_customer").isNull(),
                          F.lit("foreign_key:customer_id")),
                   F.when(F.col("product_id").isNotNull() & F.col("_has_product").isNull(),
                          F.lit("foreign_key:product_id"))))))
    order_cols = [f.name for f in SHOP_ORDERS.fields]
    customers.write.mode("overwrite").parquet(f"{out_path}/customers")
    products.write.mode("overwrite").parquet(f"{out_path}/products")
    checked.persist()
    try:
        (checked.where(F.size("broken_rules") > 0).select(*order_cols, "broken_rules")
         .write.mode("overwrite").parquet(f"{out_path}/quarantine"))
        (checked.where(F.size("broken_rules") == 0).select(*order_cols)
         .write.mode("overwrite").parquet(f"{out_path}/orders"))
    finally:
        checked.unpersist()
    return spark.read.schema(SHOP_ORDERS).parquet(f"{out_path}/orders")


def read_ingested_order_tables(spark: SparkSession, out_path: str) -> dict[str, DataFrame]:
    """The tables written by ``ingest_order_tables``."""
    return {"customers": spark.read.schema(SHOP_CUSTOMERS).parquet(f"{out_path}/customers"),
            "products": spark.read.schema(SHOP_PRODUCTS).parquet(f"{out_path}/products"),
            "orders": spark.read.schema(SHOP_ORDERS).parquet(f"{out_path}/orders"),
            "quarantine": spark.read.parquet(f"{out_path}/quarantine")}


CAPTURE_COLUMNS = [f.name for f in PLAN_CAPTURES.fields]


def ingest_plan_captures(captures: DataFrame, lines: DataFrame, out_path: str) -> DataFrame:
    """One clean row per capture with its plan text; orphan lines set aside.

    The phase is trimmed and lower-cased, anything but 'before'/'after' becomes
    NULL. Lines are taken once per (capture_id, line_no) and joined in line order
    with newlines; ``line_count`` counts them (0 and a NULL text for none). Lines
    whose capture is unknown go to ``<out>/orphan_lines``. A plan is a small,
    bounded group, so gathering its lines per capture is safe.
    """
    spark = captures.sparkSession
    uniq = unique_lines(lines)
    known = captures.select("capture_id").distinct()
    (uniq.join(known, "capture_id", "left_anti")
     .write.mode("overwrite").parquet(f"{out_path}/orphan_lines"))
    texts = uniq.groupBy("capture_id").agg(
        F.count(F.lit(1)).cast("int").alias("line_count"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                 lambda x: x["line"]), "\n").alias("plan_text"))
    clean = (captures.withColumn("phase", normalized_phase(F.col("phase")))
             .join(texts, "capture_id", "left")
             .select(*CAPTURE_COLUMNS,
                     F.coalesce("line_count", F.lit(0)).cast("int").alias("line_count"),
                     "plan_text"))
    clean.write.mode("overwrite").parquet(f"{out_path}/captures")
    return spark.read.parquet(f"{out_path}/captures").select(*CAPTURE_COLUMNS, "line_count",
                                                              "plan_text")
