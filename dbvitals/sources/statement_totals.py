"""Statement counters per day, kept up to date as executions are loaded.

Every batch of the clean execution table adds the sums of its own rows. A late row
arrives in a later batch and adds to its day then, and a repeated one never gets
into the clean table, so the sums of all batches are those of the whole log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from dbvitals.sources import storage

SUMS = ["calls", "exec_us", "rows", "shared_blks_hit", "shared_blks_read"]
DAILY_TOTALS = StructType([StructField("instance_id", LongType()), StructField("query", StringType()),
                           *(StructField(c, LongType()) for c in SUMS),
                           StructField("exec_date", DateType()), StructField("batch_id", LongType())])


def add_batch(executions: DataFrame, path: str) -> None:
    """Store the sums of one batch of clean executions; a repeated batch replaces its own."""
    ok = executions.where(F.col("error").isNull()).withColumn("calls", F.lit(1))
    (ok.groupBy("instance_id", F.col("fingerprint").alias("query"), "exec_date", "batch_id")
     .agg(*(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in SUMS))
     .hint("rebalance", "exec_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("exec_date", "batch_id").parquet(path))


def read_totals(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Successful executions from ``first`` to ``last`` per instance and statement.

    The columns are those of ``statement_fingerprints``, so whatever takes its rows
    takes these. Folders of other days aren't read.
    """
    days = spark.read.schema(DAILY_TOTALS).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], DAILY_TOTALS)
    if first is not None:
        days = days.where(F.col("exec_date") >= F.lit(first))
    if last is not None:
        days = days.where(F.col("exec_date") <= F.lit(last))
    sums = days.groupBy("instance_id", "query").agg(*(F.sum(c).alias(c) for c in SUMS))
    return sums.select("instance_id", "query", "calls",
                       (F.col("exec_us").cast("decimal(20,0)") / 1000).cast("decimal(20,3)").alias("total_exec_time"), *SUMS[2:])
