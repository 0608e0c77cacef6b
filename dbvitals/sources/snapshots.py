"""Telemetry snapshots stored by day, with a short list that tells where the newest ones are.

A check needs each server's newest snapshot only. Finding it in the exported tables
means reading their whole history; the list has one narrow row per server and
snapshot, and the checks then open only the days it names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from dbvitals.functions.exprs import broadcast_if_bounded, ntz_lit

LISTED = StructType([StructField("instance_id", LongType()), StructField("snapshot_at", TimestampNTZType()),
                     StructField("load_id", LongType())])


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def store_snapshots(rows: DataFrame, path: str, load_id: int) -> None:
    """Add the snapshots of one load; loading the same id again replaces its days.

    The list is written last, so a load that stopped half way is not seen yet.
    """
    loaded = rows.withColumn("snapshot_date", F.to_date("snapshot_at")).withColumn("load_id", F.lit(load_id).cast("long"))
    _replace(loaded.hint("rebalance", "snapshot_date"), f"{path}/rows", "snapshot_date", "load_id")
    _replace(loaded.select(*LISTED.names).where(F.col("snapshot_at").isNotNull()).distinct(), f"{path}/list", "load_id")


def newest_snapshots(spark: SparkSession, path: str, schema: StructType, as_of: dt.datetime | None = None) -> DataFrame:
    """Each instance's newest stored snapshot at or before ``as_of``, repeated rows once.

    Pass the result to the checks with ``as_of=CURRENT_SNAPSHOT``. The days are
    looked up first (there are never more than the history has), so that the scan
    skips all other folders.
    """
    listed = spark.read.schema(LISTED).parquet(f"{path}/list")
    if as_of is not None:
        listed = listed.where(F.col("snapshot_at") <= ntz_lit(as_of))
    newest = listed.groupBy("instance_id").agg(F.max("snapshot_at").alias("snapshot_at"))
    days = [r[0] for r in newest.select(F.to_date("snapshot_at")).distinct().collect()]
    stored = StructType([*schema.fields, StructField("snapshot_date", DateType()), StructField("load_id", LongType())])
    rows = spark.read.schema(stored).parquet(f"{path}/rows").where(F.col("snapshot_date").isin(days))
    return (rows.join(broadcast_if_bounded(newest), ["instance_id", "snapshot_at"], "left_semi")
            .select(*schema.names).dropDuplicates())
