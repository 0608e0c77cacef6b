"""Stretches of unusual load, and servers that stopped reporting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.functions.exprs import dealt_by, hour_start, ntz_lit, statement_fingerprint, unique_executions
from dbvitals.sources.storage import written

DEFAULT_AS_OF = dt.datetime(2026, 12, 1)
# When each telemetry table saw its server.
SOURCE_TIMES = {"query_log": "executed_at", "statement_stats": "snapshot_at", "table_stats": "snapshot_at",
                "index_stats": "snapshot_at", "replication_stats": "sampled_at"}


def load_incidents(query_log: DataFrame, factor: float = 3, deduplicated: bool = False) -> DataFrame:
    """Unbroken series of busy hours per instance, with the statement that took most of their time.

    An hour is busy if its execution time is more than ``factor`` times the mean of
    all hours from the instance's first execution to its last, idle ones included.
    Failed executions count, since they load the server too. The log is read once:
    its roll-up per instance, hour and statement is written, and all later steps
    start from there.
    """
    ex = query_log.where(F.col("exec_us") >= 0).select(
        "exec_id", "instance_id", hour_start("executed_at").alias("hour"), statement_fingerprint(query_log).alias("query"), "exec_us")
    keys = ["instance_id", "hour", "query"]
    loads = written((dealt_by(ex, *keys) if deduplicated else unique_executions(ex, *keys)).groupBy(*keys)
                    .agg(F.count(F.lit(1)).alias("executions"), F.sum("exec_us").alias("us")), "hourly_loads")
    by_hour = dealt_by(loads, "instance_id", "hour")
    hourly = by_hour.groupBy("instance_id", "hour").agg(F.sum("us").alias("load"))
    usual = loads.groupBy("instance_id").agg(
        F.sum("us").alias("total"), (F.timestamp_diff("HOUR", F.min("hour"), F.max("hour")) + 1).alias("hours"))
    busy = hourly.join(usual, "instance_id").where(
        F.col("load").cast("decimal(22,0)") * F.col("hours").cast("decimal(10,0)")
        > F.col("total").cast("decimal(22,0)") * F.lit(Decimal(str(factor))))
    # Hours in a row keep the same distance to their number, which names the series.
    number = F.row_number().over(Window.partitionBy("instance_id").orderBy("hour"))
    series = busy.select("instance_id", "hour", (F.timestamp_diff("HOUR", ntz_lit(dt.datetime(1970, 1, 1)), F.col("hour")) - number)
                         .alias("series"))
    per_query = (by_hour.join(series, ["instance_id", "hour"]).groupBy("instance_id", "series", "query")
                 .agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("executions").alias("executions"),
                      F.sum("us").alias("us")))
    return (per_query.groupBy("instance_id", "series")
            .agg(F.min("first").alias("start_at"), (F.max("last") + F.expr("INTERVAL 1 HOUR")).alias("end_at"),
                 F.sum("executions").alias("executions"), F.sum("us").alias("load"),
                 F.min(F.struct((-F.col("us")).alias("minus_us"), "query")).alias("main"))
            .select("instance_id", "start_at", "end_at", "executions",
                    (F.col("load").cast("decimal(20,0)") / 1000).cast("decimal(20,3)").alias("total_exec_ms"),
                    F.col("main.query").alias("main_query"), (-F.col("main.minus_us") / F.col("load")).alias("main_share")))


def monitoring_gaps(db_instances: DataFrame, sources: Mapping[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF,
                    max_age: dt.timedelta = dt.timedelta(days=21)) -> DataFrame:
    """Servers and telemetry tables without a row in the last ``max_age`` before ``as_of``.

    ``sources`` holds the tables of ``SOURCE_TIMES`` by name. A server counts as
    known if it is listed, has sent anything at any time, or is named as a primary by
    a replica, so a forgotten one shows up too. Each table is reduced to a row per
    server before they meet.
    """
    def seen(df: DataFrame, server: str, source: str | None = None, time: str | None = None) -> DataFrame:
        at = F.max(F.when(F.col(time) <= ntz_lit(as_of), F.col(time))) if time else F.max(F.lit(None).cast("timestamp_ntz"))
        return (df.where(F.col(server).isNotNull()).groupBy(F.col(server).alias("instance_id")).agg(at.alias("at"))
                .withColumn("source", F.lit(source).cast("string")))

    rows = seen(db_instances, "instance_id", "listed")
    rows = rows.unionByName(seen(sources["replication_stats"], "primary_instance_id"))
    for name, time in SOURCE_TIMES.items():
        rows = rows.unionByName(seen(sources[name], "instance_id", name, time))
    servers = rows.groupBy("instance_id").agg(
        F.coalesce(F.max(F.col("source") == "listed"), F.lit(False)).alias("is_listed"),
        *(F.max(F.when(F.col("source") == name, F.col("at"))).alias(name) for name in SOURCE_TIMES))
    latest = F.inline(F.array(*(F.struct(F.lit(name).alias("source"), F.col(name).alias("last_seen_at")) for name in SOURCE_TIMES)))
    return (servers.select("instance_id", "is_listed", latest)
            .where(F.col("last_seen_at").isNull() | (F.col("last_seen_at") < ntz_lit(as_of - max_age)))
            .select("instance_id", "source", "last_seen_at", "is_listed"))
