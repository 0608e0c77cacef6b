"""The whole diagnostic suite as one findings table, and views built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dbvitals.functions.exprs import CURRENT_SNAPSHOT, broadcast_if_bounded, global_row_number, latest_snapshot
from dbvitals.operators import cache, indexes, statements, tables
from dbvitals.plans import analysis
from dbvitals.session import fresh_path

DEFAULT_AS_OF = dt.datetime(2026, 12, 1)
FINDING_COLUMNS = ["instance_id", "check_name", "severity", "finding", "recommendation"]
RUN_FINDINGS = StructType([StructField("instance_id", LongType()), StructField("log_id", LongType())]
                          + [StructField(c, StringType()) for c in FINDING_COLUMNS[1:]])


def _section(df: DataFrame, section: int, number, text1=None, text2=None) -> DataFrame:
    """Findings of one check with the keys that order them inside the run."""
    number = number if isinstance(number, Column) else F.lit(number)
    return df.select(*FINDING_COLUMNS,
                     F.lit(section).alias("_section"),
                     number.cast("double").alias("_n"),
                     (text1 if text1 is not None else F.lit("")).alias("_s1"),
                     (text2 if text2 is not None else F.lit("")).alias("_s2"))


def run_diagnostics(instances: DataFrame, statement_stats: DataFrame, table_catalog: DataFrame,
                    table_stats: DataFrame, index_stats: DataFrame, plan_captures: DataFrame,
                    plan_lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every check over the fleet as one findings table, numbered per instance.

    Order inside an instance: slow statements (3 calls, 50 ms; by rank), unused
    indexes (largest first), sequential-scan tables (most scanned first), the
    cache finding, bloated tables (by rank), then plan and plan-error findings by
    capture id. ``log_id`` numbers each instance's findings 1, 2, 3, ... in that
    order.

    Each telemetry table's newest snapshot is selected once and kept in memory
    while the checks read it; the findings (small next to the telemetry) are
    written to a table under the shared folder, the snapshots released, and the
    written table returned.
    """
    spark = instances.sparkSession
    path = fresh_path(spark, "diagnostics")
    snaps = [latest_snapshot(df, as_of).persist() for df in (statement_stats, table_stats, index_stats)]
    try:
        statement_snap, table_snap, index_snap = snaps
        findings = _suite(instances, statement_snap, table_catalog, table_snap, index_snap,
                          plan_captures, plan_lines, CURRENT_SNAPSHOT)
        findings.write.parquet(path)
    finally:
        for df in snaps:
            df.unpersist()
    return spark.read.schema(RUN_FINDINGS).parquet(path)


def _suite(instances, statement_stats, table_catalog, table_stats, index_stats, plan_captures,
           plan_lines, as_of) -> DataFrame:
    slow = statements.slow_queries(statement_stats, min_calls=3, min_avg_ms=50.0, as_of=as_of)
    slow_f = statements.slow_query_findings(slow, extra=["rank"])
    unused = indexes.unused_indexes(index_stats, as_of, ordered=False)
    unused_f = indexes.unused_index_findings(unused, extra=["relname", "index_bytes"])
    seq = tables.seq_scan_tables(table_catalog, table_stats, as_of=as_of, ordered=False)
    seq_f = tables.seq_scan_findings(seq, extra=["seq_scan"])
    cache_f = cache.cache_findings(cache.cache_hit_ratio(instances, table_stats, index_stats, as_of,
                                                         with_fallback_flags=True))
    bloat = tables.table_bloat(table_stats, as_of=as_of)
    bloat_f = tables.bloat_findings(bloat, extra=["rank"])
    flags = analysis.plan_flags(plan_captures, plan_lines)
    plan_f = analysis.plan_findings(flags, plan_captures)
    err_f = analysis.plan_error_findings(plan_captures)

    parts = [
        _section(slow_f, 1, F.col("rank")),
        _section(unused_f, 2, -F.col("index_bytes"), F.col("schemaname"), F.col("indexrelname")),
        _section(seq_f, 3, -F.col("seq_scan"), F.col("relname")),
        _section(cache_f, 4, 0),
        _section(bloat_f, 5, F.col("rank")),
        _section(plan_f, 6, F.col("capture_id")),
        _section(err_f, 6, F.col("capture_id")),
    ]
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    # Numbered over the whole fleet and then from each instance's first row, so that an
    # instance with very many plan findings is spread over several tasks.
    numbered = global_row_number(allf, [F.col(c) for c in ("instance_id", "_section", "_n", "_s1", "_s2",
                                                           "check_name", "finding")], sort_result=False)
    first = broadcast_if_bounded(numbered.groupBy("instance_id").agg(F.min("rank").alias("_first")))
    return numbered.join(first, "instance_id").select(
        "instance_id", (F.col("rank") - F.col("_first") + 1).cast("long").alias("log_id"),
        "check_name", "severity", "finding", "recommendation")


def instance_health_scorecard(findings: DataFrame, instances: DataFrame) -> DataFrame:
    """Per instance, its current findings by severity and the worst severity."""
    counts = findings.groupBy("instance_id").agg(
        F.count(F.when(F.col("severity") == "CRITICAL", 1)).alias("critical"),
        F.count(F.when(F.col("severity") == "WARN", 1)).alias("warn"),
        F.count(F.when(F.col("severity") == "OK", 1)).alias("ok"))
    inst = instances.select("instance_id", "host_name", "cluster_name").dropDuplicates(["instance_id"])
    j = inst.join(counts, "instance_id", "left")
    c, w, o = (F.coalesce(F.col(x), F.lit(0)).cast("long") for x in ("critical", "warn", "ok"))
    return j.select("instance_id", "host_name", "cluster_name", c.alias("critical"),
                    w.alias("warn"), o.alias("ok"),
                    F.when(c > 0, "CRITICAL").when(w > 0, "WARN").otherwise("OK").alias("worst"))
