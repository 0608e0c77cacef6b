"""Statement-level diagnostics: fingerprints, slow statements and counter deltas."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbvitals import findings_text as text
from dbvitals.functions.exprs import (
    as_decimal_text,
    div_half_up,
    latest_snapshot,
    mean_at_least,
    statement_fingerprint,
    top_k,
    unique_executions,
)

DEFAULT_AS_OF = dt.datetime(2026, 12, 1)

LOW_CACHE_ADVICE = text.SLOW_QUERY_LOW_CACHE_ADVICE
INDEX_ADVICE = text.SLOW_QUERY_INDEX_ADVICE


# Above every exec_id, so that time * ID_SPAN - id orders by time and then by smaller id.
ID_SPAN = Decimal(10) ** 19


def statement_fingerprints(query_log: DataFrame, deduplicated: bool = False, with_slowest: bool = False) -> DataFrame:
    """Roll successful executions up per instance and statement fingerprint.

    Each execution counts once (pass ``deduplicated=True`` for an already clean
    execution table); rows with an error or a negative ``exec_us`` are left out.
    ``total_exec_time`` is the exact sum of ``exec_us`` in milliseconds; row and
    block sums treat NULL as 0.

    The fingerprint is computed before the de-duplicating shuffle so that the
    shuffle carries the short masked text instead of the raw statement, and the
    roll-up is partially aggregated on the map side. ``with_slowest`` adds
    ``slowest_exec_id``, the longest execution (ties: the smallest id), found
    through one number so that the roll-up stays a hash aggregate.
    """
    ex = query_log.where(F.col("error").isNull() & (F.col("exec_us") >= 0))
    ex = ex.select("exec_id", "instance_id", statement_fingerprint(ex).alias("query"),
                   "exec_us", "rows", "shared_blks_hit", "shared_blks_read")
    if not deduplicated:
        ex = unique_executions(ex)
    span = F.lit(ID_SPAN).cast("decimal(20,0)")
    slowest = F.max(F.col("exec_us") * span - F.col("exec_id")).alias("_slowest")
    slowest_id = (F.col("_longest") * span - F.col("_slowest")).cast("long").alias("slowest_exec_id")
    return (ex.groupBy("instance_id", "query")
            .agg(F.count(F.lit(1)).alias("calls"),
                 *([F.max("exec_us").alias("_longest"), slowest] if with_slowest else []),
                 F.sum("exec_us").alias("_us"),
                 F.sum(F.coalesce("rows", F.lit(0))).alias("rows"),
                 F.sum(F.coalesce("shared_blks_hit", F.lit(0))).alias("shared_blks_hit"),
                 F.sum(F.coalesce("shared_blks_read", F.lit(0))).alias("shared_blks_read"))
            .select("instance_id", "query", "calls",
                    (F.col("_us").cast("decimal(20,0)") / 1000).cast("decimal(20,3)")
                    .alias("total_exec_time"),
                    "rows", "shared_blks_hit", "shared_blks_read", *([slowest_id] if with_slowest else [])))


def rank_slow_statements(stats: DataFrame, min_calls: int = 5, min_avg_ms: float = 100.0,
                         limit: int | None = 15) -> DataFrame:
    """The slow-statement rule over one set of counters per instance.

    Statements with at least ``min_calls`` calls and an unrounded mean of at least
    ``min_avg_ms`` are ranked by that mean, descending, ties by query text; the
    top ``limit`` per instance are kept. The threshold test is exact (decimal),
    the order uses the double mean, which separates any two distinct means of
    realistic counters.
    """
    eligible = stats.where((F.col("calls") > 0) & (F.col("calls") >= min_calls)
                           & mean_at_least("total_exec_time", "calls", min_avg_ms, total_scale=3))
    mean = F.col("total_exec_time").cast("double") / F.col("calls")
    ranked = top_k(eligible, ["instance_id"], [mean.desc(), F.col("query")], limit)
    hits = F.col("shared_blks_hit").cast("decimal(20,0)") + F.col("shared_blks_read").cast("decimal(20,0)")
    return ranked.select(
        "instance_id",
        F.col("rank").cast("int").alias("rank"),
        F.left(F.col("query"), F.lit(120)).alias("query_preview"),
        "calls",
        div_half_up("total_exec_time", "calls", 2, num_scale=3).cast("decimal(20,2)").alias("avg_ms"),
        div_half_up("total_exec_time", F.lit(1), 2, num_scale=3).cast("decimal(20,2)").alias("total_ms"),
        div_half_up("rows", "calls", 1).cast("decimal(20,1)").alias("avg_rows"),
        div_half_up(F.col("shared_blks_hit").cast("decimal(38,0)") * 100, hits, 2)
        .cast("decimal(5,2)").alias("cache_hit_pct"),
    )


def slow_queries(statement_stats: DataFrame, min_calls: int = 5, min_avg_ms: float = 100.0,
                 limit: int | None = 15, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Per instance, the slowest statements of its newest counter snapshot.

    Uses each instance's latest ``snapshot_at`` at or before ``as_of``; a snapshot
    exported twice counts once.
    """
    if statement_stats is None:
        raise ValueError("statement counters are required for the slow-statement check")
    # A snapshot exported twice repeats every value under a new stat_id.
    snap = latest_snapshot(statement_stats, as_of).drop("stat_id").dropDuplicates()
    return rank_slow_statements(snap, min_calls, min_avg_ms, limit)


def slow_statements_from_log(query_log: DataFrame, min_calls: int = 3,
                             min_avg_ms: float = 50.0, limit: int | None = 15) -> DataFrame:
    """The slow-statement rule applied to counters rolled up from raw executions."""
    return rank_slow_statements(statement_fingerprints(query_log), min_calls, min_avg_ms, limit)


def slow_query_findings(slow: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Grade each slow statement by its rounded mean and advise by cache hit.

    Above 1000 ms is CRITICAL, above 500 ms WARN, else OK; a cache hit below 95%
    (or unknown) gets the buffer advice, the rest the index advice. ``extra``
    columns of the input are carried along.
    """
    avg = F.col("avg_ms")
    return slow.select(
        "instance_id",
        text.fill(text.SLOW_QUERY_CHECK, rank=F.col("rank")).alias("check_name"),
        F.when(avg > 1000, "CRITICAL").when(avg > 500, "WARN").otherwise("OK").alias("severity"),
        text.fill(text.SLOW_QUERY_FINDING, avg_ms=as_decimal_text(avg), calls=F.col("calls"))
        .alias("finding"),
        F.when(F.coalesce(F.col("cache_hit_pct"), F.lit(0)) < 95, LOW_CACHE_ADVICE)
        .otherwise(INDEX_ADVICE).alias("recommendation"),
        *extra,
    )


COUNTERS = ["calls", "total_exec_time", "rows", "shared_blks_hit", "shared_blks_read"]


def statement_counter_deltas(statement_stats: DataFrame) -> DataFrame:
    """Work done between consecutive snapshots of each statement, resets handled.

    A snapshot whose calls or total time fell below the previous one follows a
    counter reset, so its deltas are its own values; otherwise each delta is the
    difference. The window is keyed by (instance, queryid), so a busy instance
    spreads over as many tasks as it has statements.
    """
    snaps = (statement_stats.select("instance_id", "queryid", "snapshot_at", *COUNTERS)
             .dropDuplicates())
    w = Window.partitionBy("instance_id", "queryid").orderBy("snapshot_at")
    prev = {c: F.lag(c).over(w) for c in COUNTERS}
    with_prev = snaps.select("*", F.lag("snapshot_at").over(w).alias("prev_snapshot_at"),
                             *[prev[c].alias("_prev_" + c) for c in COUNTERS])
    with_prev = with_prev.where(F.col("prev_snapshot_at").isNotNull())
    reset = ((F.col("calls") < F.col("_prev_calls"))
             | (F.col("total_exec_time") < F.col("_prev_total_exec_time")))
    deltas = [F.when(F.col("reset"), F.col(c)).otherwise(F.col(c) - F.col("_prev_" + c))
              .cast(statement_stats.schema[c].dataType).alias(c) for c in COUNTERS]
    return (with_prev.withColumn("reset", reset)
            .select("instance_id", "queryid", "snapshot_at", "prev_snapshot_at",
                    *deltas, "reset"))
