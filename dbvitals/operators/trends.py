"""Checks over the history of counter snapshots rather than the newest one alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.functions.exprs import div_half_up, latest_snapshot, ntz_lit, pct_half_up
from dbvitals.operators.statements import statement_counter_deltas

DEFAULT_AS_OF = dt.datetime(2026, 12, 1)


def statement_regressions(statement_stats: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                          ratio: float = 2.0, min_calls: int = 5) -> DataFrame:
    """Statements whose mean time per call in the newest counter interval is at
    least ``ratio`` times that of the interval before it.

    Intervals are the differences between consecutive snapshots (resets
    handled by ``statement_counter_deltas``). The newest two intervals of each
    statement come from a partial top-2 per (instance, queryid), and are laid
    side by side with a conditional aggregate. A statement that was idle in either
    of them, or is missing from its instance's newest snapshot, is left out.
    """
    snaps = statement_stats.where(F.col("snapshot_at") <= ntz_lit(as_of))
    deltas = statement_counter_deltas(snaps)
    w = Window.partitionBy("instance_id", "queryid").orderBy(F.col("snapshot_at").desc())
    last_two = deltas.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= 2)
    mean = F.try_divide(F.col("total_exec_time").cast("double"), F.col("calls"))
    newest = snaps.groupBy("instance_id").agg(F.max("snapshot_at").alias("snapshot_at"))
    pair = last_two.groupBy("instance_id", "queryid").agg(
        F.max(F.when(F.col("_pos") == 1, F.col("snapshot_at"))).alias("snapshot_at"),
        F.max(F.when(F.col("_pos") == 2, F.col("calls"))).alias("prior_calls"),
        F.max(F.when(F.col("_pos") == 1, F.col("calls"))).alias("recent_calls"),
        F.max(F.when(F.col("_pos") == 2, mean)).alias("prior_avg_ms"),
        F.max(F.when(F.col("_pos") == 1, mean)).alias("recent_avg_ms"))
    texts = (snaps.groupBy("instance_id", "queryid")
             .agg(F.max_by("query", F.struct("snapshot_at", "query")).alias("query")))
    found = pair.where((F.col("prior_calls") >= min_calls) & (F.col("recent_calls") >= min_calls)
                       & (F.col("prior_avg_ms") > 0)
                       & (F.col("recent_avg_ms") >= F.lit(ratio) * F.col("prior_avg_ms")))
    return (found.join(newest, ["instance_id", "snapshot_at"], "left_semi").join(texts, ["instance_id", "queryid"])
            .select("instance_id", "queryid", "query", "snapshot_at", "prior_calls", "recent_calls",
                    "prior_avg_ms", "recent_avg_ms",
                    (F.col("recent_avg_ms") / F.col("prior_avg_ms")).alias("slowdown")))


def vacuum_overdue_tables(table_stats: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                          min_live: int = 100, min_bloat_pct: float = 20.0,
                          max_age_days: int = 7) -> DataFrame:
    """Bloated tables of the newest snapshot whose latest vacuum is old or missing.

    Unlike the bloat report, which shows the first present of the manual and
    automatic vacuum times, this check needs the most recent of the two.
    """
    snap = latest_snapshot(table_stats, as_of).where(F.col("n_live_tup") > min_live)
    bloat = div_half_up(F.col("n_dead_tup").cast("decimal(38,0)") * 100, "n_live_tup", 2) \
        .cast("decimal(20,2)")
    last = F.greatest("last_vacuum", "last_autovacuum")
    age = F.floor(F.timestamp_diff("SECOND", last, ntz_lit(as_of)) / F.lit(86400)).cast("int")
    return (snap.select("instance_id", "schemaname", "relname", bloat.alias("bloat_pct"),
                        last.alias("last_vacuum_at"), age.alias("days_since_vacuum"))
            .where((F.col("bloat_pct") > F.lit(min_bloat_pct))
                   & (F.col("last_vacuum_at").isNull() | (F.col("days_since_vacuum") >= max_age_days))))


def _interval_io(df: DataFrame, keys: list[str], hit: str, read: str) -> DataFrame:
    """Blocks hit and read per object between consecutive snapshots, resets handled."""
    w = Window.partitionBy(*keys).orderBy("snapshot_at")
    rows = df.select(*keys, "snapshot_at", hit, read).dropDuplicates()
    prev_hit, prev_read = F.lag(hit).over(w), F.lag(read).over(w)
    with_prev = rows.select("*", prev_hit.alias("_ph"), prev_read.alias("_pr"))
    reset = (F.col(hit) < F.col("_ph")) | (F.col(read) < F.col("_pr"))
    return (with_prev.where(F.col("_ph").isNotNull() | F.col("_pr").isNotNull())
            .select("instance_id", "snapshot_at",
                    F.when(reset, F.col(hit)).otherwise(F.col(hit) - F.col("_ph")).alias("_hit"),
                    F.when(reset, F.col(read)).otherwise(F.col(read) - F.col("_pr")).alias("_read")))


def cache_hit_trend(table_stats: DataFrame, index_stats: DataFrame,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per instance and snapshot, the cache hit percentage of the work since the previous one.

    Cumulative counters hide recent changes; differencing each object's
    counters between consecutive snapshots (windows keyed by the object, so a
    busy instance spreads over its tables) and summing per instance gives the
    hit ratio of each interval. NULL when the interval did no I/O.
    """
    def per_instance(df, keys, hit, read, name):
        io = _interval_io(df.where(F.col("snapshot_at") <= ntz_lit(as_of)), keys, hit, read)
        sums = io.groupBy("instance_id", "snapshot_at").agg(
            F.sum(F.col("_hit").cast("decimal(20,0)")).alias("_h"),
            F.sum(F.col("_read").cast("decimal(20,0)")).alias("_r"))
        return sums.select("instance_id", "snapshot_at",
                           pct_half_up("_h", F.col("_h") + F.col("_r")).cast("decimal(5,2)").alias(name))

    t = per_instance(table_stats, ["instance_id", "schemaname", "relname"], "heap_blks_hit",
                     "heap_blks_read", "table_hit_pct")
    i = per_instance(index_stats.where(F.col("idx_blks_hit").isNotNull()
                                       & F.col("idx_blks_read").isNotNull()),
                     ["instance_id", "schemaname", "indexrelname"], "idx_blks_hit", "idx_blks_read",
                     "index_hit_pct")
    return t.join(i, ["instance_id", "snapshot_at"], "full").select(
        "instance_id", "snapshot_at", "table_hit_pct", "index_hit_pct")
