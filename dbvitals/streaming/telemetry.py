"""Streaming telemetry jobs.

Each job reads its table as a file stream with a declared schema, keeps its
state in the checkpoint (so a restart neither loses nor doubles rows) and writes
through ``foreachBatch`` into a result table laid out as one partition per
micro-batch. A micro-batch replayed after a failure overwrites its own
partition, which makes the sink idempotent; readers take, per key, the row of
the newest batch (a streaming aggregate in update mode emits the complete value
of every key it changes, so the newest row is the current one).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dbvitals.functions.exprs import (
    div_half_up,
    fingerprint,
    hour_start,
    instant_to_ntz,
    mean_at_least,
    ntz_to_instant,
)
from dbvitals.schemas import QUERY_LOG, TABLE_STATS
from dbvitals.sources import current_state, storage
from dbvitals.sources.ingest import stream_files

# Rows whose event time is more than this behind the newest one seen are too late.
ALLOWED_LATENESS = "4 days"


def _event_time(df: DataFrame, ts: str = "executed_at") -> DataFrame:
    """Add ``_event_time``, the zone-less UTC column as the zoned timestamp watermarks need."""
    return df.withColumn("_event_time", ntz_to_instant(ts))


def _append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


COMPACTED = "_compacted"


def _compactions(spark: SparkSession, path: str) -> list[int]:
    found = []
    for name in storage.child_dirs(spark, f"{path}/{COMPACTED}"):
        if name.startswith("through=") and storage.committed(spark, f"{path}/{COMPACTED}/{name}"):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def _batched_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a per-batch table with their batch id: the newest compaction plus later batches.

    Batches already folded into a compaction are skipped by partition pruning,
    so reading does not slow down as batches accumulate.
    """
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    done = _compactions(spark, path)
    batches = spark.read.schema(full).parquet(path)
    if not done:
        return batches
    through = done[-1]
    base = (spark.read.schema(schema).parquet(f"{path}/{COMPACTED}/through={through}")
            .withColumn("batch_id", F.lit(through).cast("long")))
    return base.unionByName(batches.where(F.col("batch_id") > through))


def read_batched_table(spark: SparkSession, path: str, schema: StructType,
                       keys: Sequence[str]) -> DataFrame:
    """Current rows of a per-batch result table: per key, the row of the newest batch."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = _batched_rows(spark, path, schema)
    newest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [*keys, "batch_id"], "left_semi").select(*schema.names)


def compact_batched_table(spark: SparkSession, path: str, schema: StructType,
                          keys: Sequence[str]) -> int | None:
    """Fold every batch written so far into one resolved copy; return its last batch id.

    The copy goes to ``<path>/_compacted/through=<id>`` (ignored by plain reads of
    the table, which skip folders starting with an underscore); later reads start
    from it and only scan newer batches. Nothing is deleted. Safe to run while the
    stream keeps writing newer batches.
    """
    if not storage.exists(spark, path):
        return None
    ids = [int(n.split("=", 1)[1]) for n in storage.child_dirs(spark, path) if n.startswith("batch_id=")]
    if not ids:
        return None
    through = max(ids)
    rows = _batched_rows(spark, path, schema).where(F.col("batch_id") <= through)
    newest = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    current = rows.join(newest, [*keys, "batch_id"], "left_semi").select(*schema.names)
    current.write.mode("overwrite").parquet(f"{path}/{COMPACTED}/through={through}")
    return through


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def _run(stream_df: DataFrame, handler, checkpoint: str, output_mode: str = "update") -> None:
    """Process the files present now, then stop.

    The run skips the trailing batch without data: in update mode it would only
    evict expired state, which the next run's first batch does anyway. The
    setting is copied into the query when it starts, so it is restored at once.
    """
    conf = stream_df.sparkSession.conf
    before = conf.get(NO_DATA_BATCHES, "true")
    conf.set(NO_DATA_BATCHES, "false")
    try:
        query = (stream_df.writeStream.outputMode(output_mode)
                 .foreachBatch(handler)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
    finally:
        conf.set(NO_DATA_BATCHES, before)
    query.awaitTermination()


WINDOW_STATS = StructType([
    StructField("instance_id", LongType()),
    StructField("window_start", TimestampNTZType()),
    StructField("executions", LongType()),
    StructField("failures", LongType()),
    StructField("total_exec_ms", DecimalType(20, 3)),
    StructField("max_exec_us", LongType()),
])


def window_stats_stream(executions: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Ten-minute execution statistics per instance from a stream of executions.

    A watermark on ``executed_at`` bounds both the de-duplication state (repeats
    of an ``exec_id`` are identical rows, so the event time can join the key and
    let old keys expire) and the open windows; rows up to ``lateness`` behind
    still count, and later ones are lost.
    """
    ex = (_event_time(executions.where(F.col("exec_us") >= 0))
          .withWatermark("_event_time", lateness)
          .dropDuplicates(["exec_id", "_event_time"]))
    return (ex.groupBy("instance_id", F.window("_event_time", "10 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.count("error").alias("failures"),
                 (F.sum("exec_us").cast("decimal(20,0)") / 1000).cast("decimal(20,3)")
                 .alias("total_exec_ms"),
                 F.max("exec_us").alias("max_exec_us"))
            .select("instance_id", instant_to_ntz("w.start").alias("window_start"),
                    "executions", "failures", "total_exec_ms", "max_exec_us"))


def streaming_window_stats(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           base_path: str | None = None) -> DataFrame:
    """Run the ten-minute statistics stream over the files at ``source``; return the table."""
    stream = stream_files(spark, source, QUERY_LOG, max_files_per_trigger, base_path)
    _run(window_stats_stream(stream), lambda df, bid: _append_batch(df, bid, table_path), checkpoint)
    return read_batched_table(spark, table_path, WINDOW_STATS, ["instance_id", "window_start"])


ALERT_KEYS = ["instance_id", "query", "hour"]
ALERTS = StructType([
    StructField("instance_id", LongType()),
    StructField("query", StringType()),
    StructField("hour", TimestampNTZType()),
    StructField("calls", LongType()),
    StructField("avg_ms", DecimalType(20, 2)),
    StructField("severity", StringType()),
    StructField("active", BooleanType()),
])


def hourly_alerts(executions: DataFrame, min_calls: int = 5, min_avg_ms: float = 500.0) -> DataFrame:
    """Per instance, fingerprint and hour: calls, mean time and whether it is an alert.

    A key is an alert while it has at least ``min_calls`` calls and a mean of at
    least ``min_avg_ms``; later rows can lift or lower the mean, so every key is
    returned with its current ``active`` state.
    """
    hourly = (executions.dropDuplicates(["exec_id"]).groupBy("instance_id", "query", "hour")
              .agg(F.count(F.lit(1)).alias("calls"), F.sum("exec_us").alias("total_us")))
    avg = div_half_up(F.col("total_us"), F.col("calls") * 1000, 2).cast("decimal(20,2)")
    active = ((F.col("calls") >= min_calls)
              & mean_at_least(F.col("total_us").cast("decimal(20,0)") / 1000, "calls", min_avg_ms,
                              total_scale=3))
    return hourly.select("instance_id", "query", "hour", "calls", avg.alias("avg_ms"),
                         F.when(avg > 1000, "CRITICAL").otherwise("WARN").alias("severity"),
                         active.alias("active"))


SUCCESSFUL = StructType([
    StructField("exec_id", LongType()),
    StructField("instance_id", LongType()),
    StructField("query", StringType()),
    StructField("hour", TimestampNTZType()),
    StructField("exec_us", LongType()),
    StructField("exec_date", DateType()),
    StructField("batch_id", LongType()),
])


def streaming_slow_statement_alerts(spark: SparkSession, source: str, table_path: str,
                                    checkpoint: str, max_files_per_trigger: int | None = None,
                                    base_path: str | None = None, min_calls: int = 5,
                                    min_avg_ms: float = 500.0) -> DataFrame:
    """Run the slow-statement alert stream; return the alerts that are active.

    Each batch stores its successful executions by date and computes the alerts of
    the hours it touches anew from all stored rows, so a row counts however late
    it arrives, and repeats count once. Only the folders of its dates are listed and
    read. A replayed batch replaces its own files.
    """
    stored = f"{table_path.rstrip('/')}-executions"

    def update(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(F.col("error").isNull() & (F.col("exec_us") >= 0)).select(
            "exec_id", "instance_id", fingerprint("query").alias("query"),
            hour_start("executed_at").alias("hour"), "exec_us", F.to_date("executed_at").alias("exec_date"),
            F.lit(batch_id).cast("long").alias("batch_id"))
        (ok.hint("rebalance", "exec_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("exec_date", "batch_id").parquet(stored))
        dates = [r[0] for r in ok.select("exec_date").distinct().collect()]
        if not dates:
            return
        rows = (spark.read.schema(SUCCESSFUL).option("basePath", stored)
                .parquet(*(f"{stored}/exec_date={date}" for date in dates)).where(F.col("batch_id") <= batch_id))
        # At most 24 rows per touched date.
        hours = F.broadcast(rows.where(F.col("batch_id") == batch_id).select("hour").distinct())
        _append_batch(hourly_alerts(rows.join(hours, "hour", "left_semi"), min_calls, min_avg_ms), batch_id, table_path)

    _run(stream_files(spark, source, QUERY_LOG, max_files_per_trigger, base_path), update, checkpoint,
         output_mode="append")
    current = read_batched_table(spark, table_path, ALERTS, ALERT_KEYS)
    return current.where(F.col("active")).drop("active")


CURRENT_TABLE_COLUMNS = ["instance_id", "schemaname", "relname", "snapshot_at", "seq_scan",
                         "idx_scan", "n_live_tup", "n_dead_tup", "total_bytes"]


def streaming_current_telemetry(spark: SparkSession, source: str, table_path: str,
                                checkpoint: str, max_files_per_trigger: int | None = None,
                                base_path: str | None = None) -> DataFrame:
    """Keep current per-table counters up to date as table snapshots stream in.

    Each micro-batch is merged into the versioned current-state table, where the
    newest snapshot per table wins; late or repeated snapshots never overwrite
    newer values, and a replayed batch merges to the same state.
    """
    stream = stream_files(spark, source, TABLE_STATS, max_files_per_trigger, base_path)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        current_state.upsert_latest(batch.select(*CURRENT_TABLE_COLUMNS), table_path,
                                    current_state.TABLE_KEYS)

    _run(stream.select(*CURRENT_TABLE_COLUMNS), merge, checkpoint, output_mode="append")
    schema = StructType([TABLE_STATS[c] for c in CURRENT_TABLE_COLUMNS])
    state = current_state.read_current(spark, table_path, schema)
    return state if state is not None else spark.createDataFrame([], schema)
