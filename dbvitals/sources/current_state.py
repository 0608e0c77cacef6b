"""Current-state tables: the newest counters per object, merged from snapshots.

Snapshot exports arrive out of order and some arrive twice. The merge keeps, per
key, the row with the greatest snapshot time, so replaying a snapshot or applying
an older one after a newer one changes nothing.

The table is copy-on-write in ``BUCKETS`` buckets of keys. A merge writes the buckets
that its rows touch under ``<path>/version=<n>/rows`` and then, under ``places``, in
which version each bucket's newest rows are; other buckets stay as they are. A
version without that list isn't committed, so a failed merge changes nothing and
readers always see a whole state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dbvitals.functions.exprs import ntz_lit
from dbvitals.sources import storage

TABLE_KEYS = ["instance_id", "schemaname", "relname"]
INDEX_KEYS = ["instance_id", "schemaname", "indexrelname"]
STATEMENT_KEYS = ["instance_id", "queryid"]
BUCKETS = 64


def newest_per_key(rows: DataFrame, keys: Sequence[str], ts: str = "snapshot_at") -> DataFrame:
    """Per key, the row with the greatest ``ts``; equal times break on the values.

    ``max_by`` is a partial aggregate, so a key's rows are reduced on the map side.
    """
    values = [c for c in rows.columns if c not in keys]
    order = F.struct(F.col(ts), *[F.col(c) for c in values if c != ts])
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return picked.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def _versions(spark: SparkSession, path: str) -> list[int]:
    found = [name.split("=", 1)[1] for name in storage.child_dirs(spark, path) if name.startswith("version=")]
    return sorted(int(v) for v in found if storage.committed(spark, f"{path}/version={v}/places"))


def _places(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    """The version that holds each bucket's newest rows, at most ``BUCKETS`` entries."""
    return {r["bucket"]: r["version"] for r in spark.read.schema("bucket int, version int")
            .parquet(f"{path}/version={version}/places").collect()}


def _read_buckets(spark: SparkSession, path: str, places: dict[int, int], schema: StructType) -> DataFrame:
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/version={v}/rows/bucket={b}" for b, v in places.items()))


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The newest committed state of the table at ``path``, or None if there is none."""
    versions = _versions(spark, path)
    return _read_buckets(spark, path, _places(spark, path, versions[-1]), schema) if versions else None


def upsert_latest(updates: DataFrame, path: str, keys: Sequence[str],
                  ts: str = "snapshot_at") -> DataFrame:
    """Merge snapshot rows into the current-state table at ``path``; return the new state."""
    spark, schema = updates.sparkSession, updates.schema
    versions = _versions(spark, path)
    places = _places(spark, path, versions[-1]) if versions else {}
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int").alias("bucket")
    touched = {r["bucket"] for r in updates.select(bucket).distinct().collect()}
    current = _read_buckets(spark, path, {b: v for b, v in places.items() if b in touched}, schema)
    state = newest_per_key(current.unionByName(updates), keys, ts).select(*updates.columns, bucket)
    version = versions[-1] + 1 if versions else 1
    state.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/version={version}/rows")
    places |= dict.fromkeys(touched, version)
    (spark.createDataFrame(sorted(places.items()), "bucket int, version int").coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/version={version}/places"))
    return _read_buckets(spark, path, places, schema)


STATEMENT_COLUMNS = ["instance_id", "queryid", "snapshot_at", "query", "calls", "total_exec_time",
                     "rows", "shared_blks_hit", "shared_blks_read"]
TABLE_COLUMNS = ["instance_id", "schemaname", "relname", "snapshot_at", "relid", "seq_scan",
                 "idx_scan", "n_live_tup", "n_dead_tup", "last_vacuum", "last_autovacuum",
                 "total_bytes", "heap_blks_hit", "heap_blks_read"]
INDEX_COLUMNS = ["instance_id", "schemaname", "indexrelname", "relname", "snapshot_at", "idx_scan",
                 "idx_tup_read", "idx_tup_fetch", "index_bytes", "idx_blks_hit", "idx_blks_read"]


def merge_statement_stats(snapshots: DataFrame, path: str, as_of=None) -> DataFrame:
    """Newest statement counters per (instance, queryid); counter resets are not corrected."""
    if as_of is not None:
        snapshots = snapshots.where(F.col("snapshot_at") <= ntz_lit(as_of))
    return upsert_latest(snapshots.select(*STATEMENT_COLUMNS), path, STATEMENT_KEYS)


def merge_table_stats(snapshots: DataFrame, path: str, as_of=None) -> DataFrame:
    """Newest table counters per (instance, schema, table); names compare exactly."""
    if as_of is not None:
        snapshots = snapshots.where(F.col("snapshot_at") <= ntz_lit(as_of))
    return upsert_latest(snapshots.select(*TABLE_COLUMNS), path, TABLE_KEYS)


def merge_index_stats(snapshots: DataFrame, path: str, as_of=None) -> DataFrame:
    """Newest index counters per (instance, schema, index); NULL block counts are kept."""
    if as_of is not None:
        snapshots = snapshots.where(F.col("snapshot_at") <= ntz_lit(as_of))
    return upsert_latest(snapshots.select(*INDEX_COLUMNS), path, INDEX_KEYS)
