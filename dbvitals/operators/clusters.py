"""Workload clusters: fleet-wide statement fingerprints grouped by behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals.operators.statements import statement_fingerprints
from dbvitals.session import shared_dir

FEATURES = ["log_avg_ms", "log_avg_rows", "log_avg_blocks", "cache_hit_ratio"]


def statement_features(query_log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per fingerprint across the fleet: mean latency, rows, blocks and cache hit ratio."""
    per_instance = statement_fingerprints(query_log, deduplicated)
    fleet = per_instance.groupBy("query").agg(
        F.sum("calls").alias("calls"),
        F.count(F.lit(1)).alias("instances"),
        F.sum(F.col("total_exec_time").cast("double")).alias("_ms"),
        F.sum("rows").alias("_rows"),
        F.sum("shared_blks_hit").alias("_hit"),
        F.sum("shared_blks_read").alias("_read"))
    blocks = F.col("_hit") + F.col("_read")
    return fleet.select(
        "query", "calls", "instances",
        (F.col("_ms") / F.col("calls")).alias("avg_ms"),
        (F.col("_rows") / F.col("calls")).alias("avg_rows"),
        (blocks / F.col("calls")).alias("avg_blocks"),
        F.when(blocks > 0, F.col("_hit") / blocks).otherwise(F.lit(1.0)).alias("cache_hit_ratio"),
    ).select("*",
             F.log1p("avg_ms").alias("log_avg_ms"),
             F.log1p("avg_rows").alias("log_avg_rows"),
             F.log1p("avg_blocks").alias("log_avg_blocks"))


def statement_clusters(query_log: DataFrame, k: int = 6, seed: int = 42, max_iter: int = 20,
                       deduplicated: bool = False) -> DataFrame:
    """Assign every fingerprint to one of ``k`` workload clusters (k-means).

    Features are log-scaled mean latency, rows and blocks per call plus the
    cache hit ratio, standardised so no unit dominates. Spark ML's k-means runs
    distributed over the fingerprint table; ``cluster_avg_ms`` summarises each
    cluster for labelling.
    """
    # The feature table is one row per fingerprint but costs a pass over the raw
    # executions; it is checkpointed so fitting and assigning read it, not the log.
    shared_dir(query_log.sparkSession)
    feats = statement_features(query_log, deduplicated).checkpoint()
    out_cols = ["query", "cluster", "cluster_size", "cluster_avg_ms", "calls", "instances",
                "avg_ms", "avg_rows", "avg_blocks", "cache_hit_ratio"]
    if feats.limit(1).count() == 0:
        # No successful executions: nothing to cluster.
        return feats.select(
            "query", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("cluster_size"),
            F.lit(None).cast("double").alias("cluster_avg_ms"), "calls", "instances", "avg_ms",
            "avg_rows", "avg_blocks", "cache_hit_ratio").select(*out_cols)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster"),
    ])
    model = pipeline.fit(feats)
    assigned = model.transform(feats).drop("_raw", "_features")
    # One row per cluster, so at most k.
    summary = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        (F.sum(F.col("avg_ms") * F.col("calls")) / F.sum("calls")).alias("cluster_avg_ms"))
    return assigned.join(F.broadcast(summary), "cluster").select(*out_cols)
