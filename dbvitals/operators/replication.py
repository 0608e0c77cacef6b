"""Checks of replicas against the primaries they follow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbvitals import findings_text as text
from dbvitals.functions.exprs import ntz_lit

DEFAULT_AS_OF = dt.datetime(2026, 12, 1)


def replica_lag_findings(replication_stats: DataFrame, db_instances: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                         warn_s: int = 300, critical_s: int = 3600) -> DataFrame:
    """One finding per replica that lags its current primary by more than ``warn_s`` seconds.

    A server's newest sample names the primary it follows now. Its clock is the
    latest commit it ever reported, so a replica that stopped answering falls
    behind. Without a clock on either side nothing can be said. The samples are
    reduced to one row per server before anything is joined.
    """
    servers = (replication_stats.where(F.col("sampled_at") <= ntz_lit(as_of)).groupBy("instance_id")
               .agg(F.max_by("primary_instance_id", "sampled_at").alias("primary_instance_id"),
                    F.max("last_commit_at").alias("clock")))
    primaries = servers.select(F.col("instance_id").alias("primary_instance_id"), F.col("clock").alias("primary_clock"))
    names = db_instances.select(F.col("instance_id").alias("primary_instance_id"), "cluster_name")
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("clock"), F.col("primary_clock")) / 1_000_000)
    behind = (servers.join(primaries, "primary_instance_id").withColumn("lag_s", lag).where(F.col("lag_s") > warn_s)
              .join(names, "primary_instance_id", "left"))
    return behind.select(
        "instance_id", "primary_instance_id", "cluster_name", "lag_s", F.lit(text.REPLICA_LAG_CHECK).alias("check_name"),
        F.when(F.col("lag_s") > critical_s, "CRITICAL").otherwise("WARN").alias("severity"),
        text.fill(text.REPLICA_LAG_FINDING, replica=F.col("instance_id"), primary=F.col("primary_instance_id"),
                  lag_s=F.col("lag_s")).alias("finding"),
        F.lit(text.REPLICA_LAG_ADVICE).alias("recommendation"))
