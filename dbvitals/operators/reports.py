"""Reports over the persistent findings log.

A finding is identified by (run_id, instance_id, log_id); a batch written twice
leaves identical copies, and every report counts such copies once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.functions.exprs import global_row_number

LOG_COLUMNS = ["run_id", "instance_id", "log_id", "check_name", "severity", "finding",
               "recommendation", "checked_at"]
# A number that isn't part of a name, with a size unit after it.
FIGURE = (r"(?<![\p{L}\p{N}_])[0-9]+(?:\.[0-9]+)?"
          r"(?: (?:bytes|kB|MB|GB|TB|PB)(?![\p{L}\p{N}_]))?")
# Severity order used when one finding appears more than once in a run.
SEVERITY_WEIGHT = {"CRITICAL": 3, "WARN": 2, "OK": 1}


def _newest_first():
    return [F.col("checked_at").desc_nulls_first(), F.col("log_id").desc_nulls_first(),
            F.col("instance_id").asc_nulls_last(), F.col("run_id").asc_nulls_last()]


def unique_findings(log: DataFrame) -> DataFrame:
    """Each logged finding once; a batch written twice left identical copies."""
    return log.select(*LOG_COLUMNS).dropDuplicates()


def severity_summary(log: DataFrame) -> DataFrame:
    """Findings per severity over the whole log, alphabetical, NULL last."""
    return (unique_findings(log).groupBy("severity").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("severity").asc_nulls_last()))


def actionable_findings(log: DataFrame, limit: int = 20) -> DataFrame:
    """The newest CRITICAL and WARN findings.

    ``orderBy().limit()`` is planned as a partial top-k per partition, so only
    ``limit`` rows per task reach the final merge.
    """
    top = (unique_findings(log).where(F.col("severity").isin("CRITICAL", "WARN"))
           .orderBy(*_newest_first()).limit(limit))
    return (top.select(F.row_number().over(Window.orderBy(*_newest_first())).cast("int").alias("rank"),
                       "run_id", "instance_id", "log_id", "check_name", "severity", "finding",
                       "recommendation")
            .orderBy("rank"))


def finding_history(log: DataFrame) -> DataFrame:
    """The whole log, newest first, numbered over that order.

    The numbered rows are read back from files, which Spark takes in any order, so
    they are sorted by their number once more.
    """
    return global_row_number(unique_findings(log).select(*LOG_COLUMNS), _newest_first())


def critical_findings(log: DataFrame) -> DataFrame:
    """All CRITICAL findings."""
    return unique_findings(log).where(F.col("severity") == "CRITICAL").select(*LOG_COLUMNS)


def finding_trend(log: DataFrame) -> DataFrame:
    """Findings and affected instances per run and severity (NULL severity grouped)."""
    return (unique_findings(log).groupBy("run_id", "severity")
            .agg(F.count(F.lit(1)).alias("findings"),
                 F.count_distinct("instance_id").alias("instances")))


def _run_positions(found: DataFrame) -> DataFrame:
    """Per instance, its runs numbered from the newest (1) backwards."""
    runs = found.select("instance_id", "run_id").distinct()
    w = Window.partitionBy("instance_id").orderBy(F.col("run_id").desc())
    return runs.select("instance_id", "run_id", F.row_number().over(w).alias("run_pos"),
                       F.count(F.lit(1)).over(Window.partitionBy("instance_id")).alias("runs"))


def _severity_weight(col: str = "severity"):
    expr = F.lit(0)
    for name, weight in SEVERITY_WEIGHT.items():
        expr = F.when(F.col(col) == name, F.lit(weight)).otherwise(expr)
    return expr


def new_and_resolved_findings(log: DataFrame) -> DataFrame:
    """Findings that appeared or disappeared between each instance's two latest runs.

    Identity is (check_name, finding). Run numbering works on the distinct
    (instance, run) pairs only, so it stays small however long the log grows.
    """
    found = unique_findings(log)
    positions = _run_positions(found).where((F.col("runs") >= 2) & (F.col("run_pos") <= 2))
    recent = found.join(positions, ["instance_id", "run_id"], "inner")
    ident = ["instance_id", "check_name", "finding"]
    sev = F.struct(_severity_weight().alias("w"), F.col("severity"))
    per = recent.groupBy(*ident).agg(
        F.max(F.when(F.col("run_pos") == 1, sev)).alias("_latest"),
        F.max(F.when(F.col("run_pos") == 2, sev)).alias("_prev"),
        F.max(F.when(F.col("run_pos") == 1, F.col("run_id"))).alias("_latest_run"),
        F.max(F.when(F.col("run_pos") == 2, F.col("run_id"))).alias("_prev_run"))
    only_new = F.col("_latest").isNotNull() & F.col("_prev").isNull()
    only_old = F.col("_latest").isNull() & F.col("_prev").isNotNull()
    return per.where(only_new | only_old).select(
        *ident,
        F.when(only_new, "new").otherwise("resolved").alias("change"),
        F.when(only_new, F.col("_latest.severity")).otherwise(F.col("_prev.severity")).alias("severity"),
        F.when(only_new, F.col("_latest_run")).otherwise(F.col("_prev_run")).alias("run_id"))


def recurring_findings(log: DataFrame, k: int = 4) -> DataFrame:
    """Findings present in each of an instance's last ``k`` runs, with their streak.

    ``streak`` counts consecutive runs ending with the newest that contain the
    finding and ``first_run_id`` is where that streak began. Each group is one
    finding's run history, so no group grows with the fleet.
    """
    found = unique_findings(log)
    positions = _run_positions(found).where(F.col("runs") >= k)
    ident = ["instance_id", "check_name", "finding"]
    present = (found.select("instance_id", "run_id", "check_name", "finding").distinct()
               .join(positions, ["instance_id", "run_id"], "inner"))
    w = Window.partitionBy(*ident).orderBy("run_pos")
    consecutive = present.withColumn("_gap", F.col("run_pos") - F.row_number().over(w))
    streaks = (consecutive.where(F.col("_gap") == 0).groupBy(*ident)
               .agg(F.count(F.lit(1)).alias("streak"),
                    F.max_by("run_id", "run_pos").alias("first_run_id")))
    return (streaks.where(F.col("streak") >= k)
            .select(*ident, F.col("streak").cast("int").alias("streak"), "first_run_id"))


def finding_episodes(log: DataFrame) -> DataFrame:
    """When each problem appeared, how long it lasted, how bad it got and whether it is still open.

    A problem is the text of a WARN or CRITICAL finding with its figures replaced by
    ``?``, so new figures don't make a new problem. An episode is an unbroken series
    of its instance's runs that all report it; a problem that returns gets a new one.
    Windows hold one problem's runs, never an instance's findings.
    """
    found = unique_findings(log)
    positions = _run_positions(found)
    ident = ["instance_id", "check_name", "problem"]
    reported = (found.where(F.col("severity").isin("WARN", "CRITICAL"))
                .groupBy(*ident[:2], F.regexp_replace("finding", FIGURE, "?").alias("problem"), "run_id")
                .agg(F.min("severity").alias("severity")).join(positions, ["instance_id", "run_id"]))
    # Positions count from the newest run, so both numbers rise together until a run is missing.
    series = F.col("run_pos") - F.row_number().over(Window.partitionBy(*ident).orderBy("run_pos"))
    return (reported.withColumn("series", series).groupBy(*ident, "series")
            .agg(F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
                 F.count(F.lit(1)).cast("int").alias("runs"), F.min("severity").alias("worst_severity"),
                 (F.min("run_pos") == 1).alias("is_open")).drop("series"))
