"""What to do about a server: maintenance commands and candidates for new indexes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.functions.exprs import div_half_up, latest_snapshot, ntz_lit

DEFAULT_AS_OF = dt.datetime(2026, 12, 1)
INDEX_KEYS = ["schemaname", "indexrelname"]

# A name in lower-case SQL, with the schema or alias before it.
NAME = r"(?<![\p{L}\p{N}_$.])[\p{L}_][\p{L}\p{N}_$]*+(?:\.[\p{L}_][\p{L}\p{N}_$]*+)*+"
KEYWORD = r"(?<![\p{L}\p{N}_$.])"
# A table stands after FROM, JOIN or a leading UPDATE; the word after it may be its alias.
TABLE = rf"(?:{KEYWORD}(?:from|join)|^\s*update)\s+({NAME})(?=(?:\s+(?:as\s+)?({NAME}))?)"
EQUALS_LITERAL = rf"({NAME})\s*=\s*-?\s*\?"


def _quoted(schema: str, name: str) -> Column:
    """schema.name as SQL identifiers, whatever characters they hold."""
    return F.concat_ws(".", *(F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))
                              for c in (schema, name)))


def unneeded_indexes(index_stats: DataFrame, db_instances: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Indexes of primaries that neither the primary nor a replica of its cluster ever scanned.

    One scan in any snapshot up to ``as_of`` keeps an index, since counters restart
    with the server. Keys (names that end in ``pkey`` or ``_key``) are left out.
    """
    servers = db_instances.select("instance_id", "cluster_name", "is_replica")
    scanned = (index_stats.where((F.col("snapshot_at") <= ntz_lit(as_of)) & (F.col("idx_scan") != 0))
               .select("instance_id", *INDEX_KEYS).distinct())
    on_replicas = (scanned.join(servers.where("is_replica"), "instance_id")
                   .select("cluster_name", *INDEX_KEYS).distinct())
    name = F.col("indexrelname")
    return (latest_snapshot(index_stats, as_of, where=~name.endswith("pkey") & ~name.endswith("_key") & (F.col("idx_scan") == 0))
            .join(servers.where("NOT is_replica"), "instance_id")
            .join(scanned, ["instance_id", *INDEX_KEYS], "left_anti")
            .join(on_replicas, ["cluster_name", *INDEX_KEYS], "left_anti"))


def maintenance_plan(db_instances: DataFrame, index_stats: DataFrame, table_stats: DataFrame, table_catalog: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF, min_live: int = 100) -> DataFrame:
    """An ordered list of maintenance commands for each primary.

    First come indexes to drop (see ``unneeded_indexes``), then tables to vacuum:
    above 20% bloat in place, above 50% with a full rewrite, which locks the table
    and so needs a maintenance window. Only tables that still exist count. Each kind
    starts with the largest object. The numbering groups by instance, whose commands
    are bounded by its tables and indexes.
    """
    existing = table_catalog.select("instance_id", "schemaname", F.col("tablename").alias("relname")).distinct()
    keys = ["instance_id", "schemaname", "relname"]
    drops = unneeded_indexes(index_stats, db_instances, as_of).join(existing, keys, "left_semi").select(
        "instance_id", F.lit(1).alias("kind"), F.concat(F.lit("DROP INDEX "), _quoted("schemaname", "indexrelname"), F.lit(";")).alias("command"),
        F.col("index_bytes").alias("bytes"))
    bloat = div_half_up(F.col("n_dead_tup").cast("decimal(38,0)") * 100, "n_live_tup", 2)
    tables = (latest_snapshot(table_stats, as_of, where=F.col("n_live_tup") > min_live)
              .join(db_instances.where("NOT is_replica"), "instance_id", "left_semi").join(existing, keys, "left_semi")
              .withColumn("kind", F.when(bloat > 50, 3).when(bloat > 20, 2)).where("kind IS NOT NULL"))
    vacuums = tables.select(
        "instance_id", "kind", F.concat(F.when(F.col("kind") == 3, "VACUUM FULL ANALYZE ").otherwise("VACUUM ANALYZE "),
                                        _quoted("schemaname", "relname"), F.lit(";")).alias("command"), F.col("total_bytes").alias("bytes"))
    order = Window.partitionBy("instance_id").orderBy("kind", F.col("bytes").desc(), "command")
    return drops.unionByName(vacuums).select(
        "instance_id", F.row_number().over(order).alias("step"), "command", "bytes", (F.col("kind") == 3).alias("needs_window"))


def statement_filters(statements: DataFrame) -> DataFrame:
    """``statements`` with a row for each table that one filters by equality with literals.

    ``relname`` is the table's name in lower case and ``filter_columns`` its columns,
    in alphabetical order. A column with a prefix belongs to the table of that name
    or alias, one without to the only table of the statement; with several tables
    nobody can tell. All of it is read from the text with array functions.
    """
    sql = F.regexp_replace(F.lower("query"), KEYWORD + r"public\.", "")
    tables = F.arrays_zip(F.regexp_extract_all("_sql", F.lit(TABLE), F.lit(1)).alias("name"),
                          F.regexp_extract_all("_sql", F.lit(TABLE), F.lit(2)).alias("alias"))
    condition = F.regexp_extract("_sql", rf"(?s){KEYWORD}where(?![\p{{L}}\p{{N}}_$])(.*)", 1)
    read = (statements.withColumn("_sql", sql).where(F.col("_sql").contains("where"))
            .withColumn("_tables", tables).withColumn("_names", F.array_distinct("_tables.name"))
            .withColumn("_filters", F.array_distinct(F.regexp_extract_all(condition, F.lit(EQUALS_LITERAL), F.lit(1))))
            .where(F.size("_filters") > 0).withColumn("relname", F.explode("_names")))

    def own(column: Column) -> Column:
        prefix = F.regexp_extract(column, r"^(.*)\.", 1)
        named = F.exists("_tables", lambda t: (t["name"] == F.col("relname")) & ((t["name"] == prefix) | (t["alias"] == prefix)))
        return F.when(prefix == "", F.size("_names") == 1).otherwise(named)

    columns = F.transform(F.filter("_filters", own), lambda c: F.substring_index(c, ".", -1))
    return (read.withColumn("filter_columns", F.array_join(F.array_sort(F.array_distinct(columns)), ", "))
            .where("filter_columns != ''").drop("_sql", "_tables", "_names", "_filters"))


def index_candidates(fingerprints: DataFrame, scanned_tables: DataFrame) -> DataFrame:
    """Column sets that statements filter by on tables that are scanned too often, with their load.

    ``fingerprints`` are statements rolled up per instance, ``scanned_tables`` the
    tables of ``seq_scan_tables``. Each row is a candidate for a new index.
    """
    return (statement_filters(fingerprints.select("instance_id", "query", "calls", "total_exec_time"))
            .join(scanned_tables.select("instance_id", "relname"), ["instance_id", "relname"], "left_semi")
            .groupBy("instance_id", "relname", "filter_columns")
            .agg(F.sum("calls").alias("calls"), F.sum("total_exec_time").cast("decimal(20,3)").alias("total_exec_time")))
