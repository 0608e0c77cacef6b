"""Maintenance commands, index candidates, replica lag and problem episodes on hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dbvitals import schemas
from dbvitals.operators.maintenance import index_candidates, maintenance_plan, statement_filters
from dbvitals.operators.replication import replica_lag_findings
from dbvitals.operators.reports import finding_episodes, finding_history
from tests.builders import AS_OF, SNAP, index_row, indexes_df, table, table_row, tables_df

OLD = SNAP - dt.timedelta(days=30)
STATEMENTS = [
    ("SELECT * FROM orders WHERE b = ? AND a=?", {"orders": "a, b"}),
    ("select * from public.orders where a = -? and b =?", {"orders": "a, b"}),
    ("select * from orders o where o.a = ? and o.a = ?", {"orders": "a"}),
    ("select * from orders as o join items i on i.id = o.id where o.a = ? and i.x = ? and bare = ?", {"orders": "a", "items": "x"}),
    ("select * from orders join items on true where items.x = ? and orders.a = ?", {"orders": "a", "items": "x"}),
    ("select * from orders a join orders b on a.id = b.up where a.x = ? and b.y = ? and z = ?", {"orders": "x, y, z"}),
    ("update orders set a = ? where id = ?", {"orders": "id"}),
    ("update public.orders as o set a = ? where o.id = ?", {"orders": "id"}),
    ("delete from orders where public.orders.id = ?", {"orders": "id"}),
    ("select * from audit.orders where id = ?", {"audit.orders": "id"}),
    ("with r as (select * from orders where a = ?) select * from r where b = ?", {}),
    ("select valid_from from orders where valid_from = ?", {"orders": "valid_from"}),
    ("select * from orders where a >= ? or b != ? or c <> ? or lower(d) = ? or e = f", {}),
    ("select * from orders", {}),
    ("select ? = ? from orders where nowhere.x = ?", {}),
    ("select * from größe where straße = ?", {"größe": "straße"}),
]


@pytest.mark.parametrize("part", [0, 1])
def test_filters_read_from_statements(spark, part):
    cases = STATEMENTS[part::2]
    rows = statement_filters(spark.createDataFrame([(i, q) for i, (q, _) in enumerate(cases)], "id int, query string")).collect()
    got = {i: {} for i in range(len(cases))}
    for r in rows:
        got[r["id"]][r["relname"]] = r["filter_columns"]
    assert got == {i: expected for i, (_, expected) in enumerate(cases)}


def test_index_candidates_sum_statements_with_the_same_filters(spark):
    rows = [(1, "select * from orders where b = ? and a = ?", 3, Decimal("1.5")), (1, "SELECT x FROM Orders WHERE a=? AND b=?", 4, Decimal("2")),
            (2, "select * from orders where a = ?", 5, Decimal("9")), (1, "select * from other where a = ?", 5, Decimal("9"))]
    statements = spark.createDataFrame(rows, "instance_id long, query string, calls long, total_exec_time decimal(20,3)")
    scanned = spark.createDataFrame([(1, "orders"), (1, "Other"), (3, "orders")], "instance_id long, relname string")
    assert [tuple(r) for r in index_candidates(statements, scanned).collect()] == [(1, "orders", "a, b", 7, Decimal("3.5"))]


def instance(i, cluster="c", replica=False):
    return {"instance_id": i, "host_name": f"h{i}", "cluster_name": cluster, "engine_version": "16", "is_replica": replica}


def test_maintenance_plan(spark):
    servers = table(spark, schemas.DB_INSTANCES, [instance(1), instance(2, replica=True), instance(3, "other", True), instance(4, "idle")])
    idx = [index_row(1, "idx_free", index_bytes=10), index_row(1, 'idx "odd"', index_bytes=90, schemaname="S"), index_row(1, "t_pkey"), index_row(1, "t_email_key"),
           index_row(1, "idx_own_scan"), index_row(1, "idx_own_scan", 5, snapshot_at=OLD), index_row(1, "idx_replica"), index_row(2, "idx_replica"),
           index_row(2, "idx_replica", 1, snapshot_at=OLD), index_row(3, "idx_free", 7), index_row(2, "idx_on_replica_only"),
           index_row(1, "idx_gone", relname="dropped"), index_row(1, "idx_old", snapshot_at=OLD)]
    tabs = [table_row(1, "t", live=1000, dead=200, total_bytes=5), table_row(1, "b1", dead=201, total_bytes=5), table_row(1, "b2", dead=500, total_bytes=7),
            table_row(1, "b3", dead=501, total_bytes=1), table_row(1, "small", live=100, dead=100), table_row(1, "dropped", dead=900),
            table_row(2, "b1", dead=900), table_row(4, "b1", dead=900, total_bytes=3)]
    catalog = [(i, s, t) for i in (1, 2, 4) for s in ("public", "S") for t in ("t", "b1", "b2", "b3", "small")]
    got = maintenance_plan(servers, indexes_df(spark, idx + idx[:2]), tables_df(spark, tabs + tabs[:3]),
                           table(spark, schemas.TABLE_CATALOG, [dict(zip(("instance_id", "schemaname", "tablename"), c)) for c in catalog]))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 'DROP INDEX "S"."idx ""odd""";', 90, False), (1, 2, 'DROP INDEX "public"."idx_free";', 10, False),
        (1, 3, 'VACUUM ANALYZE "public"."b2";', 7, False), (1, 4, 'VACUUM ANALYZE "public"."b1";', 5, False),
        (1, 5, 'VACUUM FULL ANALYZE "public"."b3";', 1, True), (4, 1, 'VACUUM FULL ANALYZE "public"."b1";', 3, True)]


def test_replica_lag(spark):
    at = lambda seconds: AS_OF - dt.timedelta(seconds=seconds)
    samples = [(1, None, at(60), at(60)), (1, None, at(90), None), (10, None, at(9000), at(8000)),
               (2, 1, at(60), at(361)), (2, 1, at(60), at(361)), (3, 1, at(60), at(360)), (4, 1, at(60), None),
               (5, 10, at(9000), at(9000)), (5, 1, at(70), None), (6, 1, at(5000), at(3661)), (7, 99, at(60), at(9000)),
               (8, 10, at(60), at(12000)), (2, 1, AS_OF + dt.timedelta(1), AS_OF), (9, 1, at(60), at(5000)), (9, None, at(30), at(5000))]
    stats = table(spark, schemas.REPLICATION_STATS, [dict(zip(schemas.REPLICATION_STATS.names, s)) for s in samples])
    got = replica_lag_findings(stats, table(spark, schemas.DB_INSTANCES, [instance(1, "main")])).collect()
    assert sorted((r["instance_id"], r["primary_instance_id"], r["cluster_name"], r["lag_s"], r["severity"]) for r in got) == [
        (2, 1, "main", 301, "WARN"), (5, 1, "main", 8940, "CRITICAL"), (6, 1, "main", 3601, "CRITICAL"), (8, 10, None, 4000, "CRITICAL")]
    assert all(r["finding"] and r["recommendation"] and r["check_name"] == "replica_lag" for r in got)


def log_row(run, finding, severity="WARN", log_id=1, check="c", instance_id=1):
    return {"log_id": log_id, "run_id": f"run-{run}", "instance_id": instance_id, "check_name": check, "severity": severity, "finding": finding}


def test_episodes_end_with_a_gap(spark):
    rows = [log_row(1, "t_12 has 5.5% of 10 kB"), log_row(2, "t_12 has 7% of 1 MB", "CRITICAL"), log_row(3, "fine", "OK"),
            log_row(4, "t_12 has 9% of 3 bytes"), log_row(4, "t_12 has 9% of 3 bytes"), log_row(4, "t_13 has 1% of 3 bytesize", log_id=2),
            log_row(9, "t_12 has 1% of 1 GB", instance_id=2), log_row(5, "x", None, instance_id=3), log_row(4, "x 1", instance_id=3)]
    got = {tuple(r) for r in finding_episodes(table(spark, schemas.FINDING_LOG, rows)).collect()}
    assert got == {(1, "c", "t_12 has ?% of ?", "run-1", "run-2", 2, "CRITICAL", False), (1, "c", "t_12 has ?% of ?", "run-4", "run-4", 1, "WARN", True),
                   (1, "c", "t_13 has ?% of ? bytesize", "run-4", "run-4", 1, "WARN", True), (2, "c", "t_12 has ?% of ?", "run-9", "run-9", 1, "WARN", True),
                   (3, "c", "x ?", "run-4", "run-4", 1, "WARN", False)}


def test_long_history_comes_back_in_order(spark):
    log = spark.range(300_000).select(
        F.col("id").alias("log_id"), F.lit("r").alias("run_id"), (F.col("id") % 50).alias("instance_id"), F.lit("c").alias("check_name"),
        F.lit("WARN").alias("severity"), F.lit("f").alias("finding"), F.lit("").alias("recommendation"),
        F.timestamp_seconds(F.xxhash64("id") % 1_000_000).cast("timestamp_ntz").alias("checked_at"))
    rows = finding_history(log).select("rank", "checked_at").toPandas()
    assert rows["rank"].tolist() == list(range(1, 300_001)) and rows["checked_at"].is_monotonic_decreasing
