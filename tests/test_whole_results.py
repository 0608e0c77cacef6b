"""Full results over several partitions, late data, and single rows that must not end a query."""

import datetime as dt

from pyspark.sql import functions as F

from dbvitals import jobs, schemas
from dbvitals.functions.exprs import global_row_number
from dbvitals.operators import  seed, trends
from dbvitals.streaming import telemetry
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 12, 1)


def rows_of(spark, schema, *rows):
    """Rows given by the columns that matter; the others are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_numbering_keeps_every_row_once(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        df = spark.range(300_000).select("id", F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 30).alias("text"))
        global_row_number(df, [F.col("key"), F.col("id")]).write.parquet(str(tmp_path / "n"))
        products = spark.range(1, 200_001).select(F.col("id").alias("product_id"), F.lit(1).cast("decimal(10,2)").alias("price"))
        orders = seed.seed_orders(spark, products, n=20_000).select("order_id", "product_id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    got = spark.read.parquet(str(tmp_path / "n"))
    assert got.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("id")).first() == (
        300_000, 300_000, 1, 300_000, 300_000)
    later = got.select((F.col("rank") + 1).alias("rank"), F.col("key").alias("before"))
    assert got.join(later, "rank").where("before > key").count() == 0
    assert sorted(r["order_id"] for r in orders) == list(range(1, 20_001))


def execution(i, at, us=900_000, query="SELECT 1", instance=1):
    return {"exec_id": i, "instance_id": instance, "executed_at": at, "logged_at": at, "query": query, "exec_us": us, "rows": 1}


def test_alerts_count_rows_however_late(spark, tmp_path):
    late = dt.datetime(2026, 11, 1, 5, 10)
    parts = [[execution(i, AS_OF - dt.timedelta(hours=2)) for i in range(6)],
             [execution(i, AS_OF - dt.timedelta(hours=1)) for i in range(5, 9)] + [execution(20, late)],
             [execution(i, late) for i in range(20, 26)]]
    results = []
    for name, deliveries in (("apart", parts), ("together", [sum(parts, [])])):
        for k, rows in enumerate(deliveries):
            rows_of(spark, schemas.QUERY_LOG, *rows).coalesce(1).write.parquet(str(tmp_path / name / "in" / f"f{k}"))
            out = telemetry.streaming_slow_statement_alerts(
                spark, str(tmp_path / name / "in" / "*"), str(tmp_path / name / "alerts"), str(tmp_path / name / "cp"))
        results.append(sorted(map(tuple, out.select("hour", "calls", "avg_ms").collect())))
    assert results[0] == results[1]
    assert [(h.hour, n) for h, n, _ in results[0]] == [(5, 6), (22, 6)]


def test_idle_newest_interval_is_no_regression(spark):
    def counters(queryid, calls_and_ms):
        return [{"stat_id": 10 * queryid + k, "instance_id": 1, "snapshot_at": AS_OF - dt.timedelta(days=30 - k), "queryid": queryid,
                 "query": f"q{queryid}", "calls": c, "total_exec_time": ms, "rows": 0, "shared_blks_hit": 0, "shared_blks_read": 0}
                for k, (c, ms) in enumerate(calls_and_ms)]
    from decimal import Decimal as D
    stats = rows_of(spark, schemas.STATEMENT_STATS, *counters(1, [(0, D(0)), (10, D(10)), (20, D(110)), (20, D(110)), (20, D(110))]),
                    *counters(2, [(0, D(0)), (10, D(10)), (20, D(20)), (30, D(30)), (40, D(130))]))
    assert [r["queryid"] for r in trends.statement_regressions(stats).collect()] == [2]


def test_scheduled_runs_share_a_log(spark, tmp_path):
    log, root = str(tmp_path / "log"), data_dir("sf0.001")
    first = jobs.fleet_diagnostic_run(spark, root, log, "run-1").count()
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "log" / "run_id=run-1").iterdir()}
    for _ in range(2):
        assert jobs.fleet_diagnostic_run(spark, root, log, "run-2").count() == first
    assert files == {p: p.stat().st_mtime_ns for p in (tmp_path / "log" / "run_id=run-1").iterdir()}
    assert spark.read.parquet(log).count() == 2 * first
