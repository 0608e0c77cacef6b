"""Writing jobs: findings log, clustered copies, ingestion, current-state merges and streams."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dbvitals import jobs, schemas
from dbvitals.operators import layout
from dbvitals.session import fresh_path
from dbvitals.sources import current_state, ingest
from dbvitals.sources.tables import read_table, table_path
from dbvitals.streaming import telemetry
from tests.builders import SNAP, table_row, tables_df
from tests.conftest import data_dir

ROOT = "sf0.01"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cluster_orders_same_rows_sorted_and_skippable(spark):
    orders = read_table(spark, data_dir(ROOT), "shop_orders")
    path = fresh_path(spark, "clustered")
    copy = layout.cluster_orders(orders, path, files=8, row_group_bytes=4096)
    assert rows(copy) == rows(orders)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    keys = []
    for f in files:
        t = pq.read_table(os.path.join(path, f), columns=["customer_id", "order_date", "status"])
        keys += list(zip(*(t.column(c).to_pylist() for c in ("customer_id", "order_date", "status"))))

    def sort_key(k):
        cust, date, status = k
        return (cust is None, cust or 0, date is None,
                -(date.timestamp()) if date else 0, status is None, status or "")

    assert keys == sorted(keys, key=sort_key)
    # A one-customer lookup reads fewer rows from the copy than from the input.
    lookup = F.col("customer_id") == 1

    def rows_scanned(df):
        found = df.where(lookup)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan()
        if plan.nodeName().startswith("AdaptiveSparkPlan"):
            plan = plan.executedPlan()
        leaves = plan.collectLeaves()
        total = 0
        for i in range(leaves.size()):
            metric = leaves.apply(i).metrics().get("numOutputRows")
            if metric.isDefined():
                total += metric.get().value()
        return total

    assert rows_scanned(spark.read.schema(schemas.SHOP_ORDERS).parquet(path)) < rows_scanned(orders)


def test_more_orders_get_more_partitions(spark, monkeypatch):
    orders = read_table(spark, data_dir(ROOT), "shop_orders")
    monkeypatch.setattr(layout, "MAX_ROWS_PER_FILE", 100)
    copy = layout.cluster_orders(orders, fresh_path(spark, "clustered"))
    assert rows(copy) == rows(orders)
    sizes = [r["count"] for r in copy.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) <= 100
    assert len({f.split("-")[1] for f in map(os.path.basename, copy.inputFiles())}) >= orders.count() // 200


def test_active_orders_only_open(spark):
    orders = read_table(spark, data_dir(ROOT), "shop_orders")
    copy = layout.active_orders(orders, fresh_path(spark, "active"))
    assert rows(copy) == rows(orders.where(F.col("status").isin("PENDING", "PROCESSING")))


def test_ingest_query_log_resumes_without_loss_or_doubles(spark, tmp_path):
    src = read_table(spark, data_dir(ROOT), "query_log")
    landing = tmp_path / "landing"
    # Deliver the log as four files; repeats of an exec_id may land in different files.
    for i in range(4):
        src.withColumn("_f", F.pmod(F.monotonically_increasing_id(), F.lit(4))) \
            .where(F.col("_f") == i).drop("_f").write.parquet(str(landing / f"part{i}"))
    os.makedirs(landing / "all")
    n = 0
    for i in range(4):
        for f in os.listdir(landing / f"part{i}"):
            if f.endswith(".parquet"):
                os.link(landing / f"part{i}" / f, landing / "all" / f"{n:03d}.parquet")
                n += 1
    work = tmp_path / "out"
    args = (str(landing / "all"), str(work / "clean"), str(work / "quarantine"), str(work / "cp"))
    # A first run that takes only part of the files, as if stopped early.
    partial = spark.readStream.schema(schemas.QUERY_LOG).option("maxFilesPerTrigger", 1) \
        .parquet(str(landing / "all"))
    q = (partial.writeStream.foreachBatch(
        lambda df, bid: ingest._ingest_batch(df, bid, str(work / "clean"), str(work / "quarantine")))
        .option("checkpointLocation", str(work / "cp")).trigger(processingTime="0 seconds").start())
    for _ in range(240):
        if q.exception() is not None or (q.lastProgress and q.lastProgress["batchId"] >= 1):
            break
        q.awaitTermination(0.5)
    q.stop()
    assert q.exception() is None
    out = ingest.ingest_query_log(spark, *args, max_files_per_trigger=2)
    out_again = ingest.ingest_query_log(spark, *args, max_files_per_trigger=2)
    broken = F.col("exec_us") < 0
    for c in ingest.REQUIRED_EXECUTION_COLUMNS:
        broken |= F.col(c).isNull()
    broken |= F.col("rows") < 0
    expected = src.where(~broken).dropDuplicates(["exec_id"])
    assert out.count() == expected.count() == out.select("exec_id").distinct().count()
    assert rows(out) == rows(expected) == rows(out_again)
    quarantine = spark.read.parquet(str(work / "quarantine"))
    assert quarantine.select("exec_id").distinct().count() == src.where(broken).select("exec_id").distinct().count()


def test_bounded_batches_give_the_same_table(spark, tmp_path, monkeypatch):
    log = read_table(spark, data_dir("sf0.001"), "query_log")
    source = str(tmp_path / "source")
    log.repartition(10).write.parquet(source)

    def ingested(name):
        paths = [str(tmp_path / name / part) for part in ("table", "quarantine", "checkpoint")]
        table = rows(ingest.ingest_query_log(spark, source, *paths))
        batches = spark.read.parquet(paths[0]).select("batch_id").distinct().count()
        return table, batches

    whole, one = ingested("whole")
    monkeypatch.setattr(ingest, "MAX_BATCH_BYTES", 1)
    stepwise, several = ingested("stepwise")
    assert (one, several) == (1, 10)
    assert stepwise == whole


def test_ingest_order_tables_quarantines_broken_rules(spark):
    root = data_dir("odd")
    out = fresh_path(spark, "shop")
    good = ingest.ingest_order_tables(
        read_table(spark, root, "shop_customers"), read_table(spark, root, "shop_products"),
        read_table(spark, root, "shop_orders"), out)
    written = ingest.read_ingested_order_tables(spark, out)
    total = read_table(spark, root, "shop_orders").count()
    assert good.count() + written["quarantine"].count() == total
    rules = {r for row in written["quarantine"].select("broken_rules").collect() for r in row[0]}
    assert rules <= {"enumeration:status", "foreign_key:customer_id", "foreign_key:product_id"}
    assert "enumeration:status" in rules


def test_ingest_plan_captures_sets_aside_orphans(spark, tmp_path):
    # Captures and plan lines made up for the test.
    caps = spark.createDataFrame([(1, 1, 1, dt.datetime(2026, 9, 1), " Before", "q", None),
                                  (2, 1, 1, dt.datetime(2026, 9, 2), "AFTER ", "q", "err")],
                                 schemas.PLAN_CAPTURES)
    lines = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (1, 1, "a"), (9, 1, "orphan")],
                                  schemas.PLAN_LINES)
    out = ingest.ingest_plan_captures(caps, lines, str(tmp_path))
    got = {r["capture_id"]: r for r in out.collect()}
    assert got[1]["phase"] == "before" and got[1]["line_count"] == 2 and got[1]["plan_text"] == "a\nb"
    assert got[2]["phase"] == "after" and got[2]["line_count"] == 0 and got[2]["plan_text"] is None
    assert spark.read.parquet(str(tmp_path / "orphan_lines")).count() == 1


@pytest.mark.parametrize("merge, table, keys", [
    (current_state.merge_table_stats, "table_stats", current_state.TABLE_KEYS),
    (current_state.merge_index_stats, "index_stats", current_state.INDEX_KEYS),
    (current_state.merge_statement_stats, "statement_stats", current_state.STATEMENT_KEYS),
])
def test_current_state_replay_and_out_of_order(spark, merge, table, keys):
    snaps = read_table(spark, data_dir("odd"), table)
    cut = snaps.agg(F.expr("percentile_approx(snapshot_at, 0.5)")).first()[0]
    newer, older = snaps.where(F.col("snapshot_at") > cut), snaps.where(F.col("snapshot_at") <= cut)
    path_a, path_b = fresh_path(spark, "state_a"), fresh_path(spark, "state_b")
    merge(snaps, path_a)
    merge(newer, path_b)
    merge(older, path_b)
    final = merge(newer, path_b)
    assert rows(final) == rows(current_state.read_current(spark, path_a, final.schema))
    assert final.count() == final.select(*keys).distinct().count()


def test_streaming_window_stats_restart(spark, tmp_path):
    src = read_table(spark, data_dir(ROOT), "query_log")
    landing = tmp_path / "landing"
    # Files arrive in logged_at order; executions logged late fall into the second file.
    cut = src.agg(F.expr("percentile_approx(logged_at, 0.5)")).first()[0]
    first, second = src.where(F.col("logged_at") <= cut), src.where(F.col("logged_at") > cut)
    first.write.parquet(str(landing / "a"))
    work = tmp_path / "w"
    telemetry.streaming_window_stats(spark, str(landing / "*"), str(work / "t"), str(work / "cp"))
    second.write.parquet(str(landing / "b"))
    out = telemetry.streaming_window_stats(spark, str(landing / "*"), str(work / "t"), str(work / "cp"))
    again = telemetry.streaming_window_stats(spark, str(landing / "*"), str(work / "t"), str(work / "cp"))
    whole = jobs.streaming_window_stats(spark, data_dir(ROOT))
    assert rows(out) == rows(whole) == rows(again)


def test_streaming_current_telemetry_ignores_late_snapshots(spark, tmp_path):
    snaps = read_table(spark, data_dir("odd"), "table_stats")
    cut = snaps.agg(F.expr("percentile_approx(snapshot_at, 0.5)")).first()[0]
    landing = tmp_path / "landing"
    snaps.where(F.col("snapshot_at") > cut).write.parquet(str(landing / "a"))
    work = tmp_path / "w"
    telemetry.streaming_current_telemetry(spark, str(landing / "*"), str(work / "t"), str(work / "cp"))
    snaps.where(F.col("snapshot_at") <= cut).write.parquet(str(landing / "b"))
    out = telemetry.streaming_current_telemetry(spark, str(landing / "*"), str(work / "t"), str(work / "cp"))
    batch = current_state.merge_table_stats(snaps, fresh_path(spark, "cur")).select(
        *telemetry.CURRENT_TABLE_COLUMNS)
    assert rows(out) == rows(batch)


def test_stream_source_glob_matches_one_file():
    path = table_path("/data/sf", "query_log")
    assert ingest.single_file_glob(path) == "/data/sf/query_log.parque[t]"


def test_clean_table_reuses_stored_fingerprints(spark, tmp_path):
    from dbvitals.operators import statements

    root = data_dir(ROOT)
    work = tmp_path / "ingest"
    ingest.ingest_query_log(spark, ingest.single_file_glob(table_path(root, "query_log")),
                            str(work / "clean"), str(work / "q"), str(work / "cp"), base_path=root)
    clean = ingest.read_clean_executions(spark, str(work / "clean"), with_fingerprint=True)
    assert "fingerprint" in clean.columns
    direct = statements.statement_fingerprints(read_table(spark, root, "query_log"))
    reused = statements.statement_fingerprints(clean, deduplicated=True)
    assert rows(direct) == rows(reused)


def test_compacted_batch_table_reads_the_same(spark, tmp_path):
    src = read_table(spark, data_dir(ROOT), "query_log")
    landing = tmp_path / "landing"
    bounds = src.agg(F.expr("percentile_approx(logged_at, array(0.33, 0.66))")).first()[0]
    src.where(F.col("logged_at") <= F.lit(bounds[0])).write.parquet(str(landing / "a"))
    work = tmp_path / "w"
    args = (str(landing / "*"), str(work / "t"), str(work / "cp"))
    telemetry.streaming_window_stats(spark, *args)
    src.where((F.col("logged_at") > F.lit(bounds[0])) & (F.col("logged_at") <= F.lit(bounds[1]))) \
        .write.parquet(str(landing / "b"))
    telemetry.streaming_window_stats(spark, *args)
    assert telemetry.compact_batched_table(spark, str(work / "t"), telemetry.WINDOW_STATS,
                                           ["instance_id", "window_start"]) == 1
    src.where(F.col("logged_at") > F.lit(bounds[1])).write.parquet(str(landing / "c"))
    out = telemetry.streaming_window_stats(spark, *args)
    assert rows(out) == rows(jobs.streaming_window_stats(spark, data_dir(ROOT)))


def test_a_merge_leaves_untouched_buckets_alone(spark, tmp_path):
    path = str(tmp_path / "state")
    rows = [table_row(i, f"t{i}", seq_scan=1) for i in range(40)]
    current_state.merge_table_stats(tables_df(spark, rows), path)
    later = table_row(7, "t7", seq_scan=9, snapshot_at=SNAP + dt.timedelta(days=1))
    state = current_state.merge_table_stats(tables_df(spark, [later]), path)
    written = list((tmp_path / "state" / "version=2" / "rows").glob("bucket=*"))
    assert len(written) == 1
    assert {r["instance_id"]: r["seq_scan"] for r in state.collect()} == {i: 9 if i == 7 else 1 for i in range(40)}


def test_a_merge_without_its_list_of_places_is_ignored(spark, tmp_path):
    path = str(tmp_path / "state")
    first = current_state.merge_table_stats(tables_df(spark, [table_row(1, "t", seq_scan=1)]), path)
    first.write.parquet(f"{path}/version=2/rows/bucket=0")
    assert current_state.read_current(spark, path, first.schema).count() == 1
