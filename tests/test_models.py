"""Forecast and clustering, which have no exact answer: held-out accuracy and structure."""

import datetime as dt

from pyspark.sql import functions as F

from dbvitals import schemas
from dbvitals.operators import clusters, statements
from dbvitals.sources.tables import read_table
from tests.conftest import data_dir

CUT = dt.datetime(2026, 11, 24)


def test_every_fingerprint_gets_one_cluster(spark):
    log = read_table(spark, data_dir("sf0.01"), "query_log")
    got = clusters.statement_clusters(log, k=4).collect()
    fleet = (statements.statement_fingerprints(log).groupBy("query")
             .agg(F.sum("calls").alias("calls")).collect())
    assert sorted(r["query"] for r in got) == sorted(r["query"] for r in fleet)
    calls = {r["query"]: r["calls"] for r in fleet}
    assert all(r["calls"] == calls[r["query"]] and 0 <= r["cluster"] < 4 for r in got)
    sizes = {}
    for r in got:
        sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster"]] for r in got)


def test_clusters_separate_distinct_workloads(spark):
    # Made-up statements: fast cached point lookups and slow uncached scans.
    rows, exec_id = [], 0
    at = dt.datetime(2026, 11, 2)
    for i in range(6):
        for _ in range(20):
            exec_id += 1
            rows.append((exec_id, 1, at, at, "app", f"SELECT * FROM fast_{i} WHERE id = 1",
                         200, 1, 10, 0, None))
            exec_id += 1
            rows.append((exec_id, 1, at, at, "app", f"SELECT * FROM slow_{i} WHERE v > 1",
                         900000, 5000, 100, 90000, None))
    log = spark.createDataFrame(rows, schemas.QUERY_LOG)
    got = {r["query"]: r["cluster"] for r in clusters.statement_clusters(log, k=2).collect()}
    fast = {c for q, c in got.items() if "fast_" in q}
    slow = {c for q, c in got.items() if "slow_" in q}
    assert len(fast) == 1 and len(slow) == 1 and fast != slow
