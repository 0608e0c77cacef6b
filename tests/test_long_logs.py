"""A long log is spread over as many tasks as its rows need, with the same results. All rows are made up for the test."""

import datetime as dt

import pytest

from dbvitals import schemas
from dbvitals.functions import exprs
from dbvitals.operators.incidents import load_incidents
from dbvitals.operators.quality import profile_table
from dbvitals.sources import ingest, statement_totals
from tests.builders import table

START = dt.datetime(2026, 10, 1)


def log(spark, ids):
    return table(spark, schemas.QUERY_LOG, [
        {"exec_id": i, "instance_id": i % 3, "executed_at": START + dt.timedelta(minutes=7 * i), "logged_at": START,
         "query": f"SELECT {i} FROM t{i % 5}", "exec_us": 90_000 if i % 100 < 9 else 100, "rows": 1} for i in ids])


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(exprs, "ROWS_PER_TASK", 20)


def spread(monkeypatch, module):
    """The numbers of partitions that ``module`` deals rows into from now on."""
    seen, deal = [], module.dealt_by

    def noted(*args, **kwargs):
        dealt = deal(*args, **kwargs)
        seen.append(dealt.rdd.getNumPartitions())
        return dealt

    monkeypatch.setattr(module, "dealt_by", noted)
    return seen


def test_unique_executions_take_more_tasks_for_more_rows(spark, small_tasks):
    twice = log(spark, [*range(400), *range(100)])
    unique = exprs.unique_executions(twice)
    assert unique.rdd.getNumPartitions() == 25
    assert sorted(r["exec_id"] for r in unique.collect()) == list(range(400))


def test_loading_spreads_a_long_batch(spark, small_tasks, monkeypatch, tmp_path):
    seen = spread(monkeypatch, ingest)
    for ids in ([*range(400), *range(50)], range(300, 700)):
        log(spark, ids).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        out = ingest.ingest_query_log(spark, f"{tmp_path}/in", f"{tmp_path}/t", f"{tmp_path}/q", f"{tmp_path}/c",
                                      totals_path=f"{tmp_path}/sums")
    assert seen == [23, 20]
    assert sorted(r["exec_id"] for r in out.collect()) == list(range(700))
    assert statement_totals.read_totals(spark, f"{tmp_path}/sums").agg({"calls": "sum"}).first()[0] == 700


def test_incidents_of_a_long_log(spark, monkeypatch):
    rows = log(spark, [*range(600), *range(100)])
    expected = sorted(load_incidents(rows).collect())
    monkeypatch.setattr(exprs, "ROWS_PER_TASK", 20)
    seen = spread(monkeypatch, exprs)
    assert expected and sorted(load_incidents(rows).collect()) == expected
    assert seen == [35]


def test_profile_counts_a_long_table_in_more_tasks(spark, small_tasks, monkeypatch):
    name, used = "spark.sql.shuffle.partitions", []
    usual, conf = spark.conf.get(name), type(spark.conf)
    change = conf.set
    monkeypatch.setattr(conf, "set", lambda self, key, value: (used.append((key, value)), change(self, key, value))[1])
    counts = {r["column_name"]: r["distinct_count"] for r in profile_table(log(spark, [*range(400), *range(100)])).collect()}
    assert (counts["query"], counts["executed_at"], counts["db_user"], counts["exec_id"]) == (400, 400, 0, 400)
    assert (name, "25") in used and spark.conf.get(name) == usual
