"""The physical plans Spark picks: pushed filters, pruned columns, partial top-k, no Python."""

import pytest

from dbvitals import jobs
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_filter_reaches_the_scan(spark):
    text = plan_text(jobs.orders_by_customer(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(customer_id), In(customer_id, [1])]" in text \
        or "EqualTo(customer_id,1)" in text


def test_columns_are_pruned_at_the_scan(spark):
    text = plan_text(jobs.hourly_statement_load(spark, data_dir("sf0.01")))
    schemas = [line.split("ReadSchema: ", 1)[1] for line in text.splitlines() if "ReadSchema: " in line]
    assert schemas and all("query:" not in s and "db_user:" not in s for s in schemas)


def test_top_k_is_limited_before_the_shuffle(spark):
    df = jobs.top_indexes(spark, data_dir("sf0.01"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["run_diagnostics", "statement_fingerprints", "compare_plans",
                                  "customer_orders", "latency_outliers"])
def test_no_python_in_the_plan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "FlatMapGroupsInPandas" not in text


def test_newest_snapshot_is_a_broadcast_semi_join_not_an_instance_window(spark):
    df = jobs.unused_indexes(spark, data_dir("sf0.01"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "Window [" not in text


def pushed_filters(df, table: str) -> str:
    """The PushedFilters line of the file scan of ``table`` in the formatted plan."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    for block in text.split("\n\n"):
        if "Scan parquet" in block and f"{table}.parquet" in block:
            return next(line for line in block.splitlines() if line.startswith("PushedFilters"))
    raise AssertionError(f"no scan of {table}")


def test_orders_filters_reach_the_scan(spark):
    pushed = pushed_filters(jobs.customer_orders(spark, data_dir("sf0.01")), "shop_orders")
    assert "EqualTo(status,DELIVERED)" in pushed
    assert "GreaterThanOrEqual(order_date" in pushed and "LessThanOrEqual(order_date" in pushed
