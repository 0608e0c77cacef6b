"""Every job copes with tables that exist but hold no rows."""

import inspect

import pytest

from dbvitals import jobs, schemas

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_"))
# Reports with one row per column or rule, whatever the table holds.
FIXED_ROWS = {"check_constraints": 23, "profile_table": 11, "approx_column_profile": 11}


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty_tables")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_root, name):
    if name == "seed_orders":
        with pytest.raises(ValueError):
            jobs.seed_orders(spark, empty_root)
        return
    assert getattr(jobs, name)(spark, empty_root).count() == FIXED_ROWS.get(name, 0)
