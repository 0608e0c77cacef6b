"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from dbvitals import jobs
from dbvitals.reference_sql import available, reference_sql
from tests.compare import assert_same
from tests.conftest import data_dir

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, root), reference_sql(name), root)


# Queries whose rows only appear in the largest tables are also checked there.
LARGE_ONLY = ["index_usage", "index_usage_like", "streaming_slow_statement_alerts"]


@pytest.mark.parametrize("name", LARGE_ONLY)
def test_matches_reference_sql_at_larger_scale(spark, name):
    root = data_dir("sf0.1")
    assert_same(getattr(jobs, name)(spark, root), reference_sql(name), root)
