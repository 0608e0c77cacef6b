"""Approximate operators against exact brute-force answers, and the uniform sample."""

import math
from dbvitals.operators import quality
from dbvitals.sources.tables import read_table
from tests.conftest import data_dir


def _log(spark, folder="sf0.01"):
    return read_table(spark, data_dir(folder), "query_log")


def test_approx_profile_matches_exact_profile(spark):
    log = _log(spark, "odd")
    exact = {r["column_name"]: r for r in quality.profile_table(log).collect()}
    approx = {r["column_name"]: r for r in quality.approx_column_profile(log).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a["row_count"], a["null_count"], a["min_value"], a["max_value"]) == (
            e["row_count"], e["null_count"], e["min_value"], e["max_value"])
        assert abs(a["distinct_count"] - e["distinct_count"]) <= max(1, 0.05 * e["distinct_count"])
