"""Exact distinct counts of whole numbers without copying rows per column."""

from dbvitals.operators.quality import profile_table


def test_numbers_around_zero_and_at_the_limits(spark):
    values = [None, None, 0, 0, 1, -1, 32767, 32768, 32769, -32768, -32769, 2**63 - 1, -2**63, 5, 5]
    df = spark.createDataFrame([(v, "x") for v in values], "n long, s string")
    got = {r["column_name"]: (r["null_count"], r["distinct_count"]) for r in profile_table(df).collect()}
    assert got == {"n": (2, len(set(values)) - 1), "s": (0, 1)}
    assert profile_table(df.where("n IS NULL"), ["n"]).first()["distinct_count"] == 0


def test_number_columns_are_not_expanded(spark):
    df = spark.range(10).selectExpr("id a", "id + 1 b", "id * 2 c")
    assert "Expand" not in profile_table(df)._jdf.queryExecution().toString()
