"""Shared expressions: readable sizes, exact half-up rounding and statement fingerprints."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dbvitals.functions.exprs import div_half_up, fingerprint, pct_half_up, readable_size


@pytest.mark.parametrize("size, text", [
    (0, "0 bytes"), (10239, "10239 bytes"), (10240, "10 kB"), (10485247, "10239 kB"),
    (10485248, "10 MB"), (8192, "8192 bytes"), (1 << 40, "1024 GB"), (1 << 55, "32 PB"),
])
def test_readable_size(spark, size, text):
    got = spark.range(1).select(readable_size(F.lit(size).cast("long")).alias("s")).first()["s"]
    assert got == text


@pytest.mark.parametrize("num, den, places, scale, expected", [
    (Decimal("1000.005"), 1, 2, 3, Decimal("1000.01")),
    (Decimal("1000.004"), 1, 2, 3, Decimal("1000.00")),
    (Decimal("1.005"), 1, 2, 3, Decimal("1.01")),
    (1, 3, 2, 0, Decimal("0.33")),
    (2, 3, 2, 0, Decimal("0.67")),
    (-1, 8, 2, 0, Decimal("-0.13")),
    (5, 0, 2, 0, None),
])
def test_div_half_up(spark, num, den, places, scale, expected):
    col = F.lit(num) if scale == 0 else F.lit(num).cast(f"decimal(20,{scale})")
    got = spark.range(1).select(div_half_up(col, F.lit(den), places, num_scale=scale).alias("v")).first()["v"]
    assert got == expected


def test_pct_half_up_ties(spark):
    # 1 of 8 is 12.5%; 9950 of 10000 hits is exactly 99.50%.
    row = spark.range(1).select(pct_half_up(F.lit(1), F.lit(8), 0).alias("a"),
                                pct_half_up(F.lit(9950), F.lit(10000)).alias("b")).first()
    assert row["a"] == Decimal("13") and row["b"] == Decimal("99.50")


# Statement texts below are made up for the test.
@pytest.mark.parametrize("query, expected", [
    ("SELECT * FROM t_12 WHERE id = 42", "SELECT * FROM t_12 WHERE id = ?"),
    ("select  *\n from x where a = 'it''s 7'  ", "select * from x where a = ?"),
    ("SELECT * FROM t WHERE v IN (1, 2, 3)", "SELECT * FROM t WHERE v IN (?, ?, ?)"),
    ("SELECT * FROM t WHERE v IN (1,2,3)", "SELECT * FROM t WHERE v IN (?,?,?)"),
    ("UPDATE p SET q = q - 5 WHERE price BETWEEN 1.5 AND -2.25", "UPDATE p SET q = q - ? WHERE price BETWEEN ? AND -?"),
    ("SELECT 'ñandú 12', col2 FROM tab3", "SELECT ?, col2 FROM tab3"),
    ("COMMIT", "COMMIT"),
    ("SELECT $1 FROM a1b2", "SELECT $1 FROM a1b2"),
])
def test_fingerprint(spark, query, expected):
    got = spark.createDataFrame([(query,)], "q string").select(fingerprint("q").alias("f")).first()["f"]
    assert got == expected


def test_fingerprint_long_literal(spark):
    # A several-kB string literal must not overflow the regex engine.
    text = "SELECT * FROM t WHERE note = '" + ("x''y " * 3000) + "'"
    got = spark.createDataFrame([(text,)], "q string").select(fingerprint("q").alias("f")).first()["f"]
    assert got == "SELECT * FROM t WHERE note = ?"
