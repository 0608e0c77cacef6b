"""Daily statement counters and snapshots stored by day give what the whole history gives."""

import datetime as dt
import re

from pyspark.sql import functions as F
from dbvitals.operators.statements import statement_fingerprints
from dbvitals.session import fresh_path
from dbvitals.sources import ingest, snapshots, statement_totals
from tests.builders import SNAP
from tests.test_tuning import log

DAY = dt.timedelta(days=1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_totals_follow_new_late_and_repeated_rows(spark):
    work = fresh_path(spark, "totals")
    first = [(1, 1, 0, "select 1", 5, None), (2, 1, 24, "select 2", 6, None), (3, 1, 24, "select 3", 6, "timeout")]
    late = [(4, 1, 0, "select 4", 7, None), (1, 1, 0, "select 1", 5, None), (5, 2, 48, "select 4", 7, None)]

    def load(new):
        log(spark, new).coalesce(1).write.mode("append").parquet(f"{work}/in")
        return ingest.ingest_query_log(spark, f"{work}/in", f"{work}/t", f"{work}/q", f"{work}/c", totals_path=f"{work}/sums")

    load(first)
    before = spark.read.parquet(f"{work}/sums").count()
    load(late)
    stored = spark.read.schema(statement_totals.DAILY_TOTALS).parquet(f"{work}/sums")
    assert before == 2 and stored.where("batch_id = 1").agg(F.sum("calls")).first()[0] == 2
    assert rows(statement_totals.read_totals(spark, f"{work}/sums")) == rows(statement_fingerprints(log(spark, first + late)))
    day = SNAP.date()
    one = statement_totals.read_totals(spark, f"{work}/sums", day, day)
    assert [(r["calls"], float(r["total_exec_time"])) for r in one.collect()] == [(2, 12.0)]
    assert statement_totals.read_totals(spark, f"{work}/none").count() == 0
