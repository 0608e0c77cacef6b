"""Merging the small files of loaded days changes no row, for readers and for later loads."""

from dbvitals.session import fresh_path
from dbvitals.sources import ingest
from tests.test_tuning import log


def test_merged_days_read_the_same_and_still_stop_repeats(spark):
    work = fresh_path(spark, "merged-days")
    seen = []

    def load(*new):
        # Made-up executions: (exec_id, instance_id, hour, query, exec_us, error).
        rows = [(i, 1, hour, f"select {i}", 5, None) for i, hour in new]
        log(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/in")
        seen.extend(i for i, _ in new if i not in seen)
        table = ingest.ingest_query_log(spark, f"{work}/in", f"{work}/t", f"{work}/q", f"{work}/c")
        assert sorted(r["exec_id"] for r in table.collect()) == sorted(seen)
        return table

    assert ingest.merge_clean_executions(spark, f"{work}/t") == []
    load((1, 0), (2, 24))
    load((3, 0), (1, 0))
    before = load((4, 0), (5, 48))
    assert ingest.merge_clean_executions(spark, f"{work}/t", 3) == []
    (day,) = ingest.merge_clean_executions(spark, f"{work}/t", 2)
    after = ingest.read_clean_executions(spark, f"{work}/t", with_fingerprint=True)
    assert sorted(map(tuple, after.drop("fingerprint").collect())) == sorted(map(tuple, before.collect()))
    assert after.where("fingerprint is null").count() == 0
    opened = {r[0] for r in after.selectExpr("input_file_name()").collect()}
    assert sum(f"exec_date={day}" in f for f in opened) == 2 and sum("_merged" in f for f in opened) == 1
    assert ingest.merge_clean_executions(spark, f"{work}/t", 2) == []
    # Repeats of merged rows and of the batch after the merge stay out; late rows come in.
    load((1, 0), (3, 0), (4, 0), (6, 0), (2, 24))
    load((7, 0), (6, 0))
    assert ingest.merge_clean_executions(spark, f"{work}/t", 2) == [day]
    load((7, 0), (1, 0), (8, 24))


def test_an_unfinished_merge_is_ignored(spark):
    work = fresh_path(spark, "unfinished-merge")
    for i in range(3):
        log(spark, [(i, 1, 0, "select 1", 5, None)]).coalesce(1).write.mode("append").parquet(f"{work}/in")
        table = ingest.ingest_query_log(spark, f"{work}/in", f"{work}/t", f"{work}/q", f"{work}/c")
    day = table.selectExpr("to_date(executed_at)").first()[0]
    # A merge that was stopped before its end has no marker of success.
    half = table.limit(1).drop("batch_id")
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{work}/t/_merged/merge=000000000001-half/exec_date={day}")
    assert ingest.read_clean_executions(spark, f"{work}/t").count() == 3
    assert ingest.merge_clean_executions(spark, f"{work}/t", 2) == [day]
    assert ingest.read_clean_executions(spark, f"{work}/t").count() == 3
