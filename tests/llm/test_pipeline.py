import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.conftest import data_dir


def test_every_stage_keeps_the_columns_and_the_last_packs(spark):
    root = data_dir("odd")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs.limit(60), root).columns == docs.columns
    assert run(spark, root).agg({"length": "sum"}).first()[0] > 0


def test_stages_keep_columns_named_like_their_helpers(spark):
    names = ["_row", "_words", "_stats", "_base", "_known", "_spans", "doc", "row", "component_id", "node", "id"]
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).limit(80)
    docs = docs.select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    for _, stage in STAGES[:-1]:
        rows = stage(spark, docs, data_dir("sf0.001"))
        assert rows.columns == docs.columns
        found = rows.select("doc_id", *names).collect()
        assert found and all(r[n] == f"{n}{r['doc_id']}" for r in found for n in names)
