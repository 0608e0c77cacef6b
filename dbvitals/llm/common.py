"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbvitals.session import fresh_path

# A word is a run of characters other than the space and the control characters
# 9 to 13. ``bytes.split()`` splits UTF-8 text in exactly this way.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps start from the files, so a lost executor costs only the task it ran.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def set_aside(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The text, and all other columns in one struct ``doc``, where no name can clash with a helper's."""
    return docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("doc"), F.col(text_col).alias("text"))


def put_back(rows: DataFrame, columns: list[str], text_col: str = "text", **changed: Column) -> DataFrame:
    """The columns that ``set_aside`` took, in their order, some of them changed."""
    return rows.select(*(changed.get(c, F.col("text") if c == text_col else F.col("doc")[c]).alias(c) for c in columns))
