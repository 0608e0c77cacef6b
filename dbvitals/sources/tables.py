"""Typed scans of raw tables under their declared schemas."""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dbvitals.schemas import TABLES

FORMATS = ("parquet", "csv", "json")


def load_table(spark: SparkSession, path: str, schema: StructType,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan files at ``path`` in Parquet, CSV or JSON under a declared schema.

    No column is inferred, added or dropped. CSV is read with a header and
    PERMISSIVE parsing, so a malformed field becomes NULL instead of failing the
    scan; JSON is read one object per line.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "PERMISSIVE")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def spread_thin_scan(scan: DataFrame) -> DataFrame:
    """A file scan split over every core when it has fewer splits than cores.

    A small export stored as one file with a couple of row groups scans as a
    couple of tasks; CPU-heavy work after it (statement fingerprinting) then
    idles the rest of the cluster. Such a scan is round-robined over the
    default parallelism; a large input, which already has more splits than
    cores, is returned unchanged. Call it on plain scans only.
    """
    try:
        cores = scan.sparkSession.sparkContext.defaultParallelism
        splits = scan.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return scan
    return scan if splits >= cores else scan.repartition(cores)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of exported tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the package's tables from ``root`` with its declared schema."""
    return load_table(spark, table_path(root, name), TABLES[name])
