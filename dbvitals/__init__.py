"""Fleet database-health analytics on Spark.

The package grades telemetry exported from many PostgreSQL instances (statement
counters, table and index counters, block I/O, captured query plans), keeps a
queryable log of severity-graded findings, and generates, validates, lays out and
queries the e-commerce order tables those instances serve.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
relational operators, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
