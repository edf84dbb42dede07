"""Built-in queries. Each takes a SparkSession and a data directory (see `sources.datasets`) and returns a DataFrame.

Queries that write tables use a scratch lake under `spark.checkpoint.dir`. Where a query can be expressed in
plain SQL, the equivalent DuckDB statement is defined next to it, and the tests compare the two results.
"""
