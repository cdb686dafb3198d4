"""Named queries. Each takes a Spark session and a data directory and returns a DataFrame.

Queries write any intermediate tables or models to a new directory under `spark.checkpoint.dir`; call the underlying
jobs to choose the output directory. Queries that can be expressed in SQL have a `<NAME>_SQL` constant with an
equivalent DuckDB statement, and the tests compare the two results.
"""
