"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query connects an analysis, job or model to its input tables. Streaming queries replay the
stored tables through a job and return its output. Queries that write data use a new workspace in
the shared checkpoint directory.

If a query has an exact expected result, the adjacent ``<NAME>_SQL`` constant holds a DuckDB
reference implementation, written for clarity rather than scale. The tests compare the two.
"""
