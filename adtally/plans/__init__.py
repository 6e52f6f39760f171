"""Named queries over a folder of datasets. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that wraps a job or a stream runs it against new tables in the shared scratch folder and returns
the stored output. A matching ``<QUERY_NAME>_SQL`` constant holds the equivalent DuckDB SQL for the default
period; the tests compare the two results.
"""
