"""Named reports over a dataset directory. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Reports never modify the dataset. Jobs that write data run in a fresh working directory, and the report
describes their output. The ``*_sql`` modules provide equivalent DuckDB queries, which the tests use as
reference implementations.
"""
