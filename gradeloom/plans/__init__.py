"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take `work_dir`; see `gradeloom.sources.workspace.Workspace`. Most modules
have a matching `*_sql` module of DuckDB reference queries, which the tests compare their results against.
"""
