"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries are thin wrappers that pass tables to an operator or job. Queries that write use a new folder under
``spark.checkpoint.dir`` and return the written data; call the job directly to choose the folder.
``sql/`` contains equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
