"""Built-in queries that run each job and report against a directory of input tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that write tables use a new
directory under the session's checkpoint directory and read their results back from it. The
``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""
