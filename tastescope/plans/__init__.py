"""Named queries over a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)``. Queries that write their result also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
define equivalent DuckDB SQL queries, and the tests compare the results.
"""
