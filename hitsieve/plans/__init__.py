"""Jobs that read a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output accept its path as an optional third argument, defaulting to a new
directory under ``spark.checkpoint.dir``. Each ``x_sql`` module contains DuckDB reference queries
that independently validate the results of module ``x``.
"""
