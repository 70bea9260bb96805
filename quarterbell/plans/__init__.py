"""Runnable batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the equivalent DuckDB SQL for the job module
of the same name.
"""
