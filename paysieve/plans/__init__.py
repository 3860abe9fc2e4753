"""Jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. Reusing an ``output_dir`` reruns or resumes the job.

The ``*_sql`` modules define the expected output of the corresponding jobs as DuckDB SQL queries.
"""
