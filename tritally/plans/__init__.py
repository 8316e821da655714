"""Built-in jobs over a directory of Parquet tables.

Each job is a function ``(spark, data_dir, *, options) -> DataFrame`` that reads its tables and
passes them to an operator. A job that writes takes an ``output`` path, which defaults to a new
directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with DuckDB
reference queries, which the tests compare the job results against.
"""
