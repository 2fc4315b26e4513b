"""Built-in queries over a folder of tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also accept ``output``, a new
destination folder; by default they write under ``spark.checkpoint.dir``. The tables in ``data_dir`` are never modified.
"""
