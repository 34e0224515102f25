"""End-to-end jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the Parquet tables (``access_lines.parquet`` and so
on). Jobs that write output create a fresh folder under the shared root named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
