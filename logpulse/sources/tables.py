"""Readers for the stored tables and raw files.

Tables are Parquet folders named after the table inside one data folder; readers select
only the columns a job needs, so Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.session import use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw access log: ``line_id, server, file_name, received_at, line``."""
    return read_table(spark, tables_dir, "access_lines")


def point_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON point records as received by the relay: ``feed_id, received_at, sender, payload``."""
    return read_table(spark, tables_dir, "point_feed")


def metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points held by the metric store: ``point_id, path, value, unix_timestamp, received_at``."""
    return read_table(spark, tables_dir, "metric_points")


def quote_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of fixed-width daily quote files: ``record_id, file_name, record``."""
    return read_table(spark, tables_dir, "quote_records")


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain access-log text files, one row per line, with a unique (not dense) ``line_id``."""
    use_utc(spark)
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
