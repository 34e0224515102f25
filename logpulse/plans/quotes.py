"""Quote-file jobs: load fixed-width records by trading day and list the rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import quotes
from logpulse.session import fresh_folder
from logpulse.sinks import writers
from logpulse.sources import tables


def load_quote_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quote records stored by trading day (rejects set aside), returned as read back."""
    records = tables.quote_records(spark, tables_dir)
    quotes.rejected_quotes(records).write.mode("errorifexists").parquet(fresh_folder(spark, "quote-rejects"))
    out = fresh_folder(spark, "quotes-by-day")
    writers.write_partitioned(quotes.typed_quotes(records), out, "trade_day")
    return spark.read.parquet(out).select(*quotes.QUOTE_COLUMNS)


def quote_record_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote records that do not fit the fixed-width layout."""
    return quotes.rejected_quotes(tables.quote_records(spark, tables_dir))
