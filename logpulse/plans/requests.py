"""Jobs over parsed requests: parsing, screening, counting and the series grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators import parse, series, windows
from logpulse.operators.blocks import SeriesBlocks
from logpulse.plans.prepared import calendar_series, kept_requests, observed_series
from logpulse.session import fresh_folder
from logpulse.sources import tables


def parse_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept requests: lines that match the grammar, are neither noise nor redirect, and
    carry valid numbers and a real time."""
    return kept_requests(spark, tables_dir)


def noise_rule_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and share per first reason that removes a line from analysis, or 'kept'."""
    return parse.reason_breakdown(tables.access_lines(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that break the grammar or survive the filters with a bad number or time.

    They are written to a fresh quarantine folder, apart from the kept requests, and returned
    as read back.
    """
    lines = tables.access_lines(spark, tables_dir).select("line_id", "line", "server", "file_name")
    out = fresh_folder(spark, "quarantined-lines")
    parse.quarantine_lines(lines).select("line_id", "line", "server", "file_name", "reason").write.parquet(out)
    return spark.read.parquet(out)


def endpoint_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised endpoint: kept requests, distinct raw targets and distinct statuses."""
    return (
        kept_requests(spark, tables_dir)
        .groupBy("endpoint")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("target").alias("targets"),
            F.count_distinct("status").alias("statuses"),
        )
    )


def request_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept request's wall-clock time and the true UTC instant from its written offset."""
    lines = tables.access_lines(spark, tables_dir)
    return parse.parse_logs_with_offset(lines).select("line_id", "ts", "offset_minutes", "ts_utc")


def utc_minute_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept requests per series key and true UTC minute, honouring each line's offset."""
    lines = tables.access_lines(spark, tables_dir)
    withtz = parse.parse_logs_with_offset(lines).filter(F.col("ts_utc").isNotNull())
    return series.count_requests(
        withtz.withColumn("bucket_utc", F.date_format("ts_utc", "yyyyMMddHHmm")), "bucket_utc"
    )


def minute_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept requests per series key and one-minute bucket."""
    return series.count_requests(kept_requests(spark, tables_dir))


def five_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept requests per series key and five-minute bucket."""
    requests = kept_requests(spark, tables_dir).withColumn("bucket5", series.five_minute_bucket(F.col("bucket")))
    return series.count_requests(requests, "bucket5")


def hourly_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept requests per series key and wall-clock hour."""
    requests = kept_requests(spark, tables_dir).withColumn("hour", series.hour_of(F.col("bucket")))
    return series.count_requests(requests, "hour")


def observed_minute_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector's time axis: observed minutes, their positions and their UTC times."""
    counts = series.count_requests(kept_requests(spark, tables_dir))
    axis = series.observed_axis(counts)
    return axis.select("bucket", "position", series.bucket_time(F.col("bucket")).alias("bucket_ts"))


def active_series_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series keys with traffic, and kept requests, per observed minute."""
    counts = series.count_requests(kept_requests(spark, tables_dir))
    return counts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("active_keys"), F.sum("n").cast("bigint").alias("requests")
    )


def bucket_count_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map from series key to request count per observed minute.

    A map holds one entry per series active in that minute.
    """
    counts = series.count_requests(kept_requests(spark, tables_dir))
    return counts.groupBy("bucket").agg(
        F.map_from_entries(F.collect_list(F.struct("series_key", "n"))).alias("counts"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("n").cast("bigint").alias("total"),
    )


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: first and last minute, observed minutes, requests and zero-filled minutes."""
    prepared = observed_series(kept_requests(spark, tables_dir))
    return prepared.counts.groupBy("series_key").agg(
        F.min("bucket").alias("first_bucket"),
        F.max("bucket").alias("last_bucket"),
        F.count(F.lit(1)).alias("observed_buckets"),
        F.sum("n").cast("bigint").alias("requests"),
        (F.lit(prepared.length) - F.count(F.lit(1))).cast("bigint").alias("zero_buckets"),
    )


def approx_distinct_series_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct series keys per hour (HyperLogLog++, about 1% relative error)."""
    requests = kept_requests(spark, tables_dir).withColumn("hour", series.hour_of(F.col("bucket")))
    return requests.groupBy("hour").agg(F.approx_count_distinct("series_key", 0.01).alias("approx_keys"))


def approx_distinct_clients_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses, and exact kept requests, per series key.

    The sketch lists its entries while they are few, so a key with one request moves bytes
    through the shuffle, not a full sketch; at 2^14 registers the error is below 1% typically.
    """
    return (
        kept_requests(spark, tables_dir)
        .groupBy("series_key")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ip", 14)).alias("approx_clients"), F.count(F.lit(1)).alias("requests"))
    )


def dense_series_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series key at every observed minute, zero where absent, with its position."""
    return observed_series(kept_requests(spark, tables_dir)).grid().select("series_key", "bucket", "position", "n")


def calendar_dense_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series key at every calendar minute of the observed span."""
    return calendar_series(kept_requests(spark, tables_dir)).grid().select("series_key", "bucket", "position", "n")


def outage_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar minutes inside the observed span with no kept request at all."""
    prepared = calendar_series(kept_requests(spark, tables_dir))
    if prepared.first_bucket is None:
        return spark.createDataFrame([], "bucket string, bucket_ts timestamp")
    minutes = spark.range(prepared.minutes).select(
        series.calendar_bucket(prepared.first_bucket, F.col("id")).alias("bucket")
    )
    observed = prepared.counts.select("bucket").distinct()
    return minutes.join(observed, "bucket", "left_anti").select(
        "bucket", series.bucket_time(F.col("bucket")).alias("bucket_ts")
    )


def _series(spark: SparkSession, tables_dir: str) -> SeriesBlocks | DataFrame:
    return observed_series(kept_requests(spark, tables_dir)).blocks()


def current_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling mean and sample sd of each series' last ten counts on the observed axis."""
    return windows.current_window_stats(_series(spark, tables_dir))


def baseline_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling mean and sample sd of each series' sixty counts lagged by five positions."""
    return windows.baseline_window_stats(_series(spark, tables_dir))


def rolling_max_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest of each series' last ten counts on the observed axis."""
    return windows.rolling_max(_series(spark, tables_dir)).withColumn(
        "rolling_max", F.col("rolling_max").cast("bigint")
    )


def rolling_median_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of each series' last sixty counts on the observed axis."""
    return windows.rolling_median_mad(_series(spark, tables_dir)).select(
        "series_key", "bucket", "position", "rolling_median"
    )


def rolling_mad_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median absolute deviation of each series' last sixty counts from the window's median."""
    return windows.rolling_median_mad(_series(spark, tables_dir)).select(
        "series_key", "bucket", "position", "rolling_mad"
    )

