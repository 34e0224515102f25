"""Reports on the access log and on the detector's alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators import alarms, detect, traffic
from logpulse.plans.prepared import axis_of, kept_requests
from logpulse.session import materialize


def endpoint_hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, server errors and response durations per endpoint and hour."""
    return traffic.endpoint_hours(kept_requests(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour, the lines that landed in minutes scored before, and how far back scores are out of date."""
    return traffic.late_lines(kept_requests(spark, tables_dir, keep=["received_at"]))


def series_cardinality_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the new series keys and what they add to the detector's grid."""
    keys = kept_requests(spark, tables_dir).groupBy("series_key", "bucket").count()
    return traffic.grid_growth(materialize(keys))


def explain_alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each alarm episode, which statuses, methods and servers its endpoint's traffic changed in.

    Lines are parsed once, into counts from which both the alarms and the comparison are made.
    """
    requests = kept_requests(spark, tables_dir, keep=["server"])
    counts = requests.groupBy("series_key", "endpoint", "bucket", *traffic.DIMENSIONS).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts)
    series = axis_of(materialize(counts.groupBy("series_key", "bucket").agg(F.sum("n").alias("n"))))
    episodes = alarms.alarm_episodes(detect.score_busy(series.busy_grid()), "first_position")
    return traffic.explain_episodes(episodes, counts, series.axis)
