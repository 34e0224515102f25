"""Abnormal response times: the detector run on each series' median duration per minute.

A minute without requests has no duration, so every series has an axis of its own: the minutes
that hold its requests. The detector's volume gate is about traffic and therefore looks at the
mean number of requests over the baseline, not at the durations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators import detect
from logpulse.operators import windows as win
from logpulse.operators.traffic import discrete_percentile
from logpulse.session import materialize
from logpulse.settings import DEFAULT_SETTINGS, DetectorSettings


def minute_medians(requests: DataFrame) -> DataFrame:
    """``requests`` and ``median_duration`` per (series_key, bucket).

    The median is the smallest duration that at least half of the minute's requests don't exceed.
    Requests are first counted by duration on every task, so a busy minute moves one row per
    distinct duration.
    """
    minute = ["series_key", "bucket"]
    by_duration = requests.groupBy(*minute, "duration").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*minute)
    counted = by_duration.select(
        "*", F.sum("n").over(whole.orderBy("duration")).alias("so_far"), F.sum("n").over(whole).alias("total")
    )
    return counted.groupBy(*minute).agg(
        F.sum("n").alias("requests"), discrete_percentile("duration", 50, "total", "so_far").alias("median_duration")
    )


def score_durations(minutes: DataFrame, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every row of :func:`minute_medians` with its position, statistics, score and alarm.

    Only series with enough minutes and requests to alarm at all go through the threshold fold.
    """
    series = Window.partitionBy("series_key")
    placed = minutes.select(
        "series_key",
        "bucket",
        (F.row_number().over(series.orderBy("bucket")) - 1).cast("bigint").alias("position"),
        F.col("median_duration").alias("n"),
        "requests",
        F.count("*").over(series).alias("minutes"),
        F.sum("requests").over(series).alias("series_total"),
    )
    placed = materialize(placed)
    able = (F.col("minutes") > cfg.training_end + 1) & detect.can_alarm(cfg)
    folded = detect.with_alarms(_with_statistics(placed.filter(able), cfg), cfg, keep=["requests"])
    others = detect.with_statistics(placed.filter(~able), cfg)
    return _result(folded, F.col("_alarm")).unionByName(_result(others, F.lit(False)))


def _with_statistics(placed: DataFrame, cfg: DetectorSettings) -> DataFrame:
    """The detector's statistics of the durations, with ``busy`` judged by the baseline's requests."""
    running = F.sum("requests").over(win.by_series().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    so_far = lambda back: F.lag("_requests", back, 0).over(win.by_series())
    baseline = so_far(cfg.baseline_lag) - so_far(cfg.baseline_first_offset + 1)
    stats = detect.with_statistics(placed, cfg).withColumn("_requests", running)
    return stats.withColumn("busy", baseline / F.lit(cfg.baseline_size) >= F.lit(cfg.min_baseline_mean))


def _result(stats: DataFrame, alarm: Column) -> DataFrame:
    return stats.select(
        "series_key",
        "bucket",
        "position",
        "requests",
        F.col("n").alias("median_duration"),
        *detect.statistic_columns(),
        alarm.alias("alarm"),
    )
