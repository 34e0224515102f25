"""Reports over scored series: alarm rows, episodes, per-series summaries and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators.blocks import ComputedSeries


def alarm_events(scored: DataFrame) -> DataFrame:
    """Every minute at which a series alarmed, with its score and the means compared."""
    return scored.filter("alarm").select(
        "series_key", "bucket", "position", "value", "score", "current_mean", "historical_mean"
    )


def alarm_episodes(scored: DataFrame, *extra: str) -> DataFrame:
    """Maximal runs of alarms at consecutive axis positions, one row per run.

    ``extra`` may name ``first_position``, the position of ``first_bucket``.

    A run is found by the gaps-and-islands rule: within a series, position minus the
    alarm's rank is constant along a run. Only alarm rows are ranked.
    """
    alarms = scored.filter("alarm").select("series_key", "bucket", "position", "score", "current_mean", "historical_mean")
    rank = F.row_number().over(Window.partitionBy("series_key").orderBy("position"))
    runs = alarms.withColumn("_run", F.col("position") - rank)
    first = F.min_by(F.struct("bucket", "current_mean", "historical_mean"), F.col("position"))
    return (
        runs.groupBy("series_key", "_run")
        .agg(
            first.alias("_first"),
            F.min("position").alias("first_position"),
            F.max("bucket").alias("last_bucket"),
            F.count(F.lit(1)).alias("minutes"),
            F.max("score").alias("peak_score"),
        )
        .select(
            "series_key",
            F.col("_first.bucket").alias("first_bucket"),
            "last_bucket",
            "minutes",
            "peak_score",
            F.when(F.col("_first.current_mean") > F.col("_first.historical_mean"), "up")
            .otherwise("down")
            .alias("direction"),
            *extra,
        )
    )


def series_summary(scored: DataFrame) -> DataFrame:
    """Per series key: whether it alarmed, how often, and the first and last alarm bucket."""
    alarm_bucket = F.when(F.col("alarm"), F.col("bucket"))
    return scored.groupBy("series_key").agg(
        F.bool_or("alarm").alias("has_alarm"),
        F.count_if("alarm").alias("alarms"),
        F.min(alarm_bucket).alias("first_alarm_bucket"),
        F.max(alarm_bucket).alias("last_alarm_bucket"),
    )


def top_alarming(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` series with most alarm minutes, ties by key in code-point order.

    ``orderBy(...).limit(k)`` runs as a distributed top-k: each task keeps its own best
    ``k`` rows, and only those are merged.
    """
    best = summary.filter(F.col("alarms") > 0).orderBy(F.desc("alarms"), F.asc("series_key")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("alarms"), F.asc("series_key")))
    return best.select(rank.cast("int").alias("rank"), "series_key", "alarms")


def pack_series(scored: DataFrame | ComputedSeries) -> DataFrame:
    """One row per series holding all its points in time order, and whether any alarmed.

    A series holds one point per axis position, so the array is bounded by the axis
    length however much traffic the series has. Rows are gathered by a shuffle; series that are
    still to be computed are packed by the task that computes them.
    """
    if isinstance(scored, ComputedSeries):
        return scored.packed().withColumn("has_alarm", F.array_contains("points.alarm", True))
    point = F.struct(
        "bucket",
        "value",
        "historical_mean",
        "historical_sd",
        "current_mean",
        "current_sd",
        "score",
        "score_statistic",
        "alarm",
    )
    return scored.groupBy("series_key").agg(
        F.array_sort(F.collect_list(point)).alias("points"), F.bool_or("alarm").alias("has_alarm")
    )


def unpack_series(packed: DataFrame) -> DataFrame:
    """One row per element of each series' points, with its index as the position."""
    return packed.select("series_key", F.posexplode("points").alias("position", "p")).select(
        "series_key",
        "p.bucket",
        F.col("position").cast("bigint").alias("position"),
        "p.value",
        "p.historical_mean",
        "p.historical_sd",
        "p.current_mean",
        "p.current_sd",
        "p.score",
        "p.score_statistic",
        "p.alarm",
    )


def alarmed_series(scored: DataFrame) -> DataFrame:
    """All rows of every series with at least one alarm, warm-up rows included.

    The per-series flag is a window over the series' own rows, which shares the
    partitioning by series key that the scoring already has, so no join is needed.
    """
    flag = F.max(F.col("alarm").cast("int")).over(Window.partitionBy("series_key"))
    return scored.withColumn("_any", flag).filter(F.col("_any") == 1).drop("_any")
