"""Reports over kept requests: endpoint health, late lines, growth of the grid, causes of alarms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators.series import hour_of
from logpulse.settings import DEFAULT_SETTINGS, DetectorSettings


def discrete_percentile(value: str, share: int, total: str, so_far: str) -> Column:
    """The smallest ``value`` that at least ``share`` percent of the rows don't exceed, as an aggregate.

    ``so_far`` counts the rows up to each value, ``total`` all rows.
    """
    return F.min(F.when(100 * F.col(so_far) >= share * F.col(total), F.col(value)))


def endpoint_hours(requests: DataFrame) -> DataFrame:
    """Requests, server errors and exact median and 95th percentile duration per endpoint and hour.

    Requests are first counted by duration on every task, so a hot endpoint moves one row per
    distinct duration, and the percentiles come from these counts.
    """
    group = ["endpoint", "hour"]
    error = F.col("status").between(500, 599)
    by_duration = requests.groupBy("endpoint", hour_of(F.col("bucket")).alias("hour"), "duration").agg(
        F.count("*").alias("n"), F.count_if(error).alias("errors")
    )
    whole = Window.partitionBy(*group)
    counted = by_duration.select(
        "*", F.sum("n").over(whole.orderBy("duration")).alias("so_far"), F.sum("n").over(whole).alias("total")
    )
    report = counted.groupBy(*group).agg(
        F.sum("n").alias("requests"),
        F.sum("errors").alias("server_errors"),
        discrete_percentile("duration", 50, "total", "so_far").alias("median_duration"),
        discrete_percentile("duration", 95, "total", "so_far").alias("p95_duration"),
    )
    share = (F.col("server_errors") / F.col("requests")).alias("error_share")
    return report.select(*group, "requests", "server_errors", share, "median_duration", "p95_duration")


def late_lines(requests: DataFrame) -> DataFrame:
    """What each arrival hour changes in minutes that were scored before.

    ``requests`` needs ``received_at``. A minute is scored at the end of each hour in which a line of
    it arrives, so a later hour's lines come late for it (``late_lines``, ``late_buckets``). A minute
    that is new but earlier than the latest one scored is ``inserted`` into the axis. Scores are out of date
    from ``rescore_from`` on.
    """
    arrival = F.date_trunc("hour", "received_at").alias("arrival_hour")
    counts = requests.groupBy(arrival, "bucket").agg(F.count("*").alias("n"))
    first = F.min("arrival_hour").over(Window.partitionBy("bucket"))
    counts = counts.withColumn("late", first < F.col("arrival_hour"))
    # One row per hour from here on: the latest minute of all earlier hours.
    earlier = Window.orderBy("arrival_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = counts.groupBy("arrival_hour").agg(F.max("bucket").alias("latest"))
    hours = hours.select("arrival_hour", F.max("latest").over(earlier).alias("scored_to"))
    inserted = ~F.col("late") & (F.col("bucket") < F.coalesce("scored_to", F.lit("")))
    return (
        counts.join(hours, "arrival_hour")
        .withColumn("inserted", inserted)
        .groupBy("arrival_hour")
        .agg(
            F.sum("n").alias("kept_lines"),
            F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late_lines"),
            F.count_if("late").alias("late_buckets"),
            F.count_if("inserted").alias("inserted_buckets"),
            F.min(F.when(F.col("late") | F.col("inserted"), F.col("bucket"))).alias("rescore_from"),
        )
    )


def grid_growth(counts: DataFrame) -> DataFrame:
    """How new series keys make the dense grid grow, hour by hour, without building it.

    ``counts`` holds ``series_key, bucket``. The grid of an hour has a row for every key and every
    observed minute up to then.
    """
    keys = counts.groupBy("series_key").agg(hour_of(F.min("bucket")).alias("hour"))
    new = keys.groupBy("hour").agg(F.count("*").alias("new_keys"))
    minutes = counts.select("bucket").distinct().groupBy(hour_of(F.col("bucket")).alias("hour")).agg(F.count("*").alias("minutes"))
    # One row per hour: running totals need no partitioning.
    so_far = Window.orderBy("hour")
    hours = minutes.join(new, "hour", "left").na.fill({"new_keys": 0})
    hours = hours.select(
        "hour", "new_keys", F.sum("new_keys").over(so_far).alias("total_keys"), F.sum("minutes").over(so_far).alias("axis")
    )
    grid, added = F.col("total_keys") * F.col("axis"), F.col("new_keys") * F.col("axis")
    return hours.select(
        "hour", "new_keys", "total_keys", grid.alias("grid_rows"), added.alias("new_rows"), (added / grid).alias("new_share")
    )


DIMENSIONS = ["status", "method", "server"]


def explain_episodes(
    episodes: DataFrame, traffic: DataFrame, axis: DataFrame, cfg: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare an endpoint's traffic during each alarm episode with its baseline, by status, method and server.

    ``episodes`` holds ``series_key, first_bucket, first_position, minutes``; ``traffic`` counts
    ``n`` requests by ``endpoint, bucket`` and the dimensions; ``axis`` holds ``bucket, position``. An
    episode is spread to one row per minute that it compares, so the join is an equality on endpoint
    and minute, and a busy endpoint is dealt out by minute.
    """
    start, minutes = F.col("first_position"), F.col("minutes")
    last = start - cfg.baseline_lag
    compared = episodes.select(
        "series_key",
        "first_bucket",
        F.regexp_replace("series_key", r"(?s)_[^_]*\z", "").alias("endpoint"),
        minutes.alias("episode_minutes"),
        F.inline(
            F.concat(
                F.transform(F.sequence(start, start + minutes - 1), lambda p: F.struct(p.alias("position"), F.lit(True).alias("alarmed"))),
                F.transform(
                    F.sequence(last - cfg.baseline_size + 1, last), lambda p: F.struct(p.alias("position"), F.lit(False).alias("alarmed"))
                ),
            )
        ),
    )
    traffic = traffic.select("endpoint", "bucket", *DIMENSIONS, "n")
    found = compared.join(axis, "position").join(traffic, ["endpoint", "bucket"])
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in DIMENSIONS])
    found = found.select("series_key", "first_bucket", "episode_minutes", "alarmed", "n", F.inline(values))
    requests = lambda alarmed: F.sum(F.when(F.col("alarmed") == alarmed, F.col("n")).otherwise(0))
    return found.groupBy("series_key", "first_bucket", "dimension", "dimension_value").agg(
        (requests(True) / F.first("episode_minutes")).alias("episode_mean"),
        (requests(False) / cfg.baseline_size).alias("baseline_mean"),
    )
