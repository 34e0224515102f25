"""Per-minute counts, the time axis and the zero-filled series grid.

The detector's time axis is the sorted set of minutes that hold at least one kept request
of any series (the "observed" axis); minutes without any traffic take no position. A
calendar axis, where every minute of the span counts, is offered too.

The dense grid gives every series a count at every axis position. It is built per series
from that series' sorted counts, so only the sparse counts are shuffled (once, by series
key), never the grid itself, and the grid comes out partitioned by series key, ready for
the window functions that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions import grammar as g

# Axes up to this many positions are broadcast to every task; beyond it they are joined
# with a shuffle. One position is one minute, so this covers about four years of minutes.
BROADCAST_AXIS_LIMIT = 2_000_000

# Grid rows per task. The grid is generated after the shuffle by series key, from far
# fewer rows than it ends with, so its partition count is set from its final size.
GRID_ROWS_PER_PARTITION = 500_000

# Blocks neither sort nor buffer the grid's rows, so a task can produce more of them. Small tasks
# would spend their time on starting and on fetching from every task before the shuffle.
BLOCK_ROWS_PER_PARTITION = 5_000_000


def grid_partitions(spark, keys: int, axis_length: int, rows_each: int = GRID_ROWS_PER_PARTITION) -> int:
    """Partitions for a grid of ``keys`` x ``axis_length`` rows, never fewer than the
    session's shuffle partitions."""
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-keys * axis_length // rows_each))


def count_requests(requests: DataFrame, bucket: str = "bucket") -> DataFrame:
    """Kept requests per (series_key, bucket); a repeated line counts twice."""
    return requests.groupBy("series_key", bucket).agg(F.count(F.lit(1)).alias("n"))


def five_minute_bucket(bucket: Column) -> Column:
    """The minute bucket floored to a multiple of five minutes, in the same text form."""
    minute = F.substring(bucket, 11, 2).cast("int")
    return F.concat(F.substring(bucket, 1, 10), F.lpad(((minute / 5).cast("int") * 5).cast("string"), 2, "0"))


def hour_of(bucket: Column) -> Column:
    return F.substring(bucket, 1, 10)


def bucket_time(bucket: Column) -> Column:
    """A ``yyyyMMddHHmm`` bucket as the timestamp of its minute, read as UTC."""
    return F.to_timestamp(bucket, g.BUCKET_FORMAT)


def observed_axis(counts: DataFrame, bucket: str = "bucket") -> DataFrame:
    """The distinct buckets of ``counts`` with their 0-based ascending position.

    Ranking needs one ordered pass, so it runs in a single task; its input is the
    distinct buckets only (one row per observed minute), not the requests.
    """
    distinct = counts.select(bucket).distinct()
    return distinct.withColumn("position", (F.row_number().over(Window.orderBy(bucket)) - 1).cast("bigint"))


def _axis_join(df: DataFrame, axis: DataFrame, on: str, axis_length: int) -> DataFrame:
    if axis_length <= BROADCAST_AXIS_LIMIT:
        axis = F.broadcast(axis)
    return df.join(axis, on)


def dense_positions(counts_at: DataFrame, axis_length: int, partitions: int | None = None) -> DataFrame:
    """Zero-fill ``counts_at(series_key, position, n)`` to every position in [0, axis_length).

    Each series' counts are gathered into one sorted array (at most one entry per axis
    position, however many requests the series has), expanded to the full axis by
    inserting runs of zeros between observed positions, and exploded back to rows.
    ``partitions`` fixes the number of series-key partitions the grid is spread over.
    """
    if partitions:
        counts_at = counts_at.repartition(partitions, "series_key")
    per_key = counts_at.groupBy("series_key").agg(
        F.array_sort(F.collect_list(F.struct("position", "n"))).alias("obs"),
        F.sum("n").alias("series_total"),
    )
    last = axis_length - 1
    expanded = F.expr(
        f"""
        concat(
          flatten(transform(obs, (o, j) ->
            concat(array_repeat(0L, cast(o.position - IF(j = 0, 0L, obs[j - 1].position + 1) AS INT)),
                   array(o.n)))),
          array_repeat(0L, cast({last}L - obs[size(obs) - 1].position AS INT)))
        """
    )
    return per_key.select("series_key", "series_total", F.posexplode(expanded).alias("position", "n")).withColumn(
        "position", F.col("position").cast("bigint")
    )


def dense_grid(
    counts: DataFrame, axis: DataFrame, axis_length: int, bucket: str = "bucket", partitions: int | None = None
) -> DataFrame:
    """Every series key at every axis bucket: ``series_key, bucket, position, n`` (0 if absent).

    ``axis`` holds ``bucket`` and ``position`` for ``axis_length`` positions. Buckets of
    ``counts`` must all be on the axis. ``series_total`` carries each series' total count.
    """
    at = _axis_join(counts, axis, bucket, axis_length).select("series_key", "position", "n")
    grid = dense_positions(at, axis_length, partitions)
    return _axis_join(grid, axis, "position", axis_length).select(
        "series_key", F.col(bucket).alias("bucket"), "position", "n", "series_total"
    )


def calendar_span(counts: DataFrame) -> DataFrame:
    """One row: the first observed minute and the number of calendar minutes to the last."""
    first, last = F.min("bucket"), F.max("bucket")
    return counts.agg(first.alias("first_bucket"), last.alias("last_bucket")).select(
        "first_bucket",
        (
            (F.unix_timestamp(bucket_time(F.col("last_bucket"))) - F.unix_timestamp(bucket_time(F.col("first_bucket"))))
            / 60
            + 1
        )
        .cast("bigint")
        .alias("minutes"),
    )


def calendar_bucket(first_bucket: str, position: Column) -> Column:
    """The bucket ``position`` minutes after ``first_bucket``."""
    start = F.unix_timestamp(bucket_time(F.lit(first_bucket)))
    return F.date_format(F.timestamp_seconds(start + position * 60), g.BUCKET_FORMAT)


def calendar_position(first_bucket: str, bucket: Column) -> Column:
    start = F.unix_timestamp(bucket_time(F.lit(first_bucket)))
    return ((F.unix_timestamp(bucket_time(bucket)) - start) / 60).cast("bigint")


def calendar_grid(counts: DataFrame, first_bucket: str, minutes: int, partitions: int | None = None) -> DataFrame:
    """Every series key at every calendar minute of the span, silent minutes with n = 0."""
    at = counts.select("series_key", calendar_position(first_bucket, F.col("bucket")).alias("position"), "n")
    grid = dense_positions(at, minutes, partitions)
    return grid.select(
        "series_key",
        calendar_bucket(first_bucket, F.col("position")).alias("bucket"),
        "position",
        "n",
        "series_total",
    )
