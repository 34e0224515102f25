"""Inputs that several jobs share: kept requests, materialised counts and the time axis."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators import detect, parse, series
from logpulse.operators.blocks import SeriesBlocks, axis_rows, gather
from logpulse.session import materialize
from logpulse.settings import DEFAULT_SETTINGS, DetectorSettings
from logpulse.sources import tables


def kept_requests(spark: SparkSession, tables_dir: str, on_error: str = "drop", keep: list[str] = ()) -> DataFrame:
    return parse.parse_logs(tables.access_lines(spark, tables_dir), on_error=on_error, keep=keep)


def _block_partitions(spark: SparkSession, keys: int, axis_length: int) -> int:
    return series.grid_partitions(spark, keys, axis_length, series.BLOCK_ROWS_PER_PARTITION)


@dataclass
class SeriesAxis:
    """Materialised per-bucket counts of every series, and the axis they are scored on."""

    counts: DataFrame  # series_key, bucket, n
    axis: DataFrame  # bucket, position
    length: int
    keys: int

    def grid(self) -> DataFrame:
        partitions = series.grid_partitions(self.counts.sparkSession, self.keys, self.length)
        return series.dense_grid(self.counts, self.axis, self.length, partitions=partitions)

    def blocks(self, reach: int | None = None) -> SeriesBlocks | DataFrame:
        """The grid as blocks, or as rows if the axis is too long to be sent to every task.

        With ``reach``, only positions up to that far after a request are wanted. There are as many tasks as
        those need, which grow with the requests, while the grid grows with series times minutes.
        """
        if self.length > series.BROADCAST_AXIS_LIMIT:
            return self.grid()
        spark = self.counts.sparkSession
        partitions = _block_partitions(spark, self.keys, self.length)
        if reach is not None:
            partitions = min(partitions, _block_partitions(spark, self.counts.count(), reach))
        buckets = self.axis.orderBy("position").select("bucket").toArrow()["bucket"].combine_chunks()
        placed = self.counts.join(F.broadcast(axis_rows(spark, buckets)), "bucket").select("series_key", "position", "n")
        return gather(placed, buckets, partitions)

    def busy_grid(self, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
        """The grid of the series that can alarm; the others are left out before it is sized."""
        totals = self.counts.groupBy("series_key").agg(F.sum("n").alias("series_total"))
        busy = materialize(totals.filter(detect.can_alarm(cfg)).select("series_key"))
        partitions = series.grid_partitions(self.counts.sparkSession, busy.count(), self.length)
        counts = self.counts.join(busy, "series_key", "left_semi")
        return series.dense_grid(counts, self.axis, self.length, partitions=partitions)


def observed_series(requests: DataFrame, bucket: F.Column | None = None) -> SeriesAxis:
    """Counts per (series, bucket) written to the checkpoint folder, and the observed axis.

    ``bucket`` replaces the minute bucket, e.g. with five-minute buckets. The counts are
    the only table the later steps read, so they are materialised once.
    """
    if bucket is not None:
        requests = requests.withColumn("bucket", bucket)
    return axis_of(materialize(series.count_requests(requests)))


def axis_of(counts: DataFrame) -> SeriesAxis:
    """The observed axis of materialised ``counts(series_key, bucket, n)``."""
    sizes = counts.agg(
        F.count_distinct("bucket").alias("buckets"), F.count_distinct("series_key").alias("keys")
    ).first()
    return SeriesAxis(counts, series.observed_axis(counts), int(sizes["buckets"]), int(sizes["keys"]))


def count_and_set_aside(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts per (series, bucket) and the malformed lines, from one pass over ``lines``."""
    return count_keys(parse.keys_or_bad_lines(lines))


def count_keys(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts per (series, bucket) and the ``bad`` lines of ``keyed(series_key, bucket, bad)``.

    Both come from one materialised table: a bad line is a group of its own there, with the
    number of its copies.
    """
    grouped = keyed.groupBy("series_key", "bucket", "bad").agg(F.count(F.lit(1)).alias("n"))
    grouped = materialize(grouped)
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n")))
    bad = grouped.filter("bad is not null").select("bad", copies.alias("copy")).select("bad.*")
    return grouped.filter("bad is null").select("series_key", "bucket", "n"), bad


def _key_count(counts: DataFrame) -> int:
    return counts.select("series_key").distinct().count()


@dataclass
class CalendarAxis:
    counts: DataFrame
    first_bucket: str | None
    minutes: int
    keys: int

    def grid(self) -> DataFrame:
        if self.first_bucket is None:
            return self.counts.select(
                "series_key", "bucket", F.lit(0).cast("bigint").alias("position"), "n",
                F.lit(0).cast("bigint").alias("series_total"),
            ).limit(0)
        partitions = series.grid_partitions(self.counts.sparkSession, self.keys, self.minutes)
        return series.calendar_grid(self.counts, self.first_bucket, self.minutes, partitions)

    def blocks(self) -> SeriesBlocks | DataFrame:
        """The grid as blocks, or as rows if the axis is empty or too long to be sent to every task."""
        if self.first_bucket is None or self.minutes > series.BROADCAST_AXIS_LIMIT:
            return self.grid()
        spark = self.counts.sparkSession
        bucket = series.calendar_bucket(self.first_bucket, F.col("id")).alias("bucket")
        buckets = spark.range(self.minutes).orderBy("id").select(bucket).toArrow()["bucket"].combine_chunks()
        position = series.calendar_position(self.first_bucket, F.col("bucket")).alias("position")
        placed = self.counts.select("series_key", position, "n")
        return gather(placed, buckets, _block_partitions(spark, self.keys, self.minutes))


def calendar_series(requests: DataFrame) -> CalendarAxis:
    """Counts and the calendar span from the first to the last observed minute."""
    counts = materialize(series.count_requests(requests))
    span = series.calendar_span(counts).first()
    return CalendarAxis(counts, span["first_bucket"], int(span["minutes"] or 0), _key_count(counts))
