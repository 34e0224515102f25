"""Detection jobs: from access lines to scored series, alarms and exported points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions import points as pts
from logpulse.operators import alarms, detect, latency, parse, series
from logpulse.operators.blocks import SeriesBlocks
from logpulse.plans.prepared import axis_of, calendar_series, count_and_set_aside, kept_requests, observed_series
from logpulse.session import fresh_folder, qualified
from logpulse.settings import DEFAULT_SETTINGS, DetectorSettings
from logpulse.sinks import writers
from logpulse.sources import tables

# Gate settings tried by the sensitivity sweep.
SWEEP_MAX_RELATIVE_SD = (0.2, 0.3, 0.4)
SWEEP_MIN_BASELINE_MEAN = (5.0, 10.0)


def score_all_series(spark: SparkSession, tables_dir: str, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every series at every observed minute, scored, with alarms from the adaptive threshold."""
    return detect.score_grid(observed_series(kept_requests(spark, tables_dir)).blocks(), cfg)


def deviation_scores(spark: SparkSession, tables_dir: str, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each scored point's deviation score and its three gates."""
    grid = observed_series(kept_requests(spark, tables_dir)).blocks(cfg.baseline_first_offset + 1)
    if isinstance(grid, SeriesBlocks):
        return detect.deviation_scores(grid, cfg)
    return detect.deviation_rows(detect.with_statistics(grid, cfg), cfg)


def adaptive_alarms(spark: SparkSession, tables_dir: str, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Alarms of every scored point, with the threshold each was compared against."""
    grid = observed_series(kept_requests(spark, tables_dir)).blocks(cfg.baseline_first_offset + 1)
    return detect.thresholds_and_alarms(grid, cfg)


def alarm_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which series had abnormal traffic, and when: one row per alarm minute."""
    return alarms.alarm_events(score_all_series(spark, tables_dir))


def alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive alarm minutes per series, with length, peak score and direction."""
    return alarms.alarm_episodes(score_all_series(spark, tables_dir))


def alarmed_series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every series: whether it alarmed, how often, and the first and last alarm."""
    prepared = observed_series(kept_requests(spark, tables_dir))
    alarmed = alarms.series_summary(detect.score_busy(prepared.busy_grid()).filter("alarm"))
    keys = prepared.counts.select("series_key").distinct()
    return keys.join(alarmed, "series_key", "left").na.fill({"has_alarm": False, "alarms": 0})


def top_alarming_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten series with most alarm minutes."""
    grid = observed_series(kept_requests(spark, tables_dir)).busy_grid()
    return alarms.top_alarming(alarms.series_summary(detect.score_busy(grid).filter("alarm")))


def detect_focused_series(spark: SparkSession, tables_dir: str, text: str = "checkout") -> DataFrame:
    """The detector run on the series whose key contains ``text``; the axis is theirs alone."""
    focused = kept_requests(spark, tables_dir).filter(F.col("series_key").contains(text))
    return detect.score_grid(observed_series(focused).blocks())


def score_calendar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector on a calendar-minute axis, where silent minutes count as zero traffic."""
    return detect.score_grid(calendar_series(kept_requests(spark, tables_dir)).blocks())


def score_five_minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector on five-minute buckets; windows still count axis positions."""
    requests = kept_requests(spark, tables_dir)
    prepared = observed_series(requests, bucket=series.five_minute_bucket(F.col("bucket")))
    return detect.score_grid(prepared.blocks())


def alarm_sensitivity_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm counts per series under each pair of stability and volume gate settings.

    The window statistics do not depend on the gates, so they are computed once, and each
    series is folded once per setting in a single pandas group. Only series that can pass
    the loosest volume gate take part.
    """
    grid = observed_series(kept_requests(spark, tables_dir)).grid()
    loosest = DetectorSettings(min_baseline_mean=min(SWEEP_MIN_BASELINE_MEAN))
    stats = detect.with_statistics(grid.filter(detect.can_alarm(loosest)))
    pairs = [(sd, mean) for sd in SWEEP_MAX_RELATIVE_SD for mean in SWEEP_MIN_BASELINE_MEAN]
    return detect.sweep_alarm_counts(stats, pairs)


def detector_blind_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When busy series could not alarm whatever happened, and why."""
    return detect.blind_spots(observed_series(kept_requests(spark, tables_dir)).grid())


def detect_latency_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series' median response time per minute, scored, with alarms where it changed abnormally."""
    return latency.score_durations(latency.minute_medians(kept_requests(spark, tables_dir)))


def pack_series_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per series with all its scored points in time order."""
    grid = observed_series(kept_requests(spark, tables_dir)).blocks()
    return alarms.pack_series(detect.score_series(grid) if isinstance(grid, SeriesBlocks) else detect.score_grid(grid))


def unpack_series_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed series rows unpacked back to one row per series and minute."""
    return alarms.unpack_series(pack_series_points(spark, tables_dir))


def alarmed_points(lines: DataFrame, on_error: str = "drop", cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Point records of every series in ``lines`` that alarmed at least once, all of its rows.

    Series with fewer requests than the volume gate needs can never alarm, so only the
    others are scored at all. With ``on_error='drop'``, malformed lines are written to a fresh
    quarantine folder.
    """
    if on_error == "drop":
        lines = lines.select([c for c in ("line_id", "line", "server", "file_name") if c in lines.columns])
        counts, bad = count_and_set_aside(lines)
        bad.write.parquet(fresh_folder(lines.sparkSession, "quarantine-lines"))
        prepared = axis_of(counts)
    else:
        prepared = observed_series(parse.parse_logs(lines, on_error=on_error))
    return pts.to_points(alarms.alarmed_series(detect.score_busy(prepared.busy_grid(cfg), cfg)))


def detect_endpoint_anomalies(
    spark: SparkSession, tables_dir: str, on_error: str = "drop", cfg: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The whole job: access lines to JSON point records of every series that alarmed.

    Points are written as JSON lines to a fresh folder, each series' points in bucket
    order, and returned as read back. ``on_error='fail'`` stops the job at the first line
    that breaks the grammar or carries a bad field; ``'drop'`` sets such lines aside in a
    quarantine folder and goes on.
    """
    return _write_points(alarmed_points(tables.access_lines(spark, tables_dir), on_error, cfg))


def detect_in_log_files(
    spark: SparkSession, path: str, on_error: str = "drop", cfg: DetectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """``detect_endpoint_anomalies`` for plain access-log text: a file, a folder or a glob."""
    return _write_points(alarmed_points(tables.read_log_files(spark, path), on_error, cfg))


def _write_points(points: DataFrame) -> DataFrame:
    out = fresh_folder(points.sparkSession, "alarm-points")
    writers.write_points_json(points, out)
    return writers.read_points_json(points.sparkSession, out)


def send_alarm_points(
    spark: SparkSession, tables_dir: str, connect=None, received: str | None = None
) -> DataFrame:
    """Deliver the alarmed series' points as JSON lines, one connection per partition.

    ``connect`` is a factory run on executors, and ``received`` the folder of text files where
    its receiver keeps the lines; by default lines land as files in a fresh shared folder. Delivery is at least once, so the received lines are decoded and copies
    removed by (series, bucket).
    """
    if connect is not None and received is None:
        raise ValueError("name the folder where the receiver of your connection keeps the lines")
    points = alarmed_points(tables.access_lines(spark, tables_dir))
    lines = points.select(F.to_json(F.struct(*points.columns)).alias("line"))
    received = received or qualified(spark, fresh_folder(spark, "received-points"))
    writers.send_lines(lines, "line", connect or writers.folder_receiver(received))
    return writers.read_points_json(spark, received).dropDuplicates(["endpointResponseCode", "bucket"])


def alarm_metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine metric points for each point of every alarmed series, as the relay emits them."""
    points = detect_endpoint_anomalies(spark, tables_dir)
    return pts.to_metrics(points, "endpointResponseCode").select(
        "series_key", "metric", "path", "value", "unix_timestamp"
    )


def bucket_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A text report, one line per observed minute: ``(bucket,key::n;key::n;...)``.

    Keys are listed in code-point order. The lines are written to a fresh folder and
    returned as read back, each with its bucket.
    """
    counts = series.count_requests(kept_requests(spark, tables_dir))
    entries = F.array_sort(F.collect_list(F.struct("series_key", "n")))
    text = F.concat(
        F.lit("("),
        F.col("bucket"),
        F.lit(","),
        F.array_join(F.transform("_e", lambda e: F.concat(e["series_key"], F.lit("::"), e["n"].cast("string"), F.lit(";"))), ""),
        F.lit(")"),
    )
    report = counts.groupBy("bucket").agg(entries.alias("_e")).select(text.alias("report_line"))
    out = fresh_folder(spark, "bucket-report")
    writers.write_lines(report, "report_line", out)
    back = spark.read.text(out).withColumnRenamed("value", "report_line")
    return back.select(F.substring_index(F.substring("report_line", 2, 1 << 30), ",", 1).alias("bucket"), "report_line")


def store_requests_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept requests written as a table partitioned by day, returned as read back."""
    out = fresh_folder(spark, "requests-by-day")
    requests = kept_requests(spark, tables_dir).withColumn("day", F.to_date("ts"))
    writers.write_partitioned(requests, out, "day")
    back = spark.read.parquet(out)
    return back.select(*parse.REQUEST_COLUMNS, "day")
