"""Incremental and continuous jobs over the stored tables.

Each job runs its stream until it has caught up with the table, then starts it again from
its checkpoint (a restart must neither lose nor repeat rows), and returns what the sink
holds, read back.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.operators import detect, parse, series
from logpulse.operators.blocks import gather
from logpulse.plans.feed import parse_metric_lines
from logpulse.session import fresh_folder, materialize, use_utc
from logpulse.settings import DEFAULT_SETTINGS, DetectorSettings
from logpulse.sinks.keyed_table import DailyTable, KeyedCountTable
from logpulse.sinks.run_log import RunLog
from logpulse.sources import tables
from logpulse.streaming import jobs, live


#: Arrival hours that a job takes in one step when it has several to catch up with.
HOURS_AT_ONCE = 24


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _arrival_hours(lines: DataFrame) -> list[int]:
    """The UTC hours in which any line arrived, in order, counted from the epoch."""
    hour = F.floor(F.unix_timestamp("received_at") / 3600).alias("hour")
    return [r["hour"] for r in lines.where("received_at is not null").select(hour).distinct().orderBy("hour").collect()]


def _in_steps(hours: list[int]) -> list[list[int]]:
    """``hours`` in order, up to a day of them at once.

    A backlog is thus read and stored by day, as its table is, and a job that stops loses one step at most.
    """
    return [hours[i : i + HOURS_AT_ONCE] for i in range(0, len(hours), HOURS_AT_ONCE)]


def _lines_of(lines: DataFrame, hours: list[int]) -> DataFrame:
    """The lines that arrived from the first to the last of ``hours``."""
    # A range on the stored column, so the scan skips row groups of other hours.
    start, end = (F.timestamp_seconds(F.lit(h * 3600)) for h in (hours[0], hours[-1] + 1))
    return lines.filter((F.col("received_at") >= start) & (F.col("received_at") < end))


def _count_hours(lines: DataFrame, hours: list[int]) -> DataFrame:
    """Kept requests of some arrival hours per series and minute."""
    return series.count_requests(parse.parse_logs(_lines_of(lines, hours), on_error="drop"))


def merge_minute_counts(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, complete: bool = False
) -> DataFrame:
    """Merge access lines into the per-minute count table by arrival hour.

    Batches are the UTC hours of ``received_at``, numbered from the epoch and merged in order, up to a
    day of them together. Their kept requests are counted and merged by (series_key, bucket). With the
    ``table_path`` of an earlier run, the job resumes at the first hour not yet merged; by
    default it starts a fresh table over finished input. The last batch is handed over again to
    show that a replay changes nothing.

    More lines of the newest hour may still arrive. With a ``table_path`` it is therefore
    counted in the result, but merged into the table only once a later hour has arrived or the
    caller says that the input is ``complete``.
    """
    lines = tables.access_lines(spark, tables_dir)
    hours = _arrival_hours(lines)
    table = KeyedCountTable(spark, table_path or fresh_folder(spark, "minute-counts"))
    merged = set(table.merged_batches())

    unfinished = [] if complete or table_path is None else [h for h in hours[-1:] if h not in merged]
    finished = hours[: len(hours) - len(unfinished)]
    for step in [*_in_steps([h for h in finished if h not in merged]), finished[-1:]]:
        if step:
            table.merge(step[-1], _count_hours(lines, step), with_batches=step[:-1])
    result = table.current()
    for number in unfinished:
        both = result.unionByName(_count_hours(lines, [number]))
        result = both.groupBy("series_key", "bucket").agg(F.sum("n").cast("bigint").alias("n"))
    return result


HOURLY_COUNT_SCHEMA = "series_key string, bucket string, arrival_hour bigint, n bigint"
ALARM_SCHEMA = "run bigint, series_key string, bucket string"
CHANGES_SCHEMA = "arrival_hour timestamp, series_key string, bucket string, change string"


def hourly_alarm_changes(
    spark: SparkSession, tables_dir: str, root: str | None = None, complete: bool = False
) -> DataFrame:
    """Run detection after every hour of arrivals, and list the alarms that each run raises or withdraws.

    Late lines change old counts and may insert minutes into the axis, so an alarm can turn out to be
    none, or appear long after its minute. Under ``root`` lie the minute counts by arrival hour, the alarms
    after each run and the changes it made. Runs that are due together are done in steps of up to a day. A run
    is finished when the ledger of runs lists it; with the ``root`` of an earlier call, the job goes on at the
    first hour that isn't, and finished hours aren't touched. With a ``root``, the newest hour waits until a
    later one has arrived or the caller says that the input is ``complete``.
    """
    lines = tables.access_lines(spark, tables_dir)
    hours = _arrival_hours(lines)
    if root is not None and not complete:
        hours = hours[:-1]
    root = root or fresh_folder(spark, "alarm-runs")
    counts = DailyTable(spark, f"{root}/hourly-counts", HOURLY_COUNT_SCHEMA, lambda rows: rows)
    counted = set(counts.merged_batches())
    for step in _in_steps([hour for hour in hours if hour not in counted]):
        requests = parse.parse_logs(_lines_of(lines, step), keep=["received_at"])
        arrived = requests.withColumn("arrival_hour", F.floor(F.unix_timestamp("received_at") / 3600))
        added = materialize(arrived.groupBy("series_key", "bucket", "arrival_hour").agg(F.count(F.lit(1)).alias("n")))
        counts.merge(step[-1], added, F.substring("bucket", 1, 8), with_batches=step[:-1])

    runs = RunLog(spark, f"{root}/runs")
    finished = runs.finished()
    for step in _in_steps([hour for hour in hours if hour not in finished]):
        before, steps = finished[-1:], runs.steps()[-1:]
        runs.write(step[-1], "alarms", _alarms_after(counts.current(), step))
        alarms = runs.read("alarms", [*steps, step[-1]], ALARM_SCHEMA).fillna({"run": before[0] if before else 0})
        following = spark.createDataFrame(list(zip([*before, *step], step[not before :])), "run bigint, next bigint")
        now = alarms.filter(F.col("run").isin(step)).withColumn("now", F.lit(True))
        earlier = alarms.join(F.broadcast(following), "run").select(
            F.col("next").alias("run"), "series_key", "bucket", F.lit(True).alias("earlier")
        )
        changed = now.join(earlier, ["run", "series_key", "bucket"], "full").where("now is null or earlier is null")
        runs.write(
            step[-1],
            "changes",
            changed.select(
                F.timestamp_seconds(F.col("run") * 3600).alias("arrival_hour"),
                "series_key",
                "bucket",
                F.when(F.col("now"), "raised").otherwise("withdrawn").alias("change"),
            ),
        )
        runs.finish(step[-1], with_runs=step[:-1])
        finished = [*finished, *step]
    return runs.read("changes", runs.steps(), CHANGES_SCHEMA)


def _alarms_after(counts: DataFrame, hours: list[int], cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The alarms that detection gives after each of ``hours``, over the ``counts`` that had arrived by then.

    Every run has an axis of its own, the minutes seen so far, so a series is scored once per run.
    """
    spark = counts.sparkSession
    runs = F.broadcast(spark.createDataFrame([(hour,) for hour in hours], "run bigint"))
    seen_from = counts.groupBy("bucket").agg(F.min("arrival_hour").alias("arrival_hour"))
    place = (F.row_number().over(Window.partitionBy("run").orderBy("bucket")) - 1).cast("bigint")
    axis = seen_from.join(runs, F.col("arrival_hour") <= F.col("run")).select("run", "bucket", place.alias("position"))
    axis = materialize(axis)
    length = (axis.agg(F.max("position")).first()[0] or 0) + 1
    if length <= cfg.training_end + 1:  # no minute is past the training period
        return spark.createDataFrame([], ALARM_SCHEMA)
    totals = counts.filter(F.col("arrival_hour") <= hours[-1]).groupBy("series_key").agg(F.sum("n").alias("series_total"))
    busy = materialize(totals.filter(detect.can_alarm(cfg)).select("series_key"))
    arrived = counts.join(busy, "series_key", "left_semi").join(runs, F.col("arrival_hour") <= F.col("run"))
    seen = arrived.groupBy("run", "series_key", "bucket").agg(F.sum("n").alias("n")).join(axis, ["run", "bucket"])
    of_run = F.concat_ws(":", "run", "series_key").alias("series_key")
    partitions = series.grid_partitions(spark, busy.count() * len(hours), length)
    # The buckets differ by run. A shorter axis than the longest ends in positions that have none.
    grid = gather(seen.select(of_run, "position", "n"), pa.nulls(length, pa.string()), partitions)
    alarms = detect.alarm_positions(grid, cfg).select(
        F.substring_index("series_key", ":", 1).cast("bigint").alias("run"),
        F.expr("substr(series_key, instr(series_key, ':') + 1)").alias("series_key"),
        "position",
    )
    return alarms.join(axis, ["run", "position"]).select("run", "series_key", "bucket")


STORED_REQUEST_SCHEMA = (
    "line_id bigint, ip string, port string, time_text string, method string, target string, endpoint string, "
    "protocol string, status int, content_size bigint, referrer string, user_agent string, duration bigint, ts timestamp, "
    "bucket string, series_key string, server string, file_name string, line_hash string, received_at timestamp, copies bigint"
)


def _one_per_request(requests: DataFrame) -> DataFrame:
    """Copies of a request as one row: the first to arrive, with the number of all."""
    same = ["server", "file_name", "line_hash"]
    first = F.min_by(F.struct(*[c for c in requests.columns if c != "copies"]), F.struct("received_at", "line_id"))
    return requests.groupBy(*same).agg(first.alias("first"), F.sum("copies").alias("copies")).select("first.*", "copies")


def load_requests_once(
    spark: SparkSession, tables_dir: str, root: str | None = None, complete: bool = False
) -> DataFrame:
    """Load arriving lines into a table of requests by day, each request once however often it is shipped.

    Two lines are copies if they are equal and come from the same file of the same server. A copy that
    arrives later, even by days, only raises ``copies``. The job takes the arrival hours in order, up to a day of
    them together; with the ``root`` of an earlier call it goes on at the first hour not yet loaded, and the newest hour waits until a later one
    has arrived or the input is ``complete``. Malformed lines go to a quarantine folder per hour.
    """
    lines = tables.access_lines(spark, tables_dir).withColumn("line_hash", F.sha2("line", 256))
    hours = _arrival_hours(lines)
    if root is not None and not complete:
        hours = hours[:-1]
    root = root or fresh_folder(spark, "requests-once")
    table = DailyTable(spark, f"{root}/requests", STORED_REQUEST_SCHEMA, _one_per_request)
    loaded = set(table.merged_batches())
    for step in _in_steps([hour for hour in hours if hour not in loaded]):
        keep = ["server", "file_name", "line_hash", "received_at"]
        parsed = materialize(parse.requests_or_bad_lines(_lines_of(lines, step), keep))
        bad = parsed.filter("bad is not null").select("bad.*").drop("line_hash")
        bad = bad.withColumn("hour", F.floor(F.unix_timestamp("received_at") / 3600))
        # Only the folders of this step's hours are replaced when it is repeated after a stop.
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(f"{root}/malformed")
        kept = parsed.filter("bad is null").drop("bad").withColumn("copies", F.lit(1).cast("bigint"))
        table.merge(step[-1], kept, F.date_format("ts", "yyyy-MM-dd"), with_batches=step[:-1])
    return table.current().select(*parse.REQUEST_COLUMNS, F.to_date("ts").alias("day"), "copies")


def stream_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count kept requests per series and minute continuously, then restart from the checkpoint."""
    use_utc(spark)
    root = fresh_folder(spark, "stream-minute-counts")
    args = (spark, _table_path(tables_dir, "access_lines"), f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint")
    jobs.run_to_end(jobs.count_minutes_continuously(*args))
    jobs.run_to_end(jobs.count_minutes_continuously(*args))
    return KeyedCountTable(spark, f"{root}/table").current()


def live_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms raised while lines arrive, each minute scored once, five minutes after it ends.

    The stream is restarted once; then the last minutes are closed, as the input is finished.
    """
    use_utc(spark)
    detector = live.LiveDetector(spark, fresh_folder(spark, "live-alarms"))
    for _ in range(2):
        jobs.run_to_end(live.watch_continuously(detector, _table_path(tables_dir, "access_lines")))
    detector.close()
    return detector.alarms()


def relay_points_to_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay as a stream: point records in, metric lines out; restarted once."""
    use_utc(spark)
    root = fresh_folder(spark, "relay")
    args = (spark, _table_path(tables_dir, "point_feed"), f"{root}/lines", f"{root}/quarantine", f"{root}/checkpoint")
    jobs.run_to_end(jobs.relay_metrics_continuously(*args))
    jobs.run_to_end(jobs.relay_metrics_continuously(*args))
    back = spark.read.text(f"{root}/lines").withColumnRenamed("value", "line")
    return parse_metric_lines(back).select("path", "value", "unix_timestamp")


def stream_point_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point records stored continuously as documents by day; restarted once."""
    use_utc(spark)
    root = fresh_folder(spark, "document-stream")
    args = (spark, _table_path(tables_dir, "point_feed"), f"{root}/documents", f"{root}/quarantine", f"{root}/checkpoint")
    jobs.run_to_end(jobs.store_documents_continuously(*args))
    jobs.run_to_end(jobs.store_documents_continuously(*args))
    return spark.read.parquet(f"{root}/documents")


def stream_quote_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote records loaded continuously by trading day; restarted once."""
    from logpulse.operators.quotes import QUOTE_COLUMNS

    use_utc(spark)
    root = fresh_folder(spark, "quote-stream")
    args = (spark, _table_path(tables_dir, "quote_records"), f"{root}/quotes", f"{root}/rejects", f"{root}/checkpoint")
    jobs.run_to_end(jobs.load_quotes_continuously(*args))
    jobs.run_to_end(jobs.load_quotes_continuously(*args))
    return spark.read.parquet(f"{root}/quotes").select(*QUOTE_COLUMNS)
