"""Alarms while the log is still arriving: each minute is scored once, soon after it ends.

A minute closes when a line arrives that was received ``wait_minutes`` after its end. It is then scored
from the requests that came in time, and never again; later requests are set aside. What the
detector must remember of closed minutes is little: the counts of the last baseline, and each
series' last scores that raised no alarm. A batch therefore reads and scores new minutes only,
however long the job has been running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions.grammar import BUCKET_FORMAT
from logpulse.operators import detect, parse
from logpulse.operators.blocks import SeriesBlocks
from logpulse.plans.prepared import axis_of, count_keys
from logpulse.session import materialize
from logpulse.settings import DEFAULT_SETTINGS, DetectorSettings
from logpulse.sinks.keyed_table import KeyedCountTable
from logpulse.sinks.run_log import RunLog
from logpulse.streaming import jobs

ALARM_SCHEMA = (
    "series_key string, bucket_utc string, value double, score double, current_mean double, historical_mean double"
)
HISTORY_SCHEMA = "series_key string, bucket string, position bigint, _score double"
#: The oldest minute still needed and its position, the last minute scored, and the run that wrote the scores.
PROGRESS_SCHEMA = "first_bucket string, first_position bigint, last_bucket string, history_run bigint"


class LiveDetector:
    """The detector's memory under ``root``, and what it found.

    Batches must arrive in the order in which their lines were received. A batch that is handed over again
    after a stop changes nothing if it was finished, and is done anew if not.
    """

    def __init__(self, spark: SparkSession, root: str, wait_minutes: int = 5, cfg: DetectorSettings = DEFAULT_SETTINGS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.wait_minutes = wait_minutes
        self.cfg = cfg
        self.counts = KeyedCountTable(spark, f"{self.root}/counts")
        self.runs = RunLog(spark, f"{self.root}/runs")

    def alarms(self) -> DataFrame:
        """All alarms raised so far."""
        return self.runs.read("alarms", self.runs.finished(), ALARM_SCHEMA)

    def take(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of access lines and score the minutes that it closes.

        Late, malformed and untimed lines are written to ``aside``, one folder per batch.
        """
        run = 2 * batch_id  # the odd numbers are for close()
        finished = self.runs.finished()
        if run in finished:
            return
        progress = self._progress(finished)
        keyed = parse.timely_keys_or_lines_aside(lines, self.wait_minutes, progress["last_bucket"])
        counts, aside = count_keys(keyed)
        aside.write.mode("overwrite").parquet(f"{self.root}/aside/batch={batch_id}")
        self.counts.merge(batch_id, counts)
        closed = F.timestamp_add("MINUTE", F.lit(-1 - self.wait_minutes), F.max("received_at"))
        self._score(run, progress, lines.agg(F.date_format(closed, BUCKET_FORMAT)).first()[0] or "")

    def close(self) -> None:
        """Score the minutes that still wait for requests, once no more lines will arrive."""
        finished = self.runs.finished()
        if finished and finished[-1] % 2 == 0:
            self._score(finished[-1] + 1, self._progress(finished), "~")

    def _progress(self, finished: list[int]) -> dict:
        if not finished:
            return {"first_bucket": "", "first_position": 0, "last_bucket": "", "history_run": None}
        return self.runs.read("progress", finished[-1:], PROGRESS_SCHEMA).first().asDict()

    def _score(self, run: int, progress: dict, closed_to: str) -> None:
        """Score the minutes after ``last_bucket`` up to ``closed_to`` and enter the run as finished."""
        last = progress["last_bucket"]
        alarms = self.spark.createDataFrame([], ALARM_SCHEMA)
        held = self.counts.current(progress["first_bucket"][:8])
        held = held.filter(F.col("bucket").between(progress["first_bucket"], closed_to))
        if closed_to > last and not held.filter(F.col("bucket") > last).isEmpty():
            recent = axis_of(held)
            alarms, history = self._judge(recent.blocks(), progress)
            self.runs.write(run, "history", history)
            tail = recent.axis.orderBy(F.desc("position")).limit(self.cfg.baseline_first_offset).agg(
                F.min("bucket"), F.min("position"), F.max("bucket")
            )
            first_bucket, position, last_bucket = tail.first()
            progress = {
                "first_bucket": first_bucket,
                "first_position": progress["first_position"] + position,
                "last_bucket": last_bucket,
                "history_run": run,
            }
        self.runs.write(run, "alarms", alarms)
        self.runs.write(run, "progress", self.spark.createDataFrame([tuple(progress.values())], PROGRESS_SCHEMA))
        self.runs.finish(run)

    def _judge(self, grid: DataFrame | SeriesBlocks, progress: dict) -> tuple[DataFrame, DataFrame]:
        """The new minutes' alarms, and each series' last scores that raised none.

        ``grid`` starts with the minutes that the first new one's baseline needs. A series without requests
        since then has no score. Earlier scores enter the threshold fold as rows that can't alarm,
        and only series with a row that can are folded.
        """
        stats = detect.live_statistics(grid, self.cfg, progress["first_position"])
        stats = stats.filter(F.col("bucket") > progress["last_bucket"])
        earlier = [] if progress["history_run"] is None else [progress["history_run"]]
        history = self.runs.read("history", earlier, HISTORY_SCHEMA).withColumn("live", F.lit(True))
        rows = stats.unionByName(history, allowMissingColumns=True)
        gate = F.coalesce(F.col("training_over") & F.col("stable") & F.col("busy"), F.lit(False))
        rows = materialize(rows.withColumn("_fold", F.max(gate).over(Window.partitionBy("series_key"))))
        folded = materialize(detect.with_alarms(rows.filter("_fold"), self.cfg))
        alarms = folded.filter("_alarm").select(
            "series_key",
            F.col("bucket").alias("bucket_utc"),
            F.col("n").cast("double").alias("value"),
            F.col("_score").alias("score"),
            F.col("_cm").alias("current_mean"),
            F.col("_hm").alias("historical_mean"),
        )
        columns = ["series_key", "bucket", "position", "_score"]
        accepted = folded.filter("not _alarm").select(*columns).unionByName(rows.filter("not _fold").select(*columns))
        newest = F.row_number().over(Window.partitionBy("series_key").orderBy(F.desc("position")))
        return alarms, accepted.withColumn("_newest", newest).filter(F.col("_newest") <= self.cfg.score_memory).drop("_newest")


def watch_continuously(detector: LiveDetector, source: str, pace: jobs.Pace = jobs.CATCH_UP) -> StreamingQuery:
    """Hand access lines to ``detector`` as they land in ``source``.

    The stream's checkpoint numbers the detector's batches, so it is kept with its memory.
    """
    stream = jobs.table_stream(detector.spark, source, jobs.ACCESS_LINES_SCHEMA, pace)
    return (
        stream.writeStream.foreachBatch(detector.take)
        .option("checkpointLocation", f"{detector.root}/checkpoint")
        .trigger(**pace.trigger)
        .start()
    )
