"""Continuous jobs on Structured Streaming.

Every job reads its source with an explicit schema, keeps its progress in a checkpoint
folder, and writes through sinks that survive a restart without losing or doubling rows:
file sinks commit each micro-batch in their own log, and merges into keyed tables are
idempotent per batch id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions import points as pts
from logpulse.operators import feed, quotes
from logpulse.plans.feed import metric_lines
from logpulse.plans.prepared import count_and_set_aside
from logpulse.sinks.keyed_table import KeyedCountTable

ACCESS_LINES_SCHEMA = "line_id bigint, server string, file_name string, received_at timestamp, line string"
POINT_FEED_SCHEMA = "feed_id bigint, received_at timestamp, sender string, payload string"
QUOTE_RECORDS_SCHEMA = "record_id bigint, file_name string, record string"


@dataclass(frozen=True)
class Pace:
    """How a stream takes its input.

    By default it stops when it has caught up. With ``every``, such as ``"30 seconds"``, it
    keeps running and looks for new files at that interval. ``max_files`` bounds a batch, so a
    backlog is worked off in several.
    """

    every: str | None = None
    max_files: int = 1000

    @property
    def trigger(self) -> dict[str, object]:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


CATCH_UP = Pace()


def table_stream(spark: SparkSession, path: str, schema: str, pace: Pace) -> DataFrame:
    """A Parquet stream over a landing folder, or over a single Parquet file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", pace.max_files)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A single file: name it through a one-choice glob so that its folder is the base path.
        folder, name = path.rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def _point_source(spark: SparkSession, path: str, pace: Pace, text: bool) -> DataFrame:
    """Point records from Parquet, or with ``text`` from files of JSON lines.

    A line has no feed id; its file is its sender, and that file's time its arrival.
    """
    if not text:
        return table_stream(spark, path, POINT_FEED_SCHEMA, pace)
    lines = spark.readStream.option("maxFilesPerTrigger", pace.max_files).text(path)
    return lines.select(
        F.lit(None).cast("bigint").alias("feed_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_path").alias("sender"),
        F.col("value").alias("payload"),
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def count_minutes_continuously(
    spark: SparkSession, source: str, table_root: str, quarantine: str, checkpoint: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Count kept requests per series and minute as access lines land.

    Every micro-batch is parsed and counted, and its counts are merged into the keyed
    table under ``table_root``; a late line adds to its own bucket however late it lands.
    Malformed lines are written to ``quarantine`` (one folder per batch, rewritten if the
    batch is replayed) and the stream goes on.
    """
    table = KeyedCountTable(spark, table_root)

    def merge_batch(lines: DataFrame, batch_id: int) -> None:
        counts, bad = count_and_set_aside(lines)
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        # The stream's own id: a new stream at an old checkpoint's path numbers its batches anew.
        stream_id = spark.read.text(f"{checkpoint}/metadata").first()[0]
        table.merge(batch_id, counts, source=stream_id)

    stream = table_stream(spark, source, ACCESS_LINES_SCHEMA, pace)
    return (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**pace.trigger)
        .start()
    )


def relay_metrics_continuously(
    spark: SparkSession,
    source: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    pace: Pace = CATCH_UP,
    text: bool = False,
) -> list[StreamingQuery]:
    """Decode arriving point records and append their metric lines to ``out``.

    Invalid payloads, and records whose key no line can carry, go to ``quarantine``; both are file sinks, which commit each
    micro-batch exactly once. ``text`` says that the records arrive as files of JSON lines.
    """
    stream = _point_source(spark, source, pace, text)
    decoded = feed.decode_points(stream)
    camel = decoded.select(
        "series_key",
        "bucket",
        *[F.col(c).alias(camel) for c, camel in pts.CAMEL_NAMES.items()],
        "alarm",
        F.col("unix_timestamp").alias("unixTimestamp"),
    )
    lines = metric_lines(pts.to_metrics(camel, "series_key")).withColumnRenamed("line", "value")
    good = (
        lines.writeStream.format("text")
        .option("path", out)
        .option("checkpointLocation", f"{checkpoint}/lines")
        .trigger(**pace.trigger)
        .start()
    )
    bad = (
        feed.bad_records(stream, as_text=True)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**pace.trigger)
        .start()
    )
    return [good, bad]


def store_documents_continuously(
    spark: SparkSession,
    source: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    pace: Pace = CATCH_UP,
    text: bool = False,
) -> list[StreamingQuery]:
    """Append arriving point records (``text``: JSON lines) as typed documents partitioned by day."""
    stream = _point_source(spark, source, pace, text)
    docs = feed.to_documents(feed.decode_points(stream))
    good = (
        docs.writeStream.format("parquet")
        .partitionBy("day")
        .option("path", out)
        .option("checkpointLocation", f"{checkpoint}/documents")
        .trigger(**pace.trigger)
        .start()
    )
    bad = (
        feed.bad_records(stream)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**pace.trigger)
        .start()
    )
    return [good, bad]


def load_quotes_continuously(
    spark: SparkSession, source: str, out: str, quarantine: str, checkpoint: str, pace: Pace = CATCH_UP
) -> list[StreamingQuery]:
    """Check and type arriving quote records; append them by trading day, rejects apart."""
    stream = table_stream(spark, source, QUOTE_RECORDS_SCHEMA, pace)
    good = (
        quotes.typed_quotes(stream)
        .writeStream.format("parquet")
        .partitionBy("trade_day")
        .option("path", out)
        .option("checkpointLocation", f"{checkpoint}/quotes")
        .trigger(**pace.trigger)
        .start()
    )
    bad = (
        quotes.rejected_quotes(stream)
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .trigger(**pace.trigger)
        .start()
    )
    return [good, bad]


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait until ``availableNow`` queries have consumed everything, and surface failures."""
    for q in queries if isinstance(queries, list) else [queries]:
        _run(q)
