"""Stored tables kept by day, into which batches are merged.

A merge rewrites only the days its batch touches, into a folder of its own, and then adds one row
to a ledger: the batch, the source that numbered it, and the days it rewrote. A batch already in the
ledger is skipped, so replaying it changes nothing, while a new source, such as a stream with a new
checkpoint, starts its own numbering. A job that stops between the two writes rewrites the same
folder when it resumes. Readers take each day from the last merge that rewrote it, and open no
other day's files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.session import materialize

LEDGER_SCHEMA = "source string, batch bigint, version bigint, days array<string>"


class DailyTable:
    """Rows of ``schema`` by day.

    ``combine`` makes one set of rows from those that a day had and those that arrive. Without it,
    the arriving rows replace the days they touch.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, combine: Callable[[DataFrame], DataFrame] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.combine = combine

    def _ledger(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/ledger")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # no batch merged yet
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def _days(self) -> dict[str, int]:
        """For each day of the table, the version that holds it."""
        days = self._ledger().select(F.explode("days").alias("day"), "version").groupBy("day").agg(F.max("version"))
        return dict(days.collect())

    def _read(self, days: dict[str, int]) -> DataFrame:
        if not days:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/versions/version={version}/day={day}" for day, version in sorted(days.items())]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merged_batches(self, source: str = "") -> list[int]:
        """Batches of ``source`` already merged, in order."""
        merged = self._ledger().filter(F.col("source") == source).select("batch").orderBy("batch")
        return [row["batch"] for row in merged.collect()]

    def current(self, first_day: str = "", last_day: str = "~") -> DataFrame:
        """The table, or only its days from ``first_day`` to ``last_day``, written as when merged."""
        return self._read({day: version for day, version in self._days().items() if first_day <= day <= last_day})

    def merge(
        self, batch: int, rows: DataFrame, day: F.Column, source: str = "", with_batches: Sequence[int] = ()
    ) -> bool:
        """Merge ``rows``, each into its ``day`` (text), as ``batch``; False when that was merged before.

        Batches of one source must arrive in increasing order. ``rows`` are read twice. ``with_batches`` are
        earlier batches, none of them merged yet, whose rows are among ``rows``: they are entered together.
        """
        own = self._ledger().filter(F.col("source") == source)
        seen = own.agg(F.max("batch").alias("last"), F.coalesce(F.bool_or(F.col("batch") == batch), F.lit(False)).alias("merged"))
        last, merged = seen.first()
        if merged:
            return False
        batches = sorted({*with_batches, batch})
        if last is not None and batches[0] <= last:
            raise ValueError(f"batch {batches[0]} arrives after batch {last}")
        touched = [row["day"] for row in rows.select(day.alias("day")).distinct().collect()]
        version = (self._ledger().agg(F.max("version")).first()[0] or 0) + 1
        if self.combine:
            held = {d: v for d, v in self._days().items() if d in touched}
            rows = self.combine(self._read(held).unionByName(rows))
        rows.withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/versions/version={version}")
        entries = self.spark.createDataFrame([(source, b, version, touched) for b in batches], LEDGER_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")
        return True


class KeyedCountTable(DailyTable):
    """Counts by (series_key, bucket), to which each batch adds its own."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "series_key string, bucket string, n bigint", self._add_up)

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("series_key", "bucket").agg(F.sum("n").cast("bigint").alias("n"))

    def merge(self, batch: int, counts: DataFrame, source: str = "", with_batches: Sequence[int] = ()) -> bool:
        """Add ``counts(series_key, bucket, n)``; see :meth:`DailyTable.merge`."""
        counts = materialize(counts.select("series_key", "bucket", F.col("n").cast("bigint").alias("n")))
        return super().merge(batch, counts, F.substring("bucket", 1, 8), source, with_batches)
