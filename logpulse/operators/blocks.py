"""Series computed whole: zero-filled and scored in blocks of arrays, inside the tasks that hold them.

The zero-filled grid has a row for every series and axis position, far more than there are
counts. Sorting and buffering those rows for window functions costs many times what they hold,
so here only the counts are shuffled, by series key. Each task then lays a few series at a time
out as a matrix, a row per series, and computes all their columns.

Most series are silent most of the time, and while a series is silent its columns stay the same. So
a matrix leaves out the positions whose windows hold no request, and the last position before such a
gap stands for all of it. Neighbouring positions with the same columns leave the task as one row, which
Spark repeats for each of them afterwards: what a task computes grows with the requests of a series, not
with the length of the axis.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.session import ship_package

#: Cells of a matrix; a longer series is a matrix of its own.
BLOCK_CELLS = 1 << 17

#: From counts (series x positions) to the columns of a block by name; ``keep`` may mark the cells to return.
Compute = Callable[[np.ndarray], dict[str, np.ndarray]]


@dataclass
class SeriesBlocks:
    """Each series' counts at axis positions (``series_key, obs``), and the buckets of the axis."""

    counts: DataFrame
    buckets: pa.Array

    def map(self, compute: Compute, fields: str, reach: int) -> ComputedSeries:
        """``compute`` for every series.

        ``reach`` tells how far it looks: a cell may depend on the last ``reach`` counts, its own included,
        and on its position only below ``reach``. It may also depend on earlier cells that it keeps, but not
        keep cells, or change its columns, while the last ``reach`` counts are 0.
        """
        return ComputedSeries(self, compute, fields, reach)


@dataclass
class ComputedSeries:
    """The columns ``fields`` that ``compute`` gives for every series and axis position."""

    blocks: SeriesBlocks
    compute: Compute
    fields: str
    reach: int

    def rows(self) -> DataFrame:
        """One row per series and position: ``series_key, bucket, position`` and the fields."""
        spark, buckets = self.blocks.counts.sparkSession, self.blocks.buckets
        names = self._names()
        rows = self.runs().select("series_key", F.explode(F.sequence("first", "last")).alias("position"), *names)
        axis = F.broadcast(axis_rows(spark, buckets))
        return rows.join(axis, "position").select("series_key", "bucket", "position", *names)

    def runs(self) -> DataFrame:
        """The same rows, but one for each run of positions, ``first`` to ``last``, with equal fields."""
        return self._run(_as_runs, f"series_key string, first bigint, last bigint, {self.fields}")

    def packed(self) -> DataFrame:
        """One row per series, with an array ``points`` of ``bucket`` and the fields in axis order."""
        fields = ", ".join(":".join(field.split()) for field in self.fields.split(","))
        buckets = self.blocks.counts.sparkSession.sparkContext.broadcast(self.blocks.buckets)
        shape = partial(_as_points, buckets)
        return self._run(shape, f"series_key string, points array<struct<bucket:string, {fields}>>")

    def _names(self) -> list[str]:
        return [field.split()[0] for field in self.fields.split(",")]

    def _run(self, shape: Callable, schema: str) -> DataFrame:
        ship_package(self.blocks.counts.sparkSession)
        length, reach, compute, names = len(self.blocks.buckets), self.reach, self.compute, self._names()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys, obs in _of_like_size(batch, length, reach):
                    cells, counts = lay_out(obs, length, reach)
                    yield from shape(keys, cells, compute(counts), names)

        return self.blocks.counts.mapInArrow(run, schema)


def axis_rows(spark: SparkSession, buckets: pa.Array) -> DataFrame:
    """The axis as a table of ``position`` and ``bucket``."""
    return spark.createDataFrame(pa.table({"position": pa.array(np.arange(len(buckets))), "bucket": buckets}))


def gather(counts_at: DataFrame, buckets: pa.Array, partitions: int) -> SeriesBlocks:
    """The blocks of ``counts_at(series_key, position, n)``, spread over ``partitions`` by series key."""
    obs = F.collect_list(F.struct("position", "n")).alias("obs")
    return SeriesBlocks(counts_at.repartition(partitions, "series_key").groupBy("series_key").agg(obs), buckets)


@dataclass
class Cells:
    """Where the cells of a matrix lie: its ``row`` and ``column``, and the positions ``first`` to ``last`` it stands for."""

    row: np.ndarray
    column: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def of(self, values: np.ndarray) -> np.ndarray:
        return values[self.row, self.column]


def _of_like_size(batch: pa.RecordBatch, length: int, reach: int) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """The series of ``batch`` in groups that fill a matrix, the longest first."""
    counts = batch.column(1).value_lengths().to_numpy(zero_copy_only=False).astype("int64")
    cells = np.minimum((counts + 1) * (reach + 1), length)
    order, start = np.argsort(-cells, kind="stable"), 0
    while start < len(order):
        some = pa.array(order[start : start + max(1, BLOCK_CELLS // int(cells[order[start]]))])
        yield batch.column(0).take(some), batch.column(1).take(some)
        start += len(some)


def lay_out(obs: pa.ListArray, length: int, reach: int) -> tuple[Cells, np.ndarray]:
    """The counts of some series as a matrix without the positions that need no computing.

    Every count, and the start of the axis, is followed by up to ``reach`` positions. The last one sees
    zeros only, and stands for all positions up to the next count.
    """
    entries = obs.flatten()
    row = np.repeat(np.arange(len(obs)), obs.value_lengths().to_numpy(zero_copy_only=False))
    place = row * length + entries.field(0).to_numpy()
    start = np.union1d(np.arange(len(obs)) * length, place)
    until_next = np.diff(start, append=len(obs) * length)
    held = np.minimum(until_next, reach + 1)
    end = np.cumsum(held)
    first = np.repeat(start - end + held, held) + np.arange(end[-1])
    last = first.copy()
    last[end - 1] += until_next - held
    row_of, position = np.divmod(first, length)
    column = np.arange(len(first)) - np.searchsorted(row_of, np.arange(len(obs)))[row_of]
    counts = np.zeros((len(obs), int(column.max()) + 1), dtype="int64")
    at = (end - held)[np.searchsorted(start, place)]
    counts[row, column[at]] = entries.field(1).to_numpy()
    return Cells(row_of, column, position, last - row_of * length), counts


def _column(values: np.ndarray) -> pa.Array:
    """A masked value is null; NaN stays NaN."""
    if isinstance(values, np.ma.MaskedArray):
        return pa.array(values.data, mask=np.ma.getmaskarray(values))
    return pa.array(values)


def _bits(values: np.ndarray) -> np.ndarray:
    """The bits of ``values`` as integers, under which NaN equals itself."""
    return np.ma.getdata(values).view(f"i{values.itemsize}")


def _as_runs(keys: pa.Array, cells: Cells, columns: dict[str, np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    """A row for each run of positions at which a series has the same columns."""
    if "keep" in columns:
        kept = cells.of(columns["keep"])
        cells = Cells(cells.row[kept], cells.column[kept], cells.first[kept], cells.last[kept])
    values = [cells.of(columns[name]) for name in names]
    starts = np.ones(len(cells.row), dtype=bool)
    starts[1:] = (np.diff(cells.row) != 0) | (cells.first[1:] != cells.last[:-1] + 1)
    for compared in (*map(_bits, values), *(np.ma.getmaskarray(v) for v in values if isinstance(v, np.ma.MaskedArray))):
        starts[1:] |= compared[1:] != compared[:-1]
    row, first, last = cells.row[starts], cells.first[starts], cells.last[np.roll(starts, -1)]
    arrays = [keys.take(pa.array(row)), pa.array(first), pa.array(last), *(_column(v[starts]) for v in values)]
    yield pa.RecordBatch.from_arrays(arrays, names=["series_key", "first", "last", *names])


def _as_points(
    buckets: Broadcast, keys: pa.Array, cells: Cells, columns: dict[str, np.ndarray], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """A row for each series, a few at a time, as their points are as many as the axis is long."""
    axis, ends = buckets.value, np.searchsorted(cells.row, np.arange(len(keys) + 1))
    at_once = max(1, BLOCK_CELLS // len(axis))
    for start in range(0, len(keys), at_once):
        some = keys.slice(start, at_once)
        at = slice(ends[start], ends[start + len(some)])
        times = cells.last[at] - cells.first[at] + 1
        held = Cells(*(np.repeat(part[at], times) for part in (cells.row, cells.column, cells.first, cells.last)))
        values = [pa.concat_arrays([axis] * len(some)), *(_column(held.of(columns[name])) for name in names)]
        points = pa.StructArray.from_arrays(values, names=["bucket", *names])
        offsets = pa.array(np.arange(len(some) + 1) * len(axis), type=pa.int32())
        yield pa.RecordBatch.from_arrays([some, pa.ListArray.from_arrays(offsets, points)], names=["series_key", "points"])


def frame_sums(counts: np.ndarray, size: int, lag: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the ``size`` positions that end ``lag`` back: how many there are, their sum and sum of squares.

    The sums are exact. 64-bit differences of running totals are, as long as the results fit; for
    counts too large for that, Python's integers take over.
    """
    if counts.size and int(counts.max()) * size >= 3_000_000_000:
        counts = counts.astype(object)
    length = counts.shape[1]
    held = np.clip(np.arange(length) - lag + 1, 0, size)
    sums = []
    for values in (counts, counts * counts):
        total = np.cumsum(values, axis=1)
        frame = np.zeros_like(total)
        frame[:, lag:] = total[:, : max(0, length - lag)]
        frame[:, lag + size :] -= total[:, : max(0, length - lag - size)]
        sums.append(frame)
    return held, *sums


def mean_sd(held: np.ndarray, total: np.ndarray, squares: np.ndarray) -> tuple[np.ma.MaskedArray, np.ma.MaskedArray]:
    """Mean (null for no value) and sample standard deviation (null below two) from exact sums."""
    mean = total.astype("float64") / np.maximum(held, 1)
    spread = (held * squares - total * total).astype("float64")
    sd = np.sqrt(spread / np.maximum(held * (held - 1), 1))
    few = [np.broadcast_to(held < least, mean.shape) for least in (1, 2)]
    return np.ma.array(mean, mask=few[0]), np.ma.array(sd, mask=few[1])


def sliding_max(values: np.ndarray, size: int, lowest: float) -> np.ndarray:
    """Largest of the last ``size`` values along the last axis, none of which is below ``lowest``."""
    length = values.shape[-1]
    before = np.full((*values.shape[:-1], size - 1), lowest, dtype=values.dtype)
    best, width = np.concatenate([before, values], axis=-1), 1
    while width * 2 <= size:  # best[i] is the largest of ``width`` values from i on
        best = np.maximum(best[..., :-width], best[..., width:])
        width *= 2
    return np.maximum(best[..., :length], best[..., size - width : size - width + length])
