"""Rolling statistics over each series, counted in axis positions (ROWS frames).

Means and standard deviations are computed from exact integer window sums (count, sum
and sum of squares), so they do not depend on the order in which values are added and
are reproducible to the last bit. All windows share one partitioning (series key) and
one ordering (position), so Spark evaluates them in a single pass over the sorted grid,
without a further shuffle.

The grid of all series is too large to sort. The functions therefore also take
:class:`~logpulse.operators.blocks.SeriesBlocks`, and then compute the same columns without it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators import blocks
from logpulse.operators.blocks import SeriesBlocks
from logpulse.session import ship_package

KEY = "series_key"
ORDER = "position"


def by_series() -> Window:
    return Window.partitionBy(KEY).orderBy(ORDER)


def with_prefix_sums(df: DataFrame, value: str = "n") -> DataFrame:
    """Adds running totals ``_s`` (sum) and ``_q`` (sum of squares) of ``value`` per series.

    A running total from the start of the partition is maintained incrementally, one
    addition per row; any ROWS frame's sum is then the difference of two running totals,
    read with ``lag``. This costs the same for a 60-row frame as for a 10-row one. The sum
    of squares is kept as a 38-digit decimal so that it cannot overflow.
    """
    running = by_series().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value).cast("bigint")
    return df.withColumn("_s", F.sum(v).over(running)).withColumn(
        "_q", F.sum((v * v).cast("decimal(38,0)")).over(running)
    )


def _before(total: str, rows: int) -> Column:
    """The running total ``rows`` rows back, 0 before the start of the series."""
    if rows == 0:
        return F.col(total)
    return F.lag(total, rows, 0).over(by_series())


def frame_sums(start: int, end: int) -> tuple[Column, Column]:
    """Exact sum and sum of squares over the ROWS frame [start, end] (end <= 0).

    Needs the columns of ``with_prefix_sums``. Rows before the start of the series count
    as zero, so a frame that reaches past the start sums what it holds.
    """
    s = _before("_s", -end) - _before("_s", -start + 1)
    q = _before("_q", -end) - _before("_q", -start + 1)
    return s, q


def mean_of(count: Column, total: Column) -> Column:
    return F.when(count > 0, total.cast("double") / count.cast("double"))


# Below this sum of squares, count * squares and total * total fit a bigint for any window
# of up to 60 values (total * total <= count * squares).
_BIGINT_SAFE_SQUARES = 150_000_000_000_000_000


def sd_of(count: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation (divisor count - 1) from exact sums; null below 2 values.

    The numerator ``count * squares - total * total`` is computed in 64-bit integers when
    that is exact (windows of up to 60 values with a small enough sum of squares), and in
    38-digit decimals otherwise.
    """
    big = "decimal(38,0)"
    wide = count.cast(big) * squares.cast(big) - total.cast(big) * total.cast(big)
    narrow = count.cast("bigint") * squares.cast("bigint") - total.cast("bigint") * total.cast("bigint")
    fits = (count <= 60) & (squares < F.lit(_BIGINT_SAFE_SQUARES).cast(big))
    numerator = F.when(fits, narrow.cast("double")).otherwise(wide.cast("double"))
    return F.when(
        count > 1,
        F.sqrt(numerator / (count * (count - 1)).cast("double")),
    )


def _mean_sd_block(size: int, lag: int, mean: str, sd: str):
    def compute(counts: np.ndarray) -> dict[str, np.ndarray]:
        return dict(zip((mean, sd), blocks.mean_sd(*blocks.frame_sums(counts, size, lag))))

    return compute


def current_window_stats(grid: DataFrame | SeriesBlocks, size: int = 10) -> DataFrame:
    """Mean and sample sd of each series' last ``size`` counts, clipped at the axis start."""
    if isinstance(grid, SeriesBlocks):
        return grid.map(_mean_sd_block(size, 0, "cur_mean", "cur_sd"), "cur_mean double, cur_sd double", size).rows()
    s, q = frame_sums(-(size - 1), 0)
    cnt = F.least(F.col(ORDER) + 1, F.lit(size))
    return with_prefix_sums(grid).select(
        KEY, "bucket", ORDER, mean_of(cnt, s).alias("cur_mean"), sd_of(cnt, s, q).alias("cur_sd")
    )


def baseline_window_stats(grid: DataFrame | SeriesBlocks, size: int = 60, lag: int = 5) -> DataFrame:
    """Mean and sample sd of the ``size`` counts that end ``lag`` positions back."""
    if isinstance(grid, SeriesBlocks):
        compute = _mean_sd_block(size, lag, "base_mean", "base_sd")
        return grid.map(compute, "base_mean double, base_sd double", lag + size).rows()
    first = lag + size - 1
    s, q = frame_sums(-first, -lag)
    cnt = F.greatest(F.least(F.col(ORDER) - lag + 1, F.lit(size)), F.lit(0))
    return with_prefix_sums(grid).select(
        KEY, "bucket", ORDER, mean_of(cnt, s).alias("base_mean"), sd_of(cnt, s, q).alias("base_sd")
    )


def rolling_max(
    grid: DataFrame | SeriesBlocks, column: str = "n", size: int = 10, name: str = "rolling_max"
) -> DataFrame:
    """Largest value of the last ``size`` rows; a value leaves exactly ``size`` rows after it entered.

    Blocks hold counts only, so ``column`` is for a grid.
    """
    if isinstance(grid, SeriesBlocks):
        return grid.map(lambda counts: {name: blocks.sliding_max(counts, size, 0)}, f"{name} bigint", size).rows()
    w = by_series().rowsBetween(-(size - 1), 0)
    return grid.select(KEY, "bucket", ORDER, F.max(column).over(w).alias(name))


def _middle(frames: np.ndarray) -> np.ndarray:
    """Median of each row of a full window matrix (mean of the two middle values if even)."""
    width = frames.shape[1]
    lo, hi = (width - 1) // 2, width // 2
    part = np.partition(frames, [lo, hi], axis=1)
    return (part[:, lo] + part[:, hi]) / 2


def median_mad_arrays(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling median and median absolute deviation of the last ``size`` values.

    Windows are clipped at the start of the series. The median of an even count is the
    mean of the two middle values; the deviation is unscaled and measured from each
    window's own median. Full windows use a partial sort per row; only the first
    ``size - 1`` clipped windows need the NaN-padded path.
    """
    x = values.astype("float64")
    count = len(x)
    median = np.empty(count)
    mad = np.empty(count)
    head = min(size - 1, count)
    if head:
        padded = np.concatenate([np.full(size - 1, np.nan), x[:head]])
        frames = np.lib.stride_tricks.sliding_window_view(padded, size)
        median[:head] = np.nanmedian(frames, axis=1)
        mad[:head] = np.nanmedian(np.abs(frames - median[:head, None]), axis=1)
    if count >= size:
        frames = np.lib.stride_tricks.sliding_window_view(x, size)
        for start in range(0, len(frames), 10_000):  # a copy of all windows is ``size`` times the series
            some = frames[start : start + 10_000]
            at = slice(size - 1 + start, size - 1 + start + len(some))
            median[at] = _middle(some)
            mad[at] = _middle(np.abs(some - median[at, None]))
    return median, mad


def _median_mad_frame(size: int):
    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position", kind="stable")
        median, mad = median_mad_arrays(pdf["n"].to_numpy(), size)
        out = pdf[["series_key", "bucket", "position"]].copy()
        out["rolling_median"] = median
        out["rolling_mad"] = mad
        return out

    return per_series


def _median_mad_block(size: int):
    def compute(counts: np.ndarray) -> dict[str, np.ndarray]:
        median, mad = np.zeros(counts.shape), np.zeros(counts.shape)
        held, nonzero, _ = blocks.frame_sums((counts > 0).astype("int64"), size)
        for row in np.flatnonzero((nonzero * 2 >= held).any(axis=1)):
            median[row], mad[row] = median_mad_arrays(counts[row], size)
        return {"rolling_median": median, "rolling_mad": mad}

    return compute


def rolling_median_mad(grid: DataFrame | SeriesBlocks, size: int = 60) -> DataFrame:
    """Median of the last ``size`` counts, and their median absolute deviation from it.

    Order statistics have no running form, so series are handled as pandas groups with
    vectorised sliding windows; a series holds one row per axis position, and the grid is
    already partitioned by series key, so grouping adds no shuffle.

    Counts are never negative, so a window in which fewer than half of the values are
    non-zero has median 0, and then its deviations are the values themselves, so its MAD is
    0 too. A running count of non-zero values finds the series that never have a denser
    window; they are finished on the JVM, and only the others cross into Python.
    """
    if isinstance(grid, SeriesBlocks):
        return grid.map(_median_mad_block(size), "rolling_median double, rolling_mad double", size).rows()
    ship_package(grid.sparkSession)
    running = by_series().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nonzero = F.sum((F.col("n") > 0).cast("bigint")).over(running)
    flagged = grid.select(KEY, "bucket", ORDER, "n").withColumn("_nz", nonzero)
    in_window = F.col("_nz") - F.lag("_nz", size, 0).over(by_series())
    dense_row = (in_window * 2 >= F.least(F.col(ORDER) + 1, F.lit(size))).cast("int")
    flagged = flagged.withColumn("_dense", F.max(dense_row).over(Window.partitionBy(KEY)))

    sparse = flagged.filter(F.col("_dense") == 0).select(
        KEY, "bucket", ORDER, F.lit(0.0).alias("rolling_median"), F.lit(0.0).alias("rolling_mad")
    )
    schema = "series_key string, bucket string, position bigint, rolling_median double, rolling_mad double"
    dense = (
        flagged.filter(F.col("_dense") == 1)
        .select(KEY, "bucket", ORDER, "n")
        .groupBy(KEY)
        .applyInPandas(_median_mad_frame(size), schema)
    )
    return dense.unionByName(sparse)
