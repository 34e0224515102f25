"""The anomaly detector: deviation scores, gates and the self-adjusting alarm threshold.

For each series and axis position ``i`` with zero-filled count ``x[i]``:

* the current window is ``x[i-9..i]`` (mean ``cm``, sample sd ``csd``) and the baseline is
  ``x[i-64..i-5]`` (mean ``hm``, sample sd ``hsd``): 60 values lagged by 5 positions;
* up to the end of the warm-up (``i <= 70``), and while the baseline is dead (``hm = 0`` and
  ``hsd = 0``), every statistic is 0 and nothing alarms;
* otherwise ``score = |cm - hm| / hsd``, which is NaN when both are 0 and +Infinity when only
  ``hsd`` is;
* an alarm fires when training is over (``i > 130``), the baseline is stable
  (``hsd / hm < 0.3``), busy (``hm >= 5``), and the score beats every non-NaN score of the
  last 240 earlier scored rows that did not alarm.

The last rule feeds back on itself (an alarm's score never joins the history), so it is
not a window function. Statistics, score and gates are window expressions on the JVM; the
sequential threshold runs as one grouped pandas function per series, and only for series
with enough traffic to pass the volume gate at all.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators import blocks
from logpulse.operators import windows as win
from logpulse.operators.blocks import ComputedSeries, SeriesBlocks
from logpulse.session import ship_package
from logpulse.settings import DEFAULT_SETTINGS, DetectorSettings

NAN = float("nan")


def _score(cm: Column, hm: Column, hsd: Column) -> Column:
    """|cm - hm| / hsd with the IEEE results for a zero divisor (NaN or +Infinity)."""
    gap = F.abs(cm - hm)
    return F.when(hsd == 0, F.when(gap == 0, F.lit(NAN)).otherwise(F.lit(float("inf")))).otherwise(gap / hsd)


def with_statistics(grid: DataFrame, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Adds the raw window statistics, ``live`` (scored row), score and the three gates.

    ``grid`` holds ``series_key, bucket, position, n``. Raw statistics are null where a
    window is empty or too short for a standard deviation.
    """
    pos = F.col("position")
    cs, cq = win.frame_sums(-(cfg.current_size - 1), 0)
    hs, hq = win.frame_sums(-cfg.baseline_first_offset, -cfg.baseline_lag)
    ccount = F.least(pos + 1, F.lit(cfg.current_size))
    hcount = F.greatest(F.least(pos - cfg.baseline_lag + 1, F.lit(cfg.baseline_size)), F.lit(0))
    sums = win.with_prefix_sums(grid).select("*", cs.alias("_cs"), cq.alias("_cq"), hs.alias("_hs"), hq.alias("_hq"))
    stats = sums.select(
        *grid.columns,
        win.mean_of(ccount, F.col("_cs")).alias("_cm"),
        win.sd_of(ccount, F.col("_cs"), F.col("_cq")).alias("_csd"),
        win.mean_of(hcount, F.col("_hs")).alias("_hm"),
        win.sd_of(hcount, F.col("_hs"), F.col("_hq")).alias("_hsd"),
    )
    cm, hm, hsd = F.col("_cm"), F.col("_hm"), F.col("_hsd")
    live = (pos > cfg.warmup_end) & ~((hm == 0) & (hsd == 0))
    return (
        stats.withColumn("live", live)
        .withColumn("_score", F.when(F.col("live"), _score(cm, hm, hsd)))
        .withColumn("training_over", pos > cfg.training_end)
        .withColumn("stable", F.when(hm > 0, (hsd / hm) < cfg.max_relative_sd).otherwise(F.lit(False)))
        .withColumn("busy", hm >= cfg.min_baseline_mean)
    )


def _gate() -> Column:
    return F.col("training_over") & F.col("stable") & F.col("busy") & ~F.isnan("_score")


def _stat(name: str) -> Column:
    return F.when(F.col("live"), F.col(name)).otherwise(F.lit(0.0))


def statistic_columns() -> list[Column]:
    """The four window statistics and the score of :func:`with_statistics`, 0 where a row isn't scored."""
    names = {"_hm": "historical_mean", "_hsd": "historical_sd", "_cm": "current_mean", "_csd": "current_sd", "_score": "score"}
    return [_stat(column).alias(name) for column, name in names.items()]


def _finish(stats: DataFrame, alarm: Column) -> DataFrame:
    score = _stat("_score")
    alarm = F.coalesce(alarm, F.lit(False))
    return stats.select(
        "series_key",
        "bucket",
        F.col("position").cast("bigint").alias("position"),
        F.col("n").cast("double").alias("value"),
        *statistic_columns(),
        F.when(alarm, F.lit(0.0)).otherwise(score).alias("score_statistic"),
        alarm.alias("alarm"),
    )


def threshold_fold(scores: np.ndarray, gates: np.ndarray, memory: int) -> tuple[np.ndarray, np.ndarray]:
    """Alarms and thresholds of one series' scored rows, in position order.

    The history holds the last ``memory`` accepted (non-alarm) scores, NaN included; the
    threshold is its largest non-NaN score (NaN when there is none). A row alarms when its
    gate holds and its score is above the threshold. A monotonic queue keeps the maximum,
    so the fold is linear in the number of rows.
    """
    count = len(scores)
    alarms = np.zeros(count, dtype=bool)
    thresholds = np.full(count, np.nan)
    peaks: deque = deque()
    accepted = 0
    for k in range(count):
        s = scores[k]
        if peaks:
            threshold = peaks[0][1]
            thresholds[k] = threshold
            if gates[k] and s > threshold:
                alarms[k] = True
                continue
        accepted += 1
        if s == s:
            while peaks and peaks[-1][1] <= s:
                peaks.pop()
            peaks.append((accepted, s))
        while peaks and peaks[0][0] <= accepted - memory:
            peaks.popleft()
    return alarms, thresholds


FOLD_SCHEMA = "series_key string, bucket string, position bigint, score double, threshold double, alarm boolean"


def _fold_frame(memory: int, alarms_only: bool, group: list[str]):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position", kind="stable")
        scores = pdf["_score"].to_numpy(dtype="float64")
        alarms, thresholds = threshold_fold(scores, pdf["_gate"].to_numpy(dtype=bool), memory)
        out = pdf[group + ["bucket", "position"]].copy()
        out["score"] = scores
        out["threshold"] = thresholds
        out["alarm"] = alarms
        return out[out["alarm"]] if alarms_only else out

    return fold


def adaptive_alarms(
    stats: DataFrame,
    cfg: DetectorSettings = DEFAULT_SETTINGS,
    alarms_only: bool = False,
    group: list[str] | None = None,
    gate: Column | None = None,
) -> DataFrame:
    """Run the threshold fold over the scored rows of ``stats``, one pandas group per series.

    Returns ``series_key, bucket, position, score, threshold, alarm`` for every scored row,
    or only the alarm rows when ``alarms_only``. ``threshold`` is null while the history
    holds no non-NaN score. ``group`` adds grouping columns in front of the series key
    (one fold per group and series); ``gate`` overrides the alarm gate.
    """
    group = list(group or []) + ["series_key"]
    rows = stats.filter("live").withColumn("_gate", gate if gate is not None else _gate())
    rows = rows.select(*group, "bucket", "position", "_score", "_gate")
    types = {c: rows.schema[c].dataType.simpleString() for c in group if c != "series_key"}
    schema = ", ".join(f"{c} {t}" for c, t in types.items())
    schema = (schema + ", " if schema else "") + FOLD_SCHEMA
    ship_package(stats.sparkSession)
    folded = rows.groupBy(*group).applyInPandas(_fold_frame(cfg.score_memory, alarms_only, group), schema)
    # Arrow hands NaN back as null; a scored row always has a score, so null means NaN.
    return folded.withColumn("score", F.coalesce("score", F.lit(NAN)))


def _mark_alarms(memory: int):
    def mark(series: pa.Table) -> pa.Table:
        series = series.sort_by("position")
        live, score, gate = (series[c].to_numpy(zero_copy_only=False) for c in ("live", "_score", "_gate"))
        live = live.astype(bool)
        alarms, thresholds = np.zeros(len(live), dtype=bool), np.full(len(live), np.nan)
        alarms[live], thresholds[live] = threshold_fold(score[live].astype("float64"), gate[live].astype(bool), memory)
        series = series.drop_columns(["_gate"])
        return series.append_column("_alarm", pa.array(alarms)).append_column("_threshold", pa.array(thresholds))

    return mark


def with_alarms(stats: DataFrame, cfg: DetectorSettings = DEFAULT_SETTINGS, keep: list[str] = ()) -> DataFrame:
    """The rows of ``stats`` with ``_alarm`` and ``_threshold`` (NaN if none), from one threshold fold per series.

    Whole rows pass through the fold, so the window statistics are computed once. ``keep`` names further
    columns to carry along.
    """
    ship_package(stats.sparkSession)
    columns = ["series_key", "bucket", "position", "n", "_hm", "_hsd", "_cm", "_csd", "_score", "live", *keep]
    rows = stats.select(*columns, F.coalesce(_gate(), F.lit(False)).alias("_gate"))
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes[:-1])
    return rows.groupBy("series_key").applyInArrow(_mark_alarms(cfg.score_memory), f"{schema}, _alarm boolean, _threshold double")


def _statistics_block(counts: np.ndarray, cfg: DetectorSettings, first_position: int = 0) -> dict[str, np.ndarray]:
    """The columns of :func:`with_statistics` for a block of series that starts at ``first_position``."""
    cm, csd = (a.data for a in blocks.mean_sd(*blocks.frame_sums(counts, cfg.current_size)))
    hm, hsd = (a.data for a in blocks.mean_sd(*blocks.frame_sums(counts, cfg.baseline_size, cfg.baseline_lag)))
    position = np.arange(counts.shape[1]) + first_position
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.abs(cm - hm) / hsd
        stable = (hm > 0) & (hsd / hm < cfg.max_relative_sd)
    return {
        "_cm": cm, "_csd": csd, "_hm": hm, "_hsd": hsd, "_score": score,
        "live": (position > cfg.warmup_end) & ~((hm == 0) & (hsd == 0)),
        "training_over": np.broadcast_to(position > cfg.training_end, counts.shape),
        "stable": stable,
        "busy": hm >= cfg.min_baseline_mean,
    }


def live_statistics(
    grid: DataFrame | SeriesBlocks, cfg: DetectorSettings = DEFAULT_SETTINGS, first_position: int = 0
) -> DataFrame:
    """The scored rows of :func:`with_statistics`, for series whose first minute has position ``first_position``.

    If that is not 0, only minutes with a whole baseline after the first one have their right statistics.
    """
    position = (F.col("position") + first_position).alias("position")
    if not isinstance(grid, SeriesBlocks):
        return with_statistics(grid.withColumn("position", position), cfg).filter("live")

    def compute(counts: np.ndarray) -> dict[str, np.ndarray]:
        stats = _statistics_block(counts, cfg, first_position)
        return stats | {"n": counts, "keep": stats["live"]}

    fields = (
        "n bigint, _cm double, _csd double, _hm double, _hsd double, _score double, "
        "live boolean, training_over boolean, stable boolean, busy boolean"
    )
    return grid.map(compute, fields, cfg.reach).rows().withColumn("position", position)


def _gate_block(stats: dict[str, np.ndarray]) -> np.ndarray:
    return stats["live"] & stats["training_over"] & stats["stable"] & stats["busy"] & ~np.isnan(stats["_score"])


def _score_block(cfg: DetectorSettings):
    def compute(counts: np.ndarray) -> dict[str, np.ndarray]:
        stats = _statistics_block(counts, cfg)
        live, score, gate = stats["live"], stats["_score"], _gate_block(stats)
        alarm = np.zeros(counts.shape, dtype=bool)
        for row in np.flatnonzero(gate.any(axis=1)):  # no other series can alarm
            at = live[row]
            alarm[row, at] = threshold_fold(score[row, at], gate[row, at], cfg.score_memory)[0]
        names = {"historical_mean": "_hm", "historical_sd": "_hsd", "current_mean": "_cm", "current_sd": "_csd", "score": "_score"}
        columns = {name: np.where(live, stats[column], 0.0) for name, column in names.items()}
        statistic = np.where(alarm, 0.0, columns["score"])
        return {"value": counts.astype("float64"), **columns, "score_statistic": statistic, "alarm": alarm}

    return compute


SCORED_FIELDS = (
    "value double, historical_mean double, historical_sd double, current_mean double, current_sd double, "
    "score double, score_statistic double, alarm boolean"
)


def score_series(series: SeriesBlocks, cfg: DetectorSettings = DEFAULT_SETTINGS) -> ComputedSeries:
    """Every series scored at every position, as rows or packed by series."""
    return series.map(_score_block(cfg), SCORED_FIELDS, cfg.reach)


def alarm_positions(series: SeriesBlocks, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``series_key, bucket, position`` of the alarms alone, with their ``score``."""
    score = _score_block(cfg)

    def compute(counts: np.ndarray) -> dict[str, np.ndarray]:
        columns = score(counts)
        return {"score": columns["score"], "keep": columns["alarm"]}

    return series.map(compute, "score double", cfg.reach).rows()


def can_alarm(cfg: DetectorSettings = DEFAULT_SETTINGS) -> Column:
    """Whether a series has enough requests in total for the volume gate to pass at all.

    The gate's own division is applied to ``series_total``, which no baseline window exceeds,
    so rounding can't rule out a series that the gate would let through.
    """
    return F.col("series_total") / F.lit(float(cfg.baseline_size)) >= F.lit(float(cfg.min_baseline_mean))


def score_grid(grid: DataFrame | SeriesBlocks, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Score every row of a dense grid (``series_key, bucket, position, n, series_total``), or every position of blocks.

    The grid is split by each series' total requests: series that
    can never pass the volume gate (:func:`can_alarm`) are finished on the
    JVM with no alarm; only the others go through the threshold fold. Both halves keep
    the grid's partitioning by series key, and the split is pushed down to the per-series
    rows the grid is generated from.
    """
    if isinstance(grid, SeriesBlocks):
        return score_series(grid, cfg).rows()
    busy = grid.filter(can_alarm(cfg))
    quiet = grid.filter(~can_alarm(cfg))

    quiet_scored = _finish(with_statistics(quiet, cfg), F.lit(False))

    return score_busy(busy, cfg).unionByName(quiet_scored)


def score_busy(grid: DataFrame, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Score a dense grid with every series going through the threshold fold."""
    return _finish(with_alarms(with_statistics(grid, cfg), cfg), F.col("_alarm"))


SWEEP_SCHEMA = (
    "max_relative_sd double, min_baseline_mean double, series_key string, alarms bigint, first_alarm_bucket string"
)


def _sweep_frame(pairs: list[tuple[float, float]], memory: int):
    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position", kind="stable")
        score = pdf["_score"].to_numpy(dtype="float64")
        hm = pdf["_hm"].to_numpy(dtype="float64")
        hsd = pdf["_hsd"].to_numpy(dtype="float64")
        training_over = pdf["training_over"].to_numpy(dtype=bool)
        buckets = pdf["bucket"].to_numpy()
        relative = np.divide(hsd, hm, out=np.full_like(hsd, np.inf), where=hm > 0)
        rows = []
        for max_sd, min_mean in pairs:
            gate = training_over & (hm > 0) & (relative < max_sd) & (hm >= min_mean) & ~np.isnan(score)
            alarms, _ = threshold_fold(score, gate, memory)
            if alarms.any():
                rows.append((max_sd, min_mean, pdf["series_key"].iloc[0], int(alarms.sum()), min(buckets[alarms])))
        columns = ["max_relative_sd", "min_baseline_mean", "series_key", "alarms", "first_alarm_bucket"]
        if not rows:
            return pd.DataFrame({c: pd.Series([], dtype=t) for c, t in zip(columns, ["float64", "float64", object, "int64", object])})
        return pd.DataFrame(rows, columns=columns)

    return sweep


def sweep_alarm_counts(stats: DataFrame, pairs: list[tuple[float, float]], cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Alarm count and first alarm per series for each (max_relative_sd, min_baseline_mean).

    The window statistics do not depend on the two gate settings, so each series crosses
    into Python once and is folded once per setting there.
    """
    ship_package(stats.sparkSession)
    rows = stats.filter("live").select("series_key", "bucket", "position", "_score", "_hm", "_hsd", "training_over")
    return rows.groupBy("series_key").applyInPandas(_sweep_frame(list(pairs), cfg.score_memory), SWEEP_SCHEMA)


def _threshold_block(cfg: DetectorSettings):
    def compute(counts: np.ndarray) -> dict[str, np.ndarray]:
        stats = _statistics_block(counts, cfg)
        live, score, gate = stats["live"], stats["_score"], _gate_block(stats)
        alarm, threshold = np.zeros(counts.shape, dtype=bool), np.full(counts.shape, np.nan)
        can_alarm = gate.any(axis=1)
        for row in np.flatnonzero(live.any(axis=1)):
            at = live[row]
            scores = score[row, at]
            if can_alarm[row]:
                alarm[row, at], threshold[row, at] = threshold_fold(scores, gate[row, at], cfg.score_memory)
            else:
                best = blocks.sliding_max(np.where(np.isnan(scores), -1.0, scores), cfg.score_memory, -1.0)
                threshold[row, np.flatnonzero(at)[1:]] = np.where(best < 0, np.nan, best)[:-1]
        return {"score": score, "threshold": np.ma.array(threshold, mask=np.isnan(threshold)), "alarm": alarm, "keep": live}

    return compute


def thresholds_and_alarms(grid: DataFrame | SeriesBlocks, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every scored row with its alarm and the threshold it was compared against.

    Series that :func:`can_alarm` rules out never alarm, so their history is simply their
    last ``score_memory`` scored rows and the threshold is the largest non-NaN score among
    them: a window on the JVM. Only the other series go through the threshold fold.
    """
    if isinstance(grid, SeriesBlocks):
        return grid.map(_threshold_block(cfg), "score double, threshold double, alarm boolean", cfg.reach).rows()
    busy = with_statistics(grid.filter(can_alarm(cfg)), cfg)
    quiet = with_statistics(grid.filter(~can_alarm(cfg)), cfg)
    folded = adaptive_alarms(busy, cfg)
    earlier = Window.partitionBy("series_key").orderBy("position").rowsBetween(-cfg.score_memory, -1)
    score = F.col("_score")
    quiet_rows = quiet.filter("live").select(
        "series_key",
        "bucket",
        F.col("position").cast("bigint").alias("position"),
        score.alias("score"),
        F.max(F.when(~F.isnan(score), score)).over(earlier).alias("threshold"),
        F.lit(False).alias("alarm"),
    )
    return folded.select("series_key", "bucket", "position", "score", "threshold", "alarm").unionByName(quiet_rows)


def deviation_scores(series: SeriesBlocks, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """:func:`deviation_rows` of every series."""

    def compute(counts: np.ndarray) -> dict[str, np.ndarray]:
        stats = _statistics_block(counts, cfg)
        return stats | {"score": stats["_score"], "keep": stats["live"]}

    return series.map(compute, "score double, training_over boolean, stable boolean, busy boolean", cfg.reach).rows()


def deviation_rows(stats: DataFrame, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Scored rows with the three gates, none of which depends on earlier alarms."""
    return stats.filter("live").select(
        "series_key",
        "bucket",
        F.col("position").cast("bigint").alias("position"),
        F.col("_score").alias("score"),
        "training_over",
        "stable",
        "busy",
    )


def blind_spots(grid: DataFrame, cfg: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs of busy minutes at which a series could not alarm, whatever its score.

    ``reason`` tells why: the baseline has too little traffic (``low_baseline``) or varies too much
    (``unstable``), or no score could exceed the threshold (``blocked``). Only series with enough requests
    to be busy at all are looked at.
    """
    busy_once = F.col("series_total") / F.lit(float(cfg.current_size)) >= F.lit(cfg.min_baseline_mean)
    rows = with_alarms(with_statistics(grid.filter(busy_once), cfg), cfg).filter(F.col("position") > cfg.training_end)
    cm, hm, threshold = F.col("_cm"), F.col("_hm"), F.col("_threshold")
    reason = (
        F.when(hm < cfg.min_baseline_mean, "low_baseline")
        .when(F.col("_hsd") / hm >= cfg.max_relative_sd, "unstable")
        .when(threshold.isNull() | F.isnan(threshold) | (threshold == float("inf")), "blocked")
    )
    blind = rows.filter((cm >= cfg.min_baseline_mean) | (hm >= cfg.min_baseline_mean)).withColumn("reason", reason)
    rank = F.row_number().over(Window.partitionBy("series_key", "reason").orderBy("position"))
    runs = blind.filter("reason is not null").withColumn("_run", F.col("position") - rank)
    return runs.groupBy("series_key", "reason", "_run").agg(
        F.min("bucket").alias("first_bucket"), F.max("bucket").alias("last_bucket"), F.count("*").alias("minutes"), F.max("_cm").alias("peak_mean")
    ).select("series_key", "first_bucket", "last_bucket", "minutes", "reason", "peak_mean")
