"""Rolling statistics on short series built here."""

import numpy as np
import pyarrow as pa
import pytest

from logpulse.operators import alarms, blocks, detect, series, windows
from logpulse.plans.prepared import SeriesAxis


def grid_of(spark, values, key="k"):
    rows = [(key, f"b{p:04d}", p, v) for p, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_key string, bucket string, position bigint, n bigint")


def test_rolling_max_evicts_after_ten_rows(spark):
    values = [50] + list(range(1, 20))
    got = [r.rolling_max for r in windows.rolling_max(grid_of(spark, values)).orderBy("position").collect()]
    assert got == [50] * 10 + list(range(10, 20))


def test_median_and_mad():
    median, mad = windows.median_mad_arrays(np.array([1, 2, 4, 9]), 60)
    assert median[-1] == 3 and mad[-1] == 1.5
    median, mad = windows.median_mad_arrays(np.array([5, 1, 7]), 2)
    assert median.tolist() == [5.0, 3.0, 4.0] and mad.tolist() == [0.0, 2.0, 3.0]


def test_rolling_median_mad_on_spark(spark):
    rows = windows.rolling_median_mad(grid_of(spark, [1, 2, 4, 9])).orderBy("position").collect()
    assert [r.rolling_median for r in rows] == [1.0, 1.5, 2.0, 3.0]
    assert rows[-1].rolling_mad == 1.5


def test_current_and_baseline_windows_clip_at_the_start(spark):
    values = list(range(1, 80))
    cur = windows.current_window_stats(grid_of(spark, values)).orderBy("position").collect()
    assert cur[0].cur_mean == 1 and cur[0].cur_sd is None
    assert cur[20].cur_mean == np.mean(values[11:21]) and cur[20].cur_sd == pytest.approx(np.std(values[11:21], ddof=1))
    base = windows.baseline_window_stats(grid_of(spark, values)).orderBy("position").collect()
    assert base[4].base_mean is None and base[5].base_mean == 1 and base[5].base_sd is None
    assert base[70].base_mean == np.mean(values[6:66])
    assert base[70].base_sd == pytest.approx(np.std(values[6:66], ddof=1))


def test_dense_positions_fill_gaps_with_zeros(spark):
    counts = spark.createDataFrame(
        [("a", 0, 3), ("a", 4, 1), ("b", 2, 5)], "series_key string, position bigint, n bigint"
    )
    got = sorted((r.series_key, r.position, r.n) for r in series.dense_positions(counts, 6).collect())
    assert got == [("a", 0, 3), ("a", 1, 0), ("a", 2, 0), ("a", 3, 0), ("a", 4, 1), ("a", 5, 0),
                   ("b", 0, 0), ("b", 1, 0), ("b", 2, 5), ("b", 3, 0), ("b", 4, 0), ("b", 5, 0)]


def test_five_minute_bucket(spark):
    df = spark.createDataFrame([("202403040917",), ("202403040900",), ("202403040959",)], "bucket string")
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(series.five_minute_bucket(F.col("bucket"))).collect()]
    assert got == ["202403040915", "202403040900", "202403040955"]


def blocks_of(spark, series_by_key):
    """The series of ``series_by_key`` as blocks; zero counts are left to be filled in."""
    length = max(map(len, series_by_key.values()))
    rows = [(k, p, v) for k, values in series_by_key.items() for p, v in enumerate(values) if v]
    counts = spark.createDataFrame(rows, "series_key string, position bigint, n bigint")
    return blocks.gather(counts, pa.array([f"b{p:04d}" for p in range(length)]), 2)


def test_blocks_give_what_the_grid_gives(spark):
    draw = np.random.default_rng(5)
    series_by_key = {
        "rare": [0] * 100 + [1] + [0] * 299,
        "busy": draw.poisson(20, 380).tolist() + [200] * 20,
        "patchy": (draw.poisson(3, 400) * (np.arange(400) // 90 % 2)).tolist(),
        "huge": draw.integers(1 << 30, 3_000_000_000, 400).tolist(),
    }
    rows = [(k, f"b{p:04d}", p, v, sum(s)) for k, s in series_by_key.items() for p, v in enumerate(s)]
    grid = spark.createDataFrame(rows, "series_key string, bucket string, position long, n long, series_total long")
    series_blocks = blocks_of(spark, series_by_key)

    def table(df):
        return sorted((tuple(map(str, r)) for r in df.collect()))

    functions = [windows.current_window_stats, windows.baseline_window_stats, windows.rolling_max,
                 windows.rolling_median_mad, detect.score_grid, detect.thresholds_and_alarms]
    for function in functions:
        assert table(function(series_blocks)) == table(function(grid)), function.__name__
    assert table(detect.deviation_scores(series_blocks)) == table(detect.deviation_rows(detect.with_statistics(grid)))
    packed = alarms.pack_series(detect.score_series(series_blocks))
    scored = detect.score_grid(grid)
    assert table(packed) == table(alarms.pack_series(scored))
    assert {r["series_key"] for r in packed.filter("has_alarm").collect()} >= {"busy"}


def test_silent_positions_are_not_computed(spark):
    series_blocks = blocks_of(spark, {"rare": [0] * 2000 + [7] + [0] * 2999})

    def width(counts):
        return {"width": np.full(counts.shape, counts.shape[1])}

    rows = series_blocks.map(width, "width bigint", 60).rows().collect()
    assert sorted(r.position for r in rows) == list(range(5000))
    assert {r.width for r in rows} == {2 * 61}


LONE = [0] * 200 + [7] + [0] * 799


@pytest.mark.parametrize(
    "function, values, expected",
    [
        (windows.rolling_median_mad, LONE, [(0, 999)]),
        (detect.score_grid, LONE, [(0, 199), (200, 200), (201, 204), (205, 209), (210, 264), (265, 999)]),
        (windows.current_window_stats, LONE, [(0, 0), (1, 199), (200, 209), (210, 999)]),
        (windows.rolling_median_mad, [0] * 500 + [3] * 500, [(0, 528), (529, 529), (530, 999)]),
        (windows.baseline_window_stats, LONE, [(0, 4), (5, 5), (6, 204), (205, 264), (265, 999)]),
        (detect.deviation_scores, LONE, [(205, 209), (210, 264)]),
        (windows.rolling_max, LONE, [(0, 199), (200, 209), (210, 999)]),
        (detect.thresholds_and_alarms, LONE, [(205, 205), (206, 209), (210, 264)]),
    ],
)
def test_equal_neighbours_leave_a_task_as_one_row(spark, monkeypatch, function, values, expected):
    monkeypatch.setattr(blocks.ComputedSeries, "rows", blocks.ComputedSeries.runs)
    runs = function(blocks_of(spark, {"k": values})).collect()
    assert sorted((r["first"], r["last"]) for r in runs) == expected


def test_blocks_take_fewer_tasks_than_the_sorted_grid(spark):
    counts = spark.createDataFrame([("k", "202403040917", 3)], "series_key string, bucket string, n bigint")
    many = SeriesAxis(counts, series.observed_axis(counts), length=1, keys=100_000_000)
    assert many.blocks().counts.rdd.getNumPartitions() == 20


def test_scored_minutes_take_tasks_by_requests_not_by_grid(spark):
    rows = [("k", "202403040917", 3), ("k", "202403040918", 1)]
    counts = spark.createDataFrame(rows, "series_key string, bucket string, n bigint")
    many = SeriesAxis(counts, series.observed_axis(counts), length=2, keys=100_000_000)
    fewest = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert many.blocks(reach=65).counts.rdd.getNumPartitions() == fewest < 40
    assert many.blocks(reach=200_000_000).counts.rdd.getNumPartitions() == 40


def test_statistics_of_live_minutes_need_no_grid(spark):
    values = [0] * 200 + [9, 4] + [0] * 200
    rows = [("k", f"b{p:04d}", p, v) for p, v in enumerate(values)]
    grid = spark.createDataFrame(rows, "series_key string, bucket string, position bigint, n bigint")
    late = "bucket >= 'b0064'"
    for first_position in (0, 1000):
        found = [detect.live_statistics(g, first_position=first_position).filter(late) for g in (blocks_of(spark, {"k": values}), grid)]
        got, expected = (sorted(map(str, df.select(sorted(found[0].columns)).collect())) for df in found)
        assert got == expected and got
