"""The shape of physical plans that matter at scale."""

import contextlib
import io

import pytest

from logpulse.operators import detect, parse
from logpulse.plans import detection, requests


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_grammar_regex_runs_once_per_line(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/access_lines.parquet")
    text = plan_text(parse.parse_logs(lines))
    assert text.count("regexp_replace(") == 1


def test_small_inputs_are_spread_and_large_ones_left_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100, numPartitions=1).selectExpr("id AS line_id", "'x' AS line")
    many = spark.range(100, numPartitions=cores * 2).selectExpr("id AS line_id", "'x' AS line")
    assert parse.spread_over_cores(few).rdd.getNumPartitions() == cores
    assert parse.spread_over_cores(many).rdd.getNumPartitions() == cores * 2
    assert sorted(r.line_id for r in parse.spread_over_cores(few).collect()) == list(range(100))


def test_busy_series_are_windowed_once(spark, data_dir):
    grid = spark.createDataFrame([("k", "b", 0, 1, 1)], "series_key string, bucket string, position long, n long, series_total long")
    once, scored = plan_text(detect.with_statistics(grid)), plan_text(detect.score_busy(grid))
    assert scored.count("- Window (") == once.count("- Window (") > 0


# Jobs whose result has a row for every series and minute.
UNSORTED = [detection.unpack_series_points]


@pytest.mark.parametrize("job", UNSORTED, ids=lambda job: job.__name__)
def test_rows_of_all_series_are_neither_sorted_nor_windowed(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert "Window (" not in text and "Sort (" not in text
