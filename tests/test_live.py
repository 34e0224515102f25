"""Alarms raised while lines arrive, and alarms on response times."""

import pytest
from pyspark.sql import functions as F

from logpulse.operators import latency
from logpulse.plans import streams
from logpulse.streaming import jobs, live
from tests.detector_reference import detect as reference


def as_set(alarms):
    return {tuple(r) for r in alarms.collect()}


def test_deliveries_and_stops_do_not_change_the_alarms(spark, data_dir, tmp_path, monkeypatch):
    tables, landing = f"{data_dir}/sf0.01", str(tmp_path / "landing")
    expected = as_set(streams.live_alarms(spark, tables))
    lines = spark.read.parquet(f"{tables}/access_lines.parquet")
    cuts = [r[0] for r in lines.select(F.expr("explode(percentile_approx(received_at, array(0.3, 0.7)))")).collect()]
    deliveries = [
        lines.where(F.col("received_at") < cuts[0]),
        lines.where((F.col("received_at") >= cuts[0]) & (F.col("received_at") < cuts[1])),
        lines.where(F.col("received_at") >= cuts[1]),
    ]
    detector = live.LiveDetector(spark, str(tmp_path / "detector"))
    finish, seen = detector.runs.finish, []
    for number, delivery in enumerate(deliveries):
        delivery.coalesce(1).write.parquet(f"{landing}/{number}")
        watch = lambda: jobs.run_to_end(live.watch_continuously(detector, f"{landing}/*"))
        if number == 1:  # the job stops just before it enters the batch as finished
            monkeypatch.setattr(detector.runs, "finish", lambda run: 1 / 0)
            with pytest.raises(Exception):
                watch()
            monkeypatch.setattr(detector.runs, "finish", finish)
        watch()
        seen.append(as_set(detector.alarms()))
    detector.close()
    detector.close()
    assert as_set(detector.alarms()) == expected
    assert seen[0] <= seen[1] <= seen[2] <= expected and seen[1]
    reasons = {r.reason for r in spark.read.parquet(str(tmp_path / "detector/aside")).select("reason").distinct().collect()}
    assert "late" in reasons and reasons <= {"late", "grammar", "field", "no_utc_time"}


def test_late_lines_and_closed_minutes(spark, tmp_path):
    # Made-up access lines of one UTC minute (11:00), received at the given second after 11:00.
    text = '192.0.2.1 1000 - "-|-" [04/Mar/2024:08:00:30 -0300] "GET /a HTTP/1.1" 200 10 "" "agent/1" "r" 5'

    def batch(*seconds):
        rows = [(i, "web-1", "f", text, s) for i, s in enumerate(seconds)]
        df = spark.createDataFrame(rows, "line_id bigint, server string, file_name string, line string, second int")
        return df.withColumn("received_at", F.expr("timestamp_seconds(1709550000 + second)")).drop("second")

    detector = live.LiveDetector(spark, str(tmp_path / "detector"))
    detector.take(batch(31, 359, 360), 0)
    assert [tuple(r) for r in detector.counts.current().collect()] == [("/a_200", "202403041100", 2)]
    # A line of a minute already scored is late even if its time of receipt says otherwise.
    detector.take(batch(40), 1)
    detector.take(batch(40), 1)
    assert detector.counts.current().first()["n"] == 2
    aside = spark.read.parquet(str(tmp_path / "detector/aside"))
    assert sorted((r.batch, r.reason) for r in aside.collect()) == [(0, "late"), (1, "late")]


def test_slow_minutes_alarm_only_with_enough_traffic(spark):
    surge = [100 + 4 * (i % 2) + 90 * (i >= 200) for i in range(300)]
    faster = [100 + 4 * (i % 2) - 60 * (i >= 200) for i in range(300)]
    series = {"slow": (surge, 5), "fast": (faster, 7), "rare": (surge, 4), "short": (surge[69:200], 9)}
    rows = [(key, f"{i:012d}", n, d) for key, (durations, n) in series.items() for i, d in enumerate(durations)]
    minutes = spark.createDataFrame(rows, "series_key string, bucket string, requests bigint, median_duration bigint")
    got = latency.score_durations(minutes).orderBy("series_key", "position").collect()
    assert len(got) == len(rows)
    for key, (durations, n) in series.items():
        expected = reference(durations, min_mean=0 if n >= 5 else float("inf"))
        found = [(r.position, r.historical_mean, r.current_mean, r.score, r.alarm) for r in got if r.series_key == key]
        for row, (position, hm, _, cm, _, score, _, alarm) in zip(found, expected, strict=True):
            assert row == (position, pytest.approx(hm), pytest.approx(cm), pytest.approx(score, nan_ok=True), alarm)
        assert any(row[-1] for row in found) == (key in ("slow", "fast"))


def test_median_is_the_smallest_duration_that_half_reach(spark):
    durations = {"a": [5, 1, 9, 1], "b": [7], "c": [3, 1, 2], "d": [4, 4, 8, 8, 8]}
    rows = [(key, "m", d) for key, values in durations.items() for d in values]
    got = latency.minute_medians(spark.createDataFrame(rows, "series_key string, bucket string, duration bigint"))
    assert {r.series_key: (r.requests, r.median_duration) for r in got.collect()} == {
        "a": (4, 1), "b": (1, 7), "c": (3, 2), "d": (5, 8)
    }
