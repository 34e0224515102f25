"""Incremental merges and streams: replays change nothing, restarts lose and repeat nothing."""

import datetime as dt
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logpulse.operators import detect, parse, series
from logpulse.plans import detection, streams
from logpulse.settings import DetectorSettings
from logpulse.sinks.keyed_table import KeyedCountTable
from logpulse.streaming import jobs


def made_up_line(i: int, minute: int, target: str = "/a") -> str:
    # Made-up access lines in the log layout.
    return (
        f'192.0.2.{i % 250} {1000 + i} - "-|-" [04/Mar/2024:08:{minute:02d}:00 -0300] '
        f'"GET {target} HTTP/1.1" 200 10 "" "agent/1" "r{i}" 5'
    )


def lines_df(spark, start: int, count: int, with_noise: bool = False):
    rows = []
    for i in range(start, start + count):
        text = made_up_line(i, i % 7, "/b.png" if with_noise and i % 5 == 0 else "/a")
        if with_noise and i % 11 == 0:
            text = "broken line"
        rows.append((i, "web-1", "f", dt.datetime(2024, 3, 4, 12, 0, 0), text))
    return spark.createDataFrame(rows, jobs.ACCESS_LINES_SCHEMA)


def expected_counts(spark, df):
    return sorted(tuple(r) for r in series.count_requests(parse.parse_logs(df)).collect())


def test_keyed_table_merge_is_idempotent_and_ordered(spark, tmp_path):
    table = KeyedCountTable(spark, str(tmp_path / "counts"))
    first = spark.createDataFrame([("k", "b1", 2), ("k", "b2", 1)], "series_key string, bucket string, n bigint")
    second = spark.createDataFrame([("k", "b1", 3), ("j", "b1", 1)], "series_key string, bucket string, n bigint")
    assert table.merge(1, first)
    assert not table.merge(1, first)
    assert table.merge(2, second)
    assert sorted(tuple(r) for r in table.current().collect()) == [("j", "b1", 1), ("k", "b1", 5), ("k", "b2", 1)]
    with pytest.raises(ValueError):
        table.merge(0, first)
    assert table.merged_batches() == [1, 2]


def test_stream_counts_survive_a_restart_between_deliveries(spark, tmp_path):
    landing = str(tmp_path / "landing")
    one = lines_df(spark, 0, 60, with_noise=True)
    two = lines_df(spark, 60, 40, with_noise=True)
    one.write.parquet(f"{landing}/part-1")
    args = (spark, f"{landing}/*", str(tmp_path / "table"), str(tmp_path / "quarantine"), str(tmp_path / "checkpoint"))
    jobs.run_to_end(jobs.count_minutes_continuously(*args))
    two.write.parquet(f"{landing}/part-2")
    jobs.run_to_end(jobs.count_minutes_continuously(*args))
    jobs.run_to_end(jobs.count_minutes_continuously(*args))
    got = sorted(tuple(r) for r in KeyedCountTable(spark, str(tmp_path / "table")).current().collect())
    assert got == expected_counts(spark, one.unionByName(two))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantined.count() == len([i for i in range(100) if i % 11 == 0])


def test_quote_stream_survives_a_restart_between_deliveries(spark, tmp_path):
    # A made-up fixed-width record and a damaged one.
    good = "01" + "20240105" + "02" + "ZX0000000009" + "020" + "NAME PN     " + "R$" + " " * 15 + "0" * 13 * 5 + "0" * 49 + "0" * 18 + " " * 57
    landing = str(tmp_path / "landing")
    spark.createDataFrame([(1, "f", good), (2, "f", "00HEADER")], jobs.QUOTE_RECORDS_SCHEMA).write.parquet(f"{landing}/a")
    args = (spark, f"{landing}/*", str(tmp_path / "out"), str(tmp_path / "rejects"), str(tmp_path / "ck"))
    jobs.run_to_end(jobs.load_quotes_continuously(*args))
    spark.createDataFrame([(3, "f", good)], jobs.QUOTE_RECORDS_SCHEMA).write.parquet(f"{landing}/b")
    jobs.run_to_end(jobs.load_quotes_continuously(*args))
    jobs.run_to_end(jobs.load_quotes_continuously(*args))
    assert sorted(r.record_id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 3]
    assert [r.record_id for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == [2]


def test_fail_mode_stops_the_whole_job_on_real_lines(spark, data_dir):
    with pytest.raises(PySparkException):
        detection.detect_endpoint_anomalies(spark, f"{data_dir}/sf0.01", on_error="fail").collect()


def test_batches_are_numbered_by_their_stream(spark, tmp_path):
    lines_df(spark, 0, 10).write.parquet(str(tmp_path / "a/part"))
    paths = [str(tmp_path / name) for name in ("a/*", "table", "bad", "checkpoint")]
    query = jobs.count_minutes_continuously(spark, *paths)
    jobs.run_to_end(query)
    sources = [r["source"] for r in spark.read.parquet(str(tmp_path / "table/ledger")).collect()]
    assert len(sources) == 1 and query.id in sources[0]


def test_new_checkpoint_adds_to_an_existing_table(spark, tmp_path):
    table = str(tmp_path / "table")
    one, two = lines_df(spark, 0, 30), lines_df(spark, 30, 20)
    for name, batch in (("a", one), ("b", two)):
        batch.write.parquet(str(tmp_path / name / "part"))
        paths = [str(tmp_path / name / "*"), table, str(tmp_path / f"{name}-bad"), str(tmp_path / f"{name}-checkpoint")]
        jobs.run_to_end(jobs.count_minutes_continuously(spark, *paths))
    got = sorted(tuple(r) for r in KeyedCountTable(spark, table).current().collect())
    assert got == expected_counts(spark, one.unionByName(two))


def test_hourly_merge_resumes_across_a_clock_change(spark, tmp_path, monkeypatch):
    # Both hours have the same local name where clocks went back on 27 October 2024.
    monkeypatch.setenv("TZ", "Europe/Berlin")
    time.tzset()
    path, table = str(tmp_path / "tables"), str(tmp_path / "table")
    rows = lines_df(spark, 0, 40)
    hour = "case when line_id % 2 = 0 then 0 else 1 end"
    arrived = rows.withColumn("received_at", F.expr(f"timestamp_seconds(1729987800 + 3600 * ({hour}))"))
    arrived.where("line_id % 2 = 0").write.parquet(f"{path}/access_lines.parquet")
    streams.merge_minute_counts(spark, path, table)
    arrived.where("line_id % 2 = 1").write.mode("append").parquet(f"{path}/access_lines.parquet")
    got = streams.merge_minute_counts(spark, path, table)
    monkeypatch.undo()
    time.tzset()
    assert sorted(tuple(r) for r in got.collect()) == expected_counts(spark, rows)


def test_hourly_merge_while_lines_still_arrive(spark, tmp_path):
    path, table = str(tmp_path / "tables"), str(tmp_path / "table")
    rows = lines_df(spark, 0, 40)
    arrived = rows.withColumn("received_at", F.expr("timestamp_seconds(1729987200 + 60 * line_id * 2)"))
    for first, last in ((0, 14), (15, 39)):
        arrived.where(F.col("line_id").between(first, last)).write.mode("append").parquet(f"{path}/access_lines.parquet")
        got = streams.merge_minute_counts(spark, path, table)
        seen = expected_counts(spark, rows.where(F.col("line_id") <= last))
        assert sorted(tuple(r) for r in got.collect()) == seen
    streams.merge_minute_counts(spark, path, table, complete=True)
    assert sorted(tuple(r) for r in KeyedCountTable(spark, table).current().collect()) == seen


def test_volume_gate_admits_the_smallest_busy_series(spark):
    cfg = DetectorSettings(min_baseline_mean=4.15)
    totals = spark.createDataFrame([(248,), (249,), (250,)], "series_total long")
    assert [r[0] for r in totals.where(detect.can_alarm(cfg)).collect()] == [249, 250]


def test_merge_rewrites_only_the_days_it_touches(spark, tmp_path):
    table = KeyedCountTable(spark, str(tmp_path / "counts"))
    schema = "series_key string, bucket string, n bigint"
    table.merge(1, spark.createDataFrame([("k", "202403040801", 2), ("k", "202403050801", 1)], schema))
    table.merge(2, spark.createDataFrame([("k", "202403050801", 4)], schema))
    assert [p.name for p in (tmp_path / "counts/versions/version=2").glob("day=*")] == ["day=20240305"]
    table.merge(3, spark.createDataFrame([], schema))
    assert sorted(tuple(r) for r in table.current().collect()) == [("k", "202403040801", 2), ("k", "202403050801", 5)]


def test_relay_and_documents_take_json_text_between_restarts(spark, tmp_path):
    # Made-up point records, one of them broken, delivered as files of JSON lines.
    record = '{"endpointResponseCode": "/a_200", "bucket": "20240304080%d", "unixTimestamp": 170954040%d, "value": 3}'
    landing = tmp_path / "landing"
    landing.mkdir()
    for delivery in (1, 2):
        (landing / f"{delivery}.json").write_text(record % (delivery, delivery) + "\n{broken\n")
        for name, job in (("lines", jobs.relay_metrics_continuously), ("documents", jobs.store_documents_continuously)):
            paths = [str(tmp_path / name / part) for part in ("out", "bad", "checkpoint")]
            jobs.run_to_end(job(spark, str(landing), *paths, pace=jobs.Pace(max_files=1), text=True))
    lines = [r.value for r in spark.read.text(str(tmp_path / "lines/out")).collect()]
    assert sorted(line.split()[-1] for line in lines if ".value " in line) == ["1709540401", "1709540402"]
    assert spark.read.parquet(str(tmp_path / "documents/out")).count() == 2
    assert spark.read.parquet(str(tmp_path / "documents/bad")).count() == 2


def test_a_log_file_gives_the_same_points_as_the_table(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{tables}/access_lines.parquet").where("line is not null and not contains(line, '\n')")
    lines.select("line").write.text(str(tmp_path / "log"))
    got = detection.detect_in_log_files(spark, str(tmp_path / "log"))
    expected = detection.detect_endpoint_anomalies(spark, tables)
    assert expected.count() and not got.exceptAll(expected).count() and not expected.exceptAll(got).count()


def test_alarm_changes_add_up_to_the_alarms(spark, data_dir, tmp_path):
    tables, root = str(tmp_path / "tables"), str(tmp_path / "runs")
    lines = spark.read.parquet(f"{data_dir}/sf0.01/access_lines.parquet")
    arrived = [F.col("received_at") < dt.datetime(2024, 3, 4, hour) for hour in (13, 14)]
    lines.where(arrived[0]).write.parquet(f"{tables}/access_lines.parquet")
    streams.hourly_alarm_changes(spark, tables, root, complete=True)
    lines.where(arrived[1] & ~arrived[0]).write.mode("append").parquet(f"{tables}/access_lines.parquet")

    def alarms_left(changes):
        left = set()
        for row in changes.orderBy("arrival_hour").collect():
            key = row["series_key"], row["bucket"]
            (left.add if row["change"] == "raised" else left.remove)(key)
        return left

    def alarms_over_all():
        return {(r["series_key"], r["bucket"]) for r in detection.alarm_events(spark, tables).collect()}

    part = streams.hourly_alarm_changes(spark, tables, root, complete=True)
    assert alarms_left(part) == alarms_over_all()
    lines.where(~arrived[1]).write.mode("append").parquet(f"{tables}/access_lines.parquet")
    whole = streams.hourly_alarm_changes(spark, tables, root, complete=True)
    assert alarms_left(whole) == alarms_over_all() != set()
    written = sorted(p.stat().st_mtime_ns for p in (tmp_path / "runs").rglob("*.parquet"))
    again = streams.hourly_alarm_changes(spark, tables, root, complete=True)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, whole.collect()))
    assert sorted(p.stat().st_mtime_ns for p in (tmp_path / "runs").rglob("*.parquet")) == written


def test_keys_with_line_breaks_give_no_broken_lines(spark, tmp_path):
    # Made-up point records; the key of the second one would tear its lines apart.
    record = '{"endpointResponseCode": "%s_200", "bucket": "202403040801", "unixTimestamp": 1709540401, "value": 3}'
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "1.json").write_text(record % "/a" + "\n" + record % "/a\\nb" + "\n")
    out, bad, checkpoint = (str(tmp_path / part) for part in ("out", "bad", "checkpoint"))
    jobs.run_to_end(jobs.relay_metrics_continuously(spark, str(landing), out, bad, checkpoint, text=True))
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines and all(line.startswith("accesslog.__a_200.") for line in lines)
    assert [r.payload for r in spark.read.parquet(bad).collect()] == [record % "/a\\nb"]


def test_reshipped_lines_are_loaded_once(spark, tmp_path):
    path, root = str(tmp_path / "tables"), str(tmp_path / "root")
    rows = lines_df(spark, 0, 20)
    again = rows.where("line_id < 5").withColumn("line_id", F.col("line_id") + 100)
    other_file = rows.where("line_id = 7").withColumn("line_id", F.lit(200).cast("bigint")).withColumn("file_name", F.lit("g"))
    later = again.unionByName(other_file).withColumn("received_at", F.col("received_at") + F.expr("interval 30 hours"))
    rows.write.parquet(f"{path}/access_lines.parquet")
    streams.load_requests_once(spark, path, root, complete=True)
    later.write.mode("append").parquet(f"{path}/access_lines.parquet")
    assert streams.load_requests_once(spark, path, root).count() == 20  # the newest hour may still grow
    for _ in range(2):
        got = streams.load_requests_once(spark, path, root, complete=True).select("line_id", "copies").collect()
        assert sorted(map(tuple, got)) == [(i, 2 if i < 5 else 1) for i in range(20)] + [(200, 1)]


def test_a_backlog_of_hours_is_stored_in_one_step(spark, tmp_path):
    path = str(tmp_path / "tables")
    rows = lines_df(spark, 0, 40, with_noise=True)
    arrived = rows.withColumn("received_at", F.expr("timestamp_seconds(1729987200 + 3600 * (line_id % 5))"))
    arrived.write.parquet(f"{path}/access_lines.parquet")
    streams.load_requests_once(spark, path, str(tmp_path / "once"), complete=True)
    streams.merge_minute_counts(spark, path, str(tmp_path / "counts"), complete=True)
    for table in ("once/requests", "counts"):
        ledger = spark.read.parquet(str(tmp_path / table / "ledger"))
        assert ledger.count() == 5 and ledger.select("version").distinct().count() == 1
    bad = spark.read.parquet(str(tmp_path / "once/malformed"))
    assert sorted(r["line_id"] for r in bad.collect()) == [i for i in range(40) if i % 11 == 0]


def test_runs_that_are_due_together_are_one_step(spark, data_dir, tmp_path):
    changes = streams.hourly_alarm_changes(spark, f"{data_dir}/sf0.01", str(tmp_path), complete=True)
    assert changes.select("arrival_hour").distinct().count() > 1
    assert len(list((tmp_path / "runs/changes").iterdir())) == 1
