"""Jobs without reference SQL, checked by exact round trips or brute force."""

import json
import math

from pyspark.sql import functions as F

from logpulse.operators import alarms, quotes
from logpulse.functions.metric_patterns import pattern_regex
from logpulse.plans import detection, requests
from tests import compare


def test_bucket_count_maps_match_counts(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    counts = {(r.series_key, r.bucket): r.n for r in requests.minute_request_counts(spark, tables).collect()}
    maps = requests.bucket_count_maps(spark, tables).collect()
    assert sum(len(r.counts) for r in maps) == len(counts)
    for r in maps:
        assert r.keys == len(r.counts) and r.total == sum(r.counts.values())
        assert all(counts[(k, r.bucket)] == n for k, n in r.counts.items())


def test_bucket_count_report_lines(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    per_bucket = {}
    for r in requests.minute_request_counts(spark, tables).collect():
        per_bucket.setdefault(r.bucket, []).append((r.series_key, r.n))
    expected = {
        b: "(" + b + "," + "".join(f"{k}::{n};" for k, n in sorted(entries, key=lambda e: e[0].encode("utf-8"))) + ")"
        for b, entries in per_bucket.items()
    }
    got = {r.bucket: r.report_line for r in detection.bucket_count_report(spark, tables).collect()}
    assert got == expected


def test_pack_then_unpack_is_the_scored_table(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    scored = compare.spark_rows(detection.score_all_series(spark, tables))
    unpacked = compare.spark_rows(alarms.unpack_series(alarms.pack_series(detection.score_all_series(spark, tables))))
    assert compare.diff(unpacked, scored) is None
    packed = detection.pack_series_points(spark, tables).collect()
    assert all([p.bucket for p in r.points] == sorted(p.bucket for p in r.points) for r in packed)
    assert {r.series_key for r in packed if r.has_alarm}


def test_approximate_distinct_counts_stay_within_tolerance(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    kept = requests.parse_access_lines(spark, tables)
    exact_keys = {r[0]: r[1] for r in kept.groupBy(F.substring("bucket", 1, 10)).agg(F.countDistinct("series_key")).collect()}
    for r in requests.approx_distinct_series_per_hour(spark, tables).collect():
        assert abs(r.approx_keys - exact_keys[r.hour]) <= max(1, 0.05 * exact_keys[r.hour])
    exact_ips = {r[0]: (r[1], r[2]) for r in kept.groupBy("series_key").agg(F.countDistinct("ip"), F.count("*")).collect()}
    for r in requests.approx_distinct_clients_per_series(spark, tables).collect():
        ips, n = exact_ips[r.series_key]
        assert abs(r.approx_clients - ips) <= max(1, 0.05 * ips) and r.requests == n


def test_metric_patterns():
    import re

    regex = pattern_regex("accesslog.*.{currentMean,currentSd}").replace(r"\z", "$")
    assert re.match(regex, "accesslog.__a_200.currentMean")
    assert not re.match(regex, "accesslog.__a_200.currentMeans")
    assert not re.match(regex, "accesslog.a.b.currentSd")
    assert not re.match(regex, "carbon.x.currentSd")


def test_quote_layout(spark):
    # A made-up record in the fixed-width layout, and damaged copies of it.
    good = "01" + "20240105" + "02" + "ZX0000000009" + "020" + "NAME PN     " + "R$" + " " * 15 + "0000000017301" + "0000000017552" + "0000000016902" + "0000000017202" + "0000000017104" + "0" * 49 + "000000000614587000" + "X" * 57
    assert len(good) >= 188
    rows = [(1, "f", good), (2, "f", good + "\r"), (3, "f", good[:150]), (4, "f", good[:60] + " " + good[61:]),
            (5, "f", good.replace("20240105", "20240230", 1))]
    df = spark.createDataFrame(rows, "record_id bigint, file_name string, record string")
    typed = {r.record_id: r for r in quotes.typed_quotes(df).collect()}
    assert sorted(typed) == [1, 2, 5]
    assert typed[1].open == 17301 and typed[1].volume == 614587000 and typed[1].name == "NAME PN     "
    assert str(typed[1].trade_ts) == "2024-01-05 03:00:00" and typed[5].trade_ts is None
    assert sorted(r.record_id for r in quotes.rejected_quotes(df).collect()) == [3, 4]
