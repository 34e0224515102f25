"""Parsing, noise rules and normalisation on small lines built here (all made up)."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logpulse.operators import parse

LINE_1 = (
    '192.0.2.10 40001 - "-|-" [05/Mar/2024:09:15:42 -0200] '
    '"GET /shop.example/pay/receipt.jhtml?c=abc HTTP/1.1" 200 2048 "" "Agent/5.0 (Linux; Test)" "req-1" 120500'
)
LINE_2 = '192.0.2.11 40002 - "-|-" [05/Mar/2024:09:16:03 -0200] "- /-- -" 408 - "-" "-" "-" 9'


def line(target: str, status: str = "200", size: str = "10", duration: str = "5", time: str = "05/Mar/2024:09:15:42") -> str:
    return f'192.0.2.1 1 - "-|-" [{time} -0300] "GET {target} HTTP/1.1" {status} {size} "" "agent/1" "r" {duration}'


def lines_df(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id bigint, line string")


def test_sample_lines_parse_to_fields(spark):
    rows = {r.line_id: r for r in parse.parse_logs(lines_df(spark, [LINE_1, LINE_2])).collect()}
    one, two = rows[0], rows[1]
    assert (one.ip, one.port, one.method, one.protocol) == ("192.0.2.10", "40001", "GET", "/1.1")
    assert one.endpoint == "/shop.example/pay/receipt.jhtml"
    assert (one.status, one.content_size, one.duration) == (200, 2048, 120500)
    assert (one.referrer, one.user_agent) == ("", "Agent/5.0 (Linux; Test)")
    assert (one.bucket, one.series_key) == ("202403050915", "/shop.example/pay/receipt.jhtml_200")
    assert str(one.ts) == "2024-03-05 09:15:42"
    assert (two.method, two.protocol, two.endpoint, two.content_size) == ("-", "-", "/--", 0)
    assert (two.referrer, two.user_agent, two.series_key, two.bucket) == ("-", "-", "/--_408", "202403050916")


DROPPED = [
    "/auth.example/cryptologin/x", "/a.jpg", "/a.gif", "/a.png", "/p?img=a.png", "/hc.html", "/abchc.html",
    "/server-status?auto", "/favicon.ico", "/robots.txt", "/checkout/metrics/info.jhtml",
    "/checkout/metrics/save.jhtml", "/cart;sid=1", "/p?a=1;b=2", "/x</pre>", '/a"b',
]
KEPT = [
    "/other.example/cryptologin/x", "/a.PNG", "/a.jpeg", "/a.css", "/a.png?v=1", "/hc.html?x=1",
    "/server_status", "/other.ico", "/robots.txt.bak", "/metrics/info.jhtml", "/cart%3Bsid=1", "/x<pre>", 'a"b',
]


@pytest.mark.parametrize("target", DROPPED)
def test_noise_targets_are_dropped(spark, target):
    assert parse.parse_logs(lines_df(spark, [line(target)])).count() == 0


@pytest.mark.parametrize("target", KEPT)
def test_similar_targets_are_kept(spark, target):
    assert parse.parse_logs(lines_df(spark, [line(target)])).count() == 1


def test_redirect_statuses(spark):
    texts = [line("/a", status=s) for s in ["300", "304", "309", "200", "310", "404", "500"]]
    kept = sorted(r.status for r in parse.parse_logs(lines_df(spark, texts)).collect())
    assert kept == [200, 310, 404, 500]


def test_endpoint_normalisation(spark):
    cases = {
        "/a?x=1?y=2": "/a",
        "/a#top": "/a#top",
        "api.example/v2/transactions/42?x=1": "api.example/v2/transactions/",
        "/api.example/v2/transactions/42?x=1": "/api.example/v2/transactions/42",
    }
    df = parse.parse_logs(lines_df(spark, [line(t) for t in cases]))
    got = {r.target: r.endpoint for r in df.collect()}
    assert got == cases


def test_reasons_follow_rule_order(spark):
    texts = [
        "",
        '203.0.113.9 - - [05/Mar/2024:09:15:42 -0300] "GET / HTTP/1.1" 200 10 "-" "agent"',
        line("/a.png", status="304"),
        line("/a", status="302", duration="-"),
        line("/a", duration="-"),
        line("/a", size="12k"),
        line("/a", time="31/Feb/2024:09:15:42"),
        line("/a", size="-"),
    ]
    got = [r.reason for r in parse.line_reasons(lines_df(spark, texts)).orderBy("line_id").collect()]
    assert got == ["malformed", "malformed", "image", "redirect", "bad_field", "bad_field", "bad_field", "kept"]


@pytest.mark.parametrize(
    "bad",
    [
        "",
        '203.0.113.9 - - [05/Mar/2024:09:15:42 -0300] "GET / HTTP/1.1" 200 10 "-" "agent"',
        '192.0.2.1 1 - "-|-" [05/Mar/2024:09:15:42 -0300] "GET /a HTTP/1.1" 200 10 "" "" "r" 5',
        line("/a", duration="-"),
    ],
)
def test_fail_mode_stops_on_broken_lines(spark, bad):
    with pytest.raises(PySparkException):
        parse.parse_logs(lines_df(spark, [line("/ok"), bad]), on_error="fail").collect()


def test_fail_mode_ignores_broken_numbers_on_noise(spark):
    df = parse.parse_logs(lines_df(spark, [line("/a.png", duration="-"), line("/ok")]), on_error="fail")
    assert [r.endpoint for r in df.collect()] == ["/ok"]


def test_copies_of_a_line_give_copies_of_the_row(spark):
    assert parse.parse_logs(lines_df(spark, [line("/a"), line("/a")])).count() == 2


def test_written_offset_gives_the_utc_instant(spark):
    df = parse.parse_logs_with_offset(lines_df(spark, [line("/a"), LINE_1]))
    got = {r.line_id: (r.offset_minutes, str(r.ts_utc)) for r in df.collect()}
    assert got[0] == (-180, "2024-03-05 12:15:42")
    assert got[1] == (-120, "2024-03-05 11:15:42")


def test_quarantine_lists_grammar_and_field_errors_only(spark):
    texts = ["", line("/a.png", duration="-"), line("/a", duration="-"), line("/ok")]
    df = lines_df(spark, texts).withColumn("server", F.lit("s")).withColumn("file_name", F.lit("f"))
    got = sorted((r.line_id, r.reason) for r in parse.quarantine_lines(df).collect())
    assert got == [(0, "grammar"), (2, "field")]


def test_string_checks_agree_with_the_rule_patterns(spark):
    from logpulse.functions import grammar as g

    targets = DROPPED + KEPT + ["", "/", '"', "/x.png.", "x.png", "/a;", ";", "/a\tb.gif", "/é.png", "/a.png ", "hc.htm", "/a/b?c=hc.html"]
    df = spark.createDataFrame([(t,) for t in targets], "target string")
    target = F.col("target")
    checks = dict(g.noise_checks(target))
    cols = []
    for name, pattern in g.noise_rules():
        cols.append((target.rlike(g.whole(pattern)) == checks[name]).alias(name))
    for row in df.select("target", *cols).collect():
        assert all(row[1:]), row
