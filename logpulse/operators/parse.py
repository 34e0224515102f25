"""Parse raw access lines into typed requests.

Lines are screened in the order the detector needs: first the grammar, then the noise
rules on the raw target, then redirects, and only then the numeric and time fields. So a
noise line with a broken number never counts as an error.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions import grammar as g

# Every reason a line can get, in the order the rules are tried.
REASONS = (
    ["malformed"]
    + [name for name, _ in g.noise_rules()]
    + ["redirect", "bad_field", "kept"]
)

REQUEST_COLUMNS = [
    "line_id",
    "ip",
    "port",
    "time_text",
    "method",
    "target",
    "endpoint",
    "protocol",
    "status",
    "content_size",
    "referrer",
    "user_agent",
    "duration",
    "ts",
    "bucket",
    "series_key",
]


@dataclass(frozen=True)
class LogRules:
    """Site-specific parts of the noise and normalisation rules."""

    login_host: str = g.DEFAULT_LOGIN_HOST
    collapsed_routes: tuple[str, ...] = field(default=(g.DEFAULT_COLLAPSED_ROUTE,))


DEFAULT_RULES = LogRules()
SPREAD_BYTES = 1 << 30


def spread_over_cores(lines: DataFrame) -> DataFrame:
    """Spread a batch input that arrives in fewer partitions than the cluster has cores.

    Parsing is CPU-bound (one regex pass per line), so a scan of a few row groups would
    leave most cores idle. Only an input of at most ``SPREAD_BYTES`` by Spark's own estimate is
    repartitioned, however many cores there are; any other is left as it is.
    """
    if lines.isStreaming:
        return lines
    if lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > SPREAD_BYTES:
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def _with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_parts``, the line's fields, evaluated exactly once per line.

    The split is produced through a one-row ``inline`` generator. Catalyst neither pushes
    later filters below a generator nor merges projections across it, so the grammar regex
    is not copied into every predicate and field expression that reads a field.
    """
    lines = spread_over_cores(lines)
    staged = lines.withColumn("_rewritten", g.rewrite_line(F.col("line")))
    parts = g.fields_of(F.col("_rewritten")).alias("_parts")
    columns = [F.col(c) for c in lines.columns]
    return staged.select(F.inline(F.array(F.struct(*columns, parts))))


def _field(name: str) -> Column:
    return g.field(F.col("_parts"), name)


def _fields_valid() -> Column:
    size = _field("size_text")
    return (
        g.is_integer_text(_field("status_text"), "int")
        & ((size == "-") | g.is_integer_text(size, "bigint"))
        & g.is_integer_text(_field("duration_text"), "bigint")
        & g.parse_time(_field("time_text")).isNotNull()
    )


def _is_redirect() -> Column:
    return _field("status_text").rlike(g.whole(g.REDIRECT_PATTERN))


def _screen(lines: DataFrame, rules: LogRules) -> DataFrame:
    """Adds ``_parts`` and a coarse ``_verdict``: malformed, noise, redirect, bad_field or kept."""
    checks = [c for _, c in g.noise_checks(_field("target"), rules.login_host)]
    noise = checks[0]
    for check in checks[1:]:
        noise = noise | check
    verdict = (
        F.when(F.col("_parts").isNull(), "malformed")
        .when(noise, "noise")
        .when(_is_redirect(), "redirect")
        .when(~_fields_valid(), "bad_field")
        .otherwise("kept")
    )
    return _with_fields(lines).withColumn("_verdict", verdict)


def line_reasons(lines: DataFrame, rules: LogRules = DEFAULT_RULES) -> DataFrame:
    """Adds ``reason``: the first rule that removes the line from analysis, or 'kept'."""
    reason = F.when(F.col("_parts").isNull(), "malformed")
    for name, check in g.noise_checks(_field("target"), rules.login_host):
        reason = reason.when(check, name)
    reason = reason.when(_is_redirect(), "redirect").when(~_fields_valid(), "bad_field").otherwise("kept")
    return _with_fields(lines).withColumn("reason", reason).drop("_parts")


def _typed(screened: DataFrame, rules: LogRules, keep: list[str] = ()) -> DataFrame:
    size = _field("size_text")
    ts = g.parse_time(_field("time_text"))
    target = _field("target")
    endpoint = g.endpoint_of(target, list(rules.collapsed_routes))
    status = _field("status_text").try_cast("int")
    typed = screened.select(
        "line_id",
        *keep,
        _field("ip").alias("ip"),
        _field("port").alias("port"),
        _field("time_text").alias("time_text"),
        _field("method").alias("method"),
        target.alias("target"),
        endpoint.alias("endpoint"),
        _field("protocol").alias("protocol"),
        status.alias("status"),
        F.when(size == "-", F.lit(0).cast("bigint")).otherwise(size.try_cast("bigint")).alias("content_size"),
        _field("referrer").alias("referrer"),
        _field("user_agent").alias("user_agent"),
        _field("duration_text").try_cast("bigint").alias("duration"),
        ts.alias("ts"),
    )
    return typed.withColumn("bucket", F.date_format("ts", g.BUCKET_FORMAT)).withColumn(
        "series_key", F.concat_ws("_", "endpoint", F.col("status").cast("string"))
    )


def parse_logs(
    lines: DataFrame, rules: LogRules = DEFAULT_RULES, on_error: str = "drop", keep: list[str] = ()
) -> DataFrame:
    """Kept requests, one typed row per kept line (copies of a line give copies of the row).

    ``lines`` needs ``line_id``, ``line`` and the columns to ``keep`` beside the parsed ones. ``on_error`` says what happens to a line that
    breaks the grammar, or that survives the noise and redirect rules with a bad number or
    time: 'fail' stops the job at the first one, 'drop' leaves it out (see
    ``quarantine_lines`` for the list).
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    screened = _screen(lines.select("line_id", "line", *keep), rules)
    verdict = F.col("_verdict")
    if on_error == "fail":
        wanted = F.when(
            verdict.isin("malformed", "bad_field"),
            F.raise_error(F.concat(F.lit("malformed access line: "), F.col("line"))).cast("boolean"),
        ).otherwise(verdict == "kept")
    else:
        wanted = verdict == "kept"
    return _typed(screened.filter(wanted), rules, keep=keep).select(*REQUEST_COLUMNS, *keep)


def quarantine_lines(lines: DataFrame, rules: LogRules = DEFAULT_RULES) -> DataFrame:
    """Lines that break the grammar ('grammar') or survive the filters with a bad field ('field').

    Noise and redirect lines are never listed, even with a bad number or time.
    """
    screened = _screen(lines, rules)
    reason = F.when(F.col("_verdict") == "malformed", "grammar").otherwise("field")
    return (
        screened.filter(F.col("_verdict").isin("malformed", "bad_field"))
        .withColumn("reason", reason)
        .drop("_parts", "_verdict")
    )


def keys_or_bad_lines(lines: DataFrame, rules: LogRules = DEFAULT_RULES) -> DataFrame:
    """``series_key, bucket`` of each kept line; for a line to quarantine, ``bad`` instead.

    ``bad`` holds all columns of the line and the ``reason`` that ``quarantine_lines`` gives.
    """
    screened = _screen(lines, rules).filter(F.col("_verdict").isin("kept", "malformed", "bad_field"))
    reason = F.when(F.col("_verdict") == "malformed", "grammar").otherwise("field")
    bad = F.when(F.col("_verdict") != "kept", F.struct(*lines.columns, reason.alias("reason")))
    typed = _typed(screened.withColumn("bad", bad), rules, keep=["bad"])
    kept = F.col("bad").isNull()
    return typed.select(*[F.when(kept, F.col(c)).alias(c) for c in ("series_key", "bucket")], "bad")


def requests_or_bad_lines(lines: DataFrame, keep: list[str] = (), rules: LogRules = DEFAULT_RULES) -> DataFrame:
    """Each kept request with the columns to ``keep``; for a line to quarantine, ``bad`` beside them.

    ``bad`` is as in ``keys_or_bad_lines``, and null for a kept request.
    """
    screened = _screen(lines, rules).filter(F.col("_verdict").isin("kept", "malformed", "bad_field"))
    reason = F.when(F.col("_verdict") == "malformed", "grammar").otherwise("field")
    bad = F.when(F.col("_verdict") != "kept", F.struct(*lines.columns, reason.alias("reason")))
    return _typed(screened.withColumn("bad", bad), rules, keep=[*keep, "bad"]).select(*REQUEST_COLUMNS, *keep, "bad")


def timely_keys_or_lines_aside(
    lines: DataFrame, wait_minutes: int, scored_to: str = "", rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """``series_key, bucket`` of each kept line that arrived in time; for a line to set aside, ``bad`` instead.

    ``bucket`` is the UTC minute. A line is in time if it was received less than ``wait_minutes`` after the
    end of its minute, and that minute is later than ``scored_to``. ``bad`` holds all columns of the line and a
    ``reason``: those of ``quarantine_lines``, ``no_utc_time`` or ``late``.
    """
    screened = _screen(lines, rules).filter(F.col("_verdict").isin("kept", "malformed", "bad_field"))
    screened = screened.withColumn("_row", F.struct(*lines.columns)).withColumn("_time_text", _field("time_text"))
    typed = _typed(screened, rules, keep=["_row", "_verdict", "line", "received_at", "_time_text"])
    typed = typed.withColumn("_utc", _offset_columns(F.col("ts"))[1])
    typed = typed.withColumn("_bucket", F.date_format("_utc", g.BUCKET_FORMAT))
    closes = F.timestamp_add("MINUTE", F.lit(1 + wait_minutes), F.date_trunc("minute", "_utc"))
    in_time = (F.col("received_at") < closes) & (F.col("_bucket") > scored_to)
    reason = (
        F.when(F.col("_verdict") == "malformed", "grammar")
        .when(F.col("_verdict") == "bad_field", "field")
        .when(F.col("_utc").isNull(), "no_utc_time")
        .when(~F.coalesce(in_time, F.lit(False)), "late")
    )
    typed = typed.withColumn("_reason", reason)
    timely = F.col("_reason").isNull()
    return typed.select(
        F.when(timely, F.col("series_key")).alias("series_key"),
        F.when(timely, F.col("_bucket")).alias("bucket"),
        F.when(~timely, F.struct("_row.*", F.col("_reason").alias("reason"))).alias("bad"),
    )


def reason_breakdown(lines: DataFrame, rules: LogRules = DEFAULT_RULES) -> DataFrame:
    """Lines and share per reason; every reason appears, zero counts included."""
    spark = lines.sparkSession
    counted = line_reasons(lines.select("line", "line_id"), rules).groupBy("reason").agg(F.count("*").alias("lines"))
    all_reasons = spark.createDataFrame([(r, i) for i, r in enumerate(REASONS)], "reason string, ordinal int")
    out = all_reasons.join(F.broadcast(counted), "reason", "left").select(
        "reason", "ordinal", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )
    total = F.sum("lines").over(Window.partitionBy())
    return out.select(
        "reason", "lines", F.when(total > 0, F.col("lines") / total).otherwise(F.lit(0.0)).alias("share"), "ordinal"
    ).orderBy("ordinal").drop("ordinal")


def _offset_columns(ts: Column) -> list[Column]:
    """The written UTC offset and the true instant it implies.

    The offset text runs from the space after the time up to the next ']'. When it reads
    ``+hhmm`` or ``-hhmm``, ``offset_minutes`` is its signed value and ``ts_utc`` is ``ts``
    (the wall clock read as UTC) minus that offset; otherwise both are null. Needs the
    ``line`` and ``_time_text`` columns.
    """
    rest = F.expr("substr(line, instr(line, concat('[', _time_text, ' ')) + length(_time_text) + 2)")
    text = F.substring_index(rest, "]", 1)
    valid = text.rlike(r"^[+-][0-9]{4}\z")
    magnitude = F.substring(text, 2, 2).cast("int") * 60 + F.substring(text, 4, 2).cast("int")
    minutes = F.when(valid, F.when(F.substring(text, 1, 1) == "-", -magnitude).otherwise(magnitude))
    return [
        minutes.alias("offset_minutes"),
        F.when(valid, F.timestamp_add("MINUTE", -minutes, ts)).alias("ts_utc"),
    ]


def parse_logs_with_offset(lines: DataFrame, rules: LogRules = DEFAULT_RULES) -> DataFrame:
    """Kept requests with ``offset_minutes`` and ``ts_utc`` from each line's written offset."""
    screened = _screen(lines.select("line_id", "line"), rules).filter(F.col("_verdict") == "kept")
    screened = screened.withColumn("_time_text", _field("time_text"))
    typed = _typed(screened, rules, keep=["line", "_time_text"])
    offset = _offset_columns(F.col("ts"))
    return typed.select(*REQUEST_COLUMNS, *offset)
