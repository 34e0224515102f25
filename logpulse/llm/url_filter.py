"""Judge URLs by a list of host and path rules.

A rule names a host and the start of a path. It fits a URL when the URL's host is the
rule's host or a subdomain of it and the URL's path starts with the rule's path. Instead of
comparing every URL with every rule, each URL is expanded into the host-suffix and
path-prefix expressions that a rule of the list could have, and these are equi-joined with
the rules on a short prefix of their digest; the full digest then confirms the match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; case is kept."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as ``(verdict, host, path)`` as a table for :func:`judge_urls`."""
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``pages``, in place of columns so named.

    ``rules`` has ``verdict, host, path``. The longest fitting rule decides; among rules of
    equal length the one with the longer host, and of two verdicts for one rule ``block``.
    A URL that no rule fits gets a null ``rule`` and the ``default`` verdict. A null URL, or
    one without ``://``, has an empty host and path. Repeated rows are all kept; rules with
    a null host or verdict are ignored and a null path counts as empty.
    """
    rules = rules.where("host is not null and verdict is not null").select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict"
    )
    rules = rules.groupBy("rule_host", "rule_path").agg(F.max_by("verdict", F.col("verdict") == "block").alias("verdict"))
    rules = rules.withColumn("rule", F.concat("rule_host", "rule_path")).withColumn("digest", F.sha2("rule", 256))
    shapes = _rule_shapes(rules)

    parts = pages.select(url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path")).distinct()
    matches = (
        parts.select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), shapes)).alias("expression"))
        .withColumn("url_digest", F.sha2("expression", 256))
        .join(
            rules.withColumn("prefix", F.substring("digest", 1, PREFIX_HEX_DIGITS)),
            (F.substring("url_digest", 1, PREFIX_HEX_DIGITS) == F.col("prefix")) & (F.col("url_digest") == F.col("digest")),
        )
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), F.length("rule_host"), "rule", "verdict")).alias("best"))
        .select(F.col("host").alias("m_host"), F.col("path").alias("m_path"), "best")
    )
    kept = [pages[f"`{c}`"] for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"))
    return judged.join(matches, (judged.host == matches.m_host) & (judged.path == matches.m_path), "left").select(
        *[judged[f"`{c}`"] for c in judged.columns],
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _rule_shapes(rules: DataFrame) -> list[tuple[int, int]]:
    """The (host labels, path length) pairs that occur in the rules.

    There are at most as many as a URL has labels times characters, however long the list.
    """
    shapes = rules.select(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("length"))
    return sorted((r.labels, r.length) for r in shapes.distinct().toLocalIterator())


def _expressions(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Host suffix + path prefix of each shape that the URL is long enough for."""
    if not shapes:
        return F.array().cast("array<string>")
    pairs = F.array(*[F.struct(F.lit(labels).alias("labels"), F.lit(length).alias("length")) for labels, length in shapes])
    fits = F.filter(
        pairs, lambda s: (s.labels <= F.size(F.split(host, r"\."))) & (s.length <= F.length(path)) & (host != "")
    )

    def expression(shape: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -shape.labels)
        return F.concat(suffix, F.substring(path, F.lit(1), shape.length))

    return F.transform(fits, expression)
