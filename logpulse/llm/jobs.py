"""The operators applied to whole stored tables; every job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import (
    decontaminate,
    language,
    mixing,
    passages,
    personal_data,
    quality,
    secret_scan,
    simhash,
    substrings,
    token_shards,
    url_filter,
)
from logpulse.session import fresh_folder
from logpulse.sources.tables import read_table

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's URL by ``URL_RULES``."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.rule_table(spark, URL_RULES)).drop("url")


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, in order of finish time."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, keep=["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "finish_time",
    )
    return mixed.orderBy(F.asc_nulls_last("finish_time"), "doc_id")


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of fixed and learned quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality.learn_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, rules).select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a benchmark item in the documents, with its position and edits."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs, language.learn_languages(docs))
    return found.select("doc_id", language.is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def write_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards in training order and return the sequences' index."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_shards.write_token_shards(docs, vocabulary(), fresh_folder(spark, "token-shards"))


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A tokenizer's rank file, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)
    kinds = F.transform("found", lambda s: s["kind"])
    counts = {k: (F.size("found") - F.size(F.array_remove(kinds, k))).cast("long") for k in secret_scan.KINDS[:3]}
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count.alias(f"n_{kind}") for kind, count in counts.items()],
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("found")).alias("spans"),
    )


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.FORMS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.FORMS],
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("found")).alias("spans"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur twice or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = passages.remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier document has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = substrings.remove_repeated_bytes(docs)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
