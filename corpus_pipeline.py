"""From raw documents to token shards ready for training.

Each stage takes the documents that the stage before it kept. Between stages the documents
are written as Parquet to the shared scratch folder, so a stage that fails can be run again
without the earlier ones, and a lost executor recomputes one stage at most.

    run(spark, "/data/corpus")      # a folder with documents, labels and benchmark tables
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.llm import decontaminate, jobs, mixing, quality, simhash, token_shards
from logpulse.session import fresh_folder
from logpulse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or the rules learned from the labels."""
    rules = quality.learn_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, rules).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words match their target weights."""
    return mixing.training_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token shards in training order; return the sequences' index."""
    return token_shards.write_token_shards(docs, jobs.vocabulary(), fresh_folder(spark, "token-shards"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_target_weights),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    result = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, result, tables_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
