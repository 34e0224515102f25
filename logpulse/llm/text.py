"""What the operators share about text: what a word is, and how wide rows are carried.

A *word* is a longest run of characters other than space and ASCII control white space
(tab to carriage return); other Unicode spaces belong to words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.session import fresh_folder

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE_RUN))


def text_id(text: Column) -> list[Column]:
    """Two longs, ``id_a`` and ``id_b``, that are equal for equal texts only; null counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    return [F.xxhash64(whole).alias("id_a"), F.xxhash64(F.lit(1), whole).alias("id_b")]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared scratch folder and read back, which cuts lineage."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files behind tables that were written before the last query.

    It does so once the JVM of its driver has collected their plans, which may otherwise take longer
    than the rest of the job.
    """
    spark.sparkContext._jvm.System.gc()


def with_row(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with its columns packed into one struct ``row`` beside the given columns.

    Operators work on columns of their own, so no column of the caller can clash with them;
    ``select("row.*")`` restores the caller's rows.
    """
    packed = F.struct(*[df[f"`{name}`"].alias(name) for name in df.columns])
    return df.select(packed.alias("row"), *[c.alias(name) for name, c in columns.items()])


def once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``df.select(*columns)``, with each column computed exactly once per row.

    The row passes through a one-row generator. Catalyst doesn't push filters below it, so a
    later filter on a costly column can't copy that column's expression into itself.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
