"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of documents in a fixed random order. A document's virtual finish
time is the number of its source's words up to its end, divided by the source's target, so
all queues reach time 1 together when each has delivered its target. Sorting all documents
by finish time interleaves the sources at their target rates, and time 1 is where the
total budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.text import with_row, words

ROWS_PER_SLICE = 5_000


def source_targets(source_sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    Sources in code-point order, null last, take the ``weights`` in turn and share the sum
    of all sizes. No target exceeds ``max_repeats`` times its source's size; what a source
    cannot take is shared among the others by weight. All targets are 0 if all sizes are.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    fill = Window.orderBy("ratio", F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    # Sources fill up in order of limit / weight. `level` is the share per unit of weight if
    # every source before this one is full; the first source that it doesn't fill sets it.
    shares = (
        source_sizes.select("source", "source_size", weight.alias("weight"))
        .withColumn("ratio", limit / F.col("weight"))
        .withColumn("full_before", F.coalesce(F.sum(limit).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("total", F.sum("source_size").over(fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("weight_left"))
        .withColumn("open_level", F.when(F.col("level") <= F.col("ratio"), F.col("level")))
    )
    whole = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.first("open_level", ignorenulls=True).over(whole)
    return shares.select(
        "source", "source_size", F.least(limit, F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``row`` (the input row), ``size, source_size, target, copies, finish_time``.

    ``docs`` has ``doc_id, text, source``. ``row`` holds all its columns, or those to ``keep``: without the
    text, the shuffles carry numbers only. ``copies`` says how
    often the mix takes the document (0 to ``max_repeats``): a source with a target above its
    size is read again from the start. The document at the end of the budget is taken if at
    least half of it fits. ``finish_time`` is that of the first copy, null without words.

    The order within a source depends only on the document and ``seed``, so reruns agree;
    repeated rows stand next to each other. A null text has size 0, a null source is a
    source of its own. Running totals are summed in slices of about 5,000 documents first,
    so a source of any size is spread over many tasks.
    """
    slices = max(1, docs.count() // ROWS_PER_SLICE)
    order = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    sized = with_row(
        docs,
        source=docs["source"],
        size=F.size(words(docs["text"])).cast("long"),
        order=order,
        slice=F.pmod(F.shiftright(order, 20), F.lit(slices)),
    )
    if keep is not None:
        sized = sized.withColumn("row", F.struct(*[F.col("row")[c].alias(c) for c in keep]))
    slice_sizes = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_sizes.withColumn("offset", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    targets = source_targets(slice_sizes.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_repeats)
    plan = _join_source(offsets.drop("slice_size"), targets, [])
    within = Window.partitionBy("source", "slice").orderBy("order", "size")
    end = F.col("offset") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    timed = _join_source(sized, plan, ["slice"]).withColumn("end", end)
    return timed.select(
        "row",
        "size",
        "source_size",
        "target",
        _copies(max_repeats).alias("copies"),
        F.when(F.col("size") > 0, F.col("end") / F.col("target")).alias("finish_time"),
    )


def _copies(max_repeats: int) -> Column:
    """How many passes over the source reach the middle of the document within its target."""
    middle = F.col("end") - F.col("size") / 2
    taken = [
        F.when((F.col("size") > 0) & (middle + F.col("source_size") * F.lit(i) <= F.col("target")), 1).otherwise(0)
        for i in range(max_repeats)
    ]
    return sum(taken[1:], taken[0])


def _join_source(left: DataFrame, right: DataFrame, also: list[str]) -> DataFrame:
    """Inner join on ``source``, null included, and the columns ``also``."""
    renamed = right.withColumnsRenamed({c: f"right_{c}" for c in ["source", *also]})
    on = left["source"].eqNullSafe(renamed["right_source"])
    for c in also:
        on = on & (left[c] == renamed[f"right_{c}"])
    return left.join(renamed, on).drop(*[f"right_{c}" for c in ["source", *also]])


def training_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as the mix takes it."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
