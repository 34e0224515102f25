"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``links`` (``a``, ``b``, long).

    ``component`` is the smallest node that can be reached. Large-star and small-star steps
    alternate: each node hands its larger, then its smaller neighbours to its smallest
    neighbour, until every component is a star around its smallest node. The number of steps
    grows with the logarithm of the nodes, and no step gathers a component in one place.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).where("big <> small").distinct()
    )
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("small", "big")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = smaller.where("node > other").union(least).toDF("big", "small").distinct()
        edges = materialize(edges)
        previous, state = state, _fingerprint(edges)
        if state == previous:
            break
    roots = edges.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    return edges.select(F.col("big").alias("node"), F.col("small").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for two edge tables with the same rows."""
    digest = F.xxhash64("big", "small")
    return tuple(edges.agg(F.count("*"), F.sum(digest.cast("decimal(20,0)")), F.bit_xor(digest)).first())
