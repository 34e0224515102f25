"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit for each of the 64 bits of its shingles' hashes: 1 if
that bit is set in over half of them. Similar documents differ in few bits. Two fingerprints
that differ in at most 3 bits agree on one of any 4 groups of bits, so they meet in a bucket
keyed by such a group. Within buckets they are compared bit-sliced: one word holds the same
bit of 64 fingerprints, and bitwise adders count 64 distances at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logpulse.llm.components import connected_components
from logpulse.llm.text import with_row
from logpulse.session import materialize, ship_package

SHINGLE_WORDS = 3
SEED = 42
MAX_DISTANCE = 3
GROUPS = MAX_DISTANCE + 1
MAX_BUCKET = 2_048
LANES = 4_096


def fingerprint(text: str | None) -> int:
    """SimHash of the whole text over lower-cased (A-Z) 3-word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(SHINGLE_WORDS, len(words)) - 1
    hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())]
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * np.add.reduce(bits, axis=0, dtype=np.int32) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64), index=texts.index)


def fingerprint_column(text: Column) -> Column:
    """The fingerprint as a signed long with the same 64 bits."""
    return F.pandas_udf(_fingerprints, "long").asNondeterministic()(text)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``fingerprint`` has 16 lower-case hex digits. ``component_id`` is the smallest ``doc_id``
    reachable over links between fingerprints that differ in at most 3 bits, the document
    itself included. Texts without words share fingerprint zero and are linked like others.
    Repeated rows are all returned. A null ``doc_id`` never names a component unless it has
    no other member.
    """
    ship_package(docs.sparkSession)
    printed = materialize(docs.select("doc_id", fingerprint_column(docs["text"]).alias("bits")))
    grouped = _group_fingerprints(printed, "doc_id")
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    members = grouped.select("member", "component").join(firsts, "component")
    return printed.join(members, F.col("bits") == F.col("member")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _group_fingerprints(printed: DataFrame, order: str) -> DataFrame:
    """``member, component, first``: each fingerprint, its component and its smallest ``order``."""
    prints = materialize(printed.groupBy("bits").agg(F.min(order).alias("first")))
    grouped = prints.join(connected_components(link_fingerprints(prints.select("bits"))), F.col("bits") == F.col("node"), "left")
    return grouped.select(F.col("bits").alias("member"), F.coalesce("component", "bits").alias("component"), "first")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Null ids come last. Different texts without an id, or under the same one, are told apart;
    of rows with the same id and text one stays. Columns beside ``doc_id`` and ``text`` don't
    matter.
    """
    ship_package(docs.sparkSession)
    # Two hashes, since one of 64 bits may match by chance among billions of texts without an id.
    hashes = F.xxhash64(docs["text"]), F.xxhash64(F.lit(1), docs["text"])
    key = F.struct(F.isnull(docs["doc_id"]).alias("no_id"), docs["doc_id"], *[h.alias(f"hash_{i}") for i, h in enumerate(hashes)])
    printed = materialize(docs.select(key.alias("key"), fingerprint_column(docs["text"]).alias("bits")))
    first = _group_fingerprints(printed, "key").groupBy("component").agg(F.min("first").alias("kept_key"))
    kept = with_row(docs, key=key).join(first.select("kept_key"), F.col("key") == F.col("kept_key"))
    return kept.groupBy("key").agg(F.first("row").alias("row")).select("row.*")


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (``bits``, distinct) within 3 bits.

    Every bucket yields a spanning forest of its links, not all of them. A bucket with more
    than ``MAX_BUCKET`` fingerprints is split by further groups of the bits still free, again
    and again; few free bits allow few fingerprints, so this ends.
    """
    level = prints.select("bits", _explode_masks(_split_twice())).withColumn("key", F.col("bits").bitwiseAND(F.col("mask")))
    links = None
    while True:
        sizes = level.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
        level = materialize(level.join(sizes, ["mask", "key"]))
        small = level.where(F.col("size") <= MAX_BUCKET)
        found = (
            small.select("mask", "key", "bits")
            .repartition("mask", "key")
            .sortWithinPartitions("mask", "key", "bits")
            .mapInArrow(_compare_buckets, "a long, b long")
        )
        links = found if links is None else links.union(found)
        crowded = level.where(F.col("size") > MAX_BUCKET)
        used = [r["mask"] for r in crowded.select("mask").distinct().collect()]
        if not used:
            return links
        masks = {mask: _split(mask) for mask in used}
        options = F.create_map(*[x for m, parts in masks.items() for x in (F.lit(m), F.array(*map(F.lit, parts)))])
        level = crowded.select("bits", F.explode(F.element_at(options, F.col("mask"))).alias("mask"))
        level = level.withColumn("key", F.col("bits").bitwiseAND(F.col("mask"))).distinct()


def _split(mask: int) -> list[int]:
    """``mask`` (a signed long) joined with each of 4 equal groups of the bits it leaves free."""
    free = [b for b in range(64) if not mask >> b & 1]
    size = -(-len(free) // GROUPS)
    groups = [free[i : i + size] for i in range(0, len(free), size)]
    return [_signed((mask | sum(1 << b for b in g)) & (2**64 - 1)) for g in groups]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _split_twice() -> list[int]:
    return [deeper for mask in _split(0) for deeper in _split(mask)]


def _explode_masks(masks: list[int]) -> Column:
    return F.explode(F.array(*map(F.lit, masks))).alias("mask")


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted buckets; rows of a bucket that may go on in the next batch wait for it."""
    waiting = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([waiting, np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
        last = (rows[:2] == rows[:2, -1:]).all(axis=0)
        yield _spanning_links(rows[:, ~last])
        waiting = rows[:, last]
    yield _spanning_links(waiting)


def _spanning_links(rows: np.ndarray) -> pa.RecordBatch:
    """Links that join all fingerprints within the radius in each bucket (mask, key, bits)."""
    prints = rows[2].view(np.uint64)
    n = len(prints)
    ends = np.flatnonzero(np.append((rows[:2, 1:] != rows[:2, :-1]).any(axis=0), True)) + 1 if n else np.empty(0, int)
    sizes = np.diff(ends, prepend=0)
    begin, end = np.repeat(ends - sizes, sizes), np.repeat(ends, sizes)
    root, links = np.arange(n), []
    for start in range(0, n, LANES):
        here = np.arange(start, min(start + LANES, n))
        step = 1
        while len(here := here[here + step < end[here]]):
            near = here[_within_radius(prints[here], prints[here + step])]
            for i in near[root[near] != root[near + step]].tolist():
                a, b = root[i], root[i + step]
                if a != b:
                    bucket = root[begin[i] : end[i]]
                    bucket[bucket == max(a, b)] = min(a, b)
                    links.append((i, i + step))
            step += 1
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(rows[2][pairs[:, k]]) for k in range(2)], names=["a", "b"])


def _within_radius(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether each pair differs in at most 3 bits, for 64 pairs in each machine word.

    The planes of differing bits are added up in two bit-sliced counters with carry; a carry
    out of them means 4 or more. The rest is skipped once that holds for all pairs.
    """
    differing = (left ^ right).view(np.uint8).reshape(-1, 8)
    lanes = np.zeros((-(-len(left) // 64) * 64, 8), np.uint8)
    lanes[: len(left)] = differing
    ones = twos = np.zeros(len(lanes) // 64, np.uint64)
    over = ~_lane_mask(len(left), len(ones))
    for byte in range(8):
        planes = np.packbits(np.unpackbits(lanes[:, byte : byte + 1], axis=1).T.copy(), axis=1, bitorder="little").view(np.uint64)
        for plane in planes:
            carry = ones & plane
            ones = ones ^ plane
            over = over | (twos & carry)
            twos = twos ^ carry
        if (over == np.uint64(2**64 - 1)).all():
            break
    return np.unpackbits((~over).view(np.uint8), bitorder="little")[: len(left)].astype(bool)


def _lane_mask(used: int, n_words: int) -> np.ndarray:
    return np.packbits(np.arange(n_words * 64) < used, bitorder="little").view(np.uint64)
