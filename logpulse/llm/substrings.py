"""Remove byte strings of 50 or more bytes that an earlier document contains too.

Exact copies of a text are settled by its first document. In the other texts, anchors (see
``anchors``) that several texts share show where strings can repeat, and the stretches around
them are brought together by anchor. Where different stretches share an anchor and, by its hash, a
50-byte string, their suffixes are sorted by the difference-cover algorithm: suffixes at two of every three
positions are named by their first three characters, recursively until the names differ, the
rest is sorted by one character and a name, and both are merged. Suffixes that agree in 50
bytes are then neighbours, and each such class knows the smallest document it occurs in.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.anchors import SubstringHash, window_minimum
from logpulse.llm.text import free_shuffles, stored, text_id
from logpulse.session import ship_package

LENGTH = 50
ANCHOR_BYTES = 16
MAX_STRETCH = 48
BLOCK_BYTES = 2_000_000
# Sorting few stretches at a time keeps their suffixes in the processor's cache.
SORT_STRETCHES = 2_000
# An anchor in more texts than one block holds is split: its 50-byte strings are brought together one by one.
CROWDED_TEXTS = BLOCK_BYTES // (2 * LENGTH)


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``values`` (positive integers) in sorted order."""
    n = len(values)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: values[i:].tolist()), np.int64)
    padded = np.concatenate([values.astype(np.int64), np.zeros(3, np.int64)])
    # With n % 3 == 1 the empty suffix at n keeps the two halves of the sample apart.
    ones = np.arange(1, n + (n % 3 == 1), 3)
    sample = np.concatenate([ones, np.arange(2, n, 3)])
    pairs = _dense(padded[sample] * (padded.max() + 1) + padded[sample + 1])
    names = _dense(pairs * (padded.max() + 1) + padded[sample + 2]) + 1
    order = np.argsort(names) if names.max() == len(names) else suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    ordered = sample[order]
    ordered = ordered[ordered < n]

    size = len(sample) + 2
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(padded[rest] * size + rank[rest + 1], kind="stable")]
    first, second = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    before = np.searchsorted(padded[first] * size + rank[first + 1], padded[rest] * size + rank[rest + 1])
    # Compare two characters and a name; names of both sides are ranks in one order.
    double = _dense(np.concatenate([padded[i] * (padded.max() + 1) + padded[i + 1] for i in (second, rest)]))
    key = double * size + rank[np.concatenate([second, rest]) + 2]
    before += np.searchsorted(key[: len(second)], key[len(second) :])
    result = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    result[place] = rest
    others = np.ones(n, bool)
    others[place] = False
    result[others] = ordered
    return result


def _dense(keys: np.ndarray) -> np.ndarray:
    """Ranks from 0 of the keys, equal keys sharing theirs."""
    order = np.argsort(keys)
    new = np.concatenate([[0], (np.diff(keys[order]) != 0).astype(np.int64)])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _anchors(data: bytes) -> tuple[SubstringHash, np.ndarray]:
    """The hash function of ``data`` and the anchor of each of its 50-byte strings."""
    hashed = SubstringHash(data)
    grams = hashed(slice(None, -ANCHOR_BYTES), slice(ANCHOR_BYTES, None))
    return hashed, window_minimum(grams, LENGTH - ANCHOR_BYTES + 1).view(np.int64)


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct anchors. ``copy`` is 0 for an anchor of one text in the batch, else
    1 in the first text and 2 in the others."""
    for batch in batches:
        doc_ids, found = [], []
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            data = text.encode("utf-8", "surrogatepass")
            if len(data) >= LENGTH:
                anchor = _anchors(data)[1]
                found.append(np.unique(anchor[np.concatenate([[True], anchor[1:] != anchor[:-1]])]))
                doc_ids.append(doc_id)
        if not found:
            continue
        anchors = np.concatenate(found)
        order = np.argsort(anchors)
        same = np.diff(anchors[order]) == 0
        copy = np.zeros(len(anchors), np.int32)
        copy[order[:-1][same]] = 1
        copy[order[1:][same]] = 2
        owners = np.repeat(np.array(doc_ids, np.int64), [len(a) for a in found])
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (anchors, owners, copy)], names=["anchor", "doc_id", "copy"])


def _keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose anchor another text has too. Rows come sorted by anchor; the last one waits for the next."""
    names = ["anchor", "doc_id"]
    held = [np.empty(0, np.int64)] * 3
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc_id, copy = (np.concatenate([h, column.to_numpy()]) for h, column in zip(held, batch.columns))
        same = anchor[1:] == anchor[:-1]
        shared = copy > 0
        shared[1:] |= same
        shared[:-1] |= same
        held = [anchor[-1:], doc_id[-1:], shared[-1:].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(a[:-1][shared[:-1]]) for a in (anchor, doc_id)], names=names)
    last = held[2] > 0
    yield pa.RecordBatch.from_arrays([pa.array(a[last]) for a in held[:2]], names=names)


def shared_anchors(texts: DataFrame) -> DataFrame:
    """``doc_id, anchors, crowded``: the anchors that a document shares with others.

    Within a batch of texts a repeated anchor is known at once, so only its first row needs to
    meet the rows of other batches, and a very common anchor doesn't gather in one task.
    """
    listed = texts.select("doc_id", "text").mapInArrow(_list_anchors, "anchor long, doc_id long, copy int")
    meeting = F.when(F.col("copy") == 2, F.xxhash64("anchor", "doc_id")).otherwise(F.col("anchor"))
    shared = listed.repartition(meeting).sortWithinPartitions("anchor").mapInArrow(_keep_shared, "anchor long, doc_id long")
    shared = stored(shared, "shared-anchors")
    crowded = shared.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED_TEXTS)
    crowded = stored(crowded, "crowded-anchors")
    free_shuffles(texts.sparkSession)
    shared = shared.join(crowded, "anchor", "left")
    return shared.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("n").isNull(), F.col("anchor"))).alias("anchors"),
        F.collect_list(F.when(F.col("n").isNotNull(), F.col("anchor"))).alias("crowded"),
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes covered by neighbouring 50-byte strings that share an anchor with another text.

    A stretch that an earlier document of the same batch has too is settled: it needs no bytes,
    and neighbouring ones become one row.
    """
    names = ["key", "doc_id", "id_a", "id_b", "start", "size", "stretch"]
    types = [*[pa.int64()] * 4, pa.int32(), pa.int32(), pa.binary()]
    for batch in batches:
        rows: list[list] = [[] for _ in names]
        first: dict[bytes, int] = {}
        for doc_id, id_a, id_b, text, anchors, crowded in zip(*(column.to_pylist() for column in batch.columns)):
            data = text.encode("utf-8", "surrogatepass")
            if len(data) < LENGTH:
                continue
            hashed, anchor = _anchors(data)
            runs = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
            ends = np.append(runs[1:], len(anchor))
            wanted = np.isin(anchor[runs], np.array(anchors, np.int64))
            pieces = [
                (value, begin, min(end, begin + MAX_STRETCH))
                for value, start, end in zip(anchor[runs[wanted]].tolist(), runs[wanted].tolist(), ends[wanted].tolist())
                for begin in range(start, end, MAX_STRETCH)
            ]
            if crowded:
                single = np.flatnonzero(np.isin(anchor, np.array(crowded, np.int64)))
                strings = hashed(single, single + LENGTH).view(np.int64)
                pieces += zip(strings.tolist(), single.tolist(), (single + 1).tolist())
            for key, begin, end in pieces:
                stretch = data[begin : end + LENGTH - 1]
                first[stretch] = min(first.get(stretch, doc_id), doc_id)
                for column, item in zip(rows, (key, doc_id, id_a, id_b, begin, end - begin, stretch)):
                    column.append(item)
        settled = np.array([first[stretch] < doc_id for doc_id, stretch in zip(rows[1], rows[-1])], bool)
        table = pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)], names=names)
        yield table.filter(pa.array(~settled))
        yield _join_neighbours(table.filter(pa.array(settled)))


def _join_neighbours(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of one text that follow each other without a gap as one row without bytes."""
    id_a, id_b, doc_id, start, size = (rows.column(c).to_numpy() for c in ("id_a", "id_b", "doc_id", "start", "size"))
    order = np.lexsort([start, doc_id, id_b, id_a])
    end = (start + size)[order]
    goes_on = start[order][1:] == end[:-1]
    for column in (id_a, id_b, doc_id):
        goes_on &= np.diff(column[order]) == 0
    begins = np.flatnonzero(np.concatenate([[True], ~goes_on])[: len(order)])
    last = np.append(begins[1:], len(order))[: len(begins)] - 1
    joined = rows.take(pa.array(order[begins]))
    joined = joined.set_column(5, "size", pa.array(end[last] - start[order[begins]], pa.int32()))
    return joined.set_column(6, "stretch", pa.nulls(len(begins), pa.binary()))


def _earlier_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where runs of 50-byte strings of earlier documents start.

    Rows come sorted by key. They are compared in blocks that end between two keys.
    """
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        waiting.append(batch)
        size += batch.column("stretch").nbytes
        cut = int(np.searchsorted(keys, keys[-1]))
        if size >= BLOCK_BYTES and cut:
            yield _compare(pa.Table.from_batches([*waiting[:-1], batch.slice(0, cut)]))
            waiting = [batch.slice(cut)]
            size = waiting[0].column("stretch").nbytes
    if waiting:
        yield _compare(pa.Table.from_batches(waiting))


def _compare(rows: pa.Table) -> pa.RecordBatch:
    keys, doc_ids, ids_a, ids_b, starts, sizes, stretches = (column.to_pylist() for column in rows.columns)
    groups: dict[int, dict[bytes, int]] = defaultdict(dict)
    for key, doc_id, stretch in zip(keys, doc_ids, stretches):
        if stretch is not None:
            group = groups[key]
            group[stretch] = min(group.get(stretch, doc_id), doc_id)
    least: dict[bytes, np.ndarray] = {}
    branching: list[tuple[bytes, int]] = []
    waiting: list[tuple[bytes, int]] = []
    last = len(groups) - 1
    for i, group in enumerate(groups.values()):
        if len(set(group.values())) > 1:
            branching += group.items()
        if len(branching) >= SORT_STRETCHES or i == last:
            waiting += _sharing_stretches(branching)
            branching = []
        if len(waiting) >= SORT_STRETCHES or i == last:
            least.update(zip([stretch for stretch, _ in waiting], _least_documents(waiting)))
            waiting = []
    found: list[tuple] = []
    for key, doc_id, id_a, id_b, start, size, stretch in zip(keys, doc_ids, ids_a, ids_b, starts, sizes, stretches):
        if stretch is None or groups[key][stretch] < doc_id:
            found.append((doc_id, id_a, id_b, start, size))
        elif stretch in least:
            edges = np.flatnonzero(np.diff(least[stretch] < doc_id, prepend=False, append=False)).tolist()
            found += [(doc_id, id_a, id_b, start + a, b - a) for a, b in zip(edges[::2], edges[1::2])]
    names = ["doc_id", "id_a", "id_b", "start", "size"]
    columns = zip(*found) if found else [()] * len(names)
    types = [*[pa.int64()] * 3, pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _sharing_stretches(stretches: list[tuple[bytes, int]]) -> list[tuple[bytes, int]]:
    """The stretches with a 50-byte string that one of another document seems to have too, by its hash.

    Most stretches share no more than their anchor. Equal strings have equal hashes, so none that is
    repeated is left out.
    """
    if not stretches:
        return []
    sizes = np.array([len(stretch) for stretch, _ in stretches])
    strings = sizes - LENGTH + 1
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(stretches)), strings)
    starts = np.arange(len(owner)) + np.repeat(begins - (np.cumsum(strings) - strings), strings)
    hashes = SubstringHash(b"".join(stretch for stretch, _ in stretches))(starts, starts + LENGTH)
    order = np.argsort(hashes)
    firsts = np.array([first for _, first in stretches], np.int64)[owner[order]]
    begins = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    shared = np.minimum.reduceat(firsts, begins) < np.maximum.reduceat(firsts, begins)
    counts = np.diff(begins, append=len(order))
    return [stretches[i] for i in np.unique(owner[order[np.repeat(shared, counts)]])]


def _least_documents(stretches: list[tuple[bytes, int]]) -> list[np.ndarray]:
    """For every 50-byte string in each stretch the smallest document of all stretches that hold it."""
    if not stretches:
        return []
    sizes = np.array([len(s) for s, _ in stretches])
    ends = np.cumsum(sizes + 1)
    data = np.frombuffer(b"\0".join(s for s, _ in stretches) + bytes(8), np.uint8)
    joined = data[: ends[-1]].astype(np.int64) + 2
    joined[ends - 1] = 1
    owner = np.repeat(np.arange(len(stretches)), sizes + 1)
    whole = np.arange(len(joined)) + LENGTH < ends[owner]
    order = suffix_array(joined)
    order = order[whole[order]]
    # Compare neighbours' first 50 bytes, eight at a time.
    eight = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64).ravel()
    same = np.ones(len(order) - 1, bool)
    for k in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        pairs = np.flatnonzero(same)
        same[pairs] = eight[order[pairs] + k] == eight[order[pairs + 1] + k]
    group = np.concatenate([[0], np.cumsum(~same)])
    firsts = np.array([first for _, first in stretches], np.int64)
    least = np.empty(len(joined), np.int64)
    least[order] = np.minimum.reduceat(firsts[owner[order]], np.flatnonzero(np.diff(group, prepend=-1)))[group]
    return np.split(least[whole], np.cumsum(sizes - LENGTH + 1)[:-1])


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """``id_a, id_b, first_id, starts, ends``: texts that have copies or share strings with earlier documents.

    ``first_id`` is the text's smallest document. ``starts`` and ``ends`` are the spans of its
    bytes that 50-byte strings of earlier documents cover; null if there are none.
    """
    ship_package(docs.sparkSession)
    ids = docs.select("doc_id", *text_id(docs["text"]), F.coalesce("text", F.lit("")).alias("text"))
    copied = ids.groupBy("id_a", "id_b").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copied = stored(copied.where("first_id < last_id").drop("last_id"), "copied-texts")
    texts = ids.join(copied, ["id_a", "id_b"], "left").where("first_id is null or first_id = doc_id")

    candidates = texts.join(shared_anchors(texts), "doc_id").select("doc_id", "id_a", "id_b", "text", "anchors", "crowded")
    schema = "key long, doc_id long, id_a long, id_b long, start int, size int, stretch binary"
    found = candidates.mapInArrow(_stretches, schema)
    meeting = F.when(F.col("stretch").isNull(), F.xxhash64("doc_id", "start")).otherwise(F.col("key"))
    runs = found.repartition(meeting).sortWithinPartitions("key")
    runs = runs.mapInArrow(_earlier_strings, "doc_id long, id_a long, id_b long, start int, size int")
    text = ["id_a", "id_b", "first_id"]
    runs = runs.withColumnRenamed("doc_id", "first_id").groupBy(text).agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    cover = F.pandas_udf(_covered_spans, "starts array<int>, ends array<int>").asNondeterministic()
    spans = runs.select(*text, cover("runs.start", "runs.size").alias("spans")).select(*text, "spans.*")
    return copied.join(spans, text, "full")


def _covered_spans(starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
    """The separate spans of bytes that 50-byte strings at these runs of positions cover."""
    rows = []
    for start, size in zip(starts, sizes):
        order = np.argsort(start)
        begin = start[order]
        end = np.maximum.accumulate(begin + size[order] + LENGTH - 1)
        gaps = np.flatnonzero(begin[1:] > end[:-1])
        rows.append((begin[np.append(0, gaps + 1)], end[np.append(gaps, len(end) - 1)]))
    return pd.DataFrame(rows, columns=["starts", "ends"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs`` (``doc_id, text``).

    A byte of the UTF-8 text is removed if a 50-byte string that covers it also starts in a
    document with a smaller ``doc_id``. All strings are judged on the input. ``kept`` holds the
    other bytes and ``n_spans`` counts the removed runs. A null text is empty; rows with equal
    ids never remove each other's text, and a row with a null id removes and loses nothing.
    """
    repeated = stored(repeated_bytes(docs.where("doc_id is not null")), "repeated-bytes")
    ids = docs.select("doc_id", "text", *text_id(docs["text"]))
    same_text = (ids["id_a"] == repeated["id_a"]) & (ids["id_b"] == repeated["id_b"])
    joined = ids.join(repeated, same_text & (F.col("first_id") <= F.col("doc_id")), "left")
    copied = F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))
    cut = F.pandas_udf(_remove_bytes, "n_bytes long, n_removed long, n_spans long, kept binary").asNondeterministic()
    return joined.select("doc_id", cut("text", copied, "starts", "ends").alias("cut")).select("doc_id", "cut.*")


def _remove_bytes(texts: pd.Series, copied: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, is_copy, start, end in zip(texts, copied, starts, ends):
        data = (text or "").encode("utf-8", "surrogatepass")
        if is_copy:
            start, end = ([0], [len(data)]) if len(data) >= LENGTH else ([], [])
        elif start is None:
            start, end = [], []
        kept = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)]))
        rows.append((len(data), len(data) - len(kept), len(start), kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
