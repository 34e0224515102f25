"""Remove passages of 35 or more words that occur more than once in a corpus.

The corpus is seen as a de Bruijn graph: every window of 35 words is an edge from its first to
its last 34 words. Edges between two anchors (see ``anchors``) form a path, and equal paths
are merged by a join, so a passage that is copied without change is handled as a few paths
instead of hundreds of windows. Only where paths branch, at the ends of a passage or at an
edit, are single edges counted. Positions in the source texts then show which words the
repeated edges cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.anchors import SubstringHash, repeated_anchors, window_minimum
from logpulse.llm.text import stored, text_id
from logpulse.session import ship_package

WINDOW = 35
ANCHOR_WORDS = 8
MAX_PATH = 32


def _word_hashes(text: str) -> tuple[SubstringHash, np.ndarray, np.ndarray, np.ndarray] | None:
    """Hash function over the single-spaced text, word starts and ends, and anchor hashes."""
    words = text.encode("utf-8", "surrogatepass").split()
    if len(words) < WINDOW:
        return None
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashed = SubstringHash(b" ".join(words))
    return hashed, starts, ends, hashed(starts[: len(words) - ANCHOR_WORDS + 1], ends[ANCHOR_WORDS - 1 :])


def word_anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors of the text's windows and how often each occurs in the text."""
    hashes = _word_hashes(text)
    if hashes is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    values, counts = np.unique(hashes[3], return_counts=True)
    used = np.unique(window_minimum(hashes[3], WINDOW - ANCHOR_WORDS + 1))
    return used, counts[np.searchsorted(values, used)]


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that share a repeated anchor: text id, first window, path hash, edges."""
    names = ["id_a", "id_b", "start", "anchor", "path", "edges"]
    for batch in batches:
        ids_a, ids_b, texts, known = (column.to_pylist() for column in batch.columns)
        rows: list[list] = [[] for _ in names]
        for id_a, id_b, text, repeated in zip(ids_a, ids_b, texts, known):
            hashed, starts, ends, grams = _word_hashes(text)
            anchor = window_minimum(grams, WINDOW - ANCHOR_WORDS + 1)
            candidates = np.flatnonzero(np.isin(anchor, np.array(repeated, np.int64).view(np.uint64)))
            if not len(candidates):
                continue
            edges = hashed(starts[candidates], ends[candidates + WINDOW - 1]).view(np.int64)
            breaks = (np.diff(candidates) != 1) | (np.diff(anchor[candidates].view(np.int64)) != 0)
            first = np.concatenate([[0], np.flatnonzero(breaks) + 1])
            sizes = np.diff(first, append=len(candidates))
            first = np.concatenate([np.arange(f, f + n, MAX_PATH) for f, n in zip(first, sizes)])
            last = np.append(first[1:], len(candidates))
            begin, end = candidates[first], candidates[last - 1]
            rows[0] += [id_a] * len(first)
            rows[1] += [id_b] * len(first)
            rows[2] += begin.tolist()
            rows[3] += anchor[begin].view(np.int64).tolist()
            rows[4] += hashed(starts[begin], ends[end + WINDOW - 1]).view(np.int64).tolist()
            rows[5] += np.split(edges, first[1:])
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)], names=names)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``id_a, id_b, spans``: first window and number of windows of each repeated stretch of a text."""
    ship_package(docs.sparkSession)
    candidates = repeated_anchors(docs, word_anchors)
    texts = docs.select(*text_id(docs["text"]), "text").join(candidates, "id_a").select("id_a", "id_b", "text", "anchors")
    schema = "id_a long, id_b long, start int, anchor long, path long, edges array<long>"
    found = stored(texts.mapInArrow(_paths, schema), "passage-paths")

    paths = found.groupBy("anchor", "path").agg(
        F.count("*").alias("n"), *[F.any_value(c).alias(c) for c in ("id_a", "id_b", "start", "edges")]
    )
    paths = stored(paths, "passage-graph")
    copied = paths.where("n > 1").select("anchor", "path")
    whole = found.join(copied, ["anchor", "path"]).select("id_a", "id_b", "start", F.size("edges").alias("length"))

    branching = paths.where("n = 1").groupBy("anchor").agg(F.count("*").alias("single"))
    edges = paths.join(branching, "anchor").select("n", "id_a", "id_b", "start", F.posexplode("edges").alias("offset", "edge"))
    repeated = edges.groupBy("edge").agg(F.sum("n").alias("total")).where("total > 1").select("edge")
    single = edges.where("n = 1").join(repeated, "edge")
    single = single.select("id_a", "id_b", (F.col("start") + F.col("offset")).alias("start"), F.lit(1).alias("length"))
    return whole.union(single).groupBy("id_a", "id_b").agg(F.collect_set(F.struct("start", "length")).alias("spans"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for each row of ``docs`` (``doc_id, text``).

    A word is removed if a window of 35 words that covers it starts anywhere else too, in the
    same text or another row. All windows are judged on the input. ``kept`` holds the other
    words, joined by one space. A null text has no words; repeated rows repeat each other.
    """
    spans = repeated_windows(docs)
    ids = docs.select("doc_id", "text", *text_id(docs["text"]))
    joined = ids.join(spans, ["id_a", "id_b"], "left")
    cut = F.pandas_udf(_remove_words, "n_words long, n_removed long, kept string").asNondeterministic()
    starts, lengths = F.col("spans.start"), F.col("spans.length")
    return joined.select("doc_id", cut("text", starts, lengths).alias("cut")).select("doc_id", "cut.*")


def _remove_words(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
    rows = []
    for text, start, length in zip(texts, starts, lengths):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if start is None:
            rows.append((len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass")))
            continue
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, start, 1)
        np.add.at(depth, np.asarray(start) + length + WINDOW - 1, -1)
        removed = np.cumsum(depth[:-1]) > 0
        kept = b" ".join([w for w, gone in zip(words, removed.tolist()) if not gone])
        rows.append((len(words), int(removed.sum()), kept.decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
