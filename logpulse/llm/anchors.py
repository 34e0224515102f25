"""Find where long stretches of text can repeat, without comparing all of them.

Every stretch of a given length is represented by its *anchor*: of the shorter runs inside
it, the one with the smallest hash. Equal stretches have equal anchors, and neighbouring
stretches mostly share theirs, so anchors are few. A stretch whose anchor occurs only once in
the corpus is not repeated and needs no further work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.text import text_id

BASE = np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


class SubstringHash:
    """64-bit hashes of any substrings of ``data``, each in constant time."""

    _powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(self._powers[0]) < n:
            SubstringHash._powers = tuple(
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * n, b, np.uint64)])) for b in (BASE, INVERSE)
            )
        codes = BYTE_CODES[np.frombuffer(data, np.uint8)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self._powers[0][: n - 1])])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._powers[1][: len(self._sums)][starts]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return value ^ (value >> np.uint64(29))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def repeated_anchors(docs: DataFrame, anchors: Callable[[str], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``id_a, anchors``: for each text the anchors in it that occur twice or more in all ``docs``.

    ``anchors(text)`` returns the distinct anchors of a text and how often each occurs.
    """

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = [anchors(text or "") for text in batch.column(1).to_pylist()]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([values for values, _ in found]).view(np.int64)),
                        pa.array(np.repeat(ids, [len(values) for values, _ in found])),
                        pa.array(np.concatenate([counts for _, counts in found]).astype(np.int32)),
                    ],
                    names=["anchor", "id_a", "n"],
                )

    listed = docs.select(text_id(docs["text"])[0], "text").mapInArrow(list_anchors, "anchor long, id_a long, n int")
    repeated = listed.groupBy("anchor").agg(F.sum("n").alias("total")).where("total > 1").select("anchor")
    return listed.select("anchor", "id_a").join(repeated, "anchor").groupBy("id_a").agg(F.collect_set("anchor").alias("anchors"))
