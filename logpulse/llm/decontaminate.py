"""Find passages of benchmark items in documents, small edits included.

By the q-gram lemma, a passage within ``e`` edits of an item of length ``n`` shares at least
``n - q + 1 - q * e`` character q-grams with it, all on nearby diagonals (position in the
document minus position in the item). Shared q-grams are counted in overlapping bands of
diagonals; only bands that reach the bound are aligned. Items with fewer than ``q`` characters have no
q-gram; they are searched for as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.text import once, with_row
from logpulse.session import ship_package

Q = 8
EDIT_RATE = 0.1
#: Shorter items occur in unrelated text, so documents aren't dropped for them.
MIN_CHARS = 32
BLOCK_CHARS = 4_000_000
FOUND = "array<struct<item_id:long,start:int,end:int,edits:int>>"


class ItemIndex:
    """The q-grams of a bounded block of benchmark items, ready for lookups."""

    def __init__(self, items: list[tuple[int, str]]):
        self.short = _ShortItems([(i, codes) for i, text in items if len(codes := _codes(text)) < Q])
        items = [(i, text) for i, text in items if len(_codes(text)) >= Q]
        self.ids = [i for i, _ in items]
        self.codes = [_codes(text) for _, text in items]
        self.lengths = np.array([len(c) for c in self.codes])
        self.edits = np.minimum((self.lengths * EDIT_RATE).astype(int), (self.lengths - Q) // Q)
        self.bound = self.lengths - Q + 1 - Q * self.edits
        grams = [np.empty(0, np.uint64), *[_grams(c) for c in self.codes]]
        order = np.argsort(all_grams := np.concatenate(grams), kind="stable")
        self.item = np.repeat(np.arange(-1, len(items)), [len(g) for g in grams])[order]
        self.position = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.grams, self.first, self.count = np.unique(all_grams[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << 22, bool)
        self.known[self.grams >> np.uint64(42)] = True

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item_id, start, end, edits)`` of the best passage of each band that holds an item."""
        codes = _codes(text or "")
        return sorted(self.short.find(codes) + self._find_long(codes), key=lambda p: (p[1], p[0]))

    def _find_long(self, codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        if not self.ids or len(codes) < self.lengths.min() - self.edits.max():
            return []
        grams = _grams(codes)
        at = np.flatnonzero(self.known[grams >> np.uint64(42)])
        row = np.searchsorted(self.grams, grams[at])
        row[row == len(self.grams)] = 0
        hit = self.grams[row] == grams[at]
        at, row = at[hit], row[hit]
        if len(at) < self.bound.min():
            return []
        count = self.count[row]
        entry = np.repeat(self.first[row] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, diagonal = self.item[entry], np.repeat(at, count) - self.position[entry]
        # A band is twice as wide as the edits can shift, and starts every half width.
        width = self.edits[item] + 1
        band = (diagonal + self.lengths[item]) // width
        item_band = np.concatenate([item, item]) << 40 | np.concatenate([band, band + 1])
        keys, shared = np.unique(item_band, return_counts=True)
        keys = keys[shared >= self.bound[keys >> 40]]
        # A phrase that the document repeats hits the same few q-grams of the item; each counts once.
        hits = np.flatnonzero(np.isin(item_band, keys))
        position = np.concatenate([self.position[entry]] * 2)[hits]
        longest = int(self.lengths.max())
        distinct = np.unique(np.searchsorted(keys, item_band[hits]) * longest + position)
        shared = np.bincount(distinct // longest, minlength=len(keys))
        found: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        before = -1
        for key in keys[shared >= self.bound[keys >> 40]].tolist():
            if key == before + 1:  # this band overlaps the last one and holds the same passage
                continue
            i, b = key >> 40, key & (1 << 40) - 1
            width = int(self.edits[i]) + 1
            low = (b - 1) * width - int(self.lengths[i])
            passage = align(self.codes[i], codes, low, low + 2 * width - 1, int(self.edits[i]))
            if passage:
                before = key
                start, end, edits = passage
                found[i, end] = min(found.get((i, end), (self.ids[i], start, end, edits)), (self.ids[i], start, end, edits), key=lambda p: p[3])
        return list(set(found.values()))


class _ShortItems:
    """Items without a q-gram, by their length and characters."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids: dict[int, dict[bytes, list[int]]] = {}
        for item_id, codes in items:
            self.ids.setdefault(len(codes), {}).setdefault(codes.tobytes(), []).append(item_id)

    def find(self, codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Every place of every item, overlapping ones included."""
        found = []
        for length, ids in self.ids.items():
            first = np.unique([np.frombuffer(item, np.int64)[0] for item in ids])
            for start in np.flatnonzero(np.isin(codes[: max(0, len(codes) - length + 1)], first)).tolist():
                for item_id in ids.get(codes[start : start + length].tobytes(), ()):
                    found.append((item_id, start, start + length, 0))
        return found


def _codes(text: str) -> np.ndarray:
    """Code points of the text, A-Z lower-cased and each white space as a space."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return np.where((codes >= 9) & (codes <= 13), 32, codes)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``Q`` code points, built by doubling its length."""
    grams = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    length = 1
    while length < Q and len(grams):
        grams = grams[: max(0, len(grams) - length)] * np.uint64(0xD6E8FEB86659FD93) + grams[length:]
        grams ^= grams >> np.uint64(32)
        length *= 2
    return grams * np.uint64(0x9E3779B97F4A7C15)


def align(item: np.ndarray, codes: np.ndarray, low: int, high: int, max_edits: int) -> tuple[int, int, int] | None:
    """``(start, end, edits)`` of the passage closest to ``item``, within diagonals ``low..high``.

    Banded dynamic programming: the passage may start and end anywhere, the item is used
    whole. None if it takes more than ``max_edits`` edits. Of equally good passages the first.
    """
    for start in range(max(0, low), high + 1):
        if np.array_equal(codes[start : start + len(item)], item):
            return start, start + len(item), 0
    low, high = low - max_edits, high + max_edits
    width, far = high - low + 1, len(item) + max_edits + 1
    offsets = np.arange(width)
    padded = np.full(len(item) + width + 1, -1, np.int64)
    begin = max(0, low)
    text = codes[begin : max(begin, low + len(padded))]
    padded[begin - low : begin - low + len(text)] = text
    reach = low + offsets
    cost = np.where((reach >= 0) & (reach <= len(codes)), 0, far)
    start = reach.copy()
    for row, code in enumerate(item, 1):
        # Column k of a row is text position low + row + k.
        step = cost + (padded[row - 1 : row - 1 + width] != code)
        skip = np.append(cost[1:], far) + 1
        better = skip < step
        step, origin = np.where(better, skip, step), np.where(better, np.append(start[1:], 0), start)
        best = np.minimum.accumulate((step - offsets) * width + offsets)
        source = best % width
        cost, start = best // width + offsets, origin[source]
        place = low + row + offsets
        cost = np.where((place >= 0) & (place <= len(codes)), np.minimum(cost, far), far)
    k = int(cost.argmin())
    return (int(start[k]), int(low + len(item) + k), int(cost[k])) if cost[k] <= max_edits else None


def item_blocks(benchmark: DataFrame, min_chars: int = 1) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most ``BLOCK_CHARS`` characters, unless one item is longer.

    Items shorter than ``min_chars`` are left out, and so are items with a null or empty text or a null id.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    items = items.where((F.length("text") >= max(1, min_chars)) & F.col("item_id").isNotNull()).orderBy("item_id", "text")
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def leaked_passages(docs: DataFrame, benchmark: DataFrame, min_chars: int = 1) -> Column:
    """An array of ``item_id, start, end, edits`` for the ``text`` of ``docs``; empty if clean.

    Positions are code points, ``end`` exclusive. White space and letter case A-Z don't
    count as differences. The benchmark is a query set that all documents are read against,
    one bounded block of items at a time. A null text is clean.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    blocks = [_finder(context.broadcast(block))(docs["text"]) for block in item_blocks(benchmark, min_chars)]
    return F.concat(*blocks) if blocks else F.array().cast(FOUND)


def _finder(block):
    index: list[ItemIndex] = []

    def find(texts: pd.Series) -> pd.Series:
        if not index:
            index.append(ItemIndex(block.value))
        names = ("item_id", "start", "end", "edits")
        return pd.Series([[dict(zip(names, p)) for p in index[0].find(t)] for t in texts], index=texts.index)

    return F.pandas_udf(find, FOUND).asNondeterministic()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row ``doc_id, item_id, start, end, edits`` for each benchmark passage in ``docs``.

    Repeated documents and repeated items each give their own rows. Items of any length are searched for; those
    of less than 16 characters allow no edits.
    """
    found = docs.select("doc_id", leaked_passages(docs, benchmark).alias("found"))
    return found.select("doc_id", F.explode("found").alias("passage")).select("doc_id", "passage.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the rows whose text holds a passage of a benchmark item of ``min_chars`` or more."""
    found = once(with_row(docs, leaks=F.size(leaked_passages(docs, benchmark, min_chars))), "row", "leaks")
    return found.where("leaks = 0").select("row.*")
