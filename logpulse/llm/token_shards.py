"""Write documents as token ids in training order, in files of fixed-length sequences.

Documents are tokenized, joined with an end-of-text id and cut into sequences of equal
length. The sequences are numbered, and a keyed Feistel permutation of these numbers gives each
its slot in the training order without a sort of the corpus. Equal ranges of slots become shard files. Each
sequence takes the same number of bytes, so a reader computes where any slot lies and can resume there.
"""

from __future__ import annotations

import base64
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.session import materialize, qualified, ship_package

#: How the vocabulary's tokenizer splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 1_024
SHARD_BYTES = 32 * 2**20
ROUNDS = 4


class Tokenizer:
    """Byte-level BPE from the content of a rank file; the id after the last ends a text."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.end_of_text = max(table.values()) + 1
        self.id_type = np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids)


def permute(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0 .. size - 1``.

    A balanced Feistel network permutes the next power of four; a value that falls outside
    ``size`` is permuted again until it falls inside (cycle walking).
    """
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    out = values.astype(np.uint64)
    left_over = np.arange(len(out))
    while len(left_over):
        left, right = out[left_over] >> half, out[left_over] & mask
        for number in range(ROUNDS):
            mixed = (right + np.uint64(_round_key(key, number))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[left_over] = (left << half) | right
        left_over = left_over[out[left_over] >= np.uint64(size)]
    return out.astype(np.int64)


def _round_key(key: int, number: int) -> int:
    return (key * 0xD6E8FEB86659FD93 + (number + 1) * 0xA0761D6478BD642F) % 2**64


def write_token_shards(
    docs: DataFrame,
    ranks: bytes,
    out: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    key: int = 20,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write ``docs`` (``doc_id, text``) below the new folder ``out``; return one row per sequence.

    ``slot`` is the sequence's place in the training order. All files but the last hold the same number of
    sequences, so ``slot`` divided by that number gives the file, and the remainder is its ``row`` there:
    bytes ``row * stride`` to ``(row + 1) * stride``, as little-endian ids.
    ``part`` and ``position`` give its place in the stream that the sequences were cut from,
    and ``doc_ids`` the documents that it holds parts of. Every document, an empty or null
    text too, ends with the end-of-text id; the last sequence of each part is filled up with
    it. Repeated rows are written as often as they occur. Without documents no file is written.

    ``docs`` are read twice, once to count their sequences, and must fall into the same partitions both
    times, as a stored table's do; otherwise the job stops with an error.
    """
    ship_package(docs.sparkSession)
    tokenizer = Tokenizer(ranks)
    stride = sequence_tokens * tokenizer.id_type.itemsize
    per_shard = max(1, shard_bytes // stride)
    out = qualified(docs.sparkSession, out)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = rows.mapInArrow(
        lambda batches: _count(batches, Tokenizer(shared.value), sequence_tokens), "part int, sequences long"
    )
    order = TrainingOrder(dict(counted.collect()), key)  # one row per partition of the input
    cut = rows.mapInArrow(
        lambda batches: _cut(batches, Tokenizer(shared.value), sequence_tokens, order),
        "slot long, part int, position long, doc_ids array<long>, tokens binary",
    )
    shard = F.floor(F.col("slot") / per_shard).cast("int")
    written = materialize(
        cut.repartitionById(max(1, -(-order.size // per_shard)), shard)
        .sortWithinPartitions("slot")
        .mapInArrow(
            lambda batches: _write(batches, out, per_shard),
            "slot long, path string, row long, part int, position long, doc_ids array<long>",
        )
    )
    return written.select("slot", "path", "row", F.lit(stride).alias("stride"), "part", "position", "doc_ids")


class TrainingOrder:
    """The slots of all sequences: those of each part are numbered on from the part before, then permuted."""

    def __init__(self, sequences: dict[int, int], key: int):
        self.key = key
        self.lengths = np.zeros(max(sequences, default=-1) + 1, np.int64)
        self.lengths[list(sequences)] = list(sequences.values())
        self.first = np.cumsum(self.lengths) - self.lengths
        self.size = int(self.lengths.sum())

    def slots(self, part: int, position: int, count: int) -> np.ndarray:
        if part >= len(self.lengths) or position + count > self.lengths[part]:
            raise RuntimeError("the documents changed their partitions between two reads; write them to a table first")
        return permute(self.first[part] + position + np.arange(count), self.size, self.key)


def _count(batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, length: int) -> Iterator[pa.RecordBatch]:
    """How many sequences a partition's documents fill."""
    tokens = sum(len(tokenizer.encode(text or "")) + 1 for batch in batches for text in batch.column(1).to_pylist())
    part, sequences = TaskContext.get().partitionId(), -(-tokens // length)
    yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "sequences": pa.array([sequences], pa.int64())})


def _cut(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, length: int, order: TrainingOrder
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition's documents into one stream, cut it and give each piece its slot."""
    part, position = TaskContext.get().partitionId(), 0
    ids, owners, lengths, waiting = [], [], [], 0

    def pieces(last: bool) -> pa.RecordBatch:
        nonlocal ids, owners, lengths
        stream, ends = np.concatenate(ids), np.cumsum(lengths)
        n = -(-len(stream) // length) if last else len(stream) // length
        whole = np.full(n * length, tokenizer.end_of_text, tokenizer.id_type)
        whole[: min(len(stream), len(whole))] = stream[: len(whole)]
        starts = np.arange(n) * length
        first = np.searchsorted(ends, starts, side="right")
        final = np.searchsorted(ends, np.minimum(starts + length, len(stream)) - 1, side="right")
        batch = pa.RecordBatch.from_pydict(
            {
                "slot": pa.array(order.slots(part, position, n)),
                "part": pa.array(np.full(n, part), pa.int32()),
                "position": pa.array(position + np.arange(n)),
                "doc_ids": pa.array([owners[a : b + 1] for a, b in zip(first, final)], pa.list_(pa.int64())),
                "tokens": pa.array([row.tobytes() for row in whole.reshape(n, length)], pa.binary()),
            }
        )
        used = int(np.searchsorted(ends, n * length, side="right"))
        ids, owners = [stream[n * length :]], owners[used:]
        lengths = np.diff(ends[used:], prepend=n * length).tolist()
        return batch

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(np.array([*tokenizer.encode(text or ""), tokenizer.end_of_text], tokenizer.id_type))
            owners.append(doc_id)
            lengths.append(len(ids[-1]))
            waiting += lengths[-1]
            if waiting >= 256 * length:
                yield (cut := pieces(last=False))
                position += cut.num_rows
                waiting = sum(lengths)
    if waiting:
        yield pieces(last=True)


def _write(batches: Iterator[pa.RecordBatch], out: str, per_shard: int) -> Iterator[pa.RecordBatch]:
    """Write the sorted sequences of one shard; the file gets its name once it is whole."""
    system, root = pa.fs.FileSystem.from_uri(out)
    stream, name, temporary = None, "", posixpath.join(root, f"_unfinished-{uuid.uuid4().hex}")
    for batch in batches:
        slots = batch.column("slot").to_numpy()
        if stream is None and len(slots):
            system.create_dir(root, recursive=True)
            name, stream = f"shard-{slots[0] // per_shard:06d}.bin", system.open_output_stream(temporary)
        for data in batch.column("tokens"):
            stream.write(data.as_buffer())
        kept = [batch.column(c) for c in ("part", "position", "doc_ids")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("slot"), pa.array([posixpath.join(out, name)] * len(slots), pa.string()), pa.array(slots % per_shard), *kept],
            names=["slot", "path", "row", "part", "position", "doc_ids"],
        )
    if stream is not None:
        stream.close()
        # An earlier attempt of this task has written the same bytes if the file is there.
        if system.get_file_info(posixpath.join(root, name)).type == pa.fs.FileType.NotFound:
            system.move(temporary, posixpath.join(root, name))
        else:
            system.delete_file(temporary)
