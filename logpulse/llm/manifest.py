"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Each row is a leaf. The leaves of one group (a language, say) form a tree in which up to eight
consecutive nodes share a parent, and the groups' roots form one more tree on top. A row's
*proof* holds the runs of digests on its way to the root, so anyone who trusts the root can check
a row without reading the others.

A tree is stored in blocks of 512 leaves. Inside a block the nodes lie in van Emde Boas order:
the block is split at half its height, the upper half comes first and the subtrees below it
follow, each laid out by the same rule. A way from leaf to root thus touches few separate places,
whatever the size of a cache line or page. The roots of the blocks are the leaves of the next
level of blocks.

Rows are spread by range and blocks by hash, so neither a large group nor a sorted input lands in
one task. Equal rows are separate leaves. Rows may be null in any column, and an empty table has no root:
it gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.text import stored
from logpulse.session import ship_package

FANOUT = 8
BLOCK_HEIGHT = 3
DIGEST_BYTES = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: What stands for a row's own digest in the runs of its proof.
OWN = "*"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each as ``length:value`` (length in UTF-8 bytes), or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@cache
def places(levels: int) -> list[np.ndarray]:
    """Where a block of so many levels keeps its nodes: for each level from the top, their places."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    half = levels // 2
    upper, lower = places(half), places(levels - half)
    starts = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(FANOUT**half)
    return upper + [(starts[:, None] + level).ravel() for level in lower]


def height_above(leaves: int) -> int:
    """Levels from so many leaves up to the first single node."""
    height = 0
    while FANOUT**height < leaves:
        height += 1
    return height


def store_block(leaves: list[str], height: int | None) -> bytes:
    """The leaves and all nodes above them; the block's root comes first.

    A block without a given height holds a whole tree and ends at the first single node.
    """
    levels = places((height_above(len(leaves)) if height is None else height) + 1)
    block = [bytes(DIGEST_BYTES)] * sum(map(len, levels))
    row = leaves
    for level in reversed(levels):
        for place, digest in zip(level, row):
            block[place] = bytes.fromhex(digest)
        row = [sha256("".join(row[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(row), FANOUT)]
    return b"".join(block)


def block_proofs(block: bytes, leaves: int, height: int | None) -> list[list[str]]:
    """For each leaf of a block, the runs of digests from it up to the block's root."""
    height = height_above(leaves) if height is None else height
    proofs: list[list[str]] = [[]]
    for depth, level in enumerate(places(height + 1)[1:], start=1):
        width = -(-leaves // FANOUT ** (height - depth))
        row = [block[DIGEST_BYTES * p : DIGEST_BYTES * (p + 1)].hex() for p in level[:width]]
        below = []
        for i in range(width):
            run = row[i - i % FANOUT : i - i % FANOUT + FANOUT]
            run[i % FANOUT] = OWN
            below.append(["".join(run), *proofs[i // FANOUT]])
        proofs = below
    return proofs


@dataclass
class Manifest:
    """The root, and stored tables of the nodes below it; blocks go from the leaves upwards."""

    root: str | None
    groups: DataFrame  # one leaf of the top tree per group: group, tree, position, size, digest
    group_blocks: list[DataFrame]
    rows: DataFrame  # one leaf per row: key, nth, tree, position, size, digest
    row_blocks: list[DataFrame]
    block_height: int


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds each node's ``position`` in its ``tree`` by ``order``, and the tree's ``size``.

    The nodes are sorted over all tasks. A position is a node's place in its task plus the number of
    nodes that earlier tasks hold of the same tree.
    """
    nodes = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    nodes = stored(nodes.withColumn("place", F.monotonically_increasing_id()), "manifest-leaves")
    nodes = nodes.withColumn("task", F.shiftright("place", 33))
    parts = nodes.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    parts = parts.select("tree", "task", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return nodes.join(parts, ["tree", "task"]).withColumn("position", F.col("place") + F.col("shift")).drop(
        "place", "task", "shift"
    )


def _blocks(nodes: DataFrame, block_height: int) -> list[DataFrame]:
    """Blocks of all trees, level by level, from ``tree, position, size, digest``."""
    store = F.udf(store_block, "binary", useArrow=True)
    block_leaves = FANOUT**block_height
    whole = F.col("size") <= block_leaves
    levels, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while largest:
        members = F.transform(F.array_sort(F.collect_list(F.struct("position", "digest"))), lambda n: n["digest"])
        blocks = nodes.groupBy("tree", "size", F.floor(F.col("position") / block_leaves).alias("block"))
        blocks = blocks.agg(members.alias("members"))
        blocks = blocks.select("tree", "block", "size", F.size("members").alias("leaves"), store("members", F.when(~whole, block_height)).alias("nodes"))
        levels.append(stored(blocks, "manifest-blocks"))
        if largest <= block_leaves:
            break
        largest = -(-largest // block_leaves)
        nodes = levels[-1].where(~whole).select(
            "tree",
            F.col("block").alias("position"),
            F.ceil(F.col("size") / block_leaves).alias("size"),
            _block_root().alias("digest"),
        )
    return levels


def _block_root() -> Column:
    return F.lower(F.hex(F.substring("nodes", 1, DIGEST_BYTES)))


def _keyed(docs: DataFrame, key: str, group: str, fields: tuple[str, ...]) -> DataFrame:
    """``key, nth, tree, digest`` of every row; ``nth`` tells rows with one key apart."""
    tree = F.coalesce(F.concat(F.lit("="), docs[group].cast("string")), F.lit(""))
    rows = docs.select(docs[key].alias("key"), tree.alias("tree"), row_digest([docs[f] for f in fields]).alias("digest"))
    same_key = Window.partitionBy("key").orderBy("tree", "digest")
    return rows.select("*", F.row_number().over(same_key).alias("nth"))


def build_manifest(
    docs: DataFrame,
    key: str = "doc_id",
    group: str = "lang",
    fields: tuple[str, ...] = FIELDS,
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Trees over the rows of ``docs``, one per value of ``group``, with leaves in order of ``key``.

    ``key`` should be unique. Rows that share a key stay apart, in the order of their digests.
    """
    ship_package(docs.sparkSession)
    rows = _numbered(_keyed(docs, key, group, fields), "key", "digest")
    row_blocks = _blocks(rows, block_height)
    roots = rows.select("tree", "digest").limit(0)
    for level in row_blocks:
        roots = roots.unionByName(level.where(F.col("size") <= FANOUT**block_height).select("tree", _block_root().alias("digest")))
    groups = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group")
    group_blocks = _blocks(groups, block_height)
    root = group_blocks[-1].select(_block_root()).first()[0] if group_blocks else None
    return Manifest(root, groups, group_blocks, rows, row_blocks, block_height)


def _runs(levels: list[DataFrame], block_height: int, tops: DataFrame) -> DataFrame:
    """``tree, block, runs, above`` of the lowest blocks, found from the highest ones down.

    ``runs`` holds each leaf's runs up to the root of its block, and ``above`` the runs from there on.
    ``tops`` has the runs with which all proofs of a tree end: ``tree, above``.
    """
    prove = F.udf(block_proofs, "array<array<string>>", useArrow=True)
    block_leaves = FANOUT**block_height
    whole = F.col("size") <= block_leaves
    found = tops.select("tree", F.lit(0).cast("bigint").alias("block"), F.array("above").alias("runs"), "above").limit(0)
    for level in reversed(levels):
        nodes = _proofs(found, block_leaves).select("tree", F.col("position").alias("block"), F.col("proof").alias("above"))
        blocks = level.where(whole).join(tops, "tree").unionByName(level.where(~whole).join(nodes, ["tree", "block"]))
        runs = prove("nodes", "leaves", F.when(~whole, block_height))
        found = blocks.select("tree", "block", runs.alias("runs"), "above")
    return found


def _proofs(runs: DataFrame, block_leaves: int) -> DataFrame:
    """``tree, position, proof`` of every leaf of the blocks."""
    leaves = runs.select("tree", "block", "above", F.posexplode("runs").alias("place", "own"))
    position = F.col("block") * block_leaves + F.col("place")
    return leaves.select("tree", position.alias("position"), F.concat("own", "above").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda own, run: F.sha2(F.replace(run, F.lit(OWN), own), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof beside the way to the root, joined in order."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))


def verify_rows(
    docs: DataFrame, manifest: Manifest, key: str = "doc_id", group: str = "lang", fields: tuple[str, ...] = FIELDS
) -> DataFrame:
    """Check every row of ``docs`` against an earlier manifest of the same table.

    Returns ``key``; ``leaf``, ``subroot`` (its group's root) and ``proof`` as the manifest has them;
    ``folded_root``, the root that follows from the row as it is now; and ``verified``, whether that is
    the manifest's root. A row whose key the manifest lacks is null there and not verified.
    """
    block_leaves = FANOUT**manifest.block_height
    now = _keyed(docs, key, group, fields).select("key", "nth", F.col("digest").alias("now"))
    known = manifest.rows.select(F.col("key").alias("known"), F.col("nth").alias("known_nth"), "tree", "position", F.col("digest").alias("leaf"))
    same = F.col("key").eqNullSafe(F.col("known")) & (F.col("nth") == F.col("known_nth"))
    rows = stored(now.join(known, same, "left").drop("nth", "known", "known_nth"), "manifest-rows")

    end = manifest.groups.select("tree", F.array().cast("array<string>").alias("above")).distinct()
    groups = _proofs(_runs(manifest.group_blocks, manifest.block_height, end), block_leaves).drop("tree")
    groups = manifest.groups.drop("tree").join(groups, "position")
    groups = groups.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("above"))
    # A proof is many times as long as a row's digests, so rows are brought to their block and proofs never shuffled.
    members = rows.where("tree is not null").groupBy("tree", F.floor(F.col("position") / block_leaves).alias("block"))
    members = members.agg(F.collect_list(F.struct("key", "position", "leaf", "now")).alias("members"))
    blocks = members.join(_runs(manifest.row_blocks, manifest.block_height, groups.drop("subroot")), ["tree", "block"])
    found = blocks.join(groups.drop("above"), "tree").select("subroot", "runs", "above", F.explode("members").alias("row"))
    own = F.get("runs", (F.col("row.position") % block_leaves).cast("int"))
    found = found.select("row.key", "row.leaf", "subroot", F.concat(own, "above").alias("proof"), "row.now")
    nothing = F.lit(None).cast("string")
    strangers = rows.where("tree is null").select(
        "key", "leaf", nothing.alias("subroot"), F.lit(None).cast("array<string>").alias("proof"), "now"
    )
    checked = found.unionByName(strangers).withColumn("folded_root", fold(F.col("now"), F.col("proof")))
    verified = F.coalesce(F.col("folded_root") == F.lit(manifest.root), F.lit(False))
    return checked.select("key", "leaf", "subroot", "proof", "folded_root", verified.alias("verified"))
