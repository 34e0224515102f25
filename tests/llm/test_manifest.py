"""The manifest's digests and proofs against a plain tree over lists."""

from hashlib import sha256

import pytest

from logpulse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, position int, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def plain_tree(leaves):
    """The root, and for each leaf the other digests of every run on its way up."""
    ways, row, size = [[] for _ in leaves], leaves, 1
    while len(row) > 1:
        for i, way in enumerate(ways):
            at = i // size
            way += [d for j, d in enumerate(row) if j // 8 == at // 8 and j != at]
        row, size = [digest(*row[i : i + 8]) for i in range(0, len(row), 8)], size * 8
    return row[0], ways


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], plain_leaf(r))):
        groups.setdefault("" if row[2] is None else "=" + row[2], []).append(row)
    trees = {g: plain_tree([plain_leaf(r) for r in members]) for g, members in sorted(groups.items())}
    root, ways = plain_tree([subroot for subroot, _ in trees.values()])
    found = {}
    for (group, (subroot, own_ways)), way in zip(trees.items(), ways):
        for row, own in zip(groups[group], own_ways):
            found[row] = (plain_leaf(row), subroot, "".join(own + way))
    return root, found


def made_up_rows():
    """One large group, one of a single row, several small ones, nulls and a long text."""
    rows = [(i, f"s{i % 3}", "en", i, f"Text {i} é") for i in range(0, 1300, 2)]
    rows += [(i, None, None, None, None if i % 4 else "") for i in range(1, 40, 2)]
    rows += [(5001, "s", "de", 3, "Ab " * 50_000)]
    rows += [(6000 + i, "s", f"l{i // 2}", 1, "X") for i in range(20)]
    return [(*r, 7, "x") for r in rows]


@pytest.mark.parametrize("block_height", [1, 3])
def test_proofs_match_a_plain_tree(spark, block_height):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    made = manifest.build_manifest(docs, block_height=block_height)
    root, expected = plain_manifest(rows)
    assert made.root == root
    changed = {row[0] for row in rows[::3]}
    now = spark.createDataFrame([(*r[:4], "other", *r[5:]) if r[0] in changed else r for r in rows], SCHEMA)
    checked = manifest.verify_rows(now, made)
    got = checked.select("*", manifest.siblings(checked.proof).alias("others")).collect()
    assert {(r["key"], r["leaf"], r["subroot"], r["others"]) for r in got} == {(k[0], *v) for k, v in expected.items()}
    assert len(got) == len(rows)
    for r in got:
        assert r["verified"] == (r["folded_root"] == root) == (r["key"] not in changed)


def test_repeated_and_unknown_rows(spark):
    rows = [(1, "a", "en", 1, "x")] * 3 + [(1, "a", "en", 1, "y"), (None, "a", "en", 1, "z"), (None, "a", None, 1, "z")]
    docs = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    made = manifest.build_manifest(docs)
    assert [r["verified"] for r in manifest.verify_rows(docs, made).collect()] == [True] * 6
    stranger = spark.createDataFrame([(9, "a", "en", 1, "x", 0, "")], SCHEMA)
    assert [tuple(r) for r in manifest.verify_rows(stranger, made).collect()] == [(9, None, None, None, None, False)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    made = manifest.build_manifest(docs)
    assert made.root is None
    assert manifest.verify_rows(docs, made).collect() == []
    one = spark.createDataFrame([(1, "a", "en", 1, "x", 0, "")], SCHEMA)
    assert [r["verified"] for r in manifest.verify_rows(one, made).collect()] == [False]


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_a_place(levels):
    found = [p for level in manifest.places(levels) for p in level]
    assert sorted(found) == list(range((8**levels - 1) // 7))
    assert [len(level) for level in manifest.places(levels)] == [8**i for i in range(levels)]
