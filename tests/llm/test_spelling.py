"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pytest

from logpulse.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def plain_variants(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit_apart(v, w)] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 10 * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def made_up_words(rng):
    """Few letters, so that pairs repeat and many words are near; frequencies from 1 to thousands."""
    stems = ["".join(rng.choices("abé", k=rng.randint(6, 10))) for _ in range(120)]
    stems += ["".join(rng.choices("etaoinshr", k=9)) for _ in range(40)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([1, 2, 30, 400])
        for _ in range(4):
            at = rng.randrange(len(stem))
            changed = rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + "b" + stem[at:], stem[:at] + "é" + stem[at + 1 :]])
            words += [changed] * rng.choice([1, 2, 3, 40])
    return words + ["aaaaaaa"] * 2 + ["aaaaaaaa"] * 25 + ["aaaaaaaaa"] * 300 + ["k" * 20_000] * 2 + ["k" * 20_001] * 2


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_match_all_pairs(spark, seed):
    words = made_up_words(random.Random(seed))
    rows = spark.createDataFrame([(w, 1) for w in words + [None, ""]], "word string, n long")
    found = [tuple(r) for r in spelling.spelling_variants(rows).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_variants(words)


def test_words_of_texts(spark):
    texts = ["Overlong WORDS, häufigER: Élément_éléments; naïve", None, "", "x" * 7 + "1" + "y" * 6]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    expected = []
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]{7,}", text or ""):
            expected.append((i, re.sub("[A-Z]", lambda m: m[0].lower(), run)))
    assert sorted(tuple(r) for r in spelling.long_words(docs, "doc_id").collect()) == sorted(expected)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_pivots_are_the_cheapest_apart():
    rng = random.Random(3)
    for _ in range(500):
        pairs = "pqrstu"[: rng.randint(1, 6)]
        first = {p: rng.randrange(8) for p in pairs}
        last = {p: first[p] + rng.choice([0, 0, 1, 3]) for p in pairs}
        cost = {p: rng.randint(1, 9) for p in pairs}
        options = {(a, b) for a in pairs for b in pairs if first[a] + 2 <= last[b]}
        chosen = spelling.choose_pivots(first, last, cost)
        if not options:
            assert chosen is None
            continue
        assert chosen in options
        assert sum(cost[p] for p in chosen) == min(cost[a] + cost[b] for a, b in options)
