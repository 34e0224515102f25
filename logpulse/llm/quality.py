"""Quality rules: fixed limits, then a decision list learned from labelled documents.

All statistics of a text come from SQL functions. The decision list is an ordered set of
rules such as ``symbols_per_word > 0.4 and n_words > 60 -> reject``, learned by sequential
covering: a rule grows one threshold at a time on part of the labelled documents, is pruned
on the rest, and the documents it covers are set aside before the next rule grows. The list
is applied to all documents as one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.text import WHITE_SPACE, once, with_row, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: What the learned rules may test: SQL expressions over the columns of text_statistics.
FEATURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "dup_lines_share": "n_dup_lines / greatest(n_lines, 1)",
    "marks_per_word": "n_marks / n_words",
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the input row) with counts over its whole text; null text counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``# * $ % & | < >``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an
    earlier line; ``n_repeat_words``, words within 3-word windows that occur twice or more in
    the text, first occurrence included; ``n_marks``, exclamation and question marks.
    """
    text_col = F.coalesce(docs[text], F.lit(""))
    counted = with_row(
        docs,
        words=words(text_col),
        lines=F.filter(F.split(text_col, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""),
        n_symbols=_count(text_col, SYMBOLS),
        n_marks=_count(text_col, "[!?]"),
    )
    # A window's key is its hash with the window's position in the lowest bits. Sorted keys put
    # a window beside its repetitions; comparing the words then rules out chance agreement.
    hashed = counted.withColumn("mask", F.expr("shiftleft(1L, length(bin(size(words)))) - 1L"))
    hashed = hashed.withColumn(
        "keys", F.sort_array(F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), _window_key))
    )
    pairs = F.filter(F.sequence(F.lit(0), F.size("keys") - 1), _repeats_next)
    hashed = hashed.withColumn("pairs", F.when(F.size("keys") > 1, pairs).otherwise(F.array().cast("array<int>")))
    both = F.transform("pairs", lambda i: F.array(_position(F.get("keys", i)), _position(F.get("keys", i + 1))))
    repeated = hashed.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(both))))
    covered = F.transform("starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - s, F.lit(3))))
    n_words = F.size("words")
    return once(
        repeated,
        "row",
        n_words.cast("long").alias("n_words"),
        F.when(n_words == 0, 0).otherwise(F.length(F.array_join("words", " ")) - n_words + 1).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda total, n: total + n).cast("long").alias("n_repeat_words"),
        "n_marks",
    )


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, characters, ""))).cast("long")


def _window_key(word: Column, i: Column) -> Column:
    digest = F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    return digest.bitwiseAND(F.bitwise_not("mask")).bitwiseOR(i.cast("long"))


def _position(key: Column) -> Column:
    return key.bitwiseAND(F.col("mask")).cast("int")


def _repeats_next(i: Column) -> Column:
    """Whether the windows of the keys sorted at ``i`` and ``i + 1`` have the same words."""
    this, following = F.get("keys", i), F.get("keys", i + 1)
    same_hash = this.bitwiseXOR(following).between(0, F.col("mask"))
    same_words = [F.get("words", _position(this) + k) == F.get("words", _position(following) + k) for k in range(3)]
    return same_hash & same_words[0] & same_words[1] & same_words[2]


def base_failed() -> Column:
    """The fixed limits: fewer than 50 words, or over half of all words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] > self.threshold if self.above else table[self.feature] <= self.threshold


Rule = tuple[Condition, ...]


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_rules: int = 12, min_precision: float = 0.9
) -> list[Rule]:
    """Learn the rules that reject documents, from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their id; this
    bounds what the driver holds. Documents that fail the fixed limits are left out. A
    document labelled twice counts as good if any label says so. A rule is kept if at least
    ``min_precision`` of the documents it covers in the pruning part are bad; learning ends
    with the first rule that isn't. Without bad labels the list is empty.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max("quality").alias("good"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_labelled)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    rows = (
        text_statistics(labelled)
        .where(~base_failed())
        .select(F.col("row.good").alias("good"), F.crc32(F.col("row.doc_id").cast("string")).alias("part"), *[F.expr(f"double({e})").alias(n) for n, e in FEATURES.items()])
        .collect()
    )
    if not rows:
        return []
    table = {name: np.array([r[name] for r in rows]) for name in FEATURES}
    return cover(table, np.array([r.good == 0 for r in rows]), np.array([r.part % 3 == 0 for r in rows]), max_rules, min_precision)


def cover(table: dict[str, np.ndarray], bad: np.ndarray, prune: np.ndarray, max_rules: int, min_precision: float) -> list[Rule]:
    """Sequential covering over labelled feature values; ``prune`` marks the pruning part."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while len(rules) < max_rules and (left & ~prune & bad).any():
        rule = _prune(_grow(table, bad, left & ~prune), table, bad, left & prune)
        covered = _covers(rule, table) & left
        judged = covered & prune
        if not rule or not judged.any() or bad[judged].mean() < min_precision or bad[covered].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    held = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        held &= condition.holds(table)
    return held


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, max_conditions: int = 4) -> Rule:
    """Add the condition with the highest information gain until only bad documents are covered."""
    rule: Rule = ()
    while len(rule) < max_conditions and not bad[rows].all():
        n_bad, n = bad[rows].sum(), rows.sum()
        best, best_gain = None, 1e-9
        for name, values in table.items():
            order = np.argsort(values[rows], kind="stable")
            v, b = values[rows][order], np.cumsum(bad[rows][order])
            cut = np.flatnonzero(v[1:] > v[:-1])
            below_bad, below = b[cut], cut + 1
            for above, covered_bad, covered in ((False, below_bad, below), (True, n_bad - below_bad, n - below)):
                gain = covered_bad * (np.log2(np.maximum(covered_bad, 1e-9) / covered) - np.log2(n_bad / n))
                if len(gain) and gain.max() > best_gain:
                    i = int(gain.argmax())
                    best, best_gain = Condition(name, above, float((v[cut[i]] + v[cut[i] + 1]) / 2)), gain[i]
        if best is None:
            break
        rule += (best,)
        rows = rows & best.holds(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Drop final conditions while that improves (bad - good) / covered on the pruning part."""

    def worth(candidate: Rule) -> float:
        covered = _covers(candidate, table) & rows
        return (2 * bad[covered].mean() - 1) if covered.any() else -1.0

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def rejected_by(rules: list[Rule]) -> Column:
    """Position (from 1) of the first rule that covers the document, null if none does."""
    verdict = F.lit(None).cast("int")
    for position, rule in reversed(list(enumerate(rules, 1))):
        held = F.lit(True)
        for condition in rule:
            held = held & condition.column()
        verdict = F.when(held, position).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """:func:`text_statistics` of every row with ``base_failed``, ``rule`` and ``kept``.

    Documents within the fixed limits are kept unless a learned rule rejects them; ``rule``
    is that rule's position. Null, empty and blank texts fail the fixed limits.
    """
    judged = text_statistics(docs).withColumn("base_failed", base_failed())
    judged = judged.withColumn("rule", F.when(~F.col("base_failed"), rejected_by(rules)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
