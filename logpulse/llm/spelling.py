"""Group spelling variants: words one letter apart, each led to the common form it stands for.

Two words are *near* if one inserted, deleted or replaced letter turns one into the other. To
find near words without comparing all of them, each word gets

* a *prefix*: its rarest letter pairs by their number in the vocabulary, as few as hold two pivots;
* two *pivots*: a pair of the prefix where the word has it first and, further on, a pair where the word
  has it last, which share no letter and are rarest together.

One edit either comes after the left pivot, and the text up to that pivot stays as it is, or it
leaves the text from the right pivot on. So the other word has the same pair at the same place,
counted from that side. As all words rank pairs alike, the pair is also in its prefix, or else the same
holds with the two words exchanged. What lies beyond the pivot is cut in half, and the edit leaves
one of the halves alone as well. Pivots and prefixes are therefore joined by place and a hash of all
that stays, most of the word, and only the pairs of words found that way are compared.

Only the words and their counts are shuffled, never texts, and words are counted on each task first.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.text import stored
from logpulse.session import ship_package

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as frequent a near word must be to count as the form of a variant.
FORM_RATIO = 10
#: Texts are hashed as polynomials modulo a Mersenne prime, which gives all their beginnings in one pass.
PRIME = 2**61 - 1
BASE = 1_000_003
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = r"[A-Za-zÀ-ÿ]"


def long_words(docs: DataFrame, *keep: str, min_length: int = MIN_LENGTH) -> DataFrame:
    """``keep`` and ``word`` for every longest run of at least ``min_length`` letters; A-Z lower-cased.

    Null texts have no words. Letters are A-Z and the code points U+00C0 to U+00FF.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    words = docs.select(*keep, F.explode(runs).alias("word"))
    # For plain ASCII, the fast function gives the same result.
    is_ascii = F.octet_length("word") == F.length("word")
    lowered = F.when(is_ascii, F.lower("word")).otherwise(F.translate("word", CAPITALS, CAPITALS.lower()))
    return words.withColumn("word", lowered)


def choose_pivots(first: dict[str, int], last: dict[str, int], cost: dict[str, int]) -> tuple[str, str] | None:
    """The left and the right pivot: the cheapest two pairs, the first place of one before the last of the other.

    Goes along the word and keeps the cheapest left pivot that has ended so far and the best choice of
    both. None if all pairs overlap.
    """
    starts = sorted((place, pair) for pair, place in first.items())
    left = best = None
    for place, pair in sorted((place, pair) for pair, place in last.items()):
        while starts and starts[0][0] + 2 <= place:
            start = starts.pop(0)[1]
            left = min(left or (cost[start], start), (cost[start], start))
        if left is not None:
            choice = (left[0] + cost[pair], left[1], pair)
            best = min(best or choice, choice)
    return best and best[1:]


def hashes(numbers: Iterable[int]) -> list[int]:
    """The hash of the first 0, 1, 2 and so on of ``numbers``."""
    return list(accumulate(numbers, lambda total, number: (total * BASE + number + 1) % PRIME, initial=7))


def keys_beyond(near: list[int], far: list[int], end: int, length: int, side: int) -> list[int]:
    """The two keys of a pair that ends ``end`` letters from its side, in or beside a word of ``length``.

    ``near`` and ``far`` hash the word from that side and from the other one. Half of the rest stays.
    """
    half = (length - end) // 2
    rest = length - end - half
    place = 4 * end + side
    return [(near[end + half] * BASE + place) % PRIME, ((near[end] * BASE + far[rest]) * BASE + place + 2) % PRIME]


def place_keys(word: str, frequency: dict[str, int]) -> tuple[list[int], list[int]]:
    """The keys of a word's two pivots, and those of its prefix.

    A word may be a letter shorter or longer than the one whose prefix it meets, so pivots get the keys
    for all three lengths.
    """
    first, last = {}, {}
    for place in range(len(word) - 1):
        pair = word[place : place + 2]
        first.setdefault(pair, place)
        last[pair] = place
    ranked = sorted(first, key=lambda pair: (frequency[pair], pair))
    for size in range(min(2, len(ranked)), len(ranked) + 1):
        prefix = ranked[:size]
        pivots = choose_pivots({p: first[p] for p in prefix}, {p: last[p] for p in prefix}, frequency)
        if pivots:
            break

    length = len(word)
    ahead, behind = hashes(map(ord, word)), hashes(map(ord, reversed(word)))
    from_start = lambda pair, n: keys_beyond(ahead, behind, first[pair] + 2, n, 0)
    from_end = lambda pair, n: keys_beyond(behind, ahead, length - last[pair], n, 1)
    left, right = pivots
    of_pivots = {key for n in (length - 1, length, length + 1) for key in from_start(left, n) + from_end(right, n)}
    return list(of_pivots), [key for pair in prefix for key in from_start(pair, length) + from_end(pair, length)]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all near words of a table ``word, n``, each pair both ways.

    Words must be distinct, not null and at least four letters long.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))
    # At most one entry for each two letters of the alphabet, however large the vocabulary.
    counts = vocabulary.select(F.explode(pairs).alias("pair")).groupBy("pair").count()
    frequency = {row["pair"]: row["count"] for row in counts.toLocalIterator()}
    ship_package(vocabulary.sparkSession)
    find_keys = F.udf(lambda word: place_keys(word, frequency), "pivots array<bigint>, prefix array<bigint>", useArrow=True)
    keyed = stored(vocabulary.select("word", "n", find_keys("word").alias("keys")), "spelling-keys")
    pivots = keyed.select(F.explode("keys.pivots").alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    prefixes = keyed.select(F.explode("keys.prefix").alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    close = (F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    # Spark takes the exploded keys for as small as the stored table, so it must not choose to broadcast them.
    found = pivots.join(prefixes.hint("merge"), "key").where(close)
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return found.select(F.inline(both)).distinct()


def _follow(links: DataFrame, largest: int) -> DataFrame:
    """``word, root`` from ``word, form``: the form of the form, and so on to the last.

    Each form is ``FORM_RATIO`` times as frequent as the word before, so a way is short; each pass
    doubles the steps taken.
    """
    roots = links.select("word", F.col("form").alias("root"))
    for _ in range(len(str(largest)).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent word of ``words`` (column ``word``, repeats and nulls allowed) with its common form.

    ``n`` counts the word, ``n_near`` its near words. ``form`` is the most frequent near word (ties: the
    first in code-point order) if it is at least ``FORM_RATIO`` times as frequent, else null, and
    ``form_n`` its count. ``root`` is the last form on the way from form to form, the word itself if it has none.
    """
    vocabulary = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(vocabulary.where(F.col("n") >= min_count), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= FORM_RATIO * F.col("n")
    judged = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n"),
    )
    judged = stored(judged, "spelling-forms")
    largest = judged.agg(F.max("n")).first()[0] or 0
    roots = _follow(judged.where("form is not null"), largest)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
