"""Find credentials in text: known patterns, and strings that look randomly generated.

A long token is judged by three tests against the alphabet it seems to be encoded in: the
chi-squared test of equal character frequencies, the runs test around the alphabet's middle,
and the serial correlation of neighbouring characters. A token that one of them refutes as
random is ordinary text. The others still may be words that look random by chance, so their
pairs of neighbouring characters are compared with those of written text, counted over all
documents. The false-discovery rate over all tokens of the corpus is then held below a limit.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.session import materialize, ship_package

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN_MIN_CHARS = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: An equals sign only pads a token's end; elsewhere it parts a name from its value.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:=+(?![A-Za-z0-9+/_-]))?")
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
)
#: Case is ignored in pairs, since names are written in any case.
PAIRED = "abcdefghijklmnopqrstuvwxyz0123456789"
OTHER = len(PAIRED)
CODES = np.full(256, OTHER)
CODES[list(PAIRED.encode())] = CODES[list(PAIRED.upper().encode())] = np.arange(OTHER)
#: Occurrences of each in some 1,000 characters of English, for documents that hold little text.
USUAL = np.array([82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1, *[1] * 10])
#: Share of characters in names that follow no habit, so that one odd pair proves little.
ODD_SHARE = 0.05
REFUTED = 0.001
FALSE_DISCOVERY_RATE = 0.05
P_VALUE_BINS = 400

SPANS = "array<struct<start:int,end:int,kind:int,bin:int>>"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of assignments, access keys and long hexadecimal strings."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_MIN_CHARS]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of neighbouring characters occurs in texts, outside of long tokens."""
    counts = np.zeros((OTHER + 1) ** 2, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            codes = CODES[np.frombuffer(f" {TOKEN.sub(' ', text or '')}".encode("utf-8", "surrogatepass"), np.uint8)]
            counts += np.bincount(codes[:-1] * (OTHER + 1) + codes[1:], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen])], names=["pair", "n"])


def next_chances(counts: np.ndarray) -> np.ndarray:
    """Chance of each letter or digit (column) after each other and after anything else (last row)."""
    counts = counts.reshape(OTHER + 1, OTHER + 1)[:, :OTHER]
    single = counts.sum(axis=0) + USUAL
    single = single / single.sum()
    following = counts + 100 * single
    return (1 - ODD_SHARE) * following / following.sum(axis=1, keepdims=True) + ODD_SHARE / OTHER


def text_p_value(token: str, chances: np.ndarray) -> float:
    """Chance that written text looks as random as ``token``; 1 if refuted as random.

    ``chances`` are those of ``next_chances``. The token's chance as text is divided by its
    chance as random characters. By Markov's inequality, text has a ratio of at most p with a
    chance of at most p. Punctuation joins words as well as keys, so it counts for neither.
    """
    body = token.rstrip("=")
    alphabet = next((a for a in ALPHABETS if set(body) <= set(a)), None)
    n = len(body)
    if alphabet is None or n < 16:
        return 1.0
    values = np.array([alphabet.index(c) for c in body])
    k = len(alphabet)
    counts = np.bincount(values, minlength=k)
    chi_squared = (counts**2).sum() * k / n - n
    if _upper_chi_squared(chi_squared, k - 1) < REFUTED:
        return 1.0
    high = values >= k / 2
    ones, zeros = int(high.sum()), int(n - high.sum())
    if not ones or not zeros:
        return 1.0
    runs, expected = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * ones * zeros / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum()) * math.sqrt(n)
    if min(_two_sided((runs - expected) / spread), _two_sided(serial)) < REFUTED:
        return 1.0
    codes = CODES[np.frombuffer(f" {body}".encode(), np.uint8)]
    as_random = np.bincount(CODES[np.frombuffer(alphabet.encode(), np.uint8)], minlength=OTHER + 1)[:OTHER]
    as_random = as_random / as_random.sum()
    before, after = codes[:-1][codes[1:] < OTHER], codes[1:][codes[1:] < OTHER]
    ratio = float(np.log(chances[before, after] / as_random[after]).sum())
    # The alphabet was chosen by the token, which multiplies the chance of a match.
    return math.exp(min(0.0, ratio + math.log(len(ALPHABETS))))


def _upper_chi_squared(value: float, degrees: int) -> float:
    """Chance of a larger chi-squared value (Wilson and Hilferty's normal approximation)."""
    spread = 2 / (9 * degrees)
    return 0.5 * math.erfc(((max(value, 0.0) / degrees) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _scan(text: str | None, chances: np.ndarray) -> list[dict]:
    """Known secrets, and other long tokens with the bin of their p-value's logarithm."""
    text = text or ""
    known = known_secrets(text)
    found = [{"start": s, "end": e, "kind": k, "bin": None} for s, e, k in known]
    # Both go by start. Known spans of one kind don't overlap, so the furthest end so far tells enough.
    passed, furthest = 0, 0
    for match in TOKEN.finditer(text):
        start, end = match.span()
        while passed < len(known) and known[passed][0] < end:
            furthest = max(furthest, known[passed][1])
            passed += 1
        if furthest <= start:
            p = text_p_value(match[0], chances)
            found.append({"start": start, "end": end, "kind": 3, "bin": min(P_VALUE_BINS - 1, int(-20 * math.log10(max(p, 1e-30))))})
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: ``start, end, kind`` of each secret, by start, then kind.

    ``kind`` is ``assign``, ``access``, ``hex`` or ``random``; positions are code points, ``end``
    exclusive. One row per row of ``docs``; a null or empty text has none. Whether a ``random``
    token is reported depends on all tokens of ``docs``, by the false-discovery rate.
    """
    ship_package(docs.sparkSession)
    counts = np.zeros((OTHER + 1) ** 2)
    pairs = docs.select(docs["text"].cast("string")).mapInArrow(count_pairs, "pair int, n long")
    for row in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row["pair"]] = row["n"]
    chances = next_chances(counts)

    def scan_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([_scan(t, chances) for t in texts], index=texts.index)

    scan = F.pandas_udf(scan_texts, SPANS).asNondeterministic()
    scanned = materialize(docs.select("doc_id", scan(docs["text"]).alias("spans")))
    first_bin = _first_bin(scanned)
    found = F.filter("spans", lambda s: (s["kind"] < 3) | (s["bin"] >= first_bin))
    named = F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    kinds = F.array(*map(F.lit, KINDS))
    return scanned.select(
        "doc_id",
        F.transform(
            F.array_sort(named),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["kind"]).alias("kind")),
        ).alias("found"),
    )


def _first_bin(scanned: DataFrame) -> int:
    """The lowest p-value bin reported (Benjamini and Hochberg's rule over fixed bins)."""
    tests = scanned.select(F.explode("spans").alias("span")).where("span.kind = 3").groupBy("span.bin").count()
    counts = np.zeros(P_VALUE_BINS)
    for row in tests.collect():
        counts[row["bin"]] = row["count"]
    reported = np.cumsum(counts[::-1])[::-1]
    largest_p = 10 ** (-np.arange(P_VALUE_BINS) / 20)
    allowed = np.flatnonzero((reported > 0) & (largest_p * counts.sum() <= FALSE_DISCOVERY_RATE * reported))
    return int(allowed[0]) if len(allowed) else P_VALUE_BINS


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
