"""Language identification word by word, for texts that switch between languages.

A linear-chain conditional random field labels the words of a text: each word scores every
language by its affixes, character n-grams and membership in each language's lexicon, and
learned transitions score each change of language. Forward-backward gives the probability of
every label at every word; a document's language is the one with most of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.session import ship_package

TRAINING_DOCUMENTS_PER_LANGUAGE = 100
LEXICON_WORDS = 200
BUCKETS = 1 << 15
#: Words are labelled in chains of this length, so that many chains can be computed side by side.
CHAIN_WORDS = 64
EPOCHS = 25
#: Word and language pairs scored at once while training, so that many languages fit in memory.
SCORES_TOGETHER = 1 << 22
UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 300_000
TEXTS_TOGETHER = 256


def letter_words(text: str | None) -> list[str]:
    """The runs of letters of a text, lower-cased. Numerals such as ``½`` or ``²`` are no letters."""
    found = LETTERS.findall((text or "").lower())
    if all(map(str.isalpha, found)):
        return found
    return [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]


@dataclass
class Model:
    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    cache: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __post_init__(self):
        self.scores = np.empty((0, len(self.languages)))

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text the language with the highest mean probability over its words, and that mean."""
        labels = []
        for start in range(0, len(texts), TEXTS_TOGETHER):
            labels += self._label([letter_words(t) for t in texts[start : start + TEXTS_TOGETHER]])
        return labels

    def _label(self, words_of: list[list[str]]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(words_of)
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        if new := sorted(set().union(*words_of).difference(self.cache)):
            self.cache.update(zip(new, range(len(self.cache), len(self.cache) + len(new))))
            scores = word_scores(*word_features(new, self.lexicon), self.weights, len(new))
            self.scores = np.concatenate([self.scores[: len(self.cache) - len(new)], scores])
        sizes = np.array([len(words) for words in words_of])
        ids = np.fromiter((self.cache[w] for words in words_of for w in words), np.int64, sizes.sum())
        sums = np.zeros((len(sizes), len(self.languages)))
        np.add.at(sums, np.repeat(np.arange(len(sizes)), sizes), marginals(self.scores[ids], self.transitions, sizes))
        means = sums / np.maximum(sizes, 1)[:, None]
        best = means.argmax(axis=1)
        return [
            (self.languages[i], min(1.0, float(mean[i]))) if n else (UNDETERMINED, 0.0)
            for i, mean, n in zip(best.tolist(), means, sizes.tolist())
        ]


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words, and for each the number of the word that has it.

    Features are the 2- to 4-grams of the word between two boundary marks, so those with a
    mark are its affixes, and the language whose lexicon has the word.
    """
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    listed = np.array([lexicon.get(w, -1) for w in words], np.int64)
    buckets, owners = [listed % BUCKETS], [np.arange(len(words))]
    hashed = codes * np.uint64(0x9E3779B97F4A7C15)
    for n in (2, 3, 4):
        hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + codes[n - 1 :]
        inside = owner[: len(hashed)] == owner[n - 1 :]
        mixed = hashed[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
        buckets.append((mixed % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[: len(hashed)][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def word_scores(buckets: np.ndarray, owners: np.ndarray, weights: np.ndarray, n_words: int) -> np.ndarray:
    """Each word's score for each language: the sum of its features' weights."""
    return np.stack([np.bincount(owners, column[buckets], n_words) for column in weights.T], axis=1)


def marginals(emissions: np.ndarray, transitions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Probability of each label at each word of texts with ``sizes`` words (forward-backward).

    Every text starts a new chain; the last chain of a text is filled up with neutral words.
    """
    chains = -(-sizes // CHAIN_WORDS)
    first = (np.cumsum(chains) - chains) * CHAIN_WORDS
    place = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    padded = np.zeros((chains.sum() * CHAIN_WORDS, emissions.shape[1]))
    padded[place] = emissions
    by_step = padded.reshape(-1, CHAIN_WORDS, emissions.shape[1]).transpose(1, 0, 2)
    forward, backward, _ = _messages(by_step, transitions)
    joint = (forward * backward).transpose(1, 0, 2).reshape(padded.shape)[place]
    return joint / joint.sum(axis=1, keepdims=True)


def _messages(emissions: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward and backward messages (words, chains, labels) and the words' potentials."""
    potential = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    change = np.exp(transitions)
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    forward[0] = potential[0] / potential[0].sum(axis=1, keepdims=True)
    for t in range(1, len(potential)):
        step = (forward[t - 1] @ change) * potential[t]
        forward[t] = step / step.sum(axis=1, keepdims=True)
    for t in range(len(potential) - 2, -1, -1):
        step = (backward[t + 1] * potential[t + 1]) @ change.T
        backward[t] = step / step.sum(axis=1, keepdims=True)
    return forward, backward, potential


def _expectations(emissions: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities (words, chains, labels) and expected transition counts."""
    forward, backward, potential = _messages(emissions, transitions)
    joint = forward * backward
    probability = joint / joint.sum(axis=2, keepdims=True)
    change, k = np.exp(transitions), len(transitions)
    before, after = forward[:-1], backward[1:] * potential[1:]
    before = before / ((before @ change) * after).sum(axis=2, keepdims=True)
    return probability, change * (before.reshape(-1, k).T @ after.reshape(-1, k))


def train(texts: list[str], labels: list[str]) -> Model:
    """Fit a model to texts with one language each; without texts it knows no language.

    Each text's words form chains that carry the text's label. All chains are fitted together
    by gradient steps on their mean log-likelihood.
    """
    languages = sorted(set(labels))
    if not languages:
        return Model([], {}, np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    k = len(languages)
    words_of = [letter_words(text) for text in texts]
    lexicon = _lexicon(words_of, labels, languages)
    chains, truth = [], []
    for words, label in zip(words_of, labels):
        for end in range(CHAIN_WORDS, len(words) + CHAIN_WORDS, CHAIN_WORDS) if len(words) >= CHAIN_WORDS else ():
            end = min(end, len(words))  # the last chain overlaps the one before
            chains.append(words[end - CHAIN_WORDS : end])
            truth.append(languages.index(label))
        if len(words) < CHAIN_WORDS and words:
            chains.append((words * CHAIN_WORDS)[:CHAIN_WORDS])
            truth.append(languages.index(label))
    known: dict[str, int] = {}
    word = np.array([[known.setdefault(w, len(known)) for w in chain] for chain in chains]).reshape(-1, CHAIN_WORDS).T
    buckets, owners = word_features(list(known), lexicon)
    together = max(1, SCORES_TOGETHER // (CHAIN_WORDS * k))
    blocks = [slice(start, start + together) for start in range(0, len(truth), together)]
    stays = np.diag(np.bincount(truth, minlength=k)) * (CHAIN_WORDS - 1.0)
    weights, transitions = np.zeros((BUCKETS, k)), np.zeros((k, k))
    squared, squared_change = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(EPOCHS):
        scores = word_scores(buckets, owners, weights, len(known))
        by_word, changes = np.zeros_like(scores), np.zeros_like(transitions)
        for block in blocks:
            words, labelled = word[:, block], truth[block]
            probability, changed = _expectations(scores[words], transitions)
            error = -probability
            error[:, np.arange(len(labelled)), labelled] += 1
            error = error.reshape(-1, k) / word.size
            by_word += np.stack([np.bincount(words.ravel(), error[:, j], len(known)) for j in range(k)], axis=1)
            changes += changed
        gradient = np.stack([np.bincount(buckets, by_word[owners, j], BUCKETS) for j in range(k)], axis=1) - 1e-6 * weights
        change = (stays - changes) / word.size - 1e-3 * transitions
        squared += gradient**2
        squared_change += change**2
        weights += 0.3 * gradient / np.sqrt(squared)
        transitions += 0.3 * change / np.sqrt(squared_change)
    return Model(languages, lexicon, weights, transitions)


def _lexicon(words_of: list[list[str]], labels: list[str], languages: list[str]) -> dict[str, int]:
    """The most frequent words of each language that are most frequent in it."""
    counts: dict[str, np.ndarray] = {}
    for words, label in zip(words_of, labels):
        for w in words:
            counts.setdefault(w, np.zeros(len(languages)))[languages.index(label)] += 1
    lexicon = {}
    for j in range(len(languages)):
        own = [w for w, c in counts.items() if c.argmax() == j and len(w) < 6]
        lexicon |= {w: j for w in sorted(own, key=lambda w: (-counts[w][j], w))[:LEXICON_WORDS]}
    return lexicon


def is_held_out(doc_id):
    """A fixed fifth of all documents, never learned from: crc32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_languages(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS_PER_LANGUAGE) -> Model:
    """Train on at most ``per_language`` labelled documents of each language, chosen by a hash of the id.

    ``docs`` has ``doc_id, text, lang``. Held-out documents and those without text, language
    or id are not used; of texts that share an id and a language, one is. Every other language is learned, however rare. The limit bounds what
    the driver holds and says nothing about how many documents can be labelled.
    """
    labelled = docs.where(~is_held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    share = labelled.select("doc_id", "lang", F.row_number().over(order).alias("place")).where(F.col("place") <= per_language)
    chosen = F.broadcast(share.select(F.col("doc_id").alias("chosen_id"), F.col("lang").alias("chosen_lang")).distinct())
    same = (F.col("doc_id") == F.col("chosen_id")) & (F.col("lang") == F.col("chosen_lang"))
    rows = labelled.join(chosen, same).groupBy("doc_id", "lang").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from ``text`` alone.

    ``lang_pred`` is a language of the model and ``score`` its mean probability over all words;
    ``und`` and 0 for a null text or one without letters.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.label(texts.tolist()), columns=["lang_pred", "score"])

    labelled = F.pandas_udf(label, "lang_pred string, score double").asNondeterministic()
    return docs.select("doc_id", labelled(docs["text"]).alias("found")).select("doc_id", "found.*")
