"""Language of documents by a linear-chain conditional random field over words.

Each word gets a language label. A word's affixes, character trigrams and
membership in each language's lexicon of frequent words speak for or against a
label, learned transitions speak for staying in a language or switching, and
forward-backward gives every word's label probabilities in its line. A
document's language is the one that most of its letters belong to, so texts
that switch between languages are judged by all of their words.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm.text import read_documents

#: Longer lines are labelled in consecutive parts of this many words.
MAX_SEQUENCE = 256
WORD_MEMO = 500_000
LEXICON_WORDS = 300


def word_features(word: str) -> list[str]:
    """Affixes of one to three characters, and the trigrams of the bounded word."""
    w = word.lower()
    bounded = f"^{w}$"
    affixes = ["<" + w[:1], "<" + w[:2], "<" + w[:3], ">" + w[-1:], ">" + w[-2:], ">" + w[-3:]]
    return affixes + [bounded[i : i + 3] for i in range(len(w))]


def split_sequences(text: str) -> list[list[str]]:
    lines = (line.split() for line in text.split("\n"))
    return [line[i : i + MAX_SEQUENCE] for line in lines for i in range(0, len(line), MAX_SEQUENCE)]


class Batch:
    """Sequences laid out for steps over all of them at once: longest first, words one after another."""

    def __init__(self, lengths: np.ndarray) -> None:
        order = np.argsort(-lengths, kind="stable")
        first = np.cumsum(np.r_[0, lengths])[:-1][order]
        steps = np.arange(lengths.max(initial=0))
        alive = np.searchsorted(-lengths[order], -steps, side="left")
        self.steps = [first[:n] + t for t, n in zip(steps, alive, strict=True)]

    def marginals(self, scores: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each word, and expected transitions, by forward-backward."""
        emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        move, forward, backward = np.exp(switch), np.empty_like(emit), np.ones_like(emit)
        for t, at in enumerate(self.steps):
            now = emit[at] if t == 0 else (forward[self.steps[t - 1][: len(at)]] @ move) * emit[at]
            forward[at] = now / now.sum(axis=1, keepdims=True)
        pairs = np.zeros_like(move)
        for t in range(len(self.steps) - 1, 0, -1):
            at, before = self.steps[t], self.steps[t - 1][: len(self.steps[t])]
            ahead = emit[at] * backward[at]
            back = ahead @ move.T
            total = (forward[before] * back).sum(axis=1, keepdims=True)
            pairs += (forward[before] / total).T @ ahead * move
            backward[before] = back / back.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True), pairs


@dataclass
class LanguageModel:
    """Weights by feature and by lexicon word (their last rows, of zeros, are for unknown ones), and transitions."""

    labels: list[str]
    features: dict[str, int]
    weights: np.ndarray
    lexicon: dict[str, int]
    lexicon_weights: np.ndarray
    switch: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """Each word's score for each label, without its neighbours."""
        known, unknown = self.features.get, len(self.features)
        used = [[known(f, unknown) for f in word_features(w)] for w in words]
        first = np.cumsum([0, *map(len, used)])[:-1]
        total = np.add.reduceat(self.weights[np.fromiter(chain.from_iterable(used), np.int64)], first, axis=0)
        return total + self.lexicon_weights[[self.lexicon.get(w.lower(), len(self.lexicon)) for w in words]]


def code_switched(sequences: list[tuple[list[str], int]], rng: np.random.Generator) -> list[tuple[list[str], np.ndarray]]:
    """The labelled lines, every fourth continued by a part of another, so that switches can be learned."""
    out = []
    for k, (words, label) in enumerate(sequences):
        labels = np.full(len(words), label)
        if k % 4 == 0:
            other, other_label = sequences[rng.integers(len(sequences))]
            part = other[: len(other) // 2 + 1]
            words, labels = words + part, np.r_[labels, np.full(len(part), other_label)]
        out.append((words, labels))
    return out


def train(texts: list[tuple[str, str]], max_words: int = 60_000, rounds: int = 25, seed: int = 5) -> LanguageModel:
    """Fit the field to (language, text) samples by AdaGrad on at most about ``max_words`` words a language allows."""
    labels = sorted({lang for lang, _ in texts})
    rng = np.random.default_rng(seed)
    lines = [(words, labels.index(lang)) for lang, text in texts for words in split_sequences(text)]
    counts, room, chosen = [Counter() for _ in labels], [max_words // max(1, len(labels))] * len(labels), []
    for k in rng.permutation(len(lines)):
        words, label = lines[k]
        if room[label] > 0:
            room[label] -= len(words)
            chosen.append((words, label))
            counts[label].update(w.lower() for w in words)
    if not chosen:
        none = np.zeros((1, len(labels)))
        return LanguageModel(labels, {}, none, {}, none, np.zeros((len(labels),) * 2))
    sequences = code_switched(chosen, rng)
    known = sorted({w for c in counts for w, _ in c.most_common(LEXICON_WORDS)})
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in sequences for w in words))}
    lexicon = {w: i for i, w in enumerate(known)}
    names: dict[str, int] = {}
    uses = [[names.setdefault(f, len(names)) for f in word_features(w)] for w in vocabulary]
    owner = np.repeat(np.arange(len(uses)), [len(u) for u in uses])
    feature = np.fromiter((f for u in uses for f in u), np.int64, len(owner))
    in_lexicon = np.array([lexicon.get(w.lower(), len(lexicon)) for w in vocabulary])
    words = np.fromiter((vocabulary[w] for ws, _ in sequences for w in ws), np.int64)
    truth = np.eye(len(labels))[np.concatenate([y for _, y in sequences])]
    batch = Batch(np.array([len(ws) for ws, _ in sequences]))
    seen_pairs = sum((truth[b[: len(a)]].T @ truth[a] for b, a in zip(batch.steps, batch.steps[1:], strict=False)), np.zeros((len(labels),) * 2))

    def sums(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(index, values[:, k], n) for k in range(values.shape[1])], axis=1)

    params = [np.zeros((len(names), len(labels))), np.zeros((len(lexicon) + 1, len(labels))), np.zeros((len(labels),) * 2)]
    squares = [np.full_like(p, 1e-6) for p in params]
    for _ in range(rounds):
        by_word = sums(owner, params[0][feature], len(uses)) + params[1][in_lexicon]
        found, pairs = batch.marginals(by_word[words], params[2])
        error = sums(words, truth - found, len(uses))
        slopes = [sums(feature, error[owner], len(names)), sums(in_lexicon, error, len(lexicon) + 1), seen_pairs - pairs]
        slopes[1][-1] = 0
        for p, square, slope in zip(params, squares, slopes, strict=True):
            slope -= 0.01 * p
            square += slope**2
            p += 0.3 * slope / np.sqrt(square)
    return LanguageModel(labels, names, np.r_[params[0], np.zeros((1, len(labels)))], lexicon, params[1], params[2])


class Labeller:
    """Applies a model to texts, remembering the scores of words."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.memo: dict[str, int] = {}
        self.table, self.letters = np.zeros((0, len(self.model.labels))), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        self.memo.update(zip(words, range(len(self.memo), len(self.memo) + len(words)), strict=True))
        self.table = np.r_[self.table, self.model.scores(words)]
        self.letters = np.r_[self.letters, [len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in words]]

    def document_shares(self, texts: list[str | None]) -> np.ndarray:
        """Share of each text's letters that each language has; rows of texts without letters are zero."""
        if len(self.memo) > WORD_MEMO:
            self.forget()
        sequences = [split_sequences(text or "") for text in texts]
        if new := list({w for held in sequences for words in held for w in words if w not in self.memo}):
            self.learn(new)
        lengths = [len(words) for held in sequences for words in held]
        owners = [i for i, held in enumerate(sequences) for _ in held]
        words = [self.memo[w] for held in sequences for words in held for w in words]
        shares = np.zeros((len(texts), len(self.model.labels)))
        if not words:
            return shares
        at, lengths = np.array(words), np.array(lengths)
        found, _ = Batch(lengths).marginals(self.table[at], self.model.switch)
        weighted, document = found * self.letters[at, None], np.repeat(owners, lengths)
        for k in range(shares.shape[1]):
            shares[:, k] = np.bincount(document, weighted[:, k], len(texts))
        total = shares.sum(axis=1, keepdims=True)
        return np.divide(shares, total, out=shares, where=total > 0)


#: The last labeller of this Python worker, by its model's name, so that tasks share the words it remembers.
LABELLERS: dict[str, Labeller] = {}


def shared_labeller(name: str, model: LanguageModel) -> Labeller:
    if name not in LABELLERS:
        LABELLERS.clear()
        LABELLERS[name] = Labeller(model)
    return LABELLERS[name]


def language_of(text: Column, model: LanguageModel, part: int = 500) -> Column:
    """``lang`` and ``score`` (its share of the letters) of a text; ``und`` and 0 for texts without letters."""

    name = uuid.uuid4().hex

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller, names = shared_labeller(name, model), np.array([*model.labels, "und"], dtype=object)
        for texts in batches:
            held = texts.tolist()
            shares = [labeller.document_shares(held[i : i + part]) for i in range(0, len(held), part)]
            found = np.concatenate(shares) if shares and model.labels else np.zeros((len(held), 1))
            score = found.max(axis=1)
            yield pd.DataFrame({"lang": names[np.where(score > 0, found.argmax(axis=1), -1)], "score": np.minimum(score, 1.0)})

    return predict(text)


def sample_texts(labelled: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """About ``per_language`` texts of each language, chosen by a hash of ``doc_id``."""
    totals = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not totals:
        return []
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20))
    bounds = F.create_map(*[x for lang, n in totals.items() for x in (F.lit(lang), F.lit(int((1 << 20) * min(1.0, per_language / n)) + 1))])
    chosen = labelled.where(draw < F.element_at(bounds, F.col("lang"))).select("lang", "text").collect()
    return sorted((row.lang, row.text) for row in chosen)


def document_languages(spark: SparkSession, folder: str, per_language: int = 200) -> DataFrame:
    """Predicted language of every document, from a field fitted to at most about 200 labelled documents a language.

    A quarter of the documents, chosen by the checksum of their id, is held out
    of training so that accuracy can be measured on it.
    """
    documents = read_documents(spark, folder)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labelled = documents.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = train(sample_texts(labelled.select("doc_id", "lang", "text"), per_language))
    return documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )
