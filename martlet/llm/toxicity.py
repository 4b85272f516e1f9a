"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word as clean or toxic. Training words are labelled from labelled documents: a
word is toxic if its document is and if the word, or a prefix of it, is far more frequent in toxic
documents than in clean ones. Those words and prefixes are the field's features; a word without any
has the same constant potential everywhere, so a run of such words is one matrix power and exact
forward-backward sums only step through the words that carry features.

A document's score comes from the marginals of its words (the largest, and their sum) through a
logistic function fitted on the same sample. Null, empty and blank texts have no words and get the
score of a text without toxic words. Repeated rows are scored one by one; columns other than the id
and the text are ignored. Without toxic labels every document scores 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents to learn from, those with the smallest hash of their id.
LABELLED_ROWS = 8_000
#: A feature must occur in so many toxic documents, and so many times their share among clean ones.
LEAST_TOXIC_DOCS = 5
LEAST_RATIO = 20.0
#: Share of score from which a document counts as toxic.
THRESHOLD = 0.3
_PREFIXES = (4, 5, 6)
_CHUNK = 16
_LONGEST_GAP = 4096
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”‘’„…–—¿¡"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_features(word: str) -> set[str]:
    """The word itself and its prefixes, in lower case and without marks around it."""
    word = word.strip(_MARKS).lower()
    return {f"={word}", *(word[:n] for n in _PREFIXES if len(word) >= n)} if word else set()


@dataclass
class Tagger:
    """Weights of the field, and of the logistic function over a document's marginals."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    moves: tuple[float, float, float, float] = (0.0, 0.0, 0.0, 0.0)  # clean-clean, clean-toxic, toxic-clean, toxic-toxic
    document: tuple[float, float, float] = (-20.0, 0.0, 0.0)
    _known: dict[str, float] = field(default_factory=dict, repr=False)
    _powers: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_powers": None}

    def potential(self, word: str) -> float:
        """What the word's features add to the toxic state."""
        found = self._known.get(word)
        if found is None:
            found = sum(self.weights.get(f, 0.0) for f in word_features(word))
            if len(self._known) > 200_000:
                self._known.clear()
            self._known[word] = found
        return found

    def _gaps(self) -> np.ndarray:
        """Transfer matrices over 0, 1, 2... words without features, each scaled to a largest entry of 1."""
        if self._powers is None:
            step = np.exp(np.array(self.moves).reshape(2, 2)) * np.exp([0.0, self.bias])
            self._powers = np.empty((_LONGEST_GAP, 2, 2))
            self._powers[0] = np.eye(2)
            for k in range(1, _LONGEST_GAP):
                m = self._powers[k - 1] @ step
                self._powers[k] = m / m.max()
        return self._powers

    def marginals(self, places: list[int], potentials: list[float], n_words: int) -> list[float]:
        """Probability of the toxic tag at the words that carry features."""
        gaps, moves = self._gaps(), np.exp(np.array(self.moves).reshape(2, 2))
        over = lambda n: gaps[min(n, _LONGEST_GAP - 1)]
        own = [np.array([1.0, np.exp(min(self.bias + p, 50.0))]) for p in potentials]
        ahead, state, last = [], None, -1
        for at, mine in zip(places, own, strict=True):
            if state is None:
                state = (np.array([1.0, np.exp(self.bias)]) @ over(at - 1) @ moves if at else np.ones(2)) * mine
            else:
                state = (state @ over(at - last - 1) @ moves) * mine
            state, last = state / state.sum(), at
            ahead.append(state)
        out, state, last = [], np.ones(2), n_words
        for k in range(len(places) - 1, -1, -1):
            if k == len(places) - 1:
                state = over(n_words - places[k] - 1) @ np.ones(2)
            else:
                state = over(last - places[k] - 1) @ (moves @ (own[k + 1] * state))
            state, last = state / state.sum(), places[k]
            both = ahead[k] * state
            out.append(float(both[1] / both.sum()))
        return out[::-1]

    def score(self, marginals: list[float]) -> float:
        constant, largest, total = self.document
        if marginals:
            constant += largest * max(marginals) + total * np.log1p(sum(marginals))
        return float(1 / (1 + np.exp(-np.clip(constant, -30, 30))))

    def read(self, text: str | None) -> tuple[float, list[dict]]:
        """The score of a whole text and its toxic spans, as character offsets with probabilities."""
        text = text or ""
        # Splitting is faster, but also splits at these four.
        plain = text.isascii() and not any(c in text for c in "\x1c\x1d\x1e\x1f")
        words = text.split() if plain else _WORD.findall(text)
        potentials = list(map(self.potential, words))
        places = [i for i, p in enumerate(potentials) if p]
        if not places:
            return self.score([]), []
        found = self.marginals(places, [potentials[i] for i in places], len(words))
        likely = {i: m for i, m in zip(places, found, strict=True) if m >= 0.5}
        spans = [
            {"start": w.start(), "end": w.end(), "probability": likely[i]}
            for i, w in enumerate(_WORD.finditer(text)) if i in likely
        ] if likely else []
        return self.score(found), spans


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents (doc_id, text, toxic), the smallest hashes of ids first."""
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # The sample has a fixed bound, so it fits any executor.
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def _document_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and clean documents of each batch hold each feature."""
    known: dict[str, set[str]] = {}
    for rows in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(rows["text"], rows["toxic"], strict=True):
            words = set(_WORD.findall(text or ""))
            for w in words - known.keys():
                known[w] = word_features(w)
            counts[toxic == 1].update(set().union(*map(known.__getitem__, words)))
            if len(known) > 200_000:
                known.clear()
        found = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"feature": found, "toxic": [counts[1][f] for f in found], "clean": [counts[0][f] for f in found]})


def learn_tagger(labelled: DataFrame) -> Tagger:
    """Fit the field and the document score on a bounded sample (doc_id, text, toxic)."""
    labelled = labelled.persist()
    try:
        return _learn(labelled)
    finally:
        labelled.unpersist()


def _learn(labelled: DataFrame) -> Tagger:
    n_toxic, n_clean = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)).first()
    if not n_toxic:
        return Tagger()
    ratio = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / (n_clean + 1))
    features = [
        r["feature"]
        for r in labelled.mapInPandas(_document_features, "feature string, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= LEAST_TOXIC_DOCS) & (ratio >= LEAST_RATIO))
        .orderBy(F.desc("toxic"), "feature").collect()  # no more than the bounded sample holds
    ]
    number = {f: k for k, f in enumerate(features)}

    def events(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[int]] = {}
        for rows in batches:
            out = []
            for doc_id, text, label in zip(rows["doc_id"], rows["text"], rows["toxic"], strict=True):
                words = _WORD.findall(text or "")
                for w in set(words) - known.keys():
                    known[w] = sorted(number[f] for f in word_features(w) if f in number)
                places = [i for i, w in enumerate(words) if known[w]]
                out.append((doc_id, int(label), len(words), places, [known[words[i]] for i in places]))
                if len(known) > 200_000:
                    known.clear()
            yield pd.DataFrame(out, columns=["doc_id", "toxic", "n_words", "places", "features"])

    schema = "doc_id long, toxic int, n_words int, places array<int>, features array<array<int>>"
    rows = labelled.mapInPandas(events, schema).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"]))
    weights, bias, moves = _fit_field(rows, len(features))
    tagger = Tagger(dict(zip(features, weights, strict=True)), bias, moves)
    seen = [
        tagger.marginals(r["places"], [sum(weights[f] for f in fs) for fs in r["features"]], r["n_words"])
        if r["places"] else [] for r in rows
    ]
    inputs = np.array([[1.0, max(m, default=0.0), np.log1p(sum(m))] for m in seen])
    tagger.document = _fit_logistic(inputs, np.array([r["toxic"] == 1 for r in rows], float))
    return tagger


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.05) -> tuple[float, float, float]:
    """Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return tuple(float(v) for v in w)


def _chunks(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers (from 1, 0 for none) and tags of stretches of words that hold a feature."""
    widest = max((len(f) for r in rows for f in r["features"]), default=1)
    found: dict[tuple[int, int], int] = {}
    for k, r in enumerate(rows):
        for at in r["places"]:
            found.setdefault((k, at // _CHUNK), len(found))
    numbers = np.zeros((len(found) + 1, _CHUNK, widest), np.int32)  # the last stretch has no features
    tags = np.zeros((len(found) + 1, _CHUNK), np.int8)
    for k, r in enumerate(rows):
        for at, features in zip(r["places"], r["features"], strict=True):
            s = found[k, at // _CHUNK]
            numbers[s, at % _CHUNK, : len(features)] = np.array(features) + 1
            tags[s, at % _CHUNK] = r["toxic"] == 1
    return numbers, tags


def _fit_field(rows: list, n_features: int, steps: int = 80, ridge: float = 1.0) -> tuple[np.ndarray, float, tuple]:
    """Gradient ascent (Adam) on the likelihood of the tags, with forward-backward expectations."""
    numbers, tags = _chunks(rows)
    theta = np.zeros(n_features + 1 + 4)
    theta[n_features] = -3.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    seen_moves = np.array([[np.sum((tags[:, :-1] == a) & (tags[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)], float)
    for step in range(1, steps + 1):
        weights, bias, moves = theta[:n_features], theta[n_features], np.exp(theta[n_features + 1 :].reshape(2, 2))
        own = np.ones((*tags.shape, 2))
        own[..., 1] = np.exp(np.clip(bias + np.append(0.0, weights)[numbers].sum(-1), -30, 30))
        ahead, back = own.copy(), np.ones_like(own)
        ahead[:, 0] /= ahead[:, 0].sum(-1, keepdims=True)
        for t in range(1, _CHUNK):
            ahead[:, t] = (ahead[:, t - 1] @ moves) * own[:, t]
            ahead[:, t] /= ahead[:, t].sum(-1, keepdims=True)
        for t in range(_CHUNK - 2, -1, -1):
            back[:, t] = (own[:, t + 1] * back[:, t + 1]) @ moves.T
            back[:, t] /= back[:, t].sum(-1, keepdims=True)
        both = ahead * back
        toxic = both[..., 1] / both.sum(-1)
        pairs = ahead[:, :-1, :, None] * moves * (own * back)[:, 1:, None, :]
        pairs /= pairs.sum((-1, -2), keepdims=True)
        gap = tags - toxic
        slope = np.concatenate([
            np.bincount(numbers.ravel(), np.repeat(gap.ravel(), numbers.shape[-1]), n_features + 1)[1:],
            [gap.sum()], (seen_moves - pairs.sum((0, 1))).ravel(),
        ]) - ridge * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:n_features], float(theta[n_features]), tuple(map(float, theta[n_features + 1 :]))


def score_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and its toxic spans as character offsets."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            read = [tagger.read(t) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": [r[0] for r in read], "spans": [r[1] for r in read]})

    schema = "doc_id long, score double, spans array<struct<start:int,end:int,probability:double>>"
    return docs.select("doc_id", "text").mapInPandas(scored, schema)


def keep_clean(docs: DataFrame, tagger: Tagger, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    text = docs.columns.index("text")

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[[tagger.read(t)[0] < threshold for t in rows.iloc[:, text]]]

    return docs.mapInPandas(clean, docs.schema)
