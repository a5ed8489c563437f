"""Toxicity categories by a chain of linear text classifiers."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
WORD = re.compile(r"[^\W\d_]+|[^\w\s]+")  # runs of letters, and runs of marks
FEATURES = 3000
PENALTY = 1e-3
FOLDS = 3
WORDS_KEPT = 100_000

# What a worker process knows of words, kept from task to task for the latest chain.
_known_words: dict[str, dict[str, tuple[int, ...]]] = {}


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself, and its beginnings of four to eight letters,
    which it shares with other forms."""
    parts = [word + "$", *(word[:n] for n in range(4, min(len(word), 8) + 1))]
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


def text_features(text: str) -> np.ndarray:
    """The distinct features of a whole text, in order."""
    found = {f for word in set(WORD.findall(text.lower())) for f in word_features(word)}
    return np.array(sorted(found), np.int32)


@dataclass
class Link:
    """One category's model: weights of text features and of earlier probabilities."""

    category: str
    bias: float
    weights: dict[int, float]
    earlier: np.ndarray
    threshold: float = 0.5

    def probability(self, text_score, earlier: np.ndarray):
        z = self.bias + text_score + earlier @ self.earlier
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Chain:
    """Models of all categories, in the order in which they are applied."""

    links: list[Link]
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self):
        self.features = frozenset().union(*(k.weights for k in self.links))

    def probabilities(self, text: str) -> list[float]:
        """The probability of each category for a whole text."""
        known = _known_words.get(self.name)
        if known is None or len(known) > WORDS_KEPT:
            _known_words.clear()
            known = _known_words[self.name] = {}
        found = set()
        for word in set(WORD.findall(text.lower())):
            used = known.get(word)
            if used is None:
                used = known[word] = tuple(f for f in word_features(word) if f in self.features)
            if used:
                found.update(used)
        earlier = np.empty(0)
        for link in self.links:
            score = sum(link.weights.get(f, 0.0) for f in sorted(found))
            earlier = np.append(earlier, link.probability(score, earlier))
        return earlier.tolist()


def _fit(category: str, rows: list[np.ndarray], label: np.ndarray, earlier: np.ndarray,
         steps: int = 200, rate: float = 0.3) -> Link:
    """A penalised logistic regression on the features most tied to the label, each
    scaled by how much more often it occurs with it than without."""
    n, positive = len(rows), label.sum()
    if not 0 < positive < n:
        odds = np.log((positive + 0.5) / (n - positive + 0.5))
        return Link(category, float(odds), {}, np.zeros(earlier.shape[1]))
    flat = np.concatenate(rows)
    row = np.repeat(np.arange(n), [len(r) for r in rows])
    both = np.bincount(flat, label[row], BUCKETS)
    total = np.bincount(flat, minlength=BUCKETS).astype(float)
    expected = total * positive / n
    surprise = np.where(total >= 3, (both - expected) ** 2 / np.maximum(expected, 1e-9), 0)
    chosen = np.argsort(-surprise, kind="stable")[:FEATURES]
    chosen = chosen[surprise[chosen] > 0]
    scale = (np.log((both[chosen] + 1) / (positive + 2))
             - np.log((total[chosen] - both[chosen] + 1) / (n - positive + 2)))
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    column = place[flat]
    row, column = row[column >= 0], column[column >= 0]
    weights = np.zeros(len(chosen) + earlier.shape[1] + 1)
    weights[-1] = np.log(positive / (n - positive))
    power = np.full(len(weights), 1e-8)
    for _ in range(steps):
        text, chain = weights[:len(chosen)], weights[len(chosen):-1]
        z = np.bincount(row, (text * scale)[column], n) + earlier @ chain + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label) / n
        slope = np.concatenate([np.bincount(column, error[row], len(chosen)) * scale,
                                error @ earlier, [error.sum()]])
        slope[:-1] += PENALTY * weights[:-1]
        power += slope ** 2
        weights -= rate * slope / np.sqrt(power)
    return Link(category, float(weights[-1]),
                dict(zip(chosen.tolist(), (weights[:len(chosen)] * scale).tolist(), strict=True)),
                weights[len(chosen):-1])


def _predict(link: Link, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
    table = np.zeros(BUCKETS)
    table[list(link.weights)] = list(link.weights.values())
    return link.probability(np.array([table[r].sum() for r in rows]), earlier)


def _best_threshold(probability: np.ndarray, label: np.ndarray) -> float:
    """The lowest threshold whose F1 score is within half a percent of the best."""
    order = np.argsort(-probability, kind="stable")
    p, hits = probability[order], np.cumsum(label[order])
    if not hits.size or not hits[-1]:
        return 1.0
    score = 2 * hits / (np.arange(1, len(p) + 1) + hits[-1])
    last = int(np.flatnonzero(score >= 0.995 * score.max())[-1])
    return float((p[last] + (p[last + 1] if last + 1 < len(p) else 0)) / 2)


def fit_chain(rows: list[np.ndarray], labels: dict[str, np.ndarray]) -> Chain:
    """Fit one model per category in the order given. Each sees the probabilities of
    the categories before it, taken from models that had not seen the row, so that it
    learns how far to trust them on new texts. Thresholds come from such rows too."""
    earlier, links = np.zeros((len(rows), 0)), []
    fold = np.arange(len(rows)) % FOLDS
    for category, label in labels.items():
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(inside) and len(outside):
                part = _fit(category, [rows[i] for i in inside], label[inside], earlier[inside])
                unseen[outside] = _predict(part, [rows[i] for i in outside], earlier[outside])
        link = _fit(category, rows, label, earlier)
        link.threshold = _best_threshold(unseen, label)
        links.append(link)
        earlier = np.column_stack([earlier, unseen])
    return Chain(links)


def train_chain(documents: DataFrame, labels: DataFrame, categories: Sequence[str],
                max_rows: int = 8_000) -> Chain:
    """Fit a chain on labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column for each category. At most ``max_rows``
    labelled rows are used, chosen by the hash of their id; a row with a null label or id is
    not. Only their hashed features come to the driver. Without any labelled
    document, the chain gives every text the same probability and flags none.
    """
    chosen = (labels.select("doc_id", *[F.col(c).cast("double").alias(c) for c in categories])
              .dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py() or "") for t in texts], pa.list_(pa.int32()))

    found = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
             .join(F.broadcast(chosen), "doc_id")
             .select("doc_id", *categories, features("text").alias("features")).toArrow()
             .sort_by("doc_id").slice(0, 2 * max_rows))
    rows = [np.asarray(r.values) for r in found.column("features")]
    return fit_chain(rows, {c: np.asarray(found.column(c)) for c in categories})


def chain_probabilities(chain: Chain, text: Column) -> Column:
    """A struct with the probability of each category of a whole text; null counts as
    empty."""
    names = [k.category for k in chain.links]

    @F.arrow_udf(", ".join(f"{n} double" for n in names))
    def predict(texts: pa.Array) -> pa.Array:
        found = [chain.probabilities(t.as_py() or "") for t in texts]
        columns = np.array(found, float).reshape(-1, len(names)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=names)

    return predict(text)


def exceeds(chain: Chain, probabilities: Column, category: str) -> Column:
    """Whether a text belongs to a category, by the threshold found in training."""
    threshold = next(k.threshold for k in chain.links if k.category == category)
    return probabilities[category] > F.lit(threshold)
