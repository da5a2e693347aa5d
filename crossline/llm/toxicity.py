"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees the words of
the text, with their beginnings, and the probabilities of the categories before it.  During training
those probabilities are out of fold: every document gets them from models that
have not seen it, so later models learn how far earlier ones can be trusted.

The categories are the 0/1 columns of the labels.  Labels often say only whether
a document is toxic; then the toxic texts themselves tell how severe they are, by
the number of different words that are typical of toxic text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.llm.corpus import sample_keys

WORDS = re.compile(r"\w+")
FOLDS = 3
#: Lengths of the word beginnings that count as features beside whole words.
STEMS = (3, 4, 5, 6, 7)
#: A word is typical of toxic text if it is in so many more toxic documents than
#: chance would put it in, in standard deviations.
TYPICAL = 5
PENALTY = 5e-4
STEPS = 300


@dataclass
class Link:
    """One category's linear model: an intercept, word weights and weights of earlier categories."""

    category: str
    intercept: float
    words: dict[str, float]
    earlier: list[float]


def words_of(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


def features_of(words) -> set[str]:
    """The words, and their beginnings where more letters follow."""
    return {*words, *(word[:n] + "~" for n in STEMS for word in words if len(word) > n)}


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Samples:
    """Labelled documents as lists of word numbers, with columns for earlier probabilities."""

    def __init__(self, documents: list[list[int]], size: int):
        self.lengths = np.array([len(words) for words in documents], np.int64)
        self.words = np.array([word for words in documents for word in words], np.int64)
        self.rows = np.repeat(np.arange(len(documents)), self.lengths)
        self.size = size

    def scores(self, weights: np.ndarray, intercept: float, earlier: np.ndarray) -> np.ndarray:
        words = np.bincount(self.rows, weights[self.words], len(self.lengths))
        return intercept + words + earlier @ weights[self.size:]

    def fit(self, labels: np.ndarray, earlier: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, float]:
        """Logistic regression with a penalty on the sum of weights, by accelerated gradient
        steps; the penalty leaves only telling words.  ``used`` marks the documents to learn from."""
        share = used / max(1, used.sum())
        weights, intercept = np.zeros(self.size + earlier.shape[1]), 0.0
        ahead, momentum, rate = weights, 1.0, 1.0
        for _ in range(STEPS):
            error = (_sigmoid(self.scores(ahead, intercept, earlier)) - labels) * share
            slope = np.concatenate([np.bincount(self.words, error[self.rows], self.size), earlier.T @ error])
            moved = ahead - rate * slope
            moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * PENALTY, 0)
            faster = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
            ahead = moved + (momentum - 1) / faster * (moved - weights)
            weights, momentum = moved, faster
            intercept -= rate * error.sum()
        return weights, intercept


def _severe(toxic: np.ndarray, documents: list[list[str]], typical: set[str]) -> np.ndarray:
    """Marks the toxic documents with more typical words than the median one has."""
    found = np.array([len(typical.intersection(words)) for words in documents])
    return toxic * (found > np.median(found[toxic > 0])) if toxic.any() else toxic


def fit_chain(docs: DataFrame, labels: DataFrame, max_documents: int = 6000, min_documents: int = 5,
              max_features: int = 4000) -> list[Link]:
    """Fit on the texts of ``docs`` and on ``labels``: ``doc_id``, ``toxic`` and any finer categories, each 1 or 0.

    The finer categories come first in the chain, in the order of their columns,
    and ``toxic`` last.  Without any, ``severe`` is derived from the toxic texts.

    At most ``max_documents`` labelled documents are used, chosen by a hash of
    their id.  Words and beginnings in fewer than ``min_documents`` of them are no
    evidence; of the others, the ``max_features`` whose documents differ most
    from the average in their labels are used.

    Rows with a null id or ``toxic`` are left out, other null labels count as 0
    and a null text as empty.  Of several labels of one id the highest counts.
    Without any labelled document every category is unlikely.
    """
    finer = [column for column in labels.columns if column not in ("doc_id", "toxic")]
    known = labels.where("toxic is not null")
    chosen = known.join(F.broadcast(sample_keys(known, "doc_id", max_documents)), "doc_id", "left_semi")
    chosen = F.broadcast(chosen.groupBy("doc_id").agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in (*finer, "toxic"))))

    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(words_of(text.as_py())) for text in texts], pa.list_(pa.string()))

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id")
            .select("doc_id", distinct_words("text").alias("words"), F.array(*finer, "toxic").alias("labels")).collect())
    # Copies of one text would pass for independent evidence.
    rows = list({tuple(row.words): row for row in sorted(rows, key=lambda row: row.doc_id, reverse=True)}.values())
    marks = {category: np.array([float(row.labels[n]) for row in rows]) for n, category in enumerate((*finer, "toxic"))}
    toxic = marks["toxic"]
    counts, toxic_counts = Counter(), Counter()
    for row in rows:
        found = features_of(row.words)
        counts.update(found)
        if row.labels[-1]:
            toxic_counts.update(found)
    share = toxic.mean() if rows else 0.0
    surprise = {f: (toxic_counts[f] - n * share) / n ** 0.5 for f, n in counts.items() if n >= min_documents}
    vocabulary = sorted(surprise, key=lambda f: (-abs(surprise[f]), f))[:max_features]
    if not finer:
        typical = {f for f, by in surprise.items() if by > TYPICAL * (share * (1 - share)) ** 0.5}
        marks = {"severe": _severe(toxic, [row.words for row in rows], typical), **marks}
    number = {feature: n for n, feature in enumerate(vocabulary)}
    samples = _Samples([[number[f] for f in features_of(row.words) & number.keys()] for row in rows], len(vocabulary))
    fold, everything = np.arange(len(rows)) % FOLDS, np.ones(len(rows), bool)
    earlier, chain = np.zeros((len(rows), 0)), []
    for category, belongs in marks.items():
        weights, intercept = samples.fit(belongs, earlier, everything)
        words = {vocabulary[n]: float(weights[n]) for n in np.flatnonzero(weights[:len(vocabulary)])}
        chain.append(Link(category, float(intercept) if rows else -30.0, words, weights[len(vocabulary):].tolist()))
        if category != "toxic":
            unseen = np.zeros(len(rows))
            for f in range(FOLDS):
                model = samples.fit(belongs, earlier, fold != f)
                unseen[fold == f] = _sigmoid(samples.scores(*model, earlier))[fold == f]
            earlier = np.column_stack([earlier, unseen])
    return chain


def probabilities(text: str | None, chain: list[Link]) -> list[float]:
    """Probability of each category in turn."""
    words, found = features_of(words_of(text)), []
    for link in chain:
        score = link.intercept + sum(link.words[w] for w in link.words.keys() & words)
        found.append(float(_sigmoid(score + sum(a * p for a, p in zip(link.earlier, found)))))
    return found


def score_toxicity(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """``doc_id`` and the probability of each category, in columns such as ``p_toxic``.

    Whole texts are read; null texts count as empty, repeated rows and null ids
    are kept.
    """
    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([probabilities(text.as_py(), chain) for text in texts], pa.list_(pa.float64()))

    scored = docs.select("doc_id", score("text").alias("p"))
    return scored.select("doc_id", *(F.col("p")[n].alias(f"p_{link.category}") for n, link in enumerate(chain)))
