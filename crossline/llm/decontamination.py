"""Benchmark items in training text: BM25 search with block-max bounds, then overlap.

The benchmark is the indexed side and every passage of every document is a
query.  Weights are scaled so that an item's own text scores 1 against it.
Items are kept in blocks, and for each word and block the index holds the
largest weight; only blocks whose bounds add up to the threshold are looked at
item by item, so nothing above the threshold is missed.  Items found this way
count as leaked when the passage holds most of the five-word shingles of the
question and of the answer, or most of the words of one that is shorter.

Passages are cut at the length of the longest item and searched in pairs of
neighbours, so every item lies whole in one of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
SHINGLE_WORDS = 5
BLOCK_ITEMS = 8
#: Items per index; a larger benchmark is searched index by index.
INDEX_ITEMS = 2000
K1, B = 1.2, 0.75
HITS = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words."""
    return set(zip(*(words[i:] for i in range(SHINGLE_WORDS))))


class Part:
    """A question or an answer, compared by word shingles where it is long enough, else by words."""

    def __init__(self, words: list[str]):
        self.runs = shingles(words) if len(words) >= SHINGLE_WORDS else set()
        self.words = set(words)

    def overlap(self, runs: set[tuple[str, ...]], words: set[str]) -> float:
        """The share of this part that a passage holds; an empty part is always held."""
        if self.runs:
            return len(self.runs & runs) / len(self.runs)
        return len(self.words & words) / len(self.words) if self.words else 1.0


@dataclass
class Item:
    item_id: int
    question: Part
    answer: Part


class BenchmarkIndex:
    """Word weights of benchmark items, with the largest weight per block of items."""

    def __init__(self, rows: list[tuple[int, str | None, str | None]], threshold: float):
        texts = [(i, words_of(q), words_of(a)) for i, q, a in rows]
        texts = sorted((t for t in texts if t[1] or t[2]), key=lambda t: (len(t[1]) + len(t[2]), t[0]))
        self.items = [Item(i, Part(q), Part(a)) for i, q, a in texts]
        self.threshold = threshold
        counts = [Counter(q + a) for _, q, a in texts]
        self.passage_words = max([sum(c.values()) for c in counts], default=1)
        spread = Counter(word for c in counts for word in c)
        self.terms = {word: n for n, word in enumerate(spread)}
        rarity = {w: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in spread.items()}
        mean = sum(sum(c.values()) for c in counts) / max(1, len(counts))
        self.weights: list[tuple[np.ndarray, np.ndarray]] = []
        self.bounds = np.zeros((len(self.terms), math.ceil(len(texts) / BLOCK_ITEMS)))
        for n, count in enumerate(counts):
            damp = K1 * (1 - B + B * sum(count.values()) / mean)
            raw = {self.terms[w]: rarity[w] * f * (K1 + 1) / (f + damp) for w, f in count.items()}
            total = sum(raw.values())
            known, weights = np.array(list(raw)), np.array(list(raw.values())) / total
            self.weights.append((known, weights))
            self.bounds[known, n // BLOCK_ITEMS] = np.maximum(self.bounds[known, n // BLOCK_ITEMS], weights)

    def search(self, text: str | None, overlap: float) -> list[dict]:
        """Items leaked into a text, with their best score."""
        words = words_of(text)
        terms = np.fromiter(map(self.terms.get, words, [-1] * len(words)), np.int64, len(words))
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return []
        size = len(self.terms)
        # Each word is in the passages that begin with its part of the text and with the part before.
        parts, found = at // self.passage_words, terms[at]
        pairs = np.unique(np.concatenate([parts * size + found, np.maximum(parts - 1, 0) * size + found]))
        passages, found = pairs // size, pairs % size
        numbers, first = np.unique(passages, return_index=True)
        bounds = np.add.reduceat(self.bounds[found], first, axis=0)
        ends = np.append(first[1:], len(found))
        hits: dict[int, dict] = {}
        present = np.zeros(size, bool)
        for row in np.flatnonzero((bounds >= self.threshold).any(axis=1)).tolist():
            present[:] = False
            present[found[first[row]:ends[row]]] = True
            start = int(numbers[row]) * self.passage_words
            for block in np.flatnonzero(bounds[row] >= self.threshold).tolist():
                for n in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.items))):
                    known, weights = self.weights[n]
                    score = float(weights[present[known]].sum())
                    if score >= self.threshold:
                        self._verify(self.items[n], score, words[start:start + 2 * self.passage_words], overlap, hits)
        return [hits[i] for i in sorted(hits)]

    @staticmethod
    def _verify(item: Item, score: float, passage: list[str], overlap: float, hits: dict[int, dict]) -> None:
        """Keep a retrieved item if the passage really holds its question and answer."""
        runs, words = shingles(passage), set(passage)
        question = item.question.overlap(runs, words)
        answer = item.answer.overlap(runs, words)
        if min(question, answer) >= overlap and score > hits.get(item.item_id, {"score": -1.0})["score"]:
            hits[item.item_id] = {"item_id": item.item_id, "score": score,
                                  "question_overlap": question, "answer_overlap": answer}


def last_sentence_as_answer(items: DataFrame) -> DataFrame:
    """``item_id``, ``question`` and ``answer`` of items that are plain texts.

    The last sentence is the answer; a text of one sentence is all question.
    """
    cut = r"(?s)^(.*[.!?])\s+([^.!?]*\w[^.!?]*[.!?]*)\s*$"
    split = F.col("text").rlike(cut)
    return items.select("item_id", F.when(split, F.regexp_extract("text", cut, 1)).otherwise(F.col("text")).alias("question"),
                        F.when(split, F.regexp_extract("text", cut, 2)).alias("answer"))


def leaks_in(items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> list:
    """Column functions from text to the leaked items in it, one for each index.

    ``items`` holds ``item_id``, ``question`` and ``answer``.  Each index takes
    at most about :data:`INDEX_ITEMS` items, which bounds what is sent to the
    executors at once.  Items without words or id are left out.
    """
    spark: SparkSession = items.sparkSession
    known = items.where("item_id is not null").dropDuplicates(["item_id", "question", "answer"])
    slices = math.ceil(known.count() / INDEX_ITEMS)
    searches = []
    for number in range(slices):
        own = known.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == number)
        rows = [tuple(row) for row in own.select("item_id", "question", "answer").collect()]
        searches.append(_search(spark.sparkContext.broadcast(BenchmarkIndex(rows, threshold)), overlap))
    return searches


def _search(index, overlap: float):
    @F.arrow_udf(HITS)
    def search(texts: pa.Array) -> pa.Array:
        fields = [("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]
        return pa.array([index.value.search(text.as_py(), overlap) for text in texts], pa.list_(pa.struct(fields)))
    # Marked so that the filter which Spark puts before unpacking the items doesn't repeat the search.
    return search.asNondeterministic()


def leaks(text: Column | str, searches: list) -> Column:
    """All leaked items of a text, over all indexes."""
    return F.concat(*[search(text) for search in searches]) if searches else F.array().cast(HITS)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``score`` and the overlaps.

    Null and empty texts hold nothing; repeated rows are reported each.
    """
    found = docs.select("doc_id", leaks("text", leaks_in(items)).alias("leaks"))
    return found.select("doc_id", F.inline("leaks"))


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; null texts stay."""
    return docs.where(F.size(leaks("text", leaks_in(items))) == 0)
