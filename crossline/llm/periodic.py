"""Periodic runs of words, found with suffix trees.

A run is a stretch of words that repeats with some period, several times over,
and can't be extended.  Every run is made of copies of a *Lyndon root*, a word
sequence smaller than all its own ends, in one of two opposite orders of the
words.  The longest Lyndon sequence starting at a position reaches up to the
next smaller suffix, so each position gives one candidate per order.  How far a
candidate's period holds to the right and to the left are longest common
extensions of two suffixes of the text, and of two suffixes of its reversal.
Both come in constant time from a suffix tree: they are the depth of the lowest
common ancestor of two leaves, the least depth between them on a tour of the tree.

The trees are built by Ukkonen's algorithm.  Before that, words that can't
belong to a run are cut off: three neighbouring words inside a run are repeated
in the document nearly as often as the run repeats its period.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text cut into words at once.
BLOCK_BYTES = 16_000_000
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _tree(words: list[int]) -> tuple[dict[int, int], list[int], list[int], list[int], int]:
    """Ukkonen's suffix tree of ``words``, whose last one occurs nowhere else.

    Returns the edges by ``node * base + first word``, the start and end of each
    node's edge label, the start of each leaf's suffix (-1: no leaf) and ``base``.
    """
    total, base = len(words), max(words) + 1
    edges, begin, end, link, suffix = {}, [0], [0], [0], [-1]
    node = edge = length = waiting = 0
    for i, word in enumerate(words):
        inner, waiting = 0, waiting + 1
        while waiting:
            if not length:
                edge = i
            key = node * base + words[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(begin)
                begin.append(i), end.append(total), link.append(0), suffix.append(i + 1 - waiting)
                if inner:
                    link[inner] = node
                    inner = 0
            else:
                start = begin[child]
                size = (end[child] if suffix[child] < 0 else i + 1) - start
                if length >= size:
                    node, edge, length = child, edge + size, length - size
                    continue
                if words[start + length] == word:
                    if inner:
                        link[inner] = node
                    length += 1
                    break
                split = edges[key] = len(begin)
                begin.append(start), end.append(start + length), link.append(0), suffix.append(-1)
                begin[child] = start + length
                edges[split * base + words[start + length]] = child
                edges[split * base + word] = len(begin)
                begin.append(i), end.append(total), link.append(0), suffix.append(i + 1 - waiting)
                if inner:
                    link[inner] = split
                inner = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i + 1 - waiting
    return edges, begin, end, suffix, base


class Extensions:
    """Longest common extensions of any two suffixes of a sequence, in constant time."""

    def __init__(self, words: list[int]):
        edges, begin, end, suffix, base = _tree([*words, max(words) + 1])
        # Children in descending order of their first words, so that the smallest comes off the stack first.
        keys = np.fromiter(edges, np.int64, len(edges))
        order = np.argsort(-keys)
        parents, children = (keys // base)[order], np.fromiter(edges.values(), np.int64, len(edges))[order]
        first = np.searchsorted(-parents, -np.arange(len(begin))).tolist()
        behind = np.searchsorted(-parents, -np.arange(len(begin)), side="right").tolist()
        children = children.tolist()
        depth, leaves, low = [0] * len(begin), [], []
        stack, lowest = [(0, 0)], 0
        while stack:
            node, above = stack.pop()
            if above >= 0:
                lowest = above
            else:
                above = ~above
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                low.append(lowest)
                continue
            below = depth[node] = above + end[node] - begin[node]
            branches = children[first[node]:behind[node]]
            # The first branch doesn't turn back to this node on the tour, marked by the complement.
            stack += [(child, below) for child in branches[:-1]]
            stack.append((branches[-1], ~below))
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.low = [np.array(low, np.int32)]
        while 2 << (len(self.low) - 1) <= len(low):
            half, row = 1 << (len(self.low) - 1), self.low[-1]
            self.low.append(np.minimum(row[:-half], row[half:]))

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Equal words from each pair of different positions on; the end of the sequence has position ``len``."""
        left, right = np.sort([self.rank[left], self.rank[right]], axis=0)
        level = np.frexp(right - left)[1] - 1
        out = np.empty(len(left), np.int64)
        for n in np.unique(level):
            at = level == n
            row = self.low[n]
            out[at] = np.minimum(row[left[at] + 1], row[right[at] + 1 - (1 << n)])
        return out


def _next_smaller(ranks: list[int]) -> list[int]:
    """Position of the next smaller rank behind each position, or the length."""
    out, stack = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            out[stack.pop()] = i
        stack.append(i)
    return out


def runs_of(words: list[int], min_length: int, min_repeats: int) -> np.ndarray:
    """Rows of start, length and period of each run of a sequence of numbers, by start and period."""
    size = len(words)
    ahead, back = Extensions(words), Extensions(words[::-1])
    ranks = ahead.rank[:size]
    found = [np.zeros((0, 3), np.int64)]
    for order in (ranks, -ranks):
        start = np.arange(size)
        period = np.array(_next_smaller(order.tolist())) - start
        fits = (period * min_repeats <= size) & (start + period < size)
        start, period = start[fits], period[fits]
        right = ahead.common(start, start + period)
        left = back.common(size - start, size - start - period)
        length = left + period + right
        long = length >= np.maximum(min_length, min_repeats * period)
        found.append(np.stack([start - left, period, length], 1)[long])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def _stretches(word: np.ndarray, document: np.ndarray, needed: int, min_length: int) -> list[tuple[int, int]]:
    """Start and end of the stretches in which all neighbouring threes occur ``needed`` times in their document."""
    if len(word) < max(3, min_length):
        return []
    inside = document[:-2] == document[2:]
    threes = pd.factorize(word[:-2] * (word.max() + 1) + word[1:-1])[0]
    threes = pd.factorize(threes * (word.max() + 1) + word[2:])[0]
    threes = pd.factorize(threes * (document[-1] + 1) + document[:-2])[0]
    often = inside & (np.bincount(threes)[threes] >= needed)
    # A document's last two words start no three, so stretches never join two documents.
    edges = np.flatnonzero(np.diff(np.concatenate(([False], often, [False])).astype(np.int8)))
    return [(a, b + 2) for a, b in edges.reshape(-1, 2).tolist() if b + 2 - a >= min_length]


def find_runs(texts: list[bytes], min_length: int, min_repeats: int) -> list[tuple[np.ndarray, bytes]]:
    """Runs of each text, and the text without the repeats, its words joined by single spaces."""
    cut = [text.split() for text in texts]
    sizes = np.array([len(words) for words in cut])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    word = pa.array([w for words in cut for w in words], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    document = np.repeat(np.arange(len(texts)), sizes)
    # In a run of n periods of two or more words each three occurs n - 1 times or more; with a period of one word, length - 2 times.
    needed = min(max(min_length, min_repeats) - 2, min_repeats - 1)
    runs: dict[int, list[np.ndarray]] = {}
    for a, b in _stretches(word, document, needed, max(min_length, min_repeats)):
        found = runs_of(pd.factorize(word[a:b], sort=True)[0].tolist(), min_length, min_repeats)
        if len(found):
            runs.setdefault(int(document[a]), []).append(found + [a - starts[document[a]], 0, 0])
    out = []
    for number, words in enumerate(cut):
        found = np.concatenate(runs[number]) if number in runs else np.zeros((0, 3), np.int64)
        if len(found):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        out.append((found, b" ".join(words)))
    return out


def periodic_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, for every whole text.

    Words are separated by ASCII white space and compared exactly.  A run holds
    its smallest period at least ``min_repeats`` times (2 or more) and has
    ``min_length`` words (3 or more) at least; ``runs`` gives their ``start``
    (word number from 0), ``length`` and ``period``, by start, then period.
    ``collapsed`` is the text with only the first period of each run, its words
    joined by single spaces.  A null text counts as empty: no runs, an empty
    ``collapsed``.  All rows and other columns stay; columns of those two names
    are replaced.
    """
    if min_repeats < 2 or min_length < 3:
        raise ValueError("a run repeats its period and has three words or more")

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        found, block, size = [], [], 0
        for text in texts.cast(pa.binary()).to_pylist():
            block.append(text or b"")
            size += len(block[-1])
            if size >= BLOCK_BYTES:
                found += find_runs(block, min_length, min_repeats)
                block, size = [], 0
        found += find_runs(block, min_length, min_repeats)
        flat = np.concatenate([np.zeros((0, 3), np.int64), *(runs for runs, _ in found)])
        offsets = np.concatenate(([0], np.cumsum([len(runs) for runs, _ in found]))).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), runs),
                                           pa.array([text for _, text in found], pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    # Marked so that the optimizer doesn't repeat it for each column.
    found = find.asNondeterministic()("text")
    names = [f"`{name}`" for name in docs.columns if name not in ("runs", "collapsed")]
    return docs.select(F.struct(*names).alias("row"), found.alias("found")).select("row.*", "found.runs", "found.collapsed")
