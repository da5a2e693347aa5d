"""Periodic runs against a search over all periods and positions."""

import random

import pytest

from crossline.llm.periodic import Extensions, find_runs, periodic_runs


def all_runs(words, min_length, min_repeats):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(f[0] <= start and start + length <= f[0] + f[1] and period % f[2] == 0 for f in found)
            if end > start and length >= max(min_length, min_repeats * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (3, 2), (5, 3), (12, 2)])
def test_equals_a_search_of_all_periods(min_length, min_repeats):
    rng = random.Random(min_length)
    texts = []
    for _ in range(600):
        words = [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.randrange(50))]
        at, period = rng.randrange(len(words) + 1), rng.randint(1, 8)
        texts.append(words[:at] + [(words[at:at + period] or ["z"])[i % len(words[at:at + period] or "z")] for i in range(rng.randrange(40))])
    for words, (runs, collapsed) in zip(texts, find_runs([" ".join(t).encode() for t in texts], min_length, min_repeats)):
        wanted = all_runs(words, min_length, min_repeats)
        repeats = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert [tuple(run) for run in runs.tolist()] == wanted
        assert collapsed.decode() == " ".join(word for i, word in enumerate(words) if i not in repeats)


def test_common_extensions():
    rng = random.Random(2)
    words = [rng.randrange(3) for _ in range(120)]
    pairs = [(i, j) for i in range(120) for j in range(121) if i != j]
    length = lambda i, j: next((n for n in range(121) if max(i, j) + n >= 120 or words[i + n] != words[j + n]))
    assert Extensions(words).common(*map(list, zip(*pairs))).tolist() == [length(i, j) for i, j in pairs]


def test_odd_rows(spark):
    schema = "doc_id long, text string, runs string, found int"
    rows = [(1, None, "old", 1), (1, "", "old", 2), (None, "né " * 6, "old", 3), (2, "a\tb\x0b" * 200_000, "old", 4), (2, "a b", None, 5)]
    got = periodic_runs(spark.createDataFrame(rows, schema)).orderBy("found")
    assert got.columns == ["doc_id", "text", "found", "runs", "collapsed"]
    assert [([tuple(run) for run in row.runs], row.collapsed) for row in got.collect()] == [
        ([], ""), ([], ""), ([(0, 6, 1)], "né"), ([(0, 400_000, 2)], "a b"), ([], "a b")]
    assert periodic_runs(spark.createDataFrame([], schema)).count() == 0
