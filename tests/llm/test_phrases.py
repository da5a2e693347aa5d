"""Phrase mining against a count of all phrases in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crossline.llm.phrases import collocations, count_blocks, frequent_phrases

SCHEMA = "lang string, text string, phrase string, n int"


def all_counts(rows, longest):
    counts, totals = {}, Counter()
    for lang, text, *_ in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts, totals


def ranked(rows, min_count, longest, top):
    out = []
    for lang, counts in (found := all_counts(rows, longest))[0].items():
        n, kept = found[1][lang], []
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {q[i:i + k] for q, b in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if counts[q[i:i + k]] <= b}
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["Red", "fox", "über", "ÜBER", "a\x1cb", "the", "of", "x", "zwölf"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "?"]) for _ in range(rng.randrange(60)))
    made = [(rng.choice(["en", "de", None]), text(), "clash", 1) for _ in range(300)]
    return made + [("en", None, None, None), ("fr", "", None, None), ("en", "a b c d e f g " * 3000, None, None)] + made[:20] * 3


@pytest.mark.parametrize("sample, set_bits", [(0.3, 1 << 20), (0.0, 1 << 20), (0.1, 64)])
def test_equals_a_full_count(spark, rows, sample, set_bits):
    """Whatever the sample proposes, and also where all phrases share a few bits."""
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(map(tuple, collocations(docs, 12, 4, 50, sample, set_bits).collect()))
    assert got == ranked(rows, 12, 4, 50) and len(got) > 100


def test_scores_stay_exact_beyond_64_bits(spark):
    rows = [("en", "left right " * 400_000 + "left left", None, None)] * 4
    got = [tuple(row) for row in collocations(spark.createDataFrame(rows, SCHEMA), 100, 2, 1).collect()]
    assert 1000 * got[0][3] * got[0][6] > 2 ** 50 and got == ranked(rows, 100, 2, 1)


@pytest.mark.parametrize("held_bytes, most", [(1 << 20, 1), (2_000, 200)])
def test_frequent_phrases_leave_a_task_once(rows, held_bytes, most):
    """However many blocks a task reads; phrases beyond the memory set aside leave it in parts."""
    texts = [(lang or "und", text or "") for lang, text, *_ in rows[:200]]
    batches = [pa.record_batch([*map(pa.array, zip(*texts[i:i + 7]))], ["lang", "text"]) for i in range(0, 200, 7)]
    every = np.full(4, 2 ** 64 - 1, np.uint64)
    got, times = Counter(), Counter()
    for batch in count_blocks(iter(batches), 2, (every, every, every), 500, held_bytes):
        for row in batch.to_pylist():
            got[row["lang"], row["phrase"]] += row["n"]
            times[row["lang"], row["phrase"]] += 1
    counts, totals = all_counts(texts, 2)
    want = {(lang, " ".join(p)): n for lang in counts for p, n in counts[lang].items()}
    assert got == want | {(lang, ""): n for lang, n in totals.items()} and max(times.values()) <= most


def test_no_documents(spark):
    assert frequent_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
