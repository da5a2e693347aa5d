"""Secret scan: fixed patterns, and random-looking strings found by Markov models.

Two character-pair models are compared.  That of random strings is counted from
generated ones; that of ordinary identifiers from source code, with its names
and file paths, and from the whole corpus.  A long run of identifier characters
is reported when the first model explains it clearly better than the second,
measured as the log-likelihood ratio per character.
"""

from __future__ import annotations

import random
import re
import string
import sysconfig
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Patterns with a fixed form, in the order in which spans of equal start are
#: listed.  A match counts when the last group (or the match) is long enough.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ASSIGNED_VALUE_CHARS = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Runs that the models judge.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Runs from which the model of ordinary identifiers is counted, unless they hold digit strings.
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
DIGITS = re.compile(r"[0-9]{4}|[0-9][a-zA-Z]+[0-9]")
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Characters are counted by code; everything outside ASCII shares the last one.
CODES = 128
SAMPLE_PAIRS = 1_000_000


def _codes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32), CODES - 1).astype(np.int64)


def _pair_counts(samples: list[str]) -> np.ndarray:
    """How often each character follows each other one."""
    codes = _codes("".join(samples))
    inside = np.ones(len(codes), dtype=bool)
    inside[np.cumsum([len(sample) for sample in samples], dtype=np.int64) - 1] = False     # the pair across two samples
    pairs = (codes[:-1] * CODES + codes[1:])[inside[:-1]]
    return np.bincount(pairs, minlength=CODES * CODES).reshape(CODES, CODES)


def _pair_model(*samples: list[str] | np.ndarray) -> np.ndarray:
    """Log probabilities of each character after the one before it (add-one smoothed)."""
    total = np.ones((CODES, CODES))
    for sample in samples:
        counts = sample if isinstance(sample, np.ndarray) else _pair_counts(sample)
        total += counts * min(1, SAMPLE_PAIRS / max(1, counts.sum()))
    return np.log(total / total.sum(axis=1, keepdims=True))


def random_strings(count: int = 4000, seed: int = 7) -> list[str]:
    """Labelled examples of random strings: the alphabets in which keys are written."""
    draw = random.Random(seed)
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                 string.ascii_letters + string.digits + "-_", string.digits + "abcdef",
                 string.ascii_uppercase + string.digits]
    return ["".join(draw.choices(alphabets[i % len(alphabets)], k=32)) for i in range(count)]


def code_identifiers() -> list[str]:
    """Labelled examples of ordinary identifiers: the names in the modules of
    Python's standard library, and the paths of all its files."""
    library = Path(sysconfig.get_paths()["stdlib"])
    names = {name for module in library.glob("*.py") for name in _identifiers(module.read_text("utf-8", "replace"))}
    return sorted(names) + sorted(path.with_suffix("").as_posix() for path in library.rglob("*.py"))


def fit_ratio(randoms: list[str], *ordinary: list[str] | np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random against ordinary.

    Each sample of ordinary identifiers is given as texts or as counts of their
    pairs.  A sample weighs as much as :data:`SAMPLE_PAIRS` pairs at most, so that
    a big corpus of prose doesn't drown the names of code.
    """
    return _pair_model(randoms) - _pair_model(*ordinary)


def _identifiers(text: str) -> list[str]:
    """The distinct long runs of a text, without those that a fixed pattern marks
    as a secret or that hold a digit string."""
    return [run for run in set(IDENTIFIER.findall(ASSIGNED.sub(" ", text))) if not DIGITS.search(run)]


def identifier_pairs(docs: DataFrame) -> np.ndarray:
    """Counts of the character pairs in the ordinary identifiers of all documents.

    Each partition adds up its own counts, so only sums leave the executors.
    """
    def count(batches):
        total = np.zeros((CODES, CODES), dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                if runs := _identifiers(text.as_py()):
                    total += _pair_counts(runs)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total.ravel()[pairs])], ["pair", "n"])

    found = docs.where("text is not null").select("text").mapInArrow(count, "pair long, n long")
    counts = np.zeros(CODES * CODES, dtype=np.int64)
    for row in found.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row.pair] = row.n
    return counts.reshape(CODES, CODES)


def _spans(text: str, ratio: np.ndarray, threshold: float) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_VALUE_CHARS]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    fixed = sorted((start, end) for start, _, end in found)
    runs = [(m.start(), m.end()) for m in CANDIDATE.finditer(text)]
    if runs:
        codes = _codes("".join(text[a:b] for a, b in runs))
        gains = np.append(ratio[codes[:-1], codes[1:]], 0.0)
        ends = np.cumsum([b - a for a, b in runs])
        gains[ends - 1] = 0.0       # the pair across two runs
        means = np.add.reduceat(gains, np.append(0, ends[:-1])) / np.array([b - a - 1 for a, b in runs])
        at = 0
        for (a, b), mean in zip(runs, means):
            if mean < threshold:
                continue
            while at < len(fixed) and fixed[at][1] <= a:
                at += 1
            if at == len(fixed) or fixed[at][0] >= b:
                found.append((a, 3, b))
    return sorted(found)


def find_secrets(docs: DataFrame, ratio: np.ndarray, threshold: float = 1.0) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document: kind, start and end of each span.

    Positions count code points, the end is exclusive, and spans are ordered by
    start, then kind.  ``threshold`` is the least mean log-likelihood ratio per
    character (in nats) of a ``random`` span; such spans never overlap the
    fixed patterns.  Null and empty texts have no spans; repeated rows and null
    ids stay as they are.
    """
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[kind], "start": start, "end": end}
                 for start, kind, end in _spans(text.as_py() or "", ratio, threshold)] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.select("doc_id", spans("text").alias("secrets"))
