"""A quality score from how well two compression dictionaries fit a text.

One zstandard dictionary is built from labelled good text, one from labelled
bad text.  A text is compressed with both, in pieces small enough that the
dictionary matters throughout; the difference of the two sizes per byte is the
evidence, and a logistic curve fitted on labelled documents that the
dictionaries have not seen turns it into the probability of good text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.llm.corpus import sample_keys

PIECE_BYTES = 2048
DICTIONARY_BYTES = 65_536
#: Length of the stretches of text that a dictionary is put together from, and of the
#: strings whose frequency rates them.  Left to itself, the trainer sometimes settles
#: for a dictionary of a few stretches, which makes the two sizes incomparable.
STRETCH_BYTES = 200
RATED_BYTES = 8
LEVEL = 3
#: Short texts say little either way: their evidence is damped by this many bytes.
DAMPING_BYTES = 20


@dataclass
class QualityModel:
    """Dictionaries of bad and good text, and the curve from evidence to score."""

    dictionaries: tuple[bytes, bytes]
    slope: float
    intercept: float


def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d),
                                     write_content_size=False, write_dict_id=False) if d
            else zstandard.ZstdCompressor(level=LEVEL, write_content_size=False) for d in dictionaries]


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _evidence(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Bytes per byte that the good dictionary saves over the bad one."""
    pieces = _pieces(text)
    bad, good = (sum(len(c.compress(piece)) for piece in pieces) for c in compressors)
    return (bad - good) / (sum(map(len, pieces)) + DAMPING_BYTES)


def evidence_of(dictionaries: tuple[bytes, bytes]):
    """A column function from text to evidence; null and empty texts give 0."""
    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        compressors = _compressors(dictionaries)
        return pa.array([_evidence(text.as_py(), compressors) for text in texts], pa.float64())
    return evidence


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=STRETCH_BYTES, d=RATED_BYTES).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps with a light ridge."""
    scale = float(x.std()) or 1.0
    rows, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2)
        weights += np.linalg.solve(hessian, rows.T @ (y - p) - 0.1 * weights)
    return float(weights[0] / scale), float(weights[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 5000) -> QualityModel:
    """Fit on the texts of ``docs`` and on ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    At most ``max_documents`` of each label are used, chosen by a hash of their
    id, with their whole texts; every fourth of them fits the curve, the others
    the dictionaries, in which copies of a text count once.  Rows with a null id,
    text or label are left out, and an id with both labels counts for both.
    Without both labels there is nothing to tell apart, and every score is the
    smoothed share of good labels.
    """
    chosen = [sample_keys(labels.where(F.col("label") == label), "doc_id", max_documents)
              .withColumn("label", F.lit(label)) for label in (0, 1)]
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .select("label", "text", (F.crc32(F.concat(F.lit("curve"), F.col("doc_id").cast("string"))) % 4 == 0).alias("held"))
            .collect())
    samples, held = {0: [], 1: []}, {0: [], 1: []}
    for row in rows:
        (held if row.held else samples)[row.label].append(row.text)
    total = {label: len(samples[label]) + len(held[label]) for label in (0, 1)}
    if not all(samples.values()) or not all(held.values()):
        share = (total[1] + 1) / (total[0] + total[1] + 2)
        return QualityModel((b"", b""), 0.0, math.log(share / (1 - share)))
    dictionaries = tuple(_dictionary([piece for text in sorted(set(samples[label])) for piece in _pieces(text)]) for label in (0, 1))
    compressors = _compressors(dictionaries)
    x, y = [], []
    for label, texts in held.items():
        x += [_evidence(text, compressors) for text in texts]
        y += [label] * len(texts)
    return QualityModel(dictionaries, *_logistic(np.array(x), np.array(y)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``quality_score`` from 0 to 1.

    Whole texts are read; an empty or null text gets the score of no evidence.
    A column already named ``quality_score`` is replaced.
    """
    evidence = evidence_of(model.dictionaries)("text")
    return docs.withColumn("quality_score", 1 / (1 + F.exp(-(model.slope * evidence + model.intercept))))
