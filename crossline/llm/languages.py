"""Language identification with error-correcting output codes.

Each language has a codeword of bits, and one binary classifier over character
n-grams predicts each bit.  The bits divide the languages in many different
ways, so a few wrong ones don't change which codeword is nearest.  Decoding
weighs each classifier's logistic loss by how well it did on labelled texts
that it had not learned from.  A text whose two nearest codewords are about
equally near is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossline.llm.corpus import Scratch

#: Hash buckets of the character n-grams.
BUCKETS = 4096
NGRAMS = (1, 2, 3)
#: Characters hashed at once, so that a long text needs no long arrays.
BLOCK_CHARS = 1_000_000
UNKNOWN = "und"
#: Below this score the two nearest languages are too close to tell.
CLEAR_SCORE = 0.6


def ngram_shares(text: str) -> np.ndarray:
    """Square roots of the shares of each bucket's n-grams in a whole text; a unit vector.

    Letters are lower-cased, and every run of other characters counts as one space.
    """
    counts = np.zeros(BUCKETS)
    for start in range(0, len(text), BLOCK_CHARS):
        # Blocks overlap by the characters that an n-gram needs.
        block = text[max(0, start - max(NGRAMS) + 1):start + BLOCK_CHARS].lower()
        codes = np.frombuffer(f" {block} ".encode("utf-32-le", "replace"), np.uint32)
        letter = (codes >= 128) | ((codes >= 97) & (codes <= 122))
        codes = np.where(letter, codes, 32).astype(np.uint64)
        codes = codes[letter | np.concatenate(([True], letter[:-1]))]
        hashes = np.zeros(len(codes), np.uint64)
        for length in range(1, max(NGRAMS) + 1):
            if len(codes) < length:
                break
            hashes = (hashes[:len(codes) - length + 1] * np.uint64(1_000_003) + codes[length - 1:]) * np.uint64(0x9E3779B97F4A7C15)
            if length in NGRAMS:
                counts += np.bincount((hashes >> np.uint64(40)).astype(np.int64) % BUCKETS, minlength=BUCKETS)
    return np.sqrt(counts / max(1.0, counts.sum()))


def codewords(count: int, tries: int = 200) -> np.ndarray:
    """A codeword of -1 and 1 for each of ``count`` classes, far apart from each other.

    Up to seven classes get every way to divide them in two; more get the best
    of ``tries`` random codes, always the same one.
    """
    if count <= 7:
        splits = np.arange(1, 2 ** max(0, count - 1))
        return np.array([[1 - 2 * (s >> c & 1) for s in splits] for c in range(count)], float).reshape(count, len(splits))
    rng, best, apart = np.random.default_rng(0), None, -1
    for _ in range(tries):
        code = rng.choice([-1.0, 1.0], (count, int(np.ceil(12 * np.log2(count)))))
        nearest = ((code.shape[1] - code @ code.T) / 2 + np.eye(count) * code.shape[1]).min()
        if nearest > apart and (np.abs(code.sum(0)) < count).all():
            best, apart = code, nearest
    return best


def _logistic(features: np.ndarray, bits: np.ndarray, weights: np.ndarray, steps: int = 300) -> np.ndarray:
    """Coefficients of one logistic classifier per column of ``bits``, by accelerated gradient descent."""
    inputs = np.hstack([features, np.ones((len(features), 1))])
    found = ahead = np.zeros((inputs.shape[1], bits.shape[1]))
    share = weights[:, None] / weights.sum()
    for step in range(steps):
        slope = -bits / (1 + np.exp(np.clip(bits * (inputs @ ahead), -30, 30)))
        new = ahead - 2.0 * (inputs.T @ (slope * share) + 1e-5 * ahead)
        found, ahead = new, new + step / (step + 3) * (new - found)
    return found


@dataclass
class LanguageModel:
    """Languages, their codewords, and the classifier and weight of each bit."""

    languages: list[str]
    code: np.ndarray
    coefficients: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0

    def losses(self, features: np.ndarray) -> np.ndarray:
        """Weighted loss of every text (row) against every codeword."""
        margins = features @ self.coefficients[:-1] + self.coefficients[-1]
        loss = lambda sign: np.logaddexp(0, -sign * margins) * self.weights
        return loss(1) @ (self.code.T > 0) + loss(-1) @ (self.code.T < 0)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest codeword and its share of the evidence, from 0 to 1."""
        losses = self.losses(features) * self.sharpness
        near = np.exp(losses.min(1, keepdims=True) - losses)
        return losses.argmin(1), 1 / near.sum(1)


def fit_from_features(languages: list[str], features: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """Fit the bits' classifiers; ``labels`` are numbers into ``languages``, each counted alike."""
    code = codewords(len(languages))
    sizes = np.bincount(labels, minlength=len(languages))
    weights = 1.0 / sizes[labels]
    bits = code[labels]
    fold = np.arange(len(labels)) % 2 == 0
    right = np.zeros(code.shape[1])
    for learn in (fold, ~fold):
        if learn.any() and not learn.all():
            trial = _logistic(features[learn], bits[learn], weights[learn])
            hit = (features[~learn] @ trial[:-1] + trial[-1]) * bits[~learn] > 0
            right += (hit * weights[~learn, None]).sum(0) / weights.sum()
    # The log odds of a right bit, as in a vote of independent judges.
    right = np.clip(right, 0.5, 0.999)
    odds = np.log(right / (1 - right)) + 1e-3
    return LanguageModel(languages, code, _logistic(features, bits, weights), odds / odds.sum() if len(odds) else odds,
                         sharpness=float(max(1, code.shape[1])))


def _shares(texts: pa.Array) -> pa.Array:
    rows = [ngram_shares(text or "").astype(np.float32) for text in texts.to_pylist()]
    flat = np.concatenate(rows) if rows else np.zeros(0, np.float32)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BUCKETS), pa.array(flat))


def fit_languages(docs: DataFrame, sample: int = 2000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``sample`` rows, spread over the languages.

    Rows are chosen by a hash of their text, the same ones whatever the
    partitioning; rows without a language or a text teach nothing.  One language
    is always predicted, and without any every text is unknown.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("pick"))
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample).collect()
    if not sizes:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS + 1, 0)), np.zeros(0))
    languages = sorted(row["lang"] for row in sizes)
    each = max(1, sample // len(languages))
    order = Window.partitionBy("lang").orderBy("pick")
    # Rows are picked by hash alone; only then are the chosen texts read.
    picked = labelled.select("lang", "pick").distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= each)
    chosen = labelled.join(F.broadcast(picked.drop("nth")), ["lang", "pick"]).dropDuplicates(["lang", "pick"])
    chosen = Scratch(docs.sparkSession, "languages").save(chosen)
    rows = chosen.select("lang", "pick", F.arrow_udf(_shares, "array<float>")("text").alias("shares")).toArrow()
    rows = rows.sort_by([("pick", "ascending"), ("lang", "ascending")]).combine_chunks()
    known = {name: number for number, name in enumerate(languages)}
    kept = np.array([name in known for name in rows["lang"].to_pylist()])
    labels = np.array([known.get(name, 0) for name in rows["lang"].to_pylist()])[kept]
    features = rows["shares"].combine_chunks().flatten().to_numpy().reshape(-1, BUCKETS)[kept]
    return fit_from_features(languages, features.astype(float), labels)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_ambiguous`` for every whole text.

    A text that is null or has no letter is ``und`` with score 0 and not
    ambiguous.  The score is the nearest codeword's share of the evidence.  All
    rows and other columns stay; columns of those names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = sent.value
        found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        texts = texts.to_pylist()
        read = [i for i, text in enumerate(texts) if text and model.languages and any(map(str.isalpha, text))]
        for start in range(0, len(read), 500):
            block = read[start:start + 500]
            numbers, scores[block] = model.predict(np.stack([ngram_shares(texts[i]) for i in block]))
            for i, number in zip(block, numbers):
                found[i] = model.languages[number]
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], ["lang", "score"])

    # Marked so that the optimizer doesn't repeat it for each column.
    found = predict.asNondeterministic()("text")
    names = [f"`{name}`" for name in docs.columns if name not in ("lang_pred", "lang_score", "lang_ambiguous")]
    made = docs.select(F.struct(*names).alias("row"), found.alias("found"))
    return made.select("row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("lang_score"),
                       F.col("found.score").between(1e-12, CLEAR_SCORE).alias("lang_ambiguous"))
