"""Frequent phrases and collocations, mined from a sample and verified on all documents.

A phrase can only be frequent if the phrases without its first and without its
last word are.  Counting level by level would read the corpus once per phrase
length.  Toivonen's method reads it twice: the frequent phrases of a sample,
found with a lowered threshold, are counted in all documents together with their
*negative border*, the phrases whose two shorter parts are in the sample's set
while they aren't themselves.  Phrases of the border that turn out frequent join
the set, and the next pass counts what the larger set allows with all its
continuations, so that nothing can be missing.

Most phrases of the border occur a few times only.  The first pass therefore
adds up occurrences by a short hash, which gives upper bounds, and only phrases
that may reach the threshold are then counted under their own words, exactly.
Sets of phrases travel to the executors as tables of bits of fixed size,
addressed by the same hash; phrases that share a bit only cause more counting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossline.llm.corpus import Scratch

#: Characters that end a piece; phrases don't reach across them.
PIECE_ENDS = b".,;:!?\n\v\f\r"
END = b"."
TO_END = bytes.maketrans(PIECE_ENDS + b"\t", END * len(PIECE_ENDS) + b" ")
#: Bits of the phrase set (8 MB), whatever the size of the corpus.
SET_BITS = 1 << 26
#: Bytes of text whose phrases are counted together before they are shuffled.
BLOCK_BYTES = 4_000_000
#: Bytes of phrases and counts that a task adds up over its blocks before it passes them on.
HELD_BYTES = 32_000_000
#: Partitions of text that one task may count frequent phrases in.
MOST_TOGETHER = 8
UNKNOWN = "und"


def _words(texts: list[bytes]) -> list[bytes]:
    """Words of all texts in order, with an end mark after each piece."""
    joined = (END.join(texts) + END).lower().translate(TO_END)
    return joined.replace(END, b" " + END + b" ").split()


def _mixed(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Hash of each pair of hashes."""
    x = (hashes ^ (more + np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _hashes(texts: list[str | bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes % np.uint64(len(bits) * 64)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0


def count_phrases(texts: dict[str, list[bytes]], longest: int, allowed: np.ndarray, counted: np.ndarray | None,
                  heavy: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that ``allowed`` permits, in lists of texts by language.

    Without ``heavy``, phrases that ``counted`` permitted before are left out, and
    the rest are counted by ``bucket``, a hash.  With it, of those permitted before
    the heavy ones are counted by ``lang`` and ``phrase``, and so are all others
    with their continuations; an empty phrase holds the number of words.
    """
    names, tokens, sizes = list(texts), [], []
    for name in names:
        tokens += _words(texts[name])
        sizes.append(len(tokens) - sum(sizes))
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    del tokens
    vocabulary, word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    word_hash, name_list = _hashes(vocabulary.to_pylist()), pa.array(names, pa.string())
    lang = np.repeat(np.arange(len(names)), sizes)
    end = vocabulary.index(pa.scalar(END, pa.binary())).as_py()
    # Of the phrases of one length less: where they start, their groups, and the groups' hashes.
    at = np.flatnonzero(word != end)
    group, hashes = lang.copy(), _hashes(names)
    before = np.full(len(word) + 1, counted is not None)
    named = lambda *columns: pa.RecordBatch.from_arrays([*columns], ["lang", "phrase", "n"])
    if heavy is not None:
        yield named(name_list, pa.array([""] * len(names)), pa.array(np.bincount(lang[at], minlength=len(names))))
    for length in range(1, longest + 1):
        codes, keys = pd.factorize(group[at] * len(vocabulary) + word[at + length - 1])
        first = np.empty(len(keys), np.int64)
        first[codes[::-1]] = at[::-1]
        hashes = _mixed(hashes[group[first]], word_hash[word[first + length - 1]])
        group[at] = codes
        n = np.bincount(codes, minlength=len(keys))
        known = before[first] & before[first + min(1, length - 1)]
        if heavy is None:
            yield pa.RecordBatch.from_arrays([pa.array(hashes[~known].astype(np.uint32).view(np.int32)), pa.array(n[~known])], ["bucket", "n"])
        else:
            new = np.flatnonzero(~known | _has(heavy, hashes))
            parts = [vocabulary.take(pa.array(word[first[new] + i])) for i in range(length)]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))
            yield named(name_list.take(pa.array(lang[first[new]])), phrase.cast(pa.string()), pa.array(n[new]))
        now = np.zeros(len(word) + 1, bool)
        now[at] = (_has(allowed, hashes) | (~known & (heavy is not None)))[codes]
        if counted is not None:
            before[:] = False
            before[at] = (known & _has(counted, hashes))[codes]
        at = at[now[at] & now[at + 1]]


def _summed(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """One row for each phrase of ``held``."""
    *keys, n = held[0].schema.names
    sums = pa.Table.from_batches(held).group_by(keys, use_threads=False).aggregate([(n, "sum")])
    return sums.select([*keys, f"{n}_sum"]).rename_columns([*keys, n]).combine_chunks().to_batches()


def count_blocks(batches: Iterator[pa.RecordBatch], longest: int, sets: tuple[np.ndarray | None, ...],
                 block_bytes: int = BLOCK_BYTES, held_bytes: int = HELD_BYTES) -> Iterator[pa.RecordBatch]:
    """:func:`count_phrases` for the texts of ``batches`` (lang, text), one block after the other.

    Frequent phrases return in most blocks, so their counts are added up before
    they are passed on.  Buckets aren't: most of them stand for rare phrases.
    """
    def blocks() -> Iterator[dict[str, list[bytes]]]:
        texts, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                texts.setdefault(lang, []).append(text)
                size += len(text)
                if size >= block_bytes:
                    yield texts
                    texts, size = {}, 0
        if texts:
            yield texts

    if sets[-1] is None:
        for texts in blocks():
            yield from count_phrases(texts, longest, *sets)
        return
    held = []
    for texts in blocks():
        held += count_phrases(texts, longest, *sets)
        if sum(part.nbytes for part in held) > held_bytes:
            held = _summed(held)
            if sum(part.nbytes for part in held) > held_bytes // 2:
                yield from held
                held = []
    if held:
        yield from _summed(held)


def _together(docs: DataFrame) -> DataFrame:
    """``docs`` in fewer and larger partitions, two for each core if they don't get too large.

    Nearly every task meets nearly every frequent phrase.  Were there more tasks
    for more text, which has more frequent phrases too, their partial counts
    would grow with the product of both.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.coalesce(max(2 * cores, docs.rdd.getNumPartitions() // MOST_TOGETHER))


def _pass(docs: DataFrame, schema: str, longest: int, *sets: np.ndarray | None) -> DataFrame:
    """One pass of :func:`count_phrases` over ``docs`` (lang, text), with sums over all blocks."""
    sent = docs.sparkSession.sparkContext.broadcast(sets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from count_blocks(batches, longest, sent.value)

    counts = docs.mapInArrow(count, f"{schema}, n long")
    return counts.groupBy(*counts.columns[:-1]).agg(F.sum("n").alias("n"))


def _heavy(docs: DataFrame, min_count: int, longest: int, allowed: np.ndarray, counted: np.ndarray | None) -> np.ndarray:
    """A set that holds every phrase counted at least ``min_count`` times in one pass.

    At most one row for 64 bits of the set comes to the driver.
    """
    slots = _pass(docs, "bucket int", longest, allowed, counted, None).where(F.col("n") >= min_count).select(
        F.col("bucket").cast("long").bitwiseAND(F.lit(len(allowed) * 64 - 1)).alias("slot"))
    rows = slots.groupBy(F.expr("slot div 64").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(len(allowed), np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, sample: float = 0.1,
                     set_bits: int = SET_BITS) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and exact count ``n`` of every frequent phrase.

    ``sample`` is the share of documents that proposes phrases; it affects the
    time taken, never the result.  So does ``set_bits``, a power of two up to
    2**31, which should be well above the number of frequent phrases.  The row
    with an empty phrase holds a language's number of words.  Letters A-Z are
    lower-cased.  A null ``lang`` counts as ``und``, a null text as empty;
    repeated rows count each time.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    part = Scratch(docs.sparkSession, "phrases").save(docs.where(F.rand(1) < sample))
    # Two standard deviations below the expected count, so that few frequent phrases are missed.
    expected = min_count * sample
    lowered = max(2, round(expected - 2 * expected ** 0.5))
    proposed, counted = np.zeros(set_bits // 64, np.uint64), None
    for _ in range(1, longest):
        proposed, counted = proposed | _heavy(part, lowered, longest, proposed, counted), proposed
    heavy = _heavy(docs, min_count, longest, proposed, None)
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    exact = _pass(_together(docs), "lang string, phrase string", longest, proposed | heavy, proposed, heavy)
    return exact.where(F.col("n") >= min_count).select("lang", words.alias("words"), "phrase", "n")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, sample: float = 0.1,
                 set_bits: int = SET_BITS) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    A phrase of ``a`` occurrences is cut in two at each place; with ``l`` and
    ``r`` occurrences of the parts among ``n`` words, the cut scores
    ``floor(1000 * a * n / (l * r))``, a thousand times the ratio to what chance
    would give.  The lowest cut counts, the first of equal ones.  Phrases that
    occur only inside one and the same longer phrase are left out.  Equal scores
    rank by ``a``, then by the phrase's bytes.
    """
    found = Scratch(docs.sparkSession, "collocations").save(frequent_phrases(docs, min_count, longest, sample, set_bits))
    phrases = found.where("words > 1").select("lang", "phrase", F.split("phrase", " ").alias("parts"), F.col("n").alias("a"))
    piece = lambda start, length: F.array_join(F.slice("parts", start, length), " ")
    size = F.size("parts")
    longer = phrases.where(size > 2).select("lang", F.explode(F.array(
        piece(F.lit(1), size - 1), piece(F.lit(2), size - 1))).alias("phrase"), F.col("a").alias("around"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    # A longer phrase around a shorter one that is as frequent has all lengths in between, as frequent too.
    phrases = phrases.join(longer, ["lang", "phrase"], "left").where("around is null or around < a")

    cuts = phrases.select("lang", "phrase", "a", "parts", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("left"),
                       piece(F.col("k") + 1, size - F.col("k")).alias("right"))
    counts = lambda part, n: found.select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
    cuts = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
    cuts = cuts.join(found.where("words = 0").select("lang", F.col("n").alias("total")), "lang")
    exact = lambda column: f"cast({column} as decimal(19,0))"
    cuts = cuts.withColumn("score", F.expr(f"{exact('a * 1000')} * {exact('total')} div ({exact('l')} * {exact('r')})"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "total")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")
