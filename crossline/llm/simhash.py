"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints within a radius meet halfway: if each is sent to every variant
within half the radius, they share a variant.  Shuffling variants instead of
pairs keeps the work proportional to the number of distinct fingerprints.

The radius of three bits is odd, so the search has two steps.

* Variants of one flipped bit bring together all fingerprints up to two bits
  apart.  Everything that shares a variant is linked, so a hub per variant
  replaces the pairs.
* For the third bit, one of three blocks of bits is left out of the variants.
  Fingerprints that differ in three bits agree, for some block, in all other
  bits but one flip on each side.  Only variants shared by different groups of
  the first step are compared, pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.llm.components import connected_components
from crossline.llm.corpus import Scratch, spread

HASH_SEED = 42
#: First bit and number of bits of the blocks that the second step leaves out.
BLOCKS = ((0, 21), (21, 21), (42, 22))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed 64-bit number.

    Letters A-Z count as lower case and ASCII white space separates words.  A
    text shorter than a shingle is one shingle; a text without words is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = hashes[at:at + 65_536]
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64())
    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def _flips(bits: list[int], key=lambda variant: variant) -> Column:
    """Keys of the fingerprint itself and of its variants with one of some bits flipped."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << bit)).cast("long") for bit in bits])
    return F.transform(flips, lambda flip: key(F.col("fingerprint").bitwiseXOR(flip)))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _near_hubs(prints: DataFrame) -> DataFrame:
    """Links of fingerprints up to two bits apart, through the variants they share."""
    variants = spread(prints).select("fingerprint", F.explode(_flips(list(range(64)))).alias("variant"))
    hub = F.min("fingerprint").over(Window.partitionBy("variant"))
    return variants.select("fingerprint", hub.alias("hub")).where("fingerprint <> hub").distinct()


def _third_bit(groups: DataFrame, scratch: Scratch) -> DataFrame:
    """Links between groups that hold fingerprints exactly three bits apart.

    ``groups`` has ``fingerprint`` and ``root``.  Such fingerprints differ in
    parity, which halves the comparisons.
    """
    keys = []
    for number, (first, width) in enumerate(BLOCKS):
        outside = [bit for bit in range(64) if not first <= bit < first + width]
        keep = F.lit(_signed(((1 << 64) - 1) ^ (((1 << width) - 1) << first)))
        mark = F.lit(_signed(number << first))       # tells the blocks' variants apart
        keys.append(_flips(outside, lambda variant: variant.bitwiseAND(keep).bitwiseOR(mark)))
    variants = spread(groups).select("fingerprint", "root", F.explode(F.concat(*keys)).alias("variant"))
    odd, same = F.bit_count("fingerprint") % 2, Window.partitionBy("variant")
    met = variants.select("variant", "fingerprint", "root", odd.alias("odd"),
                          (F.min("root").over(same) < F.max("root").over(same)).alias("groups_differ"),
                          (F.min(odd).over(same) < F.max(odd).over(same)).alias("parities_differ"))
    met = scratch.save(met.where("groups_differ and parities_differ"))
    even = met.where("odd = 0").select("variant", F.col("fingerprint").alias("a"), F.col("root").alias("a_root"))
    odd = met.where("odd = 1").select("variant", F.col("fingerprint").alias("b"), F.col("root").alias("b_root"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return even.join(odd, (even.variant == odd.variant) & (F.col("a_root") != F.col("b_root")) & (apart == 3)).select(
        "a_root", "b_root").distinct()


def link_fingerprints(prints: DataFrame, scratch: Scratch) -> DataFrame:
    """``fingerprint`` and ``component_id`` of every distinct fingerprint.

    ``prints`` has ``doc_id`` and ``fingerprint``; ``component_id`` is the
    smallest known id among the fingerprints that links reach, or null.
    """
    distinct = scratch.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    near = connected_components(_near_hubs(distinct), scratch).withColumnRenamed("node", "fingerprint")
    groups = scratch.save(distinct.join(near, "fingerprint", "left")
                          .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    merged = connected_components(_third_bit(groups, scratch), scratch).select(
        F.col("node").alias("root"), F.col("root").alias("top"))
    groups = scratch.save(groups.join(merged, "root", "left")
                          .select("fingerprint", "first_id", F.coalesce("top", "root").alias("root")))
    components = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return groups.join(components, "root").select("fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most three bits are linked;
    ``component_id`` is the smallest id that links reach, the document's own
    included.  Texts without words all have fingerprint 0 and are linked like
    others.  Repeated rows are kept, each with its result.  A row with a null id
    is kept too; its component is the smallest known id among its links, or null.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(fingerprints(docs, shingle_words))
    return prints.join(link_fingerprints(prints, scratch), "fingerprint").select("doc_id", "fingerprint", "component_id")
