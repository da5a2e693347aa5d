"""Token counts of the sections of a document, from one encoding of the whole.

Sections are not encoded on their own, since a tokenizer may join characters
across their borders and the parts would not add up.  The whole text is encoded
once, the tokens' character spans are matched with the sections' spans, and a
token that crosses a border goes to the section that holds most of its
characters, or to the earliest of them if several hold as many.  A character
that several tokens share counts for each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.llm import bpe


def line_starts(text: str) -> np.ndarray:
    """Start positions (from 0) of a text's lines; a line holds the break that ends it."""
    breaks = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32) == ord("\n")
    return np.concatenate(([0], np.flatnonzero(breaks) + 1))


def token_spans(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character start and end of each token, given the tokens' lengths in bytes."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    begun = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))     # characters begun before each byte
    ends = np.cumsum(lengths)
    starts = ends - lengths
    inside = (data[starts] & 0xC0) == 0x80 if len(starts) else np.zeros(0, bool)
    return begun[starts] - inside, begun[ends]


def count_by_section(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Tokens of each section; ``sections`` are ascending start positions from 0 on."""
    first = np.searchsorted(sections, starts, side="right") - 1
    last = np.searchsorted(sections, ends - 1, side="right") - 1
    owner = first.copy()
    for i in np.nonzero(first < last)[0]:
        borders = np.concatenate(([starts[i]], sections[first[i] + 1:last[i] + 1], [ends[i]]))
        owner[i] = first[i] + int(np.argmax(np.diff(borders)))
    return np.bincount(owner, minlength=len(sections))


def tokens_by_section(docs: DataFrame, sections: Column | None = None, vocabulary_path: str | None = None) -> DataFrame:
    """One row per document and section: ``doc_id``, ``section``, ``start`` and ``n_tokens``.

    ``sections`` gives each text's section starts as ascending character
    positions, the first of them 0; by default every line is a section.  The
    counts of a document add up to the tokens of its whole text.  A null or
    empty text has one section without tokens; repeated rows and null ids are
    kept.
    """
    vocabulary = bpe.broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("array<struct<start:int,n_tokens:long>>")
    def count(texts: pa.Array, given: pa.Array) -> pa.Array:
        codec = bpe.codec_of(vocabulary)
        sizes = np.array([len(token) for token in codec.bytes_of])
        whole = [text or "" for text in texts.to_pylist()]
        starts, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text, ids, cuts in zip(whole, codec.encode_batch(whole), given):
            starts.append(np.array(cuts.as_py()) if cuts.is_valid else line_starts(text))
            counts.append(count_by_section(*token_spans(text, sizes[np.frombuffer(ids, np.int32)]), starts[-1]))
        offsets = np.cumsum([len(x) for x in counts]).astype(np.int32)
        found = pa.StructArray.from_arrays([pa.array(np.concatenate(starts), pa.int32()),
                                            pa.array(np.concatenate(counts), pa.int64())], ["start", "n_tokens"])
        return pa.ListArray.from_arrays(pa.array(offsets), found)

    # Marked so that the filter which Spark puts before unpacking the sections doesn't repeat the encoding.
    count = count.asNondeterministic()
    given = F.lit(None).cast("array<int>") if sections is None else sections
    counted = docs.select("doc_id", count("text", given).alias("counts"))
    return counted.select("doc_id", F.posexplode("counts").alias("section", "found")).select(
        "doc_id", "section", "found.start", "found.n_tokens")
