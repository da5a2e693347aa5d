"""Byte-level BPE encoding by prefix-sharing trie traversal, and decoding.

BPE encodings are prefix-closed: dropping the last token of an encoded word
leaves the encoding of the shorter word.  One *last token* per prefix therefore
describes a word's whole encoding.  The distinct new words of a block of texts
are visited in sorted order, which is the depth-first order of their trie: the
states of the prefix that a word shares with the one before it are kept, and
only the new characters are worked out.  A token can follow another when BPE
would not have merged anything across their border first.

Texts are cut at single spaces and line breaks, where a token always ends, and
the pieces are looked up in a bounded per-process cache.  A frequent word is
thus encoded once, and the cost of a text is cutting it and joining known ids.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

#: Contractions, then runs of letters, of numbers, of other characters and of white space.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
CACHED_WORDS = 400_000
CACHED_BORDERS = 1_000_000
NEVER = 1 << 40
BLOCK_CHARS = 1_000_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache
def newer_characters() -> str:
    """Letters and numbers that the tokenizers library takes for other characters, as ranges for a pattern.

    Its character classes are those of an older Unicode version than ``regex`` knows.
    """
    split, newer = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str, set()
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for known, kind in ("a", r"\p{L}"), ("1", r"\p{N}"):
        # A character of the same kind stays in one piece with the known one before it.
        found = regex.findall(kind, everything)
        same = {start for _, (start, end) in split("".join(f"{known}{c}!" for c in found)) if end - start == 2}
        newer |= {ord(c) for i, c in enumerate(found) if 3 * i not in same}
    firsts, lasts = (sorted(c for c in newer if c + step not in newer) for step in (-1, 1))
    return "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in zip(firsts, lasts))


def word_pattern(newer: str = "") -> regex.Pattern:
    """Pattern of the words that are encoded apart, with ``newer`` letters and numbers as other characters."""
    letter, number, other = r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]"
    if newer:
        letter, number, other = f"[{letter}--[{newer}]]", f"[{number}--[{newer}]]", f"[{other}||[{newer}]]"
    return regex.compile(rf"(?V1){CONTRACTIONS}| ?{letter}+| ?{number}+| ?{other}+|\s+(?!\S)|\s+")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class Recent:
    """Encodings of the words used lately: up to about twice ``size`` and those of one block.

    When the younger half is full it becomes the older one, and what has not
    been used since the last change is forgotten.
    """

    def __init__(self, size: int):
        self.size, self.known, self.older = size, {}, {}

    def missing(self, words: set[str]) -> set[str]:
        """The words to encode; all others are in ``known`` afterwards."""
        if len(self.known) > self.size:
            self.known, self.older = {}, self.known
        absent = words.difference(self.known)
        again = absent.intersection(self.older)
        self.known.update((word, self.older[word]) for word in again)
        return absent - again


class BpeCodec:
    """Encoder and decoder for one vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, vocabulary: str, newer: str):
        self.plain_words, self.all_words = word_pattern().findall, word_pattern(newer).findall
        model = json.loads(vocabulary)
        alphabet = byte_alphabet()
        raw = lambda token: bytes(alphabet[c] for c in token)
        ids = {raw(token): i for token, i in model["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.bytes_of = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.bytes_of[i] = token
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.ids = ids
        self.rank, self.halves = {}, {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = map(raw, merge.split(" ") if isinstance(merge, str) else merge)
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.halves[ids[left + right]] = pair
        # Lengths of the tokens with the same last three bytes, longest first; shorter tokens always count.
        lengths: dict[bytes, set[int]] = {}
        for token in ids:
            lengths.setdefault(token[-3:], {1, 2}).add(len(token))
        self.lengths = {end: tuple(sorted(found, reverse=True)) for end, found in lengths.items()}
        self.edges: tuple[dict, dict] = ({}, {})
        # Tokens that BPE never builds from their own bytes can't occur.
        for pair, rank in self.rank.items():
            if not self._apart(*pair, until=rank):
                del ids[self.bytes_of[pair[0]] + self.bytes_of[pair[1]]]
        self.borders: dict[tuple[int, int], bool] = {}
        self.words, self.chunks = Recent(CACHED_WORDS), Recent(CACHED_WORDS)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one edge of ``token`` while BPE builds it, each
        with the rank of the merge that uses it up."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge, inner = [(token, NEVER)], token
            while inner in self.halves:
                used_up = self.rank[self.halves[inner]]
                inner = self.halves[inner][side]
                edge.append((inner, used_up))
            self.edges[side][token] = edge
        return edge

    def _apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether nothing merges across the border of two tokens before rank ``until``."""
        rank_of = self.rank.get
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = rank_of((a, b))
                # Of equal merges the leftmost goes first.
                if rank is not None and rank < a_until and rank <= b_until and rank < until:
                    return False
        return True

    def _learn(self, words: set[str]) -> None:
        """Encode new words in the depth-first order of their trie."""
        ids, lengths, borders = self.ids.get, self.lengths.get, self.borders
        if len(borders) > CACHED_BORDERS:
            borders.clear()
        last: list[int] = [-1]      # last token of each prefix of the current path
        before = b""
        for path, word in sorted((w.encode("utf-8", "replace"), w) for w in words):
            shared = len(os.path.commonprefix((before, path)))
            del last[shared + 1:]
            for end in range(shared + 1, len(path) + 1):
                for length in lengths(path[max(0, end - 3):end], (2, 1)):
                    start = end - length
                    if start < 0:
                        continue
                    token = ids(path[start:end])
                    if token is None:
                        continue
                    if start:
                        border = last[start], token
                        apart = borders.get(border)
                        if apart is None:
                            apart = borders[border] = self._apart(*border)
                        if not apart:
                            continue
                    last.append(token)
                    break
            found, end = [], len(path)
            while end:
                found.append(last[end])
                end -= len(self.bytes_of[last[end]])
            self.words.known[word] = array("i", found[::-1]).tobytes()
            before = path

    def _split(self, text: str) -> list[str]:
        return (self.plain_words if text.isascii() else self.all_words)(text)

    def _pieces(self, text: str) -> list[str]:
        """Words of a text, with special tokens as pieces of their own."""
        if self.special and any(s in text for s in self.special):
            pieces, at = [], 0
            for m in self.special_split.finditer(text):
                pieces += self._split(text[at:m.start()])
                pieces.append(m[0])
                at = m.end()
            return pieces + self._split(text[at:])
        return self._split(text)

    def _encode_pieces(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of texts given as lists of words and special tokens."""
        new = self.words.missing(set(chain.from_iterable(texts)).difference(self.special))
        self.words.known |= {token: np.int32(i).tobytes() for token, i in self.special.items()}
        if new:
            self._learn(new)
        known = self.words.known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in texts]

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        """Ids of a block of texts, chunk by chunk where that is safe.

        A chunk stands for itself with the space before it, or starts with the
        line break before it; the first chunk of a text has neither.  Runs of
        white space are tokenized together, so texts that hold any, or special
        tokens, are split into words as a whole.
        """
        cut = [text.replace("\n", " \n").split(" ") for text in texts]
        heads = [chunks.pop(0) for chunks in cut]
        new = [c for c in self.chunks.missing(set(chain.from_iterable(cut))) if c and not c[-1].isspace()
               and (c[0] == "\n" or not c[0].isspace()) and not (self.special and self.special_split.search(c))]
        found = self._encode_pieces([self._split(c if c[0] == "\n" else " " + c) for c in new])
        self.chunks.known.update(zip(new, found))
        known = self.chunks.known.__getitem__
        out: list[bytes | None] = []
        for head, chunks in zip(heads, cut):
            try:
                out.append(b"".join(map(known, chunks)) if head and not head[-1].isspace() else None)
            except KeyError:
                out.append(None)
        whole = [i for i, ids in enumerate(out) if ids is None]
        pieces = [self._pieces(texts[i] if ids is None else heads[i]) for i, ids in enumerate(out)]
        starts = self._encode_pieces(pieces)
        for i in whole:
            out[i] = b""
        return [start + rest for start, rest in zip(starts, out)]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as 32-bit integers."""
        out, start = [], 0
        while start < len(texts):
            block, size = [], 0
            while start < len(texts) and (not block or size < BLOCK_CHARS):
                block.append(texts[start] or "")
                size += len(block[-1])
                start += 1
            out += self._encode_block(block)
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_codecs: dict[int, BpeCodec] = {}


def codec_of(vocabulary) -> BpeCodec:
    """The process's codec for a broadcast vocabulary; its word cache outlives a task."""
    text, newer = vocabulary.value
    key = hash(text)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BpeCodec(text, newer)
    return _codecs[key]


def broadcast_value(path: str | None) -> tuple[str, str]:
    """The vocabulary file (fixed size, about 1.5 MB) and :func:`newer_characters`."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return file.read(), newer_characters()


def broadcast_vocabulary(spark: SparkSession, path: str | None):
    """Send what a codec needs to the executors."""
    return spark.sparkContext.broadcast(broadcast_value(path))


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Encodings as an array of lists of ids."""
    offsets = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(x) // 4 for x in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))


def encode_and_decode(docs: DataFrame, text: Column | str = "text",
                      vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded`` of every document, whole texts.

    Null texts count as empty.  Repeated rows and null ids stay as they are;
    other columns are left out.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
    def encode_then_decode(texts: pa.Array) -> pa.Array:
        codec = codec_of(vocabulary)
        encoded = codec.encode_batch(texts.to_pylist())
        decoded = pa.array([codec.decode(np.frombuffer(ids, np.int32).tolist()) for ids in encoded], pa.string())
        return pa.StructArray.from_arrays([id_lists(encoded), decoded], ["token_ids", "decoded"])

    # Marked so that the optimizer doesn't repeat it for each column.
    found = docs.select("doc_id", encode_then_decode.asNondeterministic()(text).alias("found"))
    return found.select("doc_id", "found.token_ids", "found.decoded")
