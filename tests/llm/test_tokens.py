"""Encoding, decoding and token attribution against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crossline.llm import attribution, bpe

ODD_TEXTS = ["", None, "one", " two  spaces\n\n\ttabs ", "it's 'll don't<|endoftext|>more<|endoftext|>", "é漢字😀 ½ ²",
             "a" * 3000, " " * 500, "x\r\ny", "\n", "ends with space ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_text_match_the_library(spark, reference):
    draw = random.Random(4)
    texts = ODD_TEXTS + ["".join(draw.choices("aabehrst  \n.,'é漢9", k=draw.randint(1, 80))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    found = {r.doc_id: r for r in bpe.encode_and_decode(rows).collect()}
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert found[i].token_ids == ids
        assert found[i].decoded == reference.decode(ids, skip_special_tokens=False)


def test_every_character_is_classed_as_in_the_library(reference):
    codec = bpe.BpeCodec(*bpe.broadcast_value(None))
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 50_000):
        text = "".join(f"a{c}1{c}\n" for c in characters[start:start + 50_000])
        assert codec.all_words(text) == [text[a:b] for _, (a, b) in reference.pre_tokenizer.pre_tokenize_str(text)]


def test_words_used_lately_stay_known():
    recent = bpe.Recent(3)
    for words, missing in ("abcd", "abcd"), ("ae", "e"), ("fgh", "fgh"), ("ai", "i"), ("b", "b"):
        assert recent.missing(set(words)) == set(missing)
        recent.known |= dict.fromkeys(missing, b"")


def test_section_counts_add_up(spark, reference):
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    found = attribution.tokens_by_section(rows).collect()
    for i, text in enumerate(ODD_TEXTS):
        sections = [r for r in found if r.doc_id == i]
        assert len(sections) == (text or "").count("\n") + 1
        assert sum(r.n_tokens for r in sections) == len(reference.encode(text or "", add_special_tokens=False).ids)


def test_crossing_tokens_go_to_the_larger_part_or_the_earlier():
    # Tokens cover characters 0-3, 3-7 and 7-9; sections start at 0, 4 and 8.
    counts = attribution.count_by_section(np.array([0, 3, 7]), np.array([3, 7, 9]), np.array([0, 4, 8]))
    assert counts.tolist() == [1, 2, 0]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_and_decode(empty).count() == 0
    assert attribution.tokens_by_section(empty).count() == 0
