"""Removal of repeated line runs against a search over all pairs of positions."""

import random

import pytest

from crossline.llm.lines import remove_repeated_lines


def without_repeats(docs, min_words):
    """Extend every pair of equal lines to its longest common run."""
    lines = [(d, i, line) for d, text in docs for i, line in enumerate(text.split("\n")) if line.strip()]
    removed = set()
    for later in range(len(lines)):
        for earlier in range(later):
            run = 0
            while (later + run < len(lines) and lines[later + run][2] == lines[earlier + run][2]
                   and lines[later + run][0] == lines[later][0] and lines[earlier + run][0] == lines[earlier][0]):
                run += 1
            if sum(len(line.split()) for _, _, line in lines[later:later + run]) >= min_words:
                removed |= {lines[later + n][:2] for n in range(run)}
    return {d: "\n".join(line for i, line in enumerate(text.split("\n")) if (d, i) not in removed) for d, text in docs}


@pytest.mark.parametrize("min_words", [1, 5, 9])
def test_matches_all_pairs(spark, min_words):
    draw = random.Random(min_words)
    line = lambda: draw.choice(["a", "b c", "d", "e f g", "", "h i j k", "l m n o p q", f"{draw.random()} y"])
    docs = [(i, "\n".join(line() for _ in range(draw.randint(0, 12)))) for i in range(30)]
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_words).collect()
    assert {r.doc_id: r.text for r in found} == without_repeats(docs, min_words)


def test_odd_rows(spark):
    rows = [(None, "a b c d e\nz", 1), (1, None, 2), (2, "", 3), (3, "a b c d e\n\nq", 4), (3, "a b c d e\n\nq", 4), (4, "a b c d e", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, at int")
    found = remove_repeated_lines(table)
    assert found.columns == table.columns
    assert sorted((r.at, r.text) for r in found.collect() if r.at != 2) == [
        (1, "a b c d e\nz"), (3, ""), (4, "\nq"), (4, "\nq"), (5, "")]
    assert remove_repeated_lines(table.limit(0)).count() == 0


def test_words_are_what_white_space_parts(spark):
    """Written answers for indented, tabbed and unspaced lines."""
    chinese, encoded = "天地玄黄宇宙洪荒", "QUJD" * 30
    text = "\n".join(["    return", "a\tb\tc\td\te\tf", chinese, encoded, "own {}"])
    rows = spark.createDataFrame([(i, text.format(i) if "{}" in text else text, "clash") for i in range(2)],
                                 "doc_id long, text string, _copies string")
    # The short line alone is too little to be removed, but it belongs to a longer run here.
    found = remove_repeated_lines(rows).orderBy("doc_id").collect()
    assert [r.text for r in found] == [text.format(0), "own 1"]
    apart = [(0, "x 0\n    return\ny 0\n" + chinese), (1, "x 1\n    return\ny 1\n" + chinese + "\nz\n" + encoded), (2, encoded)]
    found = remove_repeated_lines(spark.createDataFrame(apart, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [apart[0][1], "x 1\n    return\ny 1\nz\n" + encoded, ""]


def test_very_long_texts(spark):
    rows = [(i, "\n".join(f"line {n} of a long text" for n in range(60_000)) + f"\nend {i}") for i in range(2)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [rows[0][1], "end 1"]
