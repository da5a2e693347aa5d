"""Near-duplicate texts and embeddings against comparisons of all pairs."""

import random

import numpy as np
import xxhash

from crossline.llm import embeddings, simhash
from crossline.llm.corpus import Scratch


def smallest_reachable(ids, linked):
    roots = list(ids)
    changed = True
    while changed:
        changed = False
        for a in range(len(ids)):
            for b in range(len(ids)):
                if linked(a, b) and roots[b] < roots[a]:
                    roots[a], changed = roots[b], True
    return roots


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The  cat\tsat ON the\nmat É the cat sat"
    words = ["the", "cat", "sat", "on", "the", "mat", "É", "the", "cat", "sat"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) % 2**64 == expected
    assert simhash.fingerprint("Two words", 3) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(" \n", 3) == simhash.fingerprint(None, 3) == 0


def test_fingerprints_within_three_bits_are_linked(spark):
    draw = random.Random(8)
    prints = []
    for _ in range(25):
        current = draw.getrandbits(64)
        for _ in range(draw.randint(1, 5)):
            prints.append(current)
            for bit in draw.sample(range(64), draw.choice((0, 1, 2, 3, 3, 4, 5))):
                current ^= 1 << bit
    ids = draw.sample(range(1000), len(prints))
    rows = [(i, p - 2**64 if p >> 63 else p) for i, p in zip(ids, prints)]
    found = simhash.link_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint long"), Scratch(spark, "test"))
    components = {r.fingerprint: r.component_id for r in found.collect()}
    expected = smallest_reachable(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert [components[p] for _, p in rows] == expected


def test_documents_without_words_and_repeated_rows(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (9, "A  b c d\te f"), (2, None), (3, ""), (None, " "), (7, "other words here")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 2), (2, 2), (3, 2), (5, 5), (5, 5), (7, 7), (9, 5)]


def test_links_of_embeddings(spark):
    draw = np.random.default_rng(3)
    vectors = []
    for _ in range(60):
        centre = draw.normal(size=32)
        vectors += [centre + draw.normal(size=32) * s for s in (0.0, 0.1, 0.25, 0.35, 0.5)]
    vectors = np.array(vectors).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in embeddings.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert (links <= linked.sum(axis=1)).all()
    assert links.sum() >= 0.95 * linked.sum()


def test_pairs_just_above_the_threshold_are_found(spark):
    draw = np.random.default_rng(4)
    a, b = draw.normal(size=(2, 5000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.901 * a + np.sqrt(1 - 0.901 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where("n_links = 0").count() <= 4


def test_large_cells_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART_ROWS", 7)
    rows = [(i, [1.0, 1.0 + i / 1000, 1.0]) for i in range(40)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(39, 0)}


def test_odd_embeddings(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [1.0, None]),
            (8, [inf, 1.0]), (9, []), (10, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, node string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(table).collect()}
    assert found == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)} | {i: (0, i, True) for i in range(4, 11)}
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_vectors_travel_to_few_cells():
    """What is shuffled grows with the number of cells that a vector enters."""
    assert embeddings.plan_grid(1_000_000, 0.9, 0.9999).tables <= 6


def test_pairs_in_several_cells_count_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_PAIRS", 50)
    draw = np.random.default_rng(6)
    vectors = np.repeat(draw.normal(size=(6, 16)), 20, axis=0) + draw.normal(size=(120, 16)) * 0.01
    found = embeddings.near_duplicates(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, 19, i // 20 * 20) for i in range(120)}
