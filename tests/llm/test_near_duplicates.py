"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from foldlab.llm import near_duplicates as near


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(rng: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_matches_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(near, "TILE", 16)  # so that a group of this size is cut into tiles
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    base = [rng.choice(vocabulary) for _ in range(150)]
    texts = [edited(rng, base, k % 9) for k in range(90)]
    for _ in range(40):
        own = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 200))]
        texts += [" ".join(own), edited(rng, own, 1), "\n".join(own).upper()]
    texts += [None, None, "", " \n\t", "one", "ONE", "one two", "one  two\n", "é É", "é É"]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    found = near.near_duplicates(docs.repartition(5), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near.near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (5, "A b c"), (None, "a b c")], "doc_id int, text string")
    assert sorted(tuple(r) for r in near.near_duplicates(docs).collect()) == [(2, 1, 2, True), (2, 1, 2, True), (5, 1, 2, False)]
    assert near.keep_one_of_each_group(docs).count() == 2


def test_sketch_estimates_overlap():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 600, dtype=np.uint64)
    for n in (1, 3, 40, 400):
        a, b = pool[:n], pool[n // 4:n + n // 4]
        sketch = near.fast_similarity_sketch([a, b, pool[:0]], 2000)
        assert (sketch[:2] != np.uint64(2**64 - 1)).all()
        overlap = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((sketch[0] == sketch[1]).mean() - overlap) < 0.06


@pytest.mark.parametrize("ids", [(2003, 4374, 1716, 2592), (585, 4014, 2346, 3142)])
def test_pairs_whose_hashes_have_one_sum(spark, ids):
    """The documents of both pairs have hashes of the same sum, yet both pairs are found."""
    rng = random.Random(5)
    words = [[f"{name}{k}" for k in range(200)] for name in "ab"]
    rows = [(i, edited(rng, words[k // 2], k % 2)) for k, i in enumerate(ids)]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: min(ids[k // 2 * 2:k // 2 * 2 + 2]) for k, i in enumerate(ids)}
