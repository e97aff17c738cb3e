"""Benchmark texts in documents: whole, changed, reordered and absent."""

from __future__ import annotations

import random

import numpy as np

from foldlab.llm import contamination
from foldlab.llm.words import UNPUNCTUATED, hashed_words, sequences


def plain_tiles(a: list, b: list, least: int) -> int:
    """Words covered by greedy string tiling, searching all pairs of places each time."""
    used_a, used_b, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and i + n not in used_a and j + n not in used_b:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        used_a.update(range(i, i + n))
        used_b.update(range(j, j + n))
        covered += n


def windows(text: str, least: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    hashes, whole = sequences(hashed_words(data, np.array([0, len(data)]), UNPUNCTUATED), least)
    return hashes[whole], np.flatnonzero(whole)


def test_tiling_equals_a_plain_search():
    rng = random.Random(5)
    for _ in range(150):
        a, b = ([rng.choice("abc") for _ in range(rng.randrange(1, 30))] for _ in range(2))
        text, places = windows(" ".join(a), 3)
        tiles = contamination.greedy_tiles(text, places, windows(" ".join(b), 3)[0], 3)
        assert sum(t[2] for t in tiles) == plain_tiles(a, b, 3)
        assert all(a[i:i + n] == b[j:j + n] for i, j, n in tiles)


def test_finds_reordered_and_changed_texts(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    parts = [prose(9) for _ in range(4)]
    item = ". ".join(parts)
    changed = item.split()
    changed[10] = changed[20] = "other"
    docs = [
        (1, f"{prose(40)} {item} {prose(9)}"), (2, f"{prose(400)}\n{parts[2]}, {parts[0]}\n{prose(5)} {parts[3]} {parts[1]}!"),
        (3, f"{prose(30)} {' '.join(changed).upper()}"), (4, f"{prose(90)} {parts[1]} {prose(20)}"), (5, prose(500)),
        (6, None), (7, ""), (8, "a a a a a a a a a a"), (1, f"{prose(4)} {item}"), (None, item),
    ]
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(
        [(7, item), (7, item), (8, prose(20)), (9, "a a a a a a"), (10, "too short"), (11, None), (None, parts[1])], "item_id int, text string",
    )
    found = {(r.doc_id, r.item_id): r for r in contamination.benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7), (3, 7), (8, 9), (1, None), (2, None), (3, None), (4, None)}
    assert found[1, 7].coverage == found[2, 7].coverage == 1 and found[2, 7].n_tiles == 4
    assert 0.8 < found[3, 7].coverage < 1
    kept = contamination.without_leaks(docs, benchmark.where("item_id is not null"))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 5, 6, 7] and kept.columns == docs.columns


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert contamination.benchmark_leaks(docs, items).count() == 0
