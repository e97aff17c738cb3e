"""Hard negatives against sorting all scores."""

from __future__ import annotations

import numpy as np
import pytest

from foldlab.llm import hard_negatives as N

SCHEMA = "vec_id long, label int, vector array<long>"


def plain(rows, every, positives=5, negatives=10, low=30, high=90):
    rows = [(i, label, v) for i, label, v in rows if i is not None and label is not None and v and None not in v]
    found = []
    for anchor, label, query in rows:
        if anchor % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(query, v, strict=True)), i, own) for i, own, v in rows if i != anchor and len(v) == len(query))
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            inside = [(i, -s) for s, i, own in scores if own != label and low * -p <= 100 * -s <= high * -p]
            found += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(inside[:negatives], 1)]
    return sorted(found)


def found(spark, rows, every, **settings):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, N.hard_negatives(df, f"vec_id % {every} = 0", **settings).collect()))


@pytest.mark.parametrize(("shard", "anchors", "dims"), [(1 << 20, 1 << 20, 12), (60 * 20, 50, 20)])
def test_equals_sorting_all_scores(spark, monkeypatch, shard, anchors, dims):
    monkeypatch.setattr(N, "SHARD_VALUES", shard)
    monkeypatch.setattr(N, "ANCHOR_VALUES", anchors)
    monkeypatch.setattr(N, "GROWTH", 3)
    draw = np.random.default_rng(dims)
    centres = draw.normal(0, 9, (4, dims))
    labels = draw.integers(0, 4, 700)
    vectors = np.floor(centres[labels] + draw.normal(0, 9, (700, dims))).astype(int)
    vectors[100:160] = vectors[100]  # one very common vector, so that many scores tie
    vectors[200:205] = 0
    rows = [(int(i), int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    rows += [(None, 1, rows[0][2]), (800, None, rows[0][2]), (900, 1, None), (1000, 1, []), (1100, 1, [None] * dims), (1200, 9, rows[0][2])]
    want = plain(rows, 10)
    assert len(want) > 500
    assert found(spark, rows, 10) == want


def test_large_components_are_exact(spark):
    big = 2**29 + 1  # squares of it are beyond what doubles hold
    rows = [(0, 0, [big, big]), (1, 0, [big, big + 1]), (2, 1, [big // 2, big // 3]), (3, 1, [big // 2, big // 3 + 1]), (4, 1, [big, big])]
    assert found(spark, rows, 100) == plain(rows, 100)


def test_an_index_leaves_out_what_cannot_reach_the_floor():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(0, 40, (500, 64)) / np.arange(1, 65)).astype(np.int64)
    index = N.inverted_index(np.arange(500), np.zeros(500, int), vectors, 60.0)
    assert index.posted.max() < 8 and (index.posted == 0).any()
    query = vectors[3]
    low = 60.0 * np.sqrt((query.astype(float) ** 2).sum())
    bounds = N.upper_bounds(index, query[index.order], low)
    scores = vectors @ query
    assert (bounds >= scores)[scores >= low].all()


def test_no_rows_repeated_ids_and_clashing_names(spark):
    assert found(spark, [], 1) == []
    rows = spark.createDataFrame(
        [(0, 1, [2], 5, 5), (1, 1, [2], 5, 5), (2, 2, [1], 5, 5), (2, 3, [9], 5, 5)], "vec_id long, label int, vector array<long>, size int, shard int",
    )
    assert sorted(map(tuple, N.hard_negatives(rows, "vec_id = 0").collect())) == [(0, 1, 1, 2, 4, 2)]
