"""Exact search against all products."""

from __future__ import annotations

import numpy as np

from foldlab.llm import vector_search


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 150)
    monkeypatch.setattr(vector_search, "QUERIES", 20)
    rng = np.random.default_rng(4)
    vectors = {i * 2: rng.integers(-90, 90, 12).tolist() for i in range(500)}
    vectors |= {2001 + i: vectors[10] for i in range(9)} | {3000 + i: rng.integers(-90, 90, 3).tolist() for i in range(0, 30, 10)}
    rows = [(i, v, "x") for i, v in vectors.items()] + [(5000, None, "x"), (5010, [1, None], "x"), (5020, [], "x"), (10, vectors[10], "x"), (None, [1] * 12, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, size string")
    found = vector_search.nearest_by_product(frame, "vec_id % 10 = 0").collect()
    expected = set()
    for q, v in vectors.items():
        if q % 10 == 0:
            scores = sorted((-int(np.dot(v, w)), i) for i, w in vectors.items() if i != q and len(w) == len(v))
            expected |= {(q, k, i, -s) for k, (s, i) in enumerate(scores[:5], 1)}
    assert len(found) == len(expected) and {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected


def test_queries_meet_trees_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 20)
    plans = []
    monkeypatch.setattr(vector_search.Steps, "keep", lambda self, df, name, keep=vector_search.Steps.keep: plans.append(df) or keep(self, df, name))
    rng = np.random.default_rng(1)
    frame = spark.createDataFrame([(i, rng.integers(-90, 90, 4).tolist()) for i in range(200)], "vec_id long, vector array<long>")
    vector_search.nearest_by_product(frame, "vec_id % 2 = 0").collect()
    hits = plans[-1]._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in hits and "Broadcast" not in hits


def test_search_skips_nodes_that_cannot_win():
    rng = np.random.default_rng(2)
    vectors = np.sort(rng.integers(0, 10**6, (4000, 1)), axis=0)
    tree = vector_search.ball_tree(np.arange(4000), vectors)
    opened = []
    counted = tree._replace(vectors=type("Seen", (), {"__getitem__": lambda _, key: opened.append(key) or tree.vectors[key]})())
    scores, ids = vector_search.search(counted, np.array([3]), -1, 5)
    assert scores.tolist() == (3 * vectors[:-6:-1, 0]).tolist() and len(opened) < 3


def test_empty_table(spark):
    assert vector_search.nearest_by_product(spark.createDataFrame([], "vec_id long, vector array<long>"), "true").count() == 0
