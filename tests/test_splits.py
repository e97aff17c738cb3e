"""Exact quotas, fold dealing, seeded membership and partition independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from foldlab.operators import splits as S


def _samples(spark, sizes, dataset="d"):
    rows, i = [], 0
    for target, n in enumerate(sizes):
        for _ in range(n):
            rows.append((dataset, i, target))
            i += 1
    return spark.createDataFrame(rows, "dataset string, sample_id long, target int")


def test_full_size_manifest_counts(spark):
    samples = spark.range(10240).select(
        F.lit("x").alias("dataset"), F.col("id").alias("sample_id"), (F.col("id") / 2560).cast("int").alias("target")
    )
    counts = {
        (r.split, r.fold, r.target): r["count"]
        for r in S.prepare_splits(samples, seed=3).groupBy("split", "fold", "target").count().collect()
    }
    for t in range(4):
        assert counts[("test", None, t)] == 512
        for f in range(5):
            assert counts[("val", f, t)] == 82
            assert counts[("train", f, t)] == (328 if f < 3 else 327)


def test_quota_of_small_classes(spark):
    held = S.stratified_split(_samples(spark, [7, 5, 3]), fraction=0.2, seed=1)
    got = {r.target: r.n for r in held.filter("held").groupBy("target").agg(F.count("*").alias("n")).collect()}
    assert got == {0: 1, 1: 1, 2: 1}


def test_quota_remainder_goes_to_largest_then_smaller_target(spark):
    counts = spark.createDataFrame([("d", 0, 1), ("d", 1, 1), ("d", 2, 1)], "dataset string, target int, n long")
    q = {r.target: r.quota for r in S.quota(counts, ["dataset"], 0.5).collect()}
    assert q == {0: 1, 1: 1, 2: 0}


def test_tiny_class_may_get_nothing(spark):
    held = S.stratified_split(_samples(spark, [1, 9]), fraction=0.2, seed=1)
    assert held.filter("held AND target = 0").count() == 0
    assert held.filter("held").count() == 2


def test_fold_sizes_deal_from_fold_zero(spark):
    folded = S.stratified_folds(_samples(spark, [7, 3]), k=5, seed=1)
    sizes = sorted(((r.fold, r.n) for r in folded.groupBy("fold").agg(F.count("*").alias("n")).collect()))
    assert [n for _, n in sizes] == [3, 3, 2, 1, 1]


def test_membership_ignores_partitioning_and_follows_seed(spark):
    base = _samples(spark, [40, 25, 12])
    a = S.prepare_splits(base, seed=5).select("sample_id", "split", "fold")
    b = S.prepare_splits(base.repartition(7, "sample_id"), seed=5).select("sample_id", "split", "fold")
    c = S.prepare_splits(base, seed=6).select("sample_id", "split", "fold")
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())


def test_splits_are_disjoint_and_complete(spark):
    base = _samples(spark, [40, 25, 12])
    out = S.prepare_splits(base, seed=2)
    assert out.count() == base.count()
    assert out.select("sample_id").distinct().count() == base.count()
    assert out.filter((F.col("split") == "test") != F.col("fold").isNull()).count() == 0


def test_split_counts_equal_row_counts(spark):
    base = _samples(spark, [40, 25, 12, 1])
    rows = S.prepare_splits(base, seed=4).groupBy("dataset", "target", "split", "fold").agg(F.count("*").alias("n"))
    counts = base.groupBy("dataset", "target").agg(F.count("*").alias("n"))
    derived = S.split_counts(counts)
    assert sorted(rows.collect()) == sorted(derived.select("dataset", "target", "split", "fold", "n").collect())


def test_class_balance_fills_absent_classes_and_keeps_test(spark):
    counts = spark.createDataFrame(
        [("d", 0, "test", None, 3), ("d", 1, "test", None, 1), ("d", 0, "val", 0, 2), ("d", 1, "train", 0, 4)],
        "dataset string, target int, split string, fold int, n long",
    )
    got = {(r.split, r.fold, r.target): r for r in S.class_balance(counts).collect()}
    assert len(got) == 6
    assert got[("test", None, 0)].n == 3 and got[("test", None, 0)].share == 0.75
    assert got[("val", 0, 1)].n == 0 and got[("val", 0, 1)].share == 0.0
    assert got[("val", 0, 0)].dataset_share == 0.5
    assert got[("train", 0, 1)].share_gap == 0.5


def test_shared_file_leaks_by_path_and_content(spark):
    assigned = spark.createDataFrame(
        [
            ("d", 1, "a.jpg", "h1", "train", 0),
            ("d", 2, "a.jpg", "h1", "val", 3),
            ("d", 3, "b.jpg", "h2", "test", None),
            ("d", 4, "c.jpg", "h2", "test", None),
            ("d", 5, "e.jpg", None, "train", 1),
            ("d", 6, "f.jpg", None, "train", 1),
        ],
        "dataset string, sample_id long, path string, content_hash string, split string, fold int",
    )
    by_path = S.shared_file_leaks(assigned, "path", "path").collect()
    assert [(r.key, r.n_samples, r.parts, r.leaks) for r in by_path] == [("a.jpg", 2, ["train:0", "val:3"], True)]
    by_content = {r.key: r for r in S.shared_file_leaks(assigned, "content", "content_hash", min_paths=2).collect()}
    assert set(by_content) == {"h2"}
    assert by_content["h2"].parts == ["test"] and not by_content["h2"].leaks
