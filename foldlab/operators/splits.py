"""Exact, seeded, stratified splits.

Membership comes from one random key per sample (see ``functions.random``) and
exact ranks inside each class (see ``operators.ranking``), so class counts are
fixed by the quota rule and membership is fixed by the seed alone.

Quota rule for a group of N rows and a fraction a/b: H = ceil(N a / b) rows are
held out. Class c with n_c rows gets floor(n_c H / N); the places still open go
one each to the classes with the largest remainders (n_c H mod N), ties to the
smaller target. All arithmetic is on integers.

One permutation serves the whole split job: in class c the first q_c rows of the
key order are test, the rest are dealt round-robin into folds (i-th to fold
i mod k), and inside fold f the first quota rows of that deal are validation.
Each part is a uniform random subset, and the data is ranked once.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldlab.functions.random import key_bucket, random_key
from foldlab.operators.ranking import exact_rank


def _fraction(fraction: float) -> Fraction:
    return Fraction(str(fraction)).limit_denominator(1_000_000)


def quota(counts: DataFrame, group: Sequence[str], fraction: float, n: str = "n", out: str = "quota") -> DataFrame:
    """Apply the quota rule to a small table of (group..., target, n) rows."""
    f = _fraction(fraction)
    g = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    total = F.sum(n).over(g)
    step = (
        counts.withColumn("_N", total.cast("long"))
        .withColumn("_H", F.expr(f"(_N * {f.numerator} + {f.denominator - 1}) div {f.denominator}"))
        .withColumn("_base", F.when(F.col("_N") > 0, F.expr(f"(`{n}` * _H) div _N")).otherwise(F.lit(0)).cast("long"))
        .withColumn("_rem", F.when(F.col("_N") > 0, F.pmod(F.col(n) * F.col("_H"), F.col("_N"))).otherwise(0))
        .withColumn("_left", F.col("_H") - F.sum("_base").over(g))
    )
    order = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy(
        F.col("_rem").desc(), F.col("target").asc()
    )
    return (
        step.withColumn("_order", F.row_number().over(order))
        .withColumn(out, (F.col("_base") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0)).cast("long"))
        .drop("_N", "_H", "_base", "_rem", "_left", "_order")
    )


def _keyed(samples: DataFrame, purpose: str, seed: int, id_col: str) -> DataFrame:
    key = random_key(purpose, seed, id_col)
    return samples.withColumn("_key", key).withColumn("_kb", key_bucket(F.col("_key")))


def _bucket_counts(keyed: DataFrame, group: Sequence[str]) -> DataFrame:
    return keyed.groupBy(*group, "target", "_kb").agg(F.count(F.lit(1)).alias("_bucket_rows"))


def _class_counts(bucket_counts: DataFrame, group: Sequence[str]) -> DataFrame:
    return bucket_counts.groupBy(*group, "target").agg(F.sum("_bucket_rows").alias("n"))


def _class_ranks(keyed: DataFrame, bucket_counts: DataFrame, group: Sequence[str], id_col: str, extra: DataFrame | None = None) -> DataFrame:
    """0-based rank of each sample in key order within (group, target).

    ``bucket_counts`` is the per-bucket count table the class counts also come
    from, so the samples are aggregated once. ``extra`` (small, keyed by group
    and target) rides along on the offsets join.
    """
    w_off = Window.partitionBy(*group, "target").orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_counts.withColumn("_bucket_offset", F.coalesce(F.sum("_bucket_rows").over(w_off), F.lit(0))).drop("_bucket_rows")
    if extra is not None:
        offsets = offsets.join(extra, [*group, "target"], "inner")
    joined = keyed.join(offsets, [*group, "target", "_kb"], "inner")
    w = Window.partitionBy(*group, "target", "_kb").orderBy("_key", id_col)
    return joined.withColumn("_rank", F.col("_bucket_offset") + F.row_number().over(w) - 1).drop("_bucket_offset")


def stratified_split(
    samples: DataFrame,
    group: Sequence[str] = ("dataset",),
    fraction: float = 0.2,
    seed: int = 1,
    id_col: str = "sample_id",
    out: str = "held",
) -> DataFrame:
    """Exact-size holdout keeping class proportions; adds boolean ``out``."""
    keyed = _keyed(samples, "test", seed, id_col)
    bc = _bucket_counts(keyed, group)
    q = quota(_class_counts(bc, group), group, fraction).select(*group, "target", F.col("quota").alias("_q"))
    ranked = _class_ranks(keyed, bc, group, id_col, q)
    return ranked.withColumn(out, F.col("_rank") < F.col("_q")).drop("_key", "_kb", "_rank", "_q")


def stratified_folds(
    samples: DataFrame,
    group: Sequence[str] = ("dataset",),
    k: int = 5,
    seed: int = 1,
    id_col: str = "sample_id",
) -> DataFrame:
    """Deal each class round-robin in random order into folds 0..k-1; adds ``fold``."""
    keyed = _keyed(samples, "fold", seed, id_col)
    ranked = _class_ranks(keyed, _bucket_counts(keyed, group), group, id_col)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_key", "_kb", "_rank")


def _fold_counts(class_counts: DataFrame, group: Sequence[str], k: int, n: str) -> DataFrame:
    """Rows of each class in each fold when n rows are dealt round-robin from fold 0."""
    folds = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold")
    return class_counts.select(*group, "target", n, folds).withColumn(
        "n_fold", F.greatest(F.lit(0), F.expr(f"(`{n}` - fold + {k - 1}) div {k}")).cast("long")
    )


def split_within_folds(
    folded: DataFrame,
    group: Sequence[str] = ("dataset",),
    fraction: float = 0.2,
    seed: int = 1,
    id_col: str = "sample_id",
) -> DataFrame:
    """Stratified train/val split inside each fold of an already folded table."""
    parts = [*group, "fold"]
    keyed = _keyed(folded, "val", seed, id_col)
    bc = _bucket_counts(keyed, parts)
    q = quota(_class_counts(bc, parts), parts, fraction).select(*parts, "target", F.col("quota").alias("_q"))
    ranked = _class_ranks(keyed, bc, parts, id_col, q)
    split = F.when(F.col("_rank") < F.col("_q"), F.lit("val")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_key", "_kb", "_rank", "_q")


def split_plan(counts: DataFrame, group: Sequence[str], test_fraction: float, k: int, val_fraction: float) -> DataFrame:
    """Per (group, target): test quota and the validation quota of every fold.

    Computed from class counts alone: after the test quota q, fold f of class c
    holds ceil((n_c - q - f) / k) rows, and the quota rule is applied per fold.
    """
    t = quota(counts, group, test_fraction).withColumnRenamed("quota", "_q_test")
    rest = t.withColumn("_rest", F.col("n") - F.col("_q_test"))
    per_fold = _fold_counts(rest.select(*group, "target", "_rest"), group, k, "_rest")
    qv = quota(per_fold.drop("_rest"), [*group, "fold"], val_fraction, n="n_fold", out="_q_val")
    arrays = qv.groupBy(*group, "target").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "_q_val"))), lambda s: s["_q_val"]).alias("_q_val")
    )
    return t.select(*group, "target", "_q_test").join(arrays, [*group, "target"], "inner")


def prepare_splits(
    samples: DataFrame,
    group: Sequence[str] = ("dataset",),
    test_fraction: float = 0.2,
    k: int = 5,
    val_fraction: float = 0.2,
    seed: int = 1,
    id_col: str = "sample_id",
) -> DataFrame:
    """Test holdout, k folds of the rest, and a validation part in each fold.

    Adds ``split`` ('test', 'train', 'val') and ``fold`` (null for test rows).
    The samples are ranked once; every quota comes from class counts.
    """
    keyed = _keyed(samples, "split", seed, id_col)
    bc = _bucket_counts(keyed, group)
    plan = split_plan(_class_counts(bc, group), group, test_fraction, k, val_fraction)
    ranked = _class_ranks(keyed, bc, group, id_col, plan)
    dealt = F.col("_rank") - F.col("_q_test")
    fold = F.when(dealt >= 0, F.pmod(dealt, F.lit(k))).cast("int")
    within = F.expr(f"(_rank - _q_test) div {k}")
    val_quota = F.element_at(F.col("_q_val"), (F.col("fold") + 1))
    split = (
        F.when(dealt < 0, F.lit("test"))
        .when(within < val_quota, F.lit("val"))
        .otherwise(F.lit("train"))
    )
    return (
        ranked.withColumn("fold", fold)
        .withColumn("split", split)
        .drop("_key", "_kb", "_rank", "_q_test", "_q_val")
    )


def shuffle_rows(
    samples: DataFrame,
    group: Sequence[str] = ("dataset",),
    seed: int = 1,
    id_col: str = "sample_id",
    purpose: str = "shuffle",
    out: str = "position",
) -> DataFrame:
    """Seeded random order: ``out`` numbers each group's rows from 0."""
    key = random_key(purpose, seed, id_col)
    keyed = samples.withColumn("_key", key)
    return exact_rank(keyed, list(group), key_bucket(F.col("_key")), [F.col("_key"), F.col(id_col)], out).drop("_key")


def split_counts(
    counts: DataFrame,
    group: Sequence[str] = ("dataset",),
    test_fraction: float = 0.2,
    k: int = 5,
    val_fraction: float = 0.2,
) -> DataFrame:
    """Rows per (group, target, split, fold) of :func:`prepare_splits`, from class counts.

    The counts are fixed by the quota rule, so no sample is ranked.
    """
    plan = split_plan(counts, group, test_fraction, k, val_fraction).join(counts, [*group, "target"])
    rest = F.col("n") - F.col("_q_test")
    per_fold = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda f: F.struct(
            f.alias("fold"),
            F.element_at(F.col("_q_val"), f + 1).alias("val"),
            (F.greatest(F.lit(0), F.floor((rest - f + F.lit(k - 1)) / F.lit(k))) - F.element_at(F.col("_q_val"), f + 1)).alias("train"),
        ),
    )
    parts = F.concat(
        F.array(F.struct(F.lit("test").alias("split"), F.lit(None).cast("int").alias("fold"), F.col("_q_test").cast("long").alias("n"))),
        F.transform(per_fold, lambda s: F.struct(F.lit("val").alias("split"), s["fold"].cast("int").alias("fold"), s["val"].cast("long").alias("n"))),
        F.transform(per_fold, lambda s: F.struct(F.lit("train").alias("split"), s["fold"].cast("int").alias("fold"), s["train"].cast("long").alias("n"))),
    )
    return plan.select(*group, "target", F.explode(parts).alias("_p")).select(
        *group, "target", "_p.split", "_p.fold", "_p.n"
    ).filter(F.col("n") > 0)


def part_label(split: str = "split", fold: str = "fold"):
    """'test', or split and fold as 'train:3' / 'val:3'."""
    return F.when(F.col(fold).isNull(), F.col(split)).otherwise(F.concat_ws(":", F.col(split), F.col(fold).cast("string")))


def shared_file_leaks(assigned: DataFrame, kind: str, key: str, group: Sequence[str] = ("dataset",), min_paths: int = 1) -> DataFrame:
    """Groups of two or more samples that share ``key`` (one file), with the parts they land in.

    ``assigned`` holds one row per sample with ``path``, ``split`` and ``fold``.
    Only groups spanning at least ``min_paths`` distinct paths are reported. A
    group leaks when its samples sit in more than one part (split and fold). The
    set of parts is bounded by 1 + 2 k values, so it is safe to collect per
    group; a key shared by many samples is still aggregated map-side.
    """
    return (
        assigned.filter(F.col(key).isNotNull())
        .groupBy(*group, F.col(key).alias("key"))
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.count_distinct("path").alias("n_paths"),
            F.array_sort(F.collect_set(part_label())).alias("parts"),
        )
        .filter((F.col("n_samples") >= 2) & (F.col("n_paths") >= min_paths))
        .select(
            *group, F.lit(kind).alias("kind"), "key", F.col("n_samples").cast("long"), F.col("n_paths").cast("long"),
            F.size("parts").cast("long").alias("n_parts"), "parts", (F.size("parts") >= 2).alias("leaks"),
        )
    )


def class_balance(counts: DataFrame, group: Sequence[str] = ("dataset",)) -> DataFrame:
    """Share of each class in every part next to its share in the whole group.

    ``counts`` holds (group..., target, split, fold, n) rows with n > 0. Every
    class of the group gets a row in every part, with n = 0 where it is absent;
    ``share_gap`` is the part share minus the group share.
    """
    group = list(group)
    # Test parts have no fold; -1 stands in for it as a join key.
    keyed = counts.withColumn("_fold_key", F.coalesce(F.col("fold"), F.lit(-1)))
    parts = keyed.select(*group, "split", "fold", "_fold_key").distinct()
    classes = keyed.groupBy(*group, "target").agg(F.sum("n").alias("_class_n"))
    whole = Window.partitionBy(*group)
    classes = classes.withColumn("dataset_share", F.col("_class_n") / F.sum("_class_n").over(whole))
    # Both sides hold a few rows per group (parts x classes), however many samples there are.
    cells = keyed.select(*group, "split", "_fold_key", "target", "n")
    grid = parts.join(classes, group).join(cells, [*group, "split", "_fold_key", "target"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    in_part = Window.partitionBy(*group, "split", "_fold_key")
    return grid.select(
        *group, "split", "fold", "target", n.alias("n"),
        (n / F.sum(n).over(in_part)).alias("share"), "dataset_share",
    ).withColumn("share_gap", F.col("share") - F.col("dataset_share"))
