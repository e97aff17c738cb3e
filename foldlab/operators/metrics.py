"""Classifier evaluation over prediction rows, per group, fully distributed.

A prediction row holds the group columns (for example run_tag, fold, epoch,
split), ``sample_id``, ``target``, ``batch_no`` and ``logits``.

Scored rows: target and logits present, no null logit, as many logits as the
longest row of the group (K) and 0 <= target < K. A sample scored twice in a
group counts once: the latest ``scored_at``, then the smallest ``pred_id``.

Ranking metrics (one-vs-rest, per class c, on softmax scores): rows with equal
scores form one tie group with ``pos`` rows of class c and ``neg`` others; ``tp``
and ``fp`` are running sums in descending score order including the group, and
P, N the totals.

    AUC_c = sum(neg * (tp - pos / 2)) / (P * N)      (ties count half)
    AP_c  = sum(pos / P * tp / (tp + fp))

Running sums use score buckets (see ``operators.ranking``): each window covers
one (group, class, score bucket), so a large group is spread over many tasks.
Scores are log-odds, which spread the many near-certain rows of a confident model
over many buckets; probabilities would crowd them next to 0 and 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldlab.functions.logits import argmax, cross_entropy, log_odds, softmax, valid_logits

GROUP = ("run_tag", "fold", "epoch", "split")
SCORE_BUCKETS_PER_UNIT = 256


def score_bucket(score: Column) -> Column:
    """Bucket of a log-odds score; never increases as the score decreases."""
    return F.floor(score * F.lit(SCORE_BUCKETS_PER_UNIT)).cast("long")


def scored_rows(preds: DataFrame, group: Sequence[str] = GROUP, keep: Sequence[str] = ("batch_no",)) -> DataFrame:
    """Valid, de-duplicated prediction rows with ``K``, the group's class count."""
    group = list(group)
    k = (
        preds.filter(F.col("logits").isNotNull())
        .groupBy(*group)
        .agg(F.max(F.size("logits")).alias("K"))
    )
    ok = (
        F.col("target").isNotNull()
        & valid_logits("logits")
        & (F.size("logits") == F.col("K"))
        & (F.col("target") >= 0)
        & (F.col("target") < F.col("K"))
    )
    valid = preds.join(k, group, "inner").filter(ok)
    payload = F.struct("target", "logits", "K", *keep)
    order = F.struct(F.col("scored_at"), -F.col("pred_id"))
    return (
        valid.groupBy(*group, "sample_id")
        .agg(F.max_by(payload, order).alias("_p"))
        .select(*group, "sample_id", "_p.*")
    )


def with_scores(scored: DataFrame) -> DataFrame:
    """Adds ``prediction`` (first largest logit), ``probs`` (softmax) and ``loss``."""
    return (
        scored.withColumn("prediction", argmax("logits"))
        .withColumn("probs", softmax("logits"))
        .withColumn("loss", cross_entropy("logits", "target"))
    )


def mean_loss(scored: DataFrame, group: Sequence[str] = GROUP, batch: str | None = "batch_no") -> DataFrame:
    """``batch_loss`` (mean of batch means), ``row_loss`` (row mean), ``n_batches``."""
    group = list(group)
    rows = scored.groupBy(*group).agg(F.avg("loss").alias("row_loss"))
    if batch is None:
        return rows
    batches = (
        scored.groupBy(*group, batch)
        .agg(F.avg("loss").alias("_bl"))
        .groupBy(*group)
        .agg(F.avg("_bl").alias("batch_loss"), F.count(F.lit(1)).alias("n_batches"))
    )
    return batches.join(rows, group)


def balanced_accuracy(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Mean recall over the classes that occur as targets."""
    group = list(group)
    hit = (F.col("prediction") == F.col("target")).cast("double")
    return (
        scored.groupBy(*group, "target")
        .agg(F.avg(hit).alias("_recall"))
        .groupBy(*group)
        .agg(F.avg("_recall").alias("balanced_accuracy"))
    )


def class_ranking_terms(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Per group and class: P, N, AUC_c and AP_c (null where undefined)."""
    group = list(group)
    parts = [*group, "cls"]
    exploded = scored.select(*group, "target", F.posexplode(log_odds("logits")).alias("cls", "score")).withColumn(
        "_sb", score_bucket(F.col("score"))
    )
    is_pos = (F.col("target") == F.col("cls")).cast("long")
    # Tie groups are combined map-side, then shuffled once by (group, class,
    # bucket); bucket totals, the offset join and the running window reuse it.
    ties = (
        exploded.groupBy(*parts, "_sb", "score")
        .agg(F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg"))
        .repartition(*parts, "_sb")
    )
    before = Window.partitionBy(*parts).orderBy(F.col("_sb").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    buckets = (
        ties.groupBy(*parts, "_sb")
        .agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
        .withColumn("_pos_before", F.coalesce(F.sum("_bp").over(before), F.lit(0)))
        .withColumn("_neg_before", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
        .withColumn("P", F.sum("_bp").over(whole))
        .withColumn("N", F.sum("_bn").over(whole))
        .drop("_bp", "_bn")
    )
    running = Window.partitionBy(*parts, "_sb").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tp = F.col("_pos_before") + F.sum("pos").over(running)
    fp = F.col("_neg_before") + F.sum("neg").over(running)
    steps = (
        ties.join(buckets, [*parts, "_sb"])
        .withColumn("tp", tp)
        .withColumn("fp", fp)
        .withColumn("_auc", F.col("neg") * (F.col("tp") - F.col("pos") / 2.0))
        .withColumn("_ap", F.when(F.col("pos") > 0, F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0))
    )
    sums = steps.groupBy(*parts).agg(
        F.sum("_auc").alias("_auc"), F.sum("_ap").alias("_ap"), F.first("P").alias("P"), F.first("N").alias("N")
    )
    return sums.select(
        *parts,
        "P",
        "N",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N"))).alias("auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("ap"),
    )


def ranking_metrics(terms: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Macro ROC-AUC (null when K <= 2 or a class term is undefined) and macro AP."""
    group = list(group)
    return terms.groupBy(*group).agg(
        F.when((F.count(F.lit(1)) > 2) & (F.count("auc") == F.count(F.lit(1))), F.avg("auc")).alias("roc_auc"),
        F.when(F.count("ap") == F.count(F.lit(1)), F.avg("ap")).alias("average_precision"),
    )


def basic_metrics(scored_with: DataFrame, group: Sequence[str] = GROUP, batch: str | None = "batch_no") -> DataFrame:
    """Loss (batch mean when ``batch`` is given), balanced accuracy and n_rows per group.

    All three come from one aggregate at (group, batch, target) grain, so the
    scored rows are shuffled once for them.
    """
    group = list(group)
    batch_cols = [batch] if batch else []
    cells = scored_with.groupBy(*group, *batch_cols, "target").agg(
        F.sum("loss").alias("_loss"),
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("prediction") == F.col("target")).cast("long")).alias("_hits"),
    )
    if batch:
        loss = (
            cells.groupBy(*group, batch)
            .agg((F.sum("_loss") / F.sum("_n")).alias("_bl"))
            .groupBy(*group)
            .agg(F.avg("_bl").alias("loss"))
        )
    else:
        loss = cells.groupBy(*group).agg((F.sum("_loss") / F.sum("_n")).alias("loss"))
    per_target = cells.groupBy(*group, "target").agg((F.sum("_hits") / F.sum("_n")).alias("_recall"), F.sum("_n").alias("_n"))
    ba = per_target.groupBy(*group).agg(F.avg("_recall").alias("balanced_accuracy"), F.sum("_n").alias("n_rows"))
    return loss.join(ba, group)


def evaluate(scored: DataFrame, group: Sequence[str] = GROUP, batch: str | None = "batch_no") -> DataFrame:
    """Loss, balanced accuracy, ROC-AUC, average precision and n_rows per group."""
    group = list(group)
    s = with_scores(scored)
    return (
        basic_metrics(s, group, batch)
        .join(ranking_metrics(class_ranking_terms(s, group), group), group)
        .select(*group, "loss", "balanced_accuracy", "roc_auc", "average_precision", F.col("n_rows").cast("long"))
    )


def confusion_matrix(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    group = list(group)
    return with_scores(scored).groupBy(*group, "target", "prediction").agg(F.count(F.lit(1)).alias("n"))


def per_class_metrics(scored: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Recall, precision, AUC_c and AP_c of every class 0..K-1 per group."""
    group = list(group)
    s = with_scores(scored)
    terms = class_ranking_terms(s, group)
    by_target = s.groupBy(*group, F.col("target").alias("cls")).agg(
        F.count(F.lit(1)).alias("_pos"), F.sum((F.col("prediction") == F.col("target")).cast("long")).alias("_hits")
    )
    by_pred = s.groupBy(*group, F.col("prediction").alias("cls")).agg(
        F.count(F.lit(1)).alias("_predicted"),
        F.sum((F.col("prediction") == F.col("target")).cast("long")).alias("_right"),
    )
    return (
        terms.join(by_target, [*group, "cls"], "left")
        .join(by_pred, [*group, "cls"], "left")
        .select(
            *group,
            F.col("cls").cast("int").alias("target"),
            F.col("P").cast("long").alias("positives"),
            (F.col("_hits") / F.col("_pos")).alias("recall"),
            (F.col("_right") / F.col("_predicted")).alias("precision"),
            "auc",
            "ap",
        )
    )


def average_over_folds(metrics: DataFrame, by: Sequence[str] = ("run_tag",)) -> DataFrame:
    """Plain mean over folds of each score, nulls skipped (all-null stays null).

    When a fold was scored at several epochs, its latest epoch counts.
    """
    by = list(by)
    scores = ("loss", "balanced_accuracy", "roc_auc", "average_precision")
    latest = (
        metrics.groupBy(*by, "fold")
        .agg(F.max_by(F.struct(*scores), F.col("epoch")).alias("_m"))
        .select(*by, "fold", "_m.*")
    )
    return latest.groupBy(*by).agg(*[F.avg(c).alias(c) for c in scores], F.count(F.lit(1)).alias("n_folds"))


def calibration_bins(scored_with: DataFrame, group: Sequence[str] = GROUP, bins: int = 10) -> DataFrame:
    """Reliability table: per group and confidence bin, count, mean confidence, accuracy.

    Confidence is the largest softmax probability of a row; bin b holds
    confidences in [b / bins, (b + 1) / bins), the last bin including 1. ``ece``
    is the group's expected calibration error, sum over bins of
    n_b / N * |accuracy_b - confidence_b|, repeated on each of its bins. Rows are
    aggregated to at most ``bins`` cells per group before the group total is
    taken, so only the cells are shuffled a second time.
    """
    group = list(group)
    conf = F.array_max("probs")
    cells = (
        scored_with.withColumn("_conf", conf)
        .withColumn("bin", F.least(F.floor(F.col("_conf") * bins), F.lit(bins - 1)).cast("int"))
        .groupBy(*group, "bin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("_conf").alias("confidence"),
            F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"),
        )
    )
    totals = cells.groupBy(*group).agg(F.sum("n").alias("_total"))
    gap = F.col("n") / F.col("_total") * F.abs(F.col("accuracy") - F.col("confidence"))
    ece = cells.join(totals, group).groupBy(*group).agg(F.sum(gap).alias("ece"))
    return cells.join(ece, group).select(*group, "bin", F.col("n").cast("long"), "confidence", "accuracy", "ece")
