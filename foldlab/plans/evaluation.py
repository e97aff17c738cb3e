"""Evaluation jobs over prediction rows, training logs, checkpoints and run settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldlab.functions import logits as LG
from foldlab.operators import calibration as C
from foldlab.operators import history as H
from foldlab.operators import intervals as N
from foldlab.operators import manifest as M
from foldlab.operators import metrics as E
from foldlab.session import run_folder
from foldlab.sources import manifests as IO
from foldlab.sources.tables import read_table

G = list(E.GROUP)


def _preds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fold_predictions")


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.scored_rows(_preds(spark, tables_dir))


# ---- row functions --------------------------------------------------------------

def softmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities of every prediction row."""
    return _preds(spark, tables_dir).select("pred_id", LG.softmax("logits").alias("probs"))


def argmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the first largest logit of every prediction row."""
    return _preds(spark, tables_dir).select("pred_id", LG.argmax("logits").alias("prediction"))


def cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted cross-entropy of every prediction row against its target."""
    return _preds(spark, tables_dir).select("pred_id", LG.cross_entropy("logits", "target").alias("loss"))


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest label of each scored sample on its prediction rows."""
    samples = M.valid_samples(
        read_table(spark, tables_dir, "manifest_entries"), read_table(spark, tables_dir, "class_map"), ("sample_id", "path", "category")
    ).select("sample_id", "category", F.col("target").alias("manifest_target"))
    preds = _preds(spark, tables_dir).select("pred_id", "sample_id", "target")
    return preds.join(samples, "sample_id", "inner").select(
        "pred_id", "sample_id", "category", "manifest_target", "target",
        (F.col("target") == F.col("manifest_target")).alias("agrees"),
    )


def prediction_restart_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prediction per run, fold, epoch, split and sample; writes the cleaned table."""
    keys = [*G, "sample_id"]
    preds = _preds(spark, tables_dir)
    cols = [c for c in preds.columns if c not in keys]
    kept = (
        preds.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.struct(F.col("scored_at"), -F.col("pred_id"))).alias("_p"), F.count(F.lit(1)).alias("n_copies"))
        .select(*keys, "_p.*", "n_copies")
    )
    out = f"{run_folder(spark, 'prediction_restart_dedupe')}/predictions"
    IO.write_table(kept, out, ("run_tag",))
    return spark.read.schema(kept.schema).parquet(out).select(*keys, "pred_id", "scored_at", "n_copies")


# ---- metrics --------------------------------------------------------------------

def mean_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-entropy per group, as mean of batch means and as row mean."""
    s = E.with_scores(_scored(spark, tables_dir))
    return E.mean_loss(s).select(*G, "batch_loss", "row_loss", "n_batches")


def balanced_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.balanced_accuracy(E.with_scores(_scored(spark, tables_dir)))


def roc_auc_ovr(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = E.class_ranking_terms(E.with_scores(_scored(spark, tables_dir)))
    return E.ranking_metrics(terms).select(*G, "roc_auc")


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = E.class_ranking_terms(E.with_scores(_scored(spark, tables_dir)))
    return E.ranking_metrics(terms).select(*G, "average_precision")


def evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four scores and n_rows of every run, fold, epoch and split."""
    return E.evaluate(_scored(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_matrix(_scored(spark, tables_dir)).select(*G, "target", "prediction", "n")


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.per_class_metrics(_scored(spark, tables_dir))


def test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = E.scored_rows(_preds(spark, tables_dir).filter(F.col("split") == "test"))
    return E.evaluate(scored)


def average_fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the plain mean over folds of each test score."""
    return E.average_over_folds(test_metrics(spark, tables_dir)).select(
        "run_tag", "loss", "balanced_accuracy", "roc_auc", "average_precision", "n_folds"
    )


def metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each averaged test score with a two-decimal label, the bar chart's data."""
    avg = average_fold_metrics(spark, tables_dir)
    names = ["balanced_accuracy", "roc_auc", "average_precision"]
    items = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("metric"), F.col(n).alias("value")) for i, n in enumerate(names)])
    long = avg.select("run_tag", F.explode(items).alias("_m")).select("run_tag", "_m.*")
    label = F.when(F.col("value").isNotNull(), F.format_string("%.2f", F.round(F.col("value"), 2)))
    return long.select("run_tag", F.col("position").cast("int"), "metric", "value", label.alias("label"))


def calibration_by_bin(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Reliability table of every run, fold, epoch and split, with its calibration error."""
    return E.calibration_bins(E.with_scores(_scored(spark, tables_dir)), bins=bins)


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs ranked by fold-averaged test balanced accuracy within each class count."""
    avg = average_fold_metrics(spark, tables_dir)
    configs = read_table(spark, tables_dir, "run_configs").select("run_tag", "model", "num_classes", "epochs")
    w = Window.partitionBy("num_classes").orderBy(F.col("balanced_accuracy").desc_nulls_last(), F.col("run_tag"))
    return (
        avg.join(configs, "run_tag", "inner")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("run_tag", "model", "num_classes", "epochs", "balanced_accuracy", "roc_auc", "average_precision", "rank")
    )


# ---- training logs and checkpoints ----------------------------------------------

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_history")


def history_restart_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last log line of every run, fold and epoch."""
    return H.latest_log(_history(spark, tables_dir))


def learning_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.learning_curves(_history(spark, tables_dir))


def select_best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.select_best_epoch(_history(spark, tables_dir)).select("run_tag", "fold", "epoch", "balanced_accuracy", "val_loss")


def select_last_positive_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.select_last_positive_epoch(_history(spark, tables_dir)).select("run_tag", "fold", "epoch", "balanced_accuracy")


def best_checkpoint_per_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.best_checkpoint_per_fold(_history(spark, tables_dir), read_table(spark, tables_dir, "model_checkpoints"))


def checkpoint_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which logged epochs have a stored model, and which stored models have no log line."""
    return H.checkpoint_coverage(_history(spark, tables_dir), read_table(spark, tables_dir, "model_checkpoints"))


RUN_GROUP = ["run_tag", "fold", "epoch"]


def score_intervals(spark: SparkSession, tables_dir: str, resamples: int = 1000, seed: int = 1) -> DataFrame:
    """Every test score with its 95% interval, by redrawing the rows of each class."""
    preds = read_table(spark, tables_dir, "fold_predictions").where(F.col("split") == "test")
    scored = E.scored_rows(preds).drop("split")
    values = E.evaluate(scored, RUN_GROUP).select(*RUN_GROUP, F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in N.METRICS
    ])).alias("_m")).select(*RUN_GROUP, "_m.*")
    bound = lambda shift: F.when(F.col("value").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("value") + F.col(shift))))
    return values.join(N.score_shifts(scored, RUN_GROUP, resamples, seed), [*RUN_GROUP, "metric"]).select(
        *RUN_GROUP, "metric", "value", bound("below").alias("low"), bound("above").alias("high"),
    )


def calibrate_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, fold and epoch: the temperature that suits the val rows best, and what it gains on test rows.

    The calibrated class probabilities of every scored test row are written.
    """
    out = run_folder(spark, "calibrate_probabilities")
    IO.write_table(E.scored_rows(read_table(spark, tables_dir, "fold_predictions")), f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    val, test = (scored.where(F.col("split") == split).drop("split") for split in ("val", "test"))
    IO.write_table(C.best_temperatures(val, RUN_GROUP, f"{out}/search"), f"{out}/temperatures")
    found = spark.read.parquet(f"{out}/temperatures")
    losses = C.losses(test.join(found, RUN_GROUP), RUN_GROUP, ["temperature"])
    divided = F.transform("logits", lambda z: z / F.col("temperature"))
    IO.write_table(test.join(found, RUN_GROUP).select(*RUN_GROUP, "sample_id", LG.softmax(divided).alias("probs")), f"{out}/test_probabilities")
    val_losses = C.losses(val.join(found, RUN_GROUP), RUN_GROUP, ["temperature"])
    named = lambda rows, split: rows.withColumnsRenamed({"loss": f"{split}_loss", "calibrated": f"{split}_calibrated"})
    return named(val_losses, "val").join(named(losses, "test").drop("temperature"), RUN_GROUP).select(
        *RUN_GROUP, "temperature", "val_loss", "val_calibrated", "test_loss", "test_calibrated",
    )
