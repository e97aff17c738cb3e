"""Model jobs: checkpoint index, batch scoring, per-fold fitting, and evaluation of
fold models on the shared test set. See ``plans.training`` for training by epochs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldlab.functions import logits as LG
from foldlab.operators import history as H
from foldlab.operators import images as I
from foldlab.operators import linear as LN
from foldlab.operators import metrics as E
from foldlab.operators.ranking import exact_rank, id_bucket
from foldlab.plans.datasets import compute_splits
from foldlab.plans.images import sample_files
from foldlab.session import run_folder
from foldlab.sources import manifests as IO
from foldlab.sources import models as MS
from foldlab.sources.tables import read_table

SHARED_RUN = "r18-aug5-b32-lr1e-4-main"
MAIN_DATASET = "mri_main"
MODEL_INPUT = (16, 16)


# ---- checkpoints and scoring -------------------------------------------------------

def checkpoint_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each run, fold and epoch's kept model; return the index that restores them."""
    ckpts = H.kept_checkpoints(read_table(spark, tables_dir, "model_checkpoints"))
    root = f"{run_folder(spark, 'checkpoint_index')}/models"
    index = MS.save_models(ckpts, root)
    restored = MS.load_models(spark, index)
    return index.join(restored.select(*MS.MODEL_KEYS, F.size("weights").alias("_restored")), MS.MODEL_KEYS).select(
        "run_tag", "fold", "epoch", "ckpt_id", "path", "saved_at", "num_classes", F.col("_restored").cast("int").alias("n_weights")
    )


def kept_fold_models(spark: SparkSession, tables_dir: str, run_tag: str) -> DataFrame:
    """Per fold of ``run_tag``: the checkpoint with the latest saved_at, then largest ckpt_id."""
    ckpts = read_table(spark, tables_dir, "model_checkpoints").filter(F.col("run_tag") == run_tag)
    return H.kept_checkpoints(ckpts, keys=("run_tag", "fold"))


def score_images(spark: SparkSession, tables_dir: str, run_tag: str = SHARED_RUN, fold: int = 0) -> DataFrame:
    """Class logits of every readable image of the model's input size under one saved model.

    Images not scored, because of damage or size, are listed in a side table.
    """
    out = run_folder(spark, "score_images")
    images = read_table(spark, tables_dir, "scan_images")
    models = kept_fold_models(spark, tables_dir, run_tag).filter(F.col("fold") == fold)
    scored = LN.score_in_groups(I.spread_scan(I.readable(images)), models, ["file_id"], ["fold"], f"{out}/scores")
    shapes = images.select("file_id", "height", "width", "channels", I.image_status(images).alias("_status"))
    IO.write_table(shapes.join(scored.select("file_id"), "file_id", "left_anti"), f"{out}/not_scored")
    return scored.select(
        "file_id", "logits", LG.softmax("logits").alias("probs"), LG.argmax("logits").alias("prediction")
    )


def sample_splits(spark: SparkSession, tables_dir: str, dataset: str = MAIN_DATASET, seed: int = 1) -> DataFrame:
    """Every sample of ``dataset`` with its split, fold and image file; no pixels."""
    splits = compute_splits(spark, tables_dir, seed).filter(F.col("dataset") == dataset).drop("dataset")
    files = sample_files(spark, tables_dir).filter(F.col("dataset") == dataset).select("sample_id", "file_id")
    return splits.select("sample_id", "target", "split", "fold").join(files, "sample_id")


def with_batches(rows: DataFrame, group: list[str], size: int = 32) -> DataFrame:
    """batch_no from sample_id order within ``group`` (exact ranks, bucketed by id)."""
    ranked = exact_rank(rows, group, id_bucket("sample_id"), [F.col("sample_id")], "_pos")
    return ranked.withColumn("batch_no", F.expr(f"_pos div {size}").cast("int")).drop("_pos")


def evaluate_fold_models(spark: SparkSession, tables_dir: str, run_tag: str = SHARED_RUN) -> DataFrame:
    """Each fold's kept model of ``run_tag`` scored alone on the shared test set."""
    out = run_folder(spark, "evaluate_fold_models")
    kept = kept_fold_models(spark, tables_dir, run_tag)
    images = I.spread_scan(I.readable(read_table(spark, tables_dir, "scan_images")))
    # Images are scored where they are read; only their logits are joined to the samples.
    scored = LN.score_in_groups(images, kept, ["file_id"], ["fold", "epoch"], f"{out}/logits")
    test = sample_splits(spark, tables_dir).filter(F.col("split") == "test").select("sample_id", "target", "file_id")
    classes = kept.select("fold", "num_classes")
    target = F.when(F.col("num_classes") == 2, (F.col("target") >= 1).cast("int")).otherwise(F.col("target"))
    IO.write_table(scored.join(test, "file_id").join(classes, "fold").withColumn("target", target), f"{out}/scores")
    preds = with_batches(spark.read.parquet(f"{out}/scores"), ["fold"])
    return E.evaluate(preds, ["fold", "epoch"])


# ---- fitting ----------------------------------------------------------

def model_images(spark: SparkSession, tables_dir: str, dataset: str = MAIN_DATASET, size=MODEL_INPUT, seed: int = 1) -> DataFrame:
    """Train and val rows of every fold with their image's bytes: RGB, resized, HWC."""
    images = I.spread_scan(I.readable(read_table(spark, tables_dir, "scan_images")))
    # Images shrink where they are read; only the small ones are joined to the samples.
    samples = sample_splits(spark, tables_dir, dataset, seed).filter(F.col("split") != "test")
    return samples.join(I.resize(images, size).select("file_id", "pixels"), "file_id").drop("file_id")


def model_features(spark: SparkSession, tables_dir: str, dataset: str = MAIN_DATASET, size=MODEL_INPUT, seed: int = 1) -> DataFrame:
    """Train and val rows of every fold with a flat model input: RGB, resized, / 255, CHW."""
    images = I.spread_scan(I.readable(read_table(spark, tables_dir, "scan_images")))
    # Images shrink where they are read; only the small inputs are joined to the samples.
    tensors = I.to_tensor(I.resize(images, size).withColumn("channels", F.lit(3)))
    samples = sample_splits(spark, tables_dir, dataset, seed).filter(F.col("split") != "test")
    return samples.join(tensors.select("file_id", F.col("values").alias("x")), "file_id").drop("file_id")


def fit_classifier(spark: SparkSession, tables_dir: str, reg: float = 1e-3, k: int = 5) -> DataFrame:
    """A fresh multinomial logistic regression per fold, scored on that fold's val rows.

    MLlib minimises mean cross-entropy + regParam / 2 * |w|^2, so regParam = 2 * reg;
    features are not standardised, so the penalty applies to the raw weights.
    """
    out = run_folder(spark, "fit_classifier")
    IO.write_table(model_features(spark, tables_dir), f"{out}/features")
    # The label's metadata names all classes, so a fold that lacks one still gets its logit.
    classes = [str(r.target) for r in read_table(spark, tables_dir, "class_map").select("target").distinct().orderBy("target").collect()]
    label = F.col("target").alias("target", metadata={"ml_attr": {"type": "nominal", "name": "target", "vals": classes}})
    feats = spark.read.parquet(f"{out}/features").select("sample_id", label, "split", "fold", "x", array_to_vector("x").alias("features"))

    def fit(fold: int):
        train = LN.sized_for_iterations(feats.filter((F.col("fold") == fold) & (F.col("split") == "train")), "x")
        lr = LogisticRegression(
            family="multinomial", regParam=2 * reg, elasticNetParam=0.0, standardization=False,
            maxIter=100, tol=1e-6, labelCol="target", featuresCol="features",
        )
        return lr.fit(train)

    # The folds are independent distributed fits; running them side by side
    # keeps the cluster busy while each one waits on its per-iteration jobs.
    with ThreadPoolExecutor(max_workers=k) as pool:
        fitted = list(pool.map(fit, range(k)))
    for fold, model in enumerate(fitted):
        val = feats.filter((F.col("fold") == fold) & (F.col("split") == "val"))
        model.transform(val).select("fold", "sample_id", "target", vector_to_array("rawPrediction").alias("logits")).write.mode(
            "append"
        ).parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    return scored.select(F.col("fold").cast("int"), "sample_id", "target", "logits", LG.argmax("logits").alias("prediction"))
