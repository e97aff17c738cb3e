"""Image jobs over the decoded-pixel table and the manifests that point at it.

A sample's image: the listing row whose folder + '/' + name equals the manifest
path (latest listed_at, then largest file_id), then that file's decoded row.
Per-image statistics are computed where the pixels are stored and only the small
results are joined to samples, so pixel bytes never cross a shuffle for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldlab.operators import images as I
from foldlab.operators import listing as L
from foldlab.operators import manifest as M
from foldlab.plans.datasets import compute_splits
from foldlab.session import run_folder
from foldlab.sources import manifests as IO
from foldlab.sources.tables import read_table

# Fixed normalisation used by the stand-alone tensor jobs (per channel R, G, B).
FIXED_MEAN = (0.2, 0.2, 0.2)
FIXED_STD = (0.25, 0.25, 0.25)
SIZE = (128, 128)


def _images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scan_images")


def _readable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.readable(_images(spark, tables_dir))


def _pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable images spread over the session's cores, for per-image Python work."""
    return I.spread_scan(_readable(spark, tables_dir))


# ---- single-image jobs -------------------------------------------------------------

def image_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded images counted by shape and mode, corrupt and unreadable apart."""
    status = I.image_status(_images(spark, tables_dir))
    return _images(spark, tables_dir).withColumn("_s", status).groupBy("height", "width", "channels", "mode").agg(
        F.sum((F.col("_s") == "ok").cast("long")).alias("n_ok"),
        F.sum((F.col("_s") == "corrupt").cast("long")).alias("n_corrupt"),
        F.sum((F.col("_s") == "missing").cast("long")).alias("n_unreadable"),
    )


def to_rgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.to_rgb(_pixels(spark, tables_dir))


def resize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.resize(_pixels(spark, tables_dir), SIZE)


def to_tensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.to_tensor(_pixels(spark, tables_dir))


def normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.normalize(I.to_tensor(_pixels(spark, tables_dir)), FIXED_MEAN, FIXED_STD)


def random_vertical_flip(spark: SparkSession, tables_dir: str, seed: int = 1, epoch: int = 0) -> DataFrame:
    return I.random_flip(_pixels(spark, tables_dir), "vertical", 0.5, seed, epoch)


def random_horizontal_flip(spark: SparkSession, tables_dir: str, seed: int = 1, epoch: int = 0) -> DataFrame:
    return I.random_flip(_pixels(spark, tables_dir), "horizontal", 0.5, seed, epoch)


def random_resized_crop(spark: SparkSession, tables_dir: str, seed: int = 1, epoch: int = 0) -> DataFrame:
    return I.random_resized_crop(_pixels(spark, tables_dir), SIZE, seed=seed, epoch=epoch)


def random_affine(spark: SparkSession, tables_dir: str, seed: int = 1, epoch: int = 0) -> DataFrame:
    return I.random_affine(I.to_tensor(_pixels(spark, tables_dir)), seed, epoch)


def gaussian_blur(spark: SparkSession, tables_dir: str, seed: int = 1, epoch: int = 0) -> DataFrame:
    return I.gaussian_blur(I.to_tensor(_pixels(spark, tables_dir)), seed=seed, epoch=epoch)


def random_rotation(spark: SparkSession, tables_dir: str, seed: int = 1, epoch: int = 0) -> DataFrame:
    return I.random_rotation(I.to_tensor(_pixels(spark, tables_dir)), seed=seed, epoch=epoch)


def image_channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and n-1 deviation of each readable image's R, G and B in [0, 1] units."""
    return I.channel_rows(I.channel_stats(_pixels(spark, tables_dir)), ["file_id"])


def preprocess_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resize to 128 x 128, scale to [0, 1] channel first, normalise with fixed stats."""
    imgs = _pixels(spark, tables_dir).withColumn("mean", F.array(*map(F.lit, FIXED_MEAN))).withColumn(
        "std", F.array(*map(F.lit, FIXED_STD))
    )
    return I.preprocess(imgs, SIZE)


# ---- samples and their images ------------------------------------------------------

def sample_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid samples with the file_id of their latest listing (null when unlisted)."""
    samples = M.valid_samples(read_table(spark, tables_dir, "manifest_entries"), read_table(spark, tables_dir, "class_map"))
    listing = L.latest_per_path(L.with_plain_path(read_table(spark, tables_dir, "scan_files").select("file_id", "listed_at", "folder", "file_name")))
    return samples.join(listing, samples["path"] == listing["plain_path"], "left").drop("plain_path")


def join_images_to_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid sample with its image's shape and status; non-ok samples are quarantined."""
    imgs = _images(spark, tables_dir).select("file_id", "height", "width", "channels", I.image_status(_images(spark, tables_dir)).alias("_status"))
    joined = sample_files(spark, tables_dir).join(imgs, "file_id", "left").select(
        "sample_id", "file_id", "height", "width", "channels",
        F.coalesce(F.col("_status"), F.lit("missing")).alias("status"), "dataset", "path",
    )
    out = f"{run_folder(spark, 'join_images_to_manifest')}/samples"
    IO.write_table(joined, out)
    written = spark.read.parquet(out)
    IO.write_table(written.filter(F.col("status") != "ok"), f"{out}_quarantine")
    return written.select("sample_id", "file_id", "height", "width", "channels", "status")


def build_samples(spark: SparkSession, tables_dir: str, transform=None) -> DataFrame:
    """Tensor and target of every valid sample with a readable image, at native size.

    ``transform`` is an optional user function from a (3, height, width) float
    tensor to a tensor, applied to every sample on the executors.
    """
    files = sample_files(spark, tables_dir).filter(F.col("file_id").isNotNull())
    readable = I.keyed_for_python(_readable(spark, tables_dir).select("file_id", "height", "width", "channels", "pixels"))
    with_img = files.join(readable, "file_id", "inner").select(
        F.col("sample_id").alias("file_id"), "target", "height", "width", "channels", "pixels"
    )
    missing = sample_files(spark, tables_dir).join(with_img.select(F.col("file_id").alias("sample_id")), "sample_id", "left_anti")
    IO.write_table(missing.select("dataset", "sample_id", "path", "file_id"), f"{run_folder(spark, 'build_samples')}/quarantine")
    t = I.to_tensor(with_img, keep=[("target", T.IntegerType())], transform=transform)
    return t.select(F.col("file_id").alias("sample_id"), "target", "channels", "height", "width", "values")


def sample_image_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid samples with per-channel means and deviations of their readable image."""
    stats = I.channel_stats(_pixels(spark, tables_dir))
    return sample_files(spark, tables_dir).join(stats, "file_id", "inner")


def _mean_stats(df: DataFrame, by: list[str]) -> DataFrame:
    rows = I.channel_rows(df, [*by, "sample_id"])
    return rows.groupBy(*by, "channel").agg(
        F.avg("mean").alias("mean"), F.avg("std").alias("std"), F.count(F.lit(1)).alias("n_images")
    )


def dataset_channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and channel: mean of image means and mean of image deviations."""
    return _mean_stats(sample_image_stats(spark, tables_dir), ["dataset"])


def fold_train_stats(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    splits = compute_splits(spark, tables_dir, seed).filter(F.col("split") == "train").select("dataset", "sample_id", "fold")
    return _mean_stats(sample_image_stats(spark, tables_dir).join(splits, ["dataset", "sample_id"]), ["dataset", "fold"])


def fold_channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel statistics of each fold's training images, used to normalise that fold."""
    return fold_train_stats(spark, tables_dir).select("dataset", "fold", "channel", "mean", "std", "n_images")


def fold_stats_arrays(stats: DataFrame) -> DataFrame:
    """One row per dataset and fold with R, G, B means and deviations as arrays."""
    return stats.groupBy("dataset", "fold").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("channel", "mean", "std"))), lambda s: s["mean"]).alias("mean"),
        F.transform(F.array_sort(F.collect_list(F.struct("channel", "mean", "std"))), lambda s: s["std"]).alias("std"),
    )


def fold_members(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Rows of each fold: its own train and val samples, and every test sample."""
    splits = compute_splits(spark, tables_dir, seed)
    own = splits.filter(F.col("split") != "test").select("dataset", "fold", "sample_id", "split")
    test = splits.filter(F.col("split") == "test").select(
        "dataset", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"), "sample_id", "split"
    )
    return own.unionByName(test)


def attach_fold_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fold's samples, and each test sample once per fold, with that fold's train stats."""
    ok = (
        sample_files(spark, tables_dir)
        .join(_readable(spark, tables_dir).select("file_id"), "file_id", "left_semi")
        .select("dataset", "sample_id")
    )
    members = fold_members(spark, tables_dir).join(ok, ["dataset", "sample_id"], "left_semi")
    stats = fold_stats_arrays(fold_train_stats(spark, tables_dir))
    return members.join(stats, ["dataset", "fold"], "inner").select("dataset", F.col("fold").cast("int"), "sample_id", "split", "mean", "std")


def augment_images(spark: SparkSession, tables_dir: str, epochs: Sequence[int] = (0, 1), seed: int = 1) -> DataFrame:
    """Training chain of every fold's train samples in every dataset, drawn afresh for each epoch."""
    files = sample_files(spark, tables_dir).select("dataset", "sample_id", "file_id")
    readable = I.keyed_for_python(_readable(spark, tables_dir).select("file_id", "height", "width", "channels", "pixels"))
    stats = fold_stats_arrays(fold_train_stats(spark, tables_dir, seed))
    train = compute_splits(spark, tables_dir, seed).filter(F.col("split") == "train").select("dataset", "sample_id", "fold")
    members = train.join(files, ["dataset", "sample_id"]).join(stats, ["dataset", "fold"])
    rows = members.join(readable, "file_id").select(
        F.col("sample_id").alias("file_id"), F.explode(F.array(*map(F.lit, epochs))).alias("epoch"),
        "dataset", "fold", "mean", "std", "height", "width", "channels", "pixels",
    )
    out = I.augment(rows, SIZE, seed, keep=[("dataset", T.StringType()), ("fold", T.IntegerType())])
    return out.select("dataset", "fold", F.col("file_id").alias("sample_id"), "epoch", "channels", "height", "width", "values")
