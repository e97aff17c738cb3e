"""Folder-listing operators: which listed files are labelled, and by which class.

A listed file's path is its folder, '/', and its name, exactly as on disk (the
listing's own ``path`` column may be percent-encoded). A file is labelled when
the last part of its folder is a class name, exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldlab.functions.paths import build_path, extract_file_index, has_suffix, is_image_name, last_segment
from foldlab.operators.ranking import global_row_number


def with_plain_path(listing: DataFrame, out: str = "plain_path") -> DataFrame:
    return listing.withColumn(out, build_path("folder", "file_name"))


def labelled_files(listing: DataFrame, class_map: DataFrame) -> DataFrame:
    """Listing rows in a class folder, with ``category``, ``target`` and ``plain_path``."""
    lookup = class_map.select("category", "target")
    return with_plain_path(listing).withColumn("category", last_segment("folder")).join(lookup, "category", "inner")


def latest_per_path(listing: DataFrame, path: str = "plain_path", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per path: the latest ``listed_at``, then the largest ``file_id``.

    A grouped ``max_by`` (combined map-side), not a window over each path.
    """
    cols = ("file_id", *keep)
    best = F.max_by(F.struct(*cols), F.struct("listed_at", "file_id")).alias("_best")
    return listing.groupBy(path).agg(best).select(path, *[F.col(f"_best.{c}").alias(c) for c in cols])


def scan_labelled_files(listing: DataFrame, class_map: DataFrame) -> DataFrame:
    """One row per distinct labelled path, any file type."""
    labelled = labelled_files(listing, class_map)
    latest = latest_per_path(labelled, keep=("file_name", "category", "target"))
    return latest.select("file_id", F.col("plain_path").alias("path"), "file_name", "category", "target")


def filter_by_suffix(listing: DataFrame, suffix: str = ".jpg") -> DataFrame:
    return listing.filter(has_suffix("file_name", suffix))


def build_manifest(listing: DataFrame, class_map: DataFrame, suffix: str = ".jpg") -> DataFrame:
    """Manifest of labelled image files: sample_id, file_index, path, category.

    sample_id numbers distinct paths densely from 0 by target, then path bytes.
    """
    files = (
        labelled_files(filter_by_suffix(listing, suffix), class_map)
        .select(F.col("plain_path").alias("path"), "file_name", "category", "target")
        .dropDuplicates(["path"])
        .withColumn("file_index", extract_file_index("file_name", suffix))
    )
    numbered = global_row_number(files, ["target", "path"], out="sample_id")
    return numbered.select("sample_id", "file_index", "path", "category")


def with_row_id(listing: DataFrame, order: tuple[str, ...] = ("listed_at", "file_id")) -> DataFrame:
    return global_row_number(listing, list(order), out="row_id")


def unlabelled_folder_report(listing: DataFrame, class_map: DataFrame) -> DataFrame:
    """Folders whose last part is not a class name, with file and image counts."""
    lookup = class_map.select("category")
    odd = with_plain_path(listing).withColumn("_last", last_segment("folder")).join(
        lookup, F.col("_last") == F.col("category"), "left_anti"
    )
    return odd.groupBy("folder").agg(
        F.count_distinct("plain_path").alias("n_files"),
        F.count_distinct(F.when(is_image_name("file_name"), F.col("plain_path"))).alias("n_images"),
    )


def repeated_listings(listing: DataFrame) -> DataFrame:
    """Paths listed at least twice, with their span and distinct content hashes."""
    return (
        with_plain_path(listing, "path_plain")
        .groupBy(F.col("path_plain").alias("path"))
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.min("listed_at").alias("first_listed_at"),
            F.max("listed_at").alias("last_listed_at"),
            F.count_distinct("content_hash").alias("n_hashes"),
        )
        .filter(F.col("n_listings") >= 2)
    )
