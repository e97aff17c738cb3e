"""Manifest operators: clean rows, label them, profile them.

A manifest row is (sample_id, dataset, file_index, path, category, written_at).
Writers may store a row twice; copies are identical, so one per sample_id is kept.
A valid sample has a path and a category equal to a class name, exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldlab.functions.labels import loose_category


def distinct_entries(manifest: DataFrame) -> DataFrame:
    """One row per sample_id (stored copies are identical)."""
    return manifest.dropDuplicates(["sample_id"])


def class_lookup(class_map: DataFrame) -> DataFrame:
    return class_map.select("category", "target")


def encode_labels(entries: DataFrame, class_map: DataFrame) -> DataFrame:
    """Rows whose category is exactly a class name, with its target."""
    return entries.join(class_lookup(class_map), "category", "inner")


def quarantine_labels(entries: DataFrame, class_map: DataFrame) -> DataFrame:
    """Rows whose category is null or not a class name, with the offending value."""
    return entries.join(class_lookup(class_map), "category", "left_anti")


def valid_samples(
    manifest: DataFrame, class_map: DataFrame, columns: tuple[str, ...] = ("dataset", "sample_id", "path", "category")
) -> DataFrame:
    """Distinct samples with a path and an exact class name; adds ``target``.

    Copies are identical, so a plain distinct over the needed columns (a hash
    aggregate, combined map-side) removes them.
    """
    entries = manifest.filter(F.col("path").isNotNull()).select(*columns).distinct()
    return encode_labels(entries, class_map)


def split_features_label(entries: DataFrame, label: str = "category", key: str = "sample_id"):
    """(features, labels): every column but the label, and (key, label)."""
    return entries.drop(label), entries.select(key, label)


def count_rows(manifest: DataFrame, by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """Stored rows, distinct samples and distinct labelled samples per group."""
    labelled = F.when(F.col("category").isNotNull() & F.col("path").isNotNull(), F.col("sample_id"))
    return manifest.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("sample_id").alias("n_samples"),
        F.count_distinct(labelled).alias("n_labelled"),
    )


def distinct_classes(manifest: DataFrame, by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """Category values in order of first appearance (smallest sample_id)."""
    firsts = (
        manifest.filter(F.col("category").isNotNull())
        .groupBy(*by, "category")
        .agg(F.min("sample_id").alias("first_sample_id"))
    )
    w = Window.partitionBy(*by).orderBy("first_sample_id", "category")
    return firsts.withColumn("position", F.row_number().over(w))


def class_counts(entries: DataFrame, by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """Samples per non-null category, ranked largest first, ties by category bytes."""
    counts = (
        entries.filter(F.col("category").isNotNull())
        .groupBy(*by, "category")
        .agg(F.count_distinct("sample_id").alias("n"))
    )
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("category").cast("binary"))
    return counts.withColumn("rank", F.row_number().over(w))


def preview(entries: DataFrame, n: int = 5, by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """The n rows with the smallest sample_id per group, ranked from 1.

    A top-n per group: each task keeps at most n rows per group while sorting.
    """
    w = Window.partitionBy(*by).orderBy("sample_id")
    return entries.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def category_audit(entries: DataFrame, class_map: DataFrame, by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """Category values that are not exact class names, with a loose match."""
    lookup = class_lookup(class_map)
    odd = entries.join(lookup, "category", "left_anti")
    counts = odd.groupBy(*by, "category").agg(F.count_distinct("sample_id").alias("n"))
    loose = class_map.select(F.lower("category").alias("_loose"), F.col("category").alias("loose_match"))
    return counts.join(loose, loose_category("category") == F.col("_loose"), "left").drop("_loose")
