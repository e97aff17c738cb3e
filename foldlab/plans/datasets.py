"""Dataset jobs over a folder of tables: listings, manifests and splits.

Each job takes (spark, tables_dir) and returns a DataFrame. Jobs that must
persist results write them into a fresh run folder under spark.checkpoint.dir
and return the table read back, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldlab.functions import paths as P
from foldlab.operators import listing as L
from foldlab.operators import manifest as M
from foldlab.operators import splits as S
from foldlab.operators.ranking import exact_rank, id_bucket
from foldlab.functions.random import key_bucket, random_key
from foldlab.session import run_folder
from foldlab.sources import manifests as IO
from foldlab.sources.tables import read_table

SPLIT_COLUMNS = ["dataset", "sample_id", "target", "split", "fold"]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---- listings -------------------------------------------------------------------

def scan_labelled_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row per file found directly in a class folder, any type."""
    return L.scan_labelled_files(_t(spark, tables_dir, "scan_files"), _t(spark, tables_dir, "class_map"))


def filter_by_suffix(spark: SparkSession, tables_dir: str, suffix: str = ".jpg") -> DataFrame:
    """Listed files whose name ends with ``suffix``, case-sensitive."""
    return L.filter_by_suffix(_t(spark, tables_dir, "scan_files"), suffix).select("file_id", "file_name")


def extract_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric index in each listed file name, or null."""
    return _t(spark, tables_dir, "scan_files").select("file_id", P.extract_file_index("file_name").alias("file_index"))


def build_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder + '/' + name, and whether it equals the listing's own path text."""
    built = P.build_path("folder", "file_name")
    return _t(spark, tables_dir, "scan_files").select(
        "file_id", built.alias("built_path"), F.coalesce(built == F.col("path"), F.lit(False)).alias("matches_listing")
    )


def with_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense row id in order of listed_at, then file_id."""
    return L.with_row_id(_t(spark, tables_dir, "scan_files").select("file_id", "listed_at")).select("file_id", "row_id")


def unlabelled_folder_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders whose files get no label, with file and image counts."""
    return L.unlabelled_folder_report(_t(spark, tables_dir, "scan_files"), _t(spark, tables_dir, "class_map"))


def repeated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths listed more than once, with their span and content changes."""
    return L.repeated_listings(_t(spark, tables_dir, "scan_files"))


def build_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List class folders, keep .jpg files, label and number them, write the manifest.

    Writes the manifest as headed CSV and a per-class row report into a run folder,
    and returns the manifest read back from the CSV.
    """
    manifest = L.build_manifest(_t(spark, tables_dir, "scan_files"), _t(spark, tables_dir, "class_map"))
    out = run_folder(spark, "build_manifest")
    IO.write_manifest(manifest, f"{out}/manifest")
    written = IO.read_manifest(spark, f"{out}/manifest", schema=IO.BUILT_MANIFEST)
    IO.write_table(written.groupBy("category").agg(F.count(F.lit(1)).alias("n")), f"{out}/rows_per_class")
    return written


# ---- manifests ------------------------------------------------------------------

def manifest_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all manifest rows as headed CSV and read them back with the declared schema."""
    entries = _t(spark, tables_dir, "manifest_entries")
    out = f"{run_folder(spark, 'manifest_csv_round_trip')}/manifest"
    IO.write_manifest(entries, out)
    return IO.read_manifest(spark, out)


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category name to class index; unknown or null names go to a quarantine table."""
    entries = M.distinct_entries(_t(spark, tables_dir, "manifest_entries"))
    class_map = _t(spark, tables_dir, "class_map")
    out = run_folder(spark, "encode_labels")
    IO.write_table(M.quarantine_labels(entries, class_map).select("sample_id", "dataset", "category"), f"{out}/quarantine")
    return M.encode_labels(entries, class_map).select("sample_id", "category", "target")


def split_features_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features side of the manifest (every column but category); labels side is written."""
    entries = M.distinct_entries(_t(spark, tables_dir, "manifest_entries"))
    features, labels = M.split_features_label(entries)
    IO.write_table(labels, f"{run_folder(spark, 'split_features_label')}/labels")
    return features.select("sample_id", "dataset", "file_index", "path", "written_at")


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First n rows of each manifest by sample_id."""
    entries = M.distinct_entries(_t(spark, tables_dir, "manifest_entries"))
    return M.preview(entries, n).select(
        "dataset", F.col("rank").cast("int"), "sample_id", "file_index", "path", "category", "written_at"
    )


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows, distinct samples and labelled samples of each manifest."""
    return M.count_rows(_t(spark, tables_dir, "manifest_entries"))


def distinct_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values of each manifest in order of first appearance."""
    return M.distinct_classes(_t(spark, tables_dir, "manifest_entries")).select(
        "dataset", "category", "first_sample_id", F.col("position").cast("int")
    )


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples per category value in each manifest, largest first."""
    entries = M.distinct_entries(_t(spark, tables_dir, "manifest_entries"))
    return M.class_counts(entries).select("dataset", "category", "n", F.col("rank").cast("int"))


def category_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values that are not exact class names, with their loose match."""
    entries = M.distinct_entries(_t(spark, tables_dir, "manifest_entries"))
    return M.category_audit(entries, _t(spark, tables_dir, "class_map")).select("dataset", "category", "n", "loose_match")


# ---- splits ---------------------------------------------------------------------

def valid_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.valid_samples(_t(spark, tables_dir, "manifest_entries"), _t(spark, tables_dir, "class_map")).select(
        "dataset", "sample_id", "target", "category", "path"
    )


def split_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid samples with only the columns the split operators use."""
    return M.valid_samples(
        _t(spark, tables_dir, "manifest_entries"), _t(spark, tables_dir, "class_map"), ("dataset", "sample_id", "category")
    ).select("dataset", "sample_id", "target")


def stratified_split(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """Exact-size stratified holdout per dataset."""
    samples = split_samples(spark, tables_dir)
    return S.stratified_split(samples, fraction=fraction, seed=seed).select("dataset", "sample_id", "target", "held")


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Seeded random order of each dataset's samples."""
    samples = split_samples(spark, tables_dir).select("dataset", "sample_id")
    return S.shuffle_rows(samples, seed=seed).select("dataset", "sample_id", "position")


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Each class dealt round-robin in random order into k folds."""
    samples = split_samples(spark, tables_dir)
    return S.stratified_folds(samples, k=k, seed=seed).select("dataset", "sample_id", "target", "fold")


def split_within_folds(spark: SparkSession, tables_dir: str, k: int = 5, fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """Stratified train/val split inside each stratified fold."""
    samples = split_samples(spark, tables_dir)
    folded = S.stratified_folds(samples, k=k, seed=seed)
    return S.split_within_folds(folded, fraction=fraction, seed=seed).select("dataset", "sample_id", "fold", "target", "split")


def compute_splits(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """The split job's rows without writing them."""
    samples = split_samples(spark, tables_dir)
    return S.prepare_splits(samples, seed=seed).select(*SPLIT_COLUMNS)


def prepare_splits(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Test holdout, five folds, validation inside each fold; written per fold and split.

    The split table is written partitioned by dataset, split and fold, the test
    manifest on its own, and the table is returned as read back.
    """
    out = run_folder(spark, "prepare_splits")
    IO.write_splits(compute_splits(spark, tables_dir, seed), f"{out}/splits")
    splits = IO.read_splits(spark, f"{out}/splits")
    IO.write_table(splits.filter(F.col("split") == "test"), f"{out}/test_manifest")
    return splits.select(*SPLIT_COLUMNS)


def split_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class in every dataset, split and fold after the split job.

    The counts do not depend on the seed, so they come from class counts and the
    quota rule alone: one aggregation over the samples, no ranking.
    """
    samples = split_samples(spark, tables_dir)
    counts = samples.groupBy("dataset", "target").agg(F.count(F.lit(1)).alias("n"))
    names = _t(spark, tables_dir, "class_map").select("target", "category")
    return S.split_counts(counts).join(names, "target").select("dataset", "split", "fold", "category", "n")


def assign_batches(spark: SparkSession, tables_dir: str, size: int = 32, epochs: int = 3, seed: int = 1, k: int = 5) -> DataFrame:
    """Batches of ``size`` per dataset, fold, split and epoch.

    Train rows get a fresh seeded order every epoch; val rows, and test rows once
    per fold, keep sample_id order. The short last batch stays. Every copy is
    ranked in one pass: the order key is the epoch's random key for train rows
    and empty (so sample_id decides) for the others.
    """
    splits = compute_splits(spark, tables_dir, seed)
    epoch_list = F.sequence(F.lit(0), F.lit(epochs - 1))
    fold_list = F.sequence(F.lit(0), F.lit(k - 1))
    copies = F.when(
        F.col("split") == "test",
        F.flatten(F.transform(fold_list, lambda f: F.transform(epoch_list, lambda e: F.struct(f.alias("fold"), e.alias("epoch"))))),
    ).otherwise(F.transform(epoch_list, lambda e: F.struct(F.col("fold").alias("fold"), e.alias("epoch"))))
    rows = splits.select("dataset", "split", "sample_id", F.explode(copies).alias("_c")).select(
        "dataset", F.col("_c.fold").cast("int").alias("fold"), "split", F.col("_c.epoch").cast("int").alias("epoch"), "sample_id"
    )
    train = F.col("split") == "train"
    key = F.when(train, random_key("batch", seed, "epoch", "sample_id")).otherwise(F.lit(""))
    bucket = F.when(train, key_bucket(F.col("_key")).cast("long")).otherwise(id_bucket("sample_id"))
    ranked = exact_rank(
        rows.withColumn("_key", key), ["dataset", "fold", "split", "epoch"], bucket,
        [F.col("_key"), F.col("sample_id")], "position",
    )
    return ranked.select(
        "dataset", "fold", "split", "epoch", "sample_id", F.col("position").cast("long"),
        F.expr(f"position div {size}").cast("long").alias("batch_no"),
    )


def fold_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, split and fold: each class's share next to its share in the dataset.

    A class missing from a part gets n = 0. Like the split counts, the shares
    follow from class counts and the quota rule alone, so no sample is ranked.
    """
    samples = split_samples(spark, tables_dir)
    counts = samples.groupBy("dataset", "target").agg(F.count(F.lit(1)).alias("n"))
    names = _t(spark, tables_dir, "class_map").select("target", "category")
    return S.class_balance(S.split_counts(counts)).join(names, "target").select(
        "dataset", "split", "fold", "category", "n", "share", "dataset_share", "share_gap"
    )


def split_leakage_check(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Samples of one dataset that share a file, and the splits and folds they land in.

    Two kinds of sharing: the same path (kind 'path'), and the same content
    hash of the path's latest listing under different paths (kind 'content',
    copies of one file). ``leaks`` is true when a group spans more than one
    part, so one image would be both trained on and evaluated.
    """
    samples = valid_samples(spark, tables_dir).select("dataset", "sample_id", "path")
    listing = L.latest_per_path(
        L.with_plain_path(_t(spark, tables_dir, "scan_files").select("file_id", "listed_at", "folder", "file_name", "content_hash")),
        keep=("content_hash",),
    ).select(F.col("plain_path").alias("path"), "content_hash")
    assigned = (
        compute_splits(spark, tables_dir, seed)
        .select("dataset", "sample_id", "split", "fold")
        .join(samples, ["dataset", "sample_id"])
        .join(listing, "path", "left")
    )
    by_path = S.shared_file_leaks(assigned, "path", "path")
    by_content = S.shared_file_leaks(assigned, "content", "content_hash", min_paths=2)
    return by_path.unionByName(by_content)
