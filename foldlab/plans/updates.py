"""Keeping splits current: new samples join them, earlier ones never move."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldlab.operators import splits as S
from foldlab.operators.ranking import global_row_number
from foldlab.plans.datasets import compute_splits, valid_samples
from foldlab.plans.models import MAIN_DATASET
from foldlab.session import run_folder
from foldlab.sources.tables import read_table
from foldlab.streaming.feeds import manifest_upsert_from_events

EXTENDED = "sample_id long, path string, target int, is_new boolean, split string, fold int"
COLUMNS = ["sample_id", "path", "target", "split", "fold", "is_new"]


def split_additions(earlier: DataFrame, files: DataFrame, first_id: int, seed: int = 1) -> DataFrame:
    """Splits of the ``files`` (``path``, ``target``) whose path no ``earlier`` sample has.

    They are split among themselves, by the same rules as a whole dataset, so every part
    grows in proportion. Ids continue from ``first_id`` in order of target, then path.
    """
    fresh = files.join(earlier.select("path").distinct(), "path", "left_anti")
    numbered = global_row_number(fresh.select("target", "path"), ["target", "path"]).withColumn("sample_id", F.col("row_id") + first_id)
    return S.prepare_splits(numbered.drop("row_id"), group=(), seed=seed).withColumn("is_new", F.lit(True)).select(*COLUMNS)


def extend_splits(spark: SparkSession, tables_dir: str, seed: int = 1, workdir: str | None = None) -> DataFrame:
    """Add newly arrived labelled scans to the main dataset's splits without moving earlier samples.

    The splits are written under ``workdir``, one folder per split and fold. A later run on
    the same ``workdir`` appends what has arrived since, and nothing twice.
    """
    table = f"{workdir or run_folder(spark, 'extend_splits')}/samples"
    read = lambda: spark.read.schema(EXTENDED).parquet(table).select(*COLUMNS)
    append = lambda rows: rows.repartition("split", "fold").write.mode("append").partitionBy("split", "fold").parquet(table)
    try:
        earlier = read()
    except AnalysisException:
        paths = valid_samples(spark, tables_dir).where(F.col("dataset") == MAIN_DATASET).select("sample_id", "path")
        splits = compute_splits(spark, tables_dir, seed).where(F.col("dataset") == MAIN_DATASET).join(paths, "sample_id")
        append(splits.withColumn("is_new", F.lit(False)).select(*COLUMNS))
        earlier = read()
    used = earlier.select("sample_id").unionByName(read_table(spark, tables_dir, "manifest_entries").select("sample_id"))
    first_id = (used.agg(F.max("sample_id")).first()[0] or 0) + 1
    targets = read_table(spark, tables_dir, "class_map").select("category", "target")
    files = manifest_upsert_from_events(spark, tables_dir).where("not in_listing").join(targets, "category").select("path", "target")
    append(split_additions(earlier, files, first_id, seed))
    return read()
