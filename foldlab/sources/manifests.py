"""Manifest files: headed CSV folders and split tables partitioned by fold and split.

CSV options are chosen so a round trip is exact: nulls are written as \\N and
empty text as "", so both come back as they were; white space at either end is
kept, quotes are doubled, records may span lines, and timestamps keep
microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from foldlab.sources.tables import MANIFEST_ENTRIES

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "multiLine": "true",
}

BUILT_MANIFEST = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("file_index", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("category", T.StringType()),
])

SPLIT_COLUMNS = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("fold", T.IntegerType()),
])


def write_manifest(df: DataFrame, path: str) -> None:
    """Write rows as a headed CSV folder, replacing what is at ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_manifest(spark: SparkSession, path: str, schema: T.StructType = MANIFEST_ENTRIES) -> DataFrame:
    """Read a headed CSV folder with a declared schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a Parquet table, replacing what is at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_splits(df: DataFrame, path: str) -> None:
    """One folder per dataset, split and fold, so readers prune to the part they use."""
    write_table(df, path, ("dataset", "split", "fold"))


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SPLIT_COLUMNS).parquet(path).select([f.name for f in SPLIT_COLUMNS])
