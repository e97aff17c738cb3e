"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema avoids inference passes over large folders and
fails fast when a column changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCAN_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content_hash", T.StringType()),
])

SCAN_IMAGES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("mode", T.StringType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("decoded_at", T.TimestampType()),
])

MANIFEST_ENTRIES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("file_index", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

CLASS_MAP = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

RUN_CONFIGS = T.StructType([
    T.StructField("run_tag", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("weight_decay", T.DoubleType()),
    T.StructField("folds", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("num_classes", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

FOLD_PREDICTIONS = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("run_tag", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

TRAIN_HISTORY = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("run_tag", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("balanced_accuracy", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("average_precision", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

MODEL_CHECKPOINTS = T.StructType([
    T.StructField("ckpt_id", T.LongType()),
    T.StructField("run_tag", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("num_classes", T.IntegerType()),
    T.StructField("in_channels", T.IntegerType()),
    T.StructField("in_height", T.IntegerType()),
    T.StructField("in_width", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.ArrayType(T.FloatType())),
])

FILE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content_hash", T.StringType()),
])

EVENT_IMAGES = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("mode", T.StringType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("decoded_at", T.TimestampType()),
])

SCHEMAS = {
    "scan_files": SCAN_FILES,
    "scan_images": SCAN_IMAGES,
    "manifest_entries": MANIFEST_ENTRIES,
    "class_map": CLASS_MAP,
    "run_configs": RUN_CONFIGS,
    "fold_predictions": FOLD_PREDICTIONS,
    "train_history": TRAIN_HISTORY,
    "model_checkpoints": MODEL_CHECKPOINTS,
    "file_events": FILE_EVENTS,
    "event_images": EVENT_IMAGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    The table may be one Parquet file or a Parquet folder; new files written
    into a folder table are picked up by later micro-batches. The path is
    given as a glob (``<name>.parquet{,}`` matches exactly the table path),
    because the file stream source lists a matched file or folder but refuses a
    plain path to a single file.
    """
    return (
        spark.readStream.format("parquet")
        .schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(table_path(tables_dir, name) + "{,}")
    )
