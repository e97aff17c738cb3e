"""Classifying scans as they arrive in the change feed."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldlab.functions import pixels as PX
from foldlab.functions.logits import argmax
from foldlab.operators import images as I
from foldlab.operators.linear import model_groups
from foldlab.plans.models import SHARED_RUN, kept_fold_models
from foldlab.session import run_folder
from foldlab.sources import manifests as IO
from foldlab.sources.tables import stream_table
from foldlab.streaming.changes import appended


def mean_probabilities(images: DataFrame, models: list[dict], id_col: str) -> DataFrame:
    """Class probabilities of every readable image, averaged over linear models.

    Images in any form are turned into RGB and resized to each model's input.
    """
    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("probs", T.ArrayType(T.DoubleType()))])

    def score(r: dict) -> dict:
        rgb, inputs, total = PX.to_rgb(PX.decode(r["pixels"], r["height"], r["width"], r["channels"])), {}, 0.0
        for m in models:
            size = m["shape"][1:]
            if size not in inputs:
                inputs[size] = PX.to_tensor(PX.resize(rgb, *size)).ravel().astype(np.float64)
            z = m["W"] @ inputs[size] + m["b"]
            e = np.exp(z - z.max())
            total = total + e / e.sum()
        return {id_col: r[id_col], "probs": (total / len(models)).tolist()}

    return I.map_rows(I.readable(images).select(id_col, "height", "width", "channels", "pixels"), score, schema)


def classify_new_scans(spark: SparkSession, tables_dir: str, run_tag: str = SHARED_RUN, workdir: str | None = None) -> DataFrame:
    """Class probabilities of every present file in the change feed, by a run's fold models.

    Images are scored once, when they arrive; events are kept as they arrive. Both meet by
    event id: a file's result is that of its last event by time, so neither late events nor
    late images matter. A rerun with the same ``workdir`` reads only what is new.

    The results are written as a table keyed by path, and beside it the present files whose
    last event has no readable image.
    """
    workdir = workdir or run_folder(spark, "classify_new_scans")
    kept = kept_fold_models(spark, tables_dir, run_tag)
    models = [model for group in model_groups(kept, ["fold"]) for model in group.values()]
    if not models:
        raise ValueError(f"run {run_tag} has no saved models")
    scores = appended(mean_probabilities(stream_table(spark, tables_dir, "event_images"), models, "event_id"), workdir, "scores").drop("batch")
    events = appended(stream_table(spark, tables_dir, "file_events").select("path", "event_id", "event_ts", "action"), workdir, "events")
    last = events.groupBy("path").agg(F.max_by(F.struct("event_id", "event_ts", "action"), F.struct("event_ts", "event_id")).alias("last"))
    present = last.where("last.action != 'deleted'").select("path", "last.event_id", F.col("last.event_ts").alias("last_event_ts"))
    found = present.join(scores.dropDuplicates(["event_id"]), "event_id", "left")
    out = f"{workdir}/files-{uuid.uuid4().hex}"
    IO.write_table(found.drop("event_id"), out)
    files = spark.read.parquet(out)
    IO.write_table(files.where("probs is null").drop("probs"), f"{out}-without-image")
    return files.where("probs is not null").select("path", "last_event_ts", "probs", argmax("probs").alias("prediction"))
