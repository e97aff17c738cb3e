"""Which parts of an image a prediction rests on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from foldlab.functions import pixels as PX
from foldlab.operators import images as I
from foldlab.operators.linear import model_groups
from foldlab.plans.models import SHARED_RUN, kept_fold_models
from foldlab.sources.tables import read_table

#: An image is divided into GRID x GRID cells.
GRID = 4


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=0))
    return e / e.sum(axis=0)


def cell_effects(images: DataFrame, models: list[dict], id_col: str = "file_id") -> DataFrame:
    """Predicted class of each readable image and how much its probability falls without each cell.

    Probabilities are averaged over the linear models. What a black cell takes from a
    model's logits is the sum of its weighted pixels, so no image is scored again.
    """
    schema = T.StructType([
        T.StructField(id_col, T.LongType()), T.StructField("prediction", T.IntegerType()), T.StructField("effects", T.ArrayType(T.DoubleType())),
    ])

    def explain(r: dict) -> dict:
        rgb, whole, without = PX.to_rgb(PX.decode(r["pixels"], r["height"], r["width"], r["channels"])), 0.0, 0.0
        for m in models:
            _, h, w = m["shape"]
            x = PX.to_tensor(PX.resize(rgb, h, w)).ravel().astype(np.float64)
            parts = (m["W"] * x).reshape(len(m["b"]), -1, h, w).sum(axis=1)
            cell = (GRID * np.arange(h) // h * GRID)[:, None] + GRID * np.arange(w) // w
            taken = np.stack([parts[:, cell == k].sum(axis=1) for k in range(GRID * GRID)], axis=1)
            z = m["W"] @ x + m["b"]
            whole, without = whole + _softmax(z), without + _softmax(z[:, None] - taken)
        best = int(np.argmax(whole))
        return {id_col: r[id_col], "prediction": best, "effects": ((whole[best] - without[best]) / len(models)).tolist()}

    return I.map_rows(I.readable(images).select(id_col, "height", "width", "channels", "pixels"), explain, schema)


def explain_predictions(spark: SparkSession, tables_dir: str, run_tag: str = SHARED_RUN) -> DataFrame:
    """For every decoded image, the class that a run's fold models see and the cells it rests on."""
    groups = model_groups(kept_fold_models(spark, tables_dir, run_tag), ["fold"])
    models = [model for group in groups for model in group.values()]
    if not models:
        raise ValueError(f"run {run_tag} has no saved models")
    return cell_effects(read_table(spark, tables_dir, "scan_images"), models)
