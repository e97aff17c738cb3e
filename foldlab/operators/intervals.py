"""Bootstrap intervals of classifier scores, drawn over counts instead of rows."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldlab.functions.logits import argmax, log_odds
from foldlab.session import ship_package

METRICS = ("balanced_accuracy", "roc_auc", "average_precision")
#: Log-odds are rounded to steps of 1 / STEPS, and cut at LIMIT on either side.
STEPS = 8
LIMIT = 12
#: Counts that are held at a time.
HELD = 1 << 23


def _scores(counts: np.ndarray, target: np.ndarray, prediction: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The three metrics of each resample; ``counts`` has a row for each and a column for each cell."""
    classes = odds.shape[1]
    recalls = [
        counts[:, (target == c) & (prediction == c)].sum(axis=1) / counts[:, target == c].sum(axis=1) for c in np.unique(target)
    ]
    areas, precisions = [], []
    for c in range(classes):
        order = np.argsort(-odds[:, c], kind="stable")
        ties = np.flatnonzero(np.diff(odds[order, c], prepend=np.inf))
        drawn, own = counts[:, order], target[order] == c
        positive, negative = (np.add.reduceat(drawn * side, ties, axis=1).astype(float) for side in (own, ~own))
        above, below = np.cumsum(positive, axis=1), np.cumsum(negative, axis=1)
        p, n = above[:, -1], below[:, -1]
        with np.errstate(invalid="ignore", divide="ignore"):
            areas.append((negative * (above - positive / 2)).sum(axis=1) / (p * n))
            precisions.append(np.where(p > 0, (positive * np.nan_to_num(above / (above + below))).sum(axis=1) / p, np.nan))
    return np.stack([np.mean(recalls, axis=0), np.mean(areas, axis=0), np.mean(precisions, axis=0)], axis=1)


def resampled_scores(cells: pa.Table, resamples: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The metrics of the rows as they are, and of each resample within the target classes."""
    target, prediction, n = (cells[c].to_numpy() for c in ("target", "prediction", "n"))
    odds = np.array(cells["odds"].to_pylist())
    draw, found = np.random.default_rng(seed), []
    for start in range(0, resamples, step := max(1, HELD // len(n))):
        counts = np.zeros((min(step, resamples - start), len(n)), np.int64)
        for c in np.unique(target):
            own = np.flatnonzero(target == c)
            counts[:, own] = draw.multinomial(n[own].sum(), n[own] / n[own].sum(), len(counts))
        found.append(_scores(counts, target, prediction, odds))
    return _scores(n[None, :], target, prediction, odds)[0], np.concatenate(found)


def score_shifts(scored: DataFrame, group: Sequence[str], resamples: int = 1000, seed: int = 1) -> DataFrame:
    """How far each metric of a group may lie from its value by chance: 2.5% and 97.5% quantiles.

    Rows with the same target, prediction and rounded scores form a cell. Cells are counted
    before any shuffle and resamples redraw their counts, so a task's work is bounded
    however many rows a group has. The draws depend on the seed and the group's own name.
    """
    group = list(group)
    steps = F.transform(log_odds("logits"), lambda x: F.round(F.greatest(F.least(x, F.lit(LIMIT)), F.lit(-LIMIT)) * STEPS).cast("int"))
    cells = scored.groupBy(*group, "target", argmax("logits").alias("prediction"), steps.alias("odds")).agg(F.count("*").alias("n"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scored.select(*group).schema) + ", metric string, below double, above double"

    def shifts(rows: pa.Table) -> pa.Table:
        order = sorted(range(len(rows)), key=lambda i: (rows["target"][i].as_py(), rows["prediction"][i].as_py(), rows["odds"][i].as_py()))
        rows = rows.take(pa.array(order))
        name = repr([rows[c][0].as_py() for c in group]).encode()
        centre, found = resampled_scores(rows, resamples, zlib.crc32(name) + seed)
        low, high = np.quantile(found, [0.025, 0.975], axis=0) - centre
        return pa.table({**{c: rows[c].take(pa.array([0] * 3)) for c in group}, "metric": list(METRICS), "below": low, "above": high})

    ship_package(scored.sparkSession)
    return cells.groupBy(*group).applyInArrow(shifts, schema)
