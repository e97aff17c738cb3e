"""Streams restart without double counting; models round-trip and training improves."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from foldlab.plans import models
from foldlab.sources.tables import read_table
from foldlab.streaming import feeds


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_catalogue_restart_gives_same_table(spark, small):
    work = tempfile.mkdtemp(prefix="stream-")
    first = sorted(feeds.file_catalogue_from_events(spark, small, workdir=work).collect())
    again = sorted(feeds.file_catalogue_from_events(spark, small, workdir=work).collect())
    assert first == again
    assert all(r.n_events >= 1 for r in first)


def test_hourly_counts_restart_without_double_counting(spark, small):
    work = tempfile.mkdtemp(prefix="stream-")
    a = sorted(feeds.file_event_counts_hourly(spark, small, workdir=work).collect())
    b = sorted(feeds.file_event_counts_hourly(spark, small, workdir=work).collect())
    assert a == b
    distinct = read_table(spark, small, "file_events").select("event_id").distinct().count()
    assert sum(r.n for r in a) == distinct


def test_new_files_change_only_their_own_rows(spark, small):
    work, parts = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="feed-")
    events = read_table(spark, small, "file_events")
    read_table(spark, small, "class_map").write.parquet(f"{parts}/class_map.parquet")
    jobs = (feeds.file_catalogue_from_events, feeds.file_event_counts_hourly, feeds.new_images_per_class_daily)
    for third in range(3):
        events.where(F.pmod(F.hash("event_id"), F.lit(3)) == third).coalesce(1).write.mode("append").parquet(f"{parts}/file_events.parquet")
        grown = [sorted(job(spark, parts, workdir=f"{work}/{job.__name__}").collect(), key=repr) for job in jobs]
    assert grown == [sorted(job(spark, small).collect(), key=repr) for job in jobs]

    path = grown[0][0].path
    events.where(F.col("path") == path).limit(1).withColumn("event_id", F.lit(10**9).cast("long")).coalesce(1).write.mode("append").parquet(f"{parts}/file_events.parquet")
    feeds.file_catalogue_from_events(spark, parts, workdir=f"{work}/file_catalogue_from_events")
    changes = spark.read.parquet(f"{work}/file_catalogue_from_events/catalogue")
    last = changes.agg(F.max("batch")).first()[0]
    assert [r.path for r in changes.where(F.col("batch") == last).collect()] == [path]


def _write_predictions(folder: str, rows: list[tuple]) -> None:
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    base = dt.datetime(2026, 1, 1)
    cols = list(zip(*rows))
    table = pa.table({
        "pred_id": pa.array(cols[0], pa.int64()),
        "run_tag": pa.array(["r"] * len(rows), pa.string()),
        "fold": pa.array([0] * len(rows), pa.int32()),
        "epoch": pa.array([0] * len(rows), pa.int32()),
        "split": pa.array(["val"] * len(rows), pa.string()),
        "sample_id": pa.array(cols[1], pa.int64()),
        "target": pa.array(cols[2], pa.int32()),
        "batch_no": pa.array([0] * len(rows), pa.int32()),
        "logits": pa.array(cols[3], pa.list_(pa.float64())),
        "scored_at": pa.array([base + dt.timedelta(seconds=s) for s in cols[4]], pa.timestamp("us")),
    })
    pq.write_table(table, os.path.join(folder, "fold_predictions.parquet"))


def test_live_metrics_equal_batch_evaluation_on_odd_rows(spark):
    from foldlab.operators import metrics as E

    # Made-up prediction rows: the longest logit row has no target, one sample
    # is re-scored with fewer logits, one with a null logit, one re-scored twice.
    rows = [
        (1, 1, 0, [2.0, 0.1, 0.0, -1.0], 1),
        (2, 1, 0, [0.5, 0.1, 0.0], 2),
        (3, 2, None, [0.0, 0.0, 0.0, 0.0], 1),
        (4, 3, 2, [0.0, 1.0, 2.0], 1),
        (5, 4, 1, [0.0, 1.0, 0.0, 0.0], 1),
        (6, 4, 1, [0.0, 0.2, 0.9, 0.0], 3),
        (7, 5, 2, [0.1, 0.1, 0.7, 0.1], 1),
        (8, 5, 2, [0.1, None, 0.7, 0.1], 4),
        (9, 6, 3, [0.0, 0.0, 0.3, 0.3], 1),
        (10, 7, 0, [0.3, 0.3, 0.0, 0.0], 1),
        (11, 7, 0, [0.3, 0.3, 0.0, 0.0], 1),
        (12, 8, 9, [0.3, 0.3, 0.0, 0.0], 1),
    ]
    folder = tempfile.mkdtemp(prefix="preds-")
    _write_predictions(folder, rows)
    work = tempfile.mkdtemp(prefix="live-")
    live = feeds.live_validation_metrics(spark, folder, workdir=work).collect()
    again = feeds.live_validation_metrics(spark, folder, workdir=work).collect()
    preds = read_table(spark, folder, "fold_predictions")
    batch = E.evaluate(E.scored_rows(preds)).collect()
    cols = ["loss", "balanced_accuracy", "roc_auc", "average_precision", "n_rows"]
    assert len(live) == len(batch) == 1
    assert [live[0][c] for c in cols] == pytest.approx([batch[0][c] for c in cols], rel=1e-12)
    assert [again[0][c] for c in cols] == [live[0][c] for c in cols]
    assert batch[0].n_rows == 5


def test_fit_classifier_beats_chance_on_every_fold(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    rows = models.fit_classifier(spark, sf).collect()
    val = {(r.sample_id, r.fold) for r in models.compute_splits(spark, sf).filter(
        (F.col("dataset") == models.MAIN_DATASET) & (F.col("split") == "val")).collect()}
    assert rows and all((r.sample_id, r.fold) in val for r in rows)
    for fold in range(5):
        mine = [r for r in rows if r.fold == fold]
        assert all(len(r.logits) == 4 and r.prediction == r.logits.index(max(r.logits)) for r in mine)
        recalls = []
        for t in {r.target for r in mine}:
            hits = [r.prediction == t for r in mine if r.target == t]
            recalls.append(sum(hits) / len(hits))
        assert sum(recalls) / len(recalls) >= 0.5
