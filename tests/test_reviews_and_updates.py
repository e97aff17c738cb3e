"""Doubtful labels, repeated images, growing splits and scans classified as they arrive."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldlab.functions.paths import parent_folder
from foldlab.plans import datasets, models, reviews, updates
from foldlab.sources.tables import SCHEMAS, read_table
from foldlab.streaming import inference


def stored(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_a_folder_name_may_hold_a_line_break(spark):
    rows = spark.createDataFrame([("/a\nb/c/d.jpg",), ("x.jpg",), ("/a/b\n",)], "path string").select(parent_folder("path"))
    assert [r[0] for r in rows.collect()] == ["/a\nb/c", "", "/a"]


def test_doubtful_labels_are_told_by_mean_probabilities_of_last_epochs(spark):
    log = lambda *p: [float(np.log(x)) for x in p]
    rows = [  # pred_id, run, fold, epoch, split, sample, target, batch, logits, scored_at
        (1, "a", 0, 1, "val", 10, 0, 0, log(.2, .5, .2, .1), None), (2, "b", 0, 3, "test", 10, 0, 0, log(.4, .3, .2, .1), None),
        (3, "a", 0, 0, "val", 11, 0, 0, log(.1, .7, .1, .1), None),  # not the last epoch
        (4, "a", 0, 1, "val", 12, 0, 0, log(.3, .3, .2, .2), None),  # a tie, which the label wins
        (5, "a", 0, 1, "val", 13, 3, 0, log(.4, .4, .1, .1), None),  # a tie of others: the smaller class
        (6, "a", 0, 1, "train", 12, 0, 0, log(.1, .7, .1, .1), None), (7, "c", 0, 0, "val", 12, 0, 0, log(.1, .9), None),
        (8, "a", 0, 1, "val", 10, 0, 0, log(.2, .5, .2, .1), None),  # scored again
    ]
    preds = spark.createDataFrame(rows, SCHEMAS["fold_predictions"]).withColumn("scored_at", F.lit("2024-01-01").cast("timestamp"))
    samples = spark.createDataFrame([(10, 0), (11, 0), (12, 0), (13, 3), (14, 1)], "sample_id long, target int")
    found = {r.sample_id: (r.suggested, r.n_predictions, round(r.p_target, 9), round(r.p_suggested, 9)) for r in reviews.doubtful_labels(samples, preds).collect()}
    assert found == {10: (1, 2, 0.3, 0.4), 13: (0, 1, 0.1, 0.4)}


def test_repeated_images_are_found_in_any_form(spark, tmp_path):
    grey, colour = bytes(range(4)), bytes(np.repeat(np.arange(4), 3).astype(np.uint8))
    alpha = bytes(np.insert(np.repeat(np.arange(4), 3).reshape(4, 3), 3, 200, axis=1).astype(np.uint8))
    other = colour[:-1] + b"\x09"
    listing = lambda i, name: (i, None, "/s", name, f"/s/{name}", 1, None, None)
    assert SCHEMAS["scan_files"].fieldNames()[:5] == ["file_id", "listed_at", "folder", "file_name", "path"]
    image = lambda i, h, w, c, pixels: (i, h, w, c, "x", pixels, None)
    stored(spark, tmp_path, "scan_files", [listing(i, f"{i}.jpg") for i in (1, 2, 3, 5)] + [listing(4, "3.jpg")])
    stored(spark, tmp_path, "scan_images", [
        image(1, 2, 2, 3, other), image(2, 2, 2, 3, colour), image(3, 1, 4, 1, grey), image(4, 1, 4, 1, grey), image(5, 2, 2, 1, grey[:2]), image(9, 2, 2, 1, grey),
    ])
    event = lambda i, path: (i, None, None, path, "created", 1, None)
    stored(spark, tmp_path, "file_events", [event(1, "/s/new.jpg"), event(1, "/s/new.jpg"), event(2, "/s/2.jpg"), event(3, "/s/5.jpg")])
    stored(spark, tmp_path, "event_images", [image(1, 2, 2, 1, grey), image(2, 2, 2, 4, alpha), image(3, 2, 2, 1, None)])
    rows = reviews.duplicate_image_content(spark, str(tmp_path)).collect()
    assert sorted((r.source, r.image_id, r.path, r.first_source, r.first_id, r.n_files, r.n_images) for r in rows) == [
        ("event", 1, "/s/new.jpg", "listing", 2, 2, 3), ("event", 2, "/s/2.jpg", "listing", 2, 2, 3), ("listing", 2, "/s/2.jpg", "listing", 2, 2, 3),
    ]


def test_splits_grow_without_moving_earlier_samples(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    rows = updates.extend_splits(spark, folder, workdir=str(tmp_path)).collect()
    again = updates.extend_splits(spark, folder, workdir=str(tmp_path)).collect()
    assert sorted(rows, key=lambda r: r.sample_id) == sorted(again, key=lambda r: r.sample_id)
    before = {(r.sample_id, r.target, r.split, r.fold) for r in datasets.compute_splits(spark, folder).where("dataset = 'mri_main'").collect()}
    assert {(r.sample_id, r.target, r.split, r.fold) for r in rows if not r.is_new} == before
    new = sorted((r for r in rows if r.is_new), key=lambda r: r.sample_id)
    last = read_table(spark, folder, "manifest_entries").agg(F.max("sample_id")).first()[0]
    assert [r.sample_id for r in new] == list(range(last + 1, last + 1 + len(new))) and len(new) > 20
    assert new == sorted(new, key=lambda r: (r.target, r.path.encode()))
    assert not {r.path for r in new} & {r.path for r in rows if not r.is_new}
    counts, test = Counter(r.target for r in new), Counter(r.target for r in new if r.split == "test")
    assert sum(test.values()) == -(-len(new) // 5)
    assert all(abs(test[c] - n / 5) <= 1 for c, n in counts.items())


def test_arrival_order_and_restarts_do_not_change_what_new_scans_are_classed(spark, data_root, tmp_path):
    source, tables, work = os.path.join(data_root, "sf0.001"), str(tmp_path / "tables"), str(tmp_path / "work")
    read_table(spark, source, "model_checkpoints").write.parquet(f"{tables}/model_checkpoints.parquet")
    events, images = (read_table(spark, source, name).collect() for name in ("file_events", "event_images"))
    for third in range(3):  # later events and their images arrive apart, and in any order
        stored(spark, tables, "file_events", events[::-1][third::3])
        stored(spark, tables, "event_images", images[third::3])
        found = inference.classify_new_scans(spark, tables, workdir=work)
    series = lambda rows: sorted((r.path, r.last_event_ts, r.prediction, [round(p, 9) for p in r.probs]) for r in rows.collect())
    assert series(found) == series(inference.classify_new_scans(spark, source))

    kept = models.kept_fold_models(spark, source, models.SHARED_RUN).collect()
    last, pixels = {}, {r.event_id: r for r in images if r.pixels is not None and len(r.pixels) == r.height * r.width * r.channels}
    for e in events:
        last[e.path] = max(last.get(e.path, e), e, key=lambda x: (x.event_ts, x.event_id))
    want = {e.path: pixels[e.event_id] for e in last.values() if e.action != "deleted" and e.event_id in pixels}
    got = {r.path: r.probs for r in found.collect()}
    assert set(got) == set(want) and len(want) > 20
    for path, image in want.items():
        if (image.height, image.width) == (16, 16):
            raw = np.frombuffer(image.pixels, np.uint8).reshape(16, 16, image.channels)
            x = (raw[..., [0, 0, 0]] if image.channels == 1 else raw[..., :3]).transpose(2, 0, 1).ravel() / 255.0
            z = [np.exp(np.array(m.weights).reshape(m.num_classes, -1) @ x + np.array(m.bias)) for m in kept]
            assert got[path] == pytest.approx(np.mean([e / e.sum() for e in z], axis=0), abs=1e-6)


def test_results_go_stale_when_files_change(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    records = {}
    for r in read_table(spark, folder, "scan_files").collect():
        records.setdefault(f"{r.folder}/{r.file_name}", set()).add((r.listed_at, 0, r.file_id, True, r.content_hash))
    for r in read_table(spark, folder, "file_events").collect():
        records.setdefault(r.path, set()).add((r.event_ts, 1, r.event_id, r.action != "deleted", r.content_hash))
    paths = {r.sample_id: r.path for r in read_table(spark, folder, "manifest_entries").collect() if r.path is not None}
    scored = {}
    for r in read_table(spark, folder, "fold_predictions").select("run_tag", "sample_id", "scored_at").collect():
        if r.sample_id in paths:
            key = r.run_tag, r.sample_id
            scored[key] = max(scored.get(key, r.scored_at), r.scored_at)
    want = Counter()
    for (run, sample), time in scored.items():
        own = sorted(records.get(paths[sample], []), key=lambda x: x[:3])
        before = [x for x in own if x[0] <= time]
        status = "unknown"
        if before and before[-1][3]:
            then, now = before[-1][4], own[-1][4]
            status = "deleted" if not own[-1][3] else "unknown" if None in (then, now) else "same" if then == now else "changed"
        want[run, status] += 1
    rows = reviews.stale_results(spark, folder).collect()
    assert {r.run_tag for r in rows} == {run for run, _ in scored}
    for r in rows:
        parts = {s: r[f"n_{s}"] for s in ("same", "changed", "deleted", "unknown")}
        assert sum(parts.values()) == r.n_samples and parts == {s: want[r.run_tag, s] for s in parts}
