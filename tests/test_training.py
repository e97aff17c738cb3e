"""Mini-batch training: steps, dealing into shards, saved models and the whole fold experiment."""

from __future__ import annotations

import glob
import os
import tempfile

import numpy as np
import pytest
from foldlab.plans import models
from foldlab.sources.tables import read_table


def _plain_adam(x, y, w, classes, batch, lr, decay):
    """Steps through the rows in order, written out value by value."""
    m, v, t, loss = np.zeros_like(w), np.zeros_like(w), 0, 0.0
    for start in range(0, len(x), batch):
        bx, by = x[start:start + batch], y[start:start + batch]
        grad = np.zeros_like(w)
        for row, target in zip(bx, by):
            row = np.append(row, 1.0)
            e = np.exp(w @ row)
            p = e / e.sum()
            loss -= np.log(p[target])
            for c in range(classes):
                grad[c] += (p[c] - (c == target)) * row / len(bx)
        grad[:, :-1] += decay * w[:, :-1]
        t += 1
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        w = w - lr * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w, loss


def test_fold_models_are_evaluated_on_the_test_images_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.fold: r for r in models.evaluate_fold_models(spark, folder).collect()}
    images = {r.file_id: r for r in read_table(spark, folder, "scan_images").collect()}
    test = models.sample_splits(spark, folder).filter("split = 'test'").orderBy("sample_id").collect()
    kept = models.kept_fold_models(spark, folder, models.SHARED_RUN).collect()
    assert len(got) == len(kept) > 0
    for model in kept:
        losses, hits = [], {}
        for sample in test:
            image = images.get(sample.file_id)
            if image is None or image.pixels is None or (image.height, image.width) != (model.in_height, model.in_width):
                continue
            if len(image.pixels) != image.height * image.width * image.channels:
                continue
            raw = np.frombuffer(image.pixels, np.uint8).reshape(image.height, image.width, image.channels)
            rgb = raw[..., [0, 0, 0]] if image.channels < 3 else raw[..., :3]
            x = (rgb.transpose(2, 0, 1) / 255.0).ravel()
            z = np.array(model.weights).reshape(model.num_classes, -1) @ x + np.array(model.bias)
            target = min(sample.target, 1) if model.num_classes == 2 else sample.target
            losses.append(np.log(np.exp(z - z.max()).sum()) + z.max() - z[target])
            hits.setdefault(target, []).append(z.argmax() == target)
        row = got[model.fold]
        assert row.n_rows == len(losses)
        assert row.loss == pytest.approx(np.mean([np.mean(losses[i:i + 32]) for i in range(0, len(losses), 32)]), rel=1e-5)
        assert row.balanced_accuracy == pytest.approx(np.mean([np.mean(h) for h in hits.values()]))


def _two_sided(spark, count=600):
    """Classes that no linear model can part: the sign of a product, and its size."""
    rng = np.random.default_rng(4)
    x = rng.choice([-1.0, 1.0], (count, 4)) + rng.normal(0, 0.1, (count, 4))
    target = 2 * (x[:, 0] * x[:, 1] > 0) + (x[:, 2] * x[:, 3] > 0)
    rows = [(0, i, int(t), i // 32, "val" if i % 4 == 0 else "train", v.tolist()) for i, (v, t) in enumerate(zip(x, target, strict=True))]
    return spark.createDataFrame(rows, "fold int, sample_id long, target int, batch_no int, split string, x array<double>")
