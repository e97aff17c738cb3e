"""Score intervals, calibrated probabilities and explained predictions against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from foldlab.operators import calibration, intervals
from foldlab.plans import explanations

ROWS = "run_tag string, sample_id long, target int, logits array<double>"


def scored(spark, classes, count, seed):
    draw = np.random.default_rng(seed)
    target = np.arange(count) % classes
    logits = draw.normal(0, 1.5, (count, classes)) + 1.5 * np.eye(classes)[target]
    rows = [(f"run {seed}", i, int(t), z.tolist()) for i, (t, z) in enumerate(zip(target, logits, strict=True))]
    return spark.createDataFrame(rows, ROWS), target, logits


def plain_metrics(target, logits):
    """The definitions, pair by pair and row by row."""
    p = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    recall = np.mean([(logits[target == c].argmax(axis=1) == c).mean() for c in np.unique(target)])
    areas, precisions = [], []
    for c in range(logits.shape[1]):
        own, other = p[target == c, c], p[target != c, c]
        areas.append(((own[:, None] > other).mean() + (own[:, None] == other).mean() / 2))
        precisions.append(np.mean([(own >= s).sum() / (p[:, c] >= s).sum() for s in own]))
    return recall, np.mean(areas), np.mean(precisions)


@pytest.mark.parametrize(("classes", "count"), [(4, 60), (3, 24)])
def test_intervals_agree_with_plain_resampling(spark, classes, count):
    rows, target, logits = scored(spark, classes, count, seed=count)
    value = plain_metrics(target, logits)
    draw, found = np.random.default_rng(0), []
    for _ in range(2000):
        drawn = np.concatenate([draw.choice(np.flatnonzero(target == c), (target == c).sum()) for c in range(classes)])
        found.append(plain_metrics(target[drawn], logits[drawn]))
    shifts = {r.metric: r for r in intervals.score_shifts(rows, ["run_tag"]).collect()}
    for k, metric in enumerate(intervals.METRICS):
        lowest, low, high, highest = np.quantile(np.array(found)[:, k], [0.005, 0.06, 0.94, 0.995])
        assert lowest - 1e-9 <= value[k] + shifts[metric].below <= low + 1e-9
        assert high - 1e-9 <= value[k] + shifts[metric].above <= highest + 1e-9


def test_intervals_of_a_group_do_not_depend_on_others_or_on_partitions(spark):
    one, other = scored(spark, 4, 40, seed=1)[0], scored(spark, 2, 30, seed=2)[0]
    key = lambda rows: sorted(map(str, rows.where("run_tag = 'run 1'").collect()))
    assert key(intervals.score_shifts(one, ["run_tag"])) == key(intervals.score_shifts(one.unionByName(other).repartition(7), ["run_tag"]))


def test_temperatures_reach_the_least_loss(spark, tmp_path):
    one, target, logits = scored(spark, 4, 80, seed=3)
    perfect = spark.createDataFrame([("sure", i, i % 2, [9.0 * (i % 2 == 0), 9.0 * (i % 2)]) for i in range(6)], ROWS)
    found = {r.run_tag: r.temperature for r in calibration.best_temperatures(one.unionByName(perfect), ["run_tag"], str(tmp_path / "passes")).collect()}

    def loss(t):
        z = logits / t
        return np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), target])

    assert loss(found["run 3"]) <= min(loss(t) for t in np.geomspace(0.05, 20, 5000)) + 1e-7
    assert found["sure"] == pytest.approx(0.05)


def test_cell_effects_equal_scoring_blackened_images(spark):
    draw = np.random.default_rng(5)
    models = [{"W": draw.normal(0, 0.2, (3, 3 * 64)), "b": draw.normal(0, 1, 3), "shape": (3, 8, 8)} for _ in range(2)]
    pixels = draw.integers(0, 256, (8, 8, 3), dtype=np.uint8)
    pixels[:2, :2] = 0
    rows = [(1, 8, 8, 3, pixels.tobytes()), (2, 8, 8, 3, b"short")]
    found = explanations.cell_effects(spark.createDataFrame(rows, "file_id long, height int, width int, channels int, pixels binary"), models).collect()

    def probs(image):
        z = [m["W"] @ (image.transpose(2, 0, 1).ravel() / 255.0) + m["b"] for m in models]
        return np.mean([np.exp(v) / np.exp(v).sum() for v in z], axis=0)

    whole = probs(pixels)
    assert [(r.file_id, r.prediction) for r in found] == [(1, whole.argmax())]
    for cell, effect in enumerate(found[0].effects):
        dark = pixels.copy()
        dark[2 * (cell // 4):2 * (cell // 4) + 2, 2 * (cell % 4):2 * (cell % 4) + 2] = 0
        assert effect == pytest.approx(whole.max() - probs(dark)[whole.argmax()], abs=1e-6)
    assert found[0].effects[0] == 0
