"""Metrics against the worked example, degenerate groups and a brute-force NumPy version."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldlab.functions import logits as LG
from foldlab.operators import metrics as E

SCHEMA = ("pred_id long, run_tag string, fold int, epoch int, split string, sample_id long, target int, "
          "batch_no int, logits array<double>, scored_at timestamp")
TS = datetime.datetime(2024, 1, 1)

# Worked example: target and class probabilities of eight samples.
EXAMPLE = [(0, [.7, .1, .1, .1]), (0, [.4, .4, .1, .1]), (0, [.2, .5, .2, .1]), (1, [.1, .6, .2, .1]),
           (1, [.4, .4, .1, .1]), (2, [.1, .2, .6, .1]), (2, [.1, .1, .3, .5]), (3, [.1, .1, .3, .5])]


def _preds(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _example(spark):
    return _preds(spark, [(i, "r", 0, 0, "val", i, t, i // 3, [math.log(x) for x in p], TS) for i, (t, p) in enumerate(EXAMPLE)])


def test_worked_example(spark):
    out = E.evaluate(E.scored_rows(_example(spark))).first()
    assert out.balanced_accuracy == pytest.approx(2 / 3)
    assert out.roc_auc == pytest.approx(0.915476, abs=1e-6)
    assert out.average_precision == pytest.approx(0.722222, abs=1e-6)
    assert out.loss == pytest.approx(0.851781, abs=1e-6)
    loss = E.mean_loss(E.with_scores(E.scored_rows(_example(spark)))).first()
    assert loss.row_loss == pytest.approx(0.839683, abs=1e-6)
    assert loss.n_batches == 3


def test_two_classes_have_no_auc_but_have_ap(spark):
    rows = [(i, "r", 0, 0, "val", i, i % 2, 0, [0.1 * i, -0.1 * i], TS) for i in range(6)]
    out = E.evaluate(E.scored_rows(_preds(spark, rows))).first()
    assert out.roc_auc is None
    assert out.average_precision is not None


def test_class_without_positives_nulls_ranking_scores(spark):
    rows = [(i, "r", 0, 0, "val", i, i % 2, 0, [0.1 * i, 0.0, -0.1 * i], TS) for i in range(6)]
    out = E.evaluate(E.scored_rows(_preds(spark, rows))).first()
    assert out.roc_auc is None and out.average_precision is None
    assert out.balanced_accuracy is not None


def test_repeats_and_bad_rows(spark):
    # Made-up rows: a re-scored copy, a null logit, a short row, a bad target.
    rows = [
        (1, "r", 0, 0, "val", 1, 0, 0, [2.0, 0.0, 0.0], TS),
        (2, "r", 0, 0, "val", 1, 0, 0, [0.0, 2.0, 0.0], TS + datetime.timedelta(hours=1)),
        (3, "r", 0, 0, "val", 2, 1, 0, [0.0, None, 0.0], TS),
        (4, "r", 0, 0, "val", 3, 1, 0, [0.0, 1.0], TS),
        (5, "r", 0, 0, "val", 4, 5, 0, [0.0, 1.0, 0.0], TS),
        (6, "r", 0, 0, "val", 5, None, 0, [0.0, 1.0, 0.0], TS),
        (7, "r", 0, 0, "val", 6, 2, 0, [0.0, 0.0, 3.0], TS),
    ]
    scored = E.scored_rows(_preds(spark, rows)).collect()
    assert sorted(r.sample_id for r in scored) == [1, 6]
    assert [r.logits for r in scored if r.sample_id == 1] == [[0.0, 2.0, 0.0]]


def _brute(targets, probs):
    k = probs.shape[1]
    aucs, aps = [], []
    for c in range(k):
        s, y = probs[:, c], (targets == c)
        pos, neg = s[y], s[~y]
        auc = np.mean([(1.0 if p > n else 0.5 if p == n else 0.0) for p in pos for n in neg])
        order = np.unique(s)[::-1]
        ap, tp_prev = 0.0, 0
        for v in order:
            tp = np.sum(y & (s >= v))
            fp = np.sum(~y & (s >= v))
            ap += (tp - tp_prev) / y.sum() * tp / (tp + fp)
            tp_prev = tp
        aucs.append(auc)
        aps.append(ap)
    return float(np.mean(aucs)), float(np.mean(aps))


def test_ranking_metrics_match_brute_force(spark):
    rng = random.Random(7)
    rows, tg, pr = [], [], []
    for i in range(300):
        t = rng.randrange(4)
        z = [round(rng.gauss(0, 1) + (1.0 if c == t else 0.0), 1) for c in range(4)]
        rows.append((i, "r", 0, 0, "val", i, t, i // 32, z, TS))
        e = np.exp(np.array(z) - max(z))
        tg.append(t)
        pr.append(e / e.sum())
    out = E.evaluate(E.scored_rows(_preds(spark, rows))).first()
    auc, ap = _brute(np.array(tg), np.array(pr))
    assert out.roc_auc == pytest.approx(auc, abs=1e-9)
    assert out.average_precision == pytest.approx(ap, abs=1e-9)


def test_row_functions(spark):
    df = spark.createDataFrame([([1000.0, 1000.0], 0), ([1.0, 2.0, 3.0], 2), (None, 0), ([], 0), ([1.0, None], 0), ([1.0, 3.0, 3.0], 5)],
                               "z array<double>, t int")
    rows = df.select(LG.softmax("z").alias("p"), LG.argmax("z").alias("a"), LG.cross_entropy("z", "t").alias("l")).collect()
    assert rows[0].p == [0.5, 0.5]
    assert rows[1].a == 2 and rows[1].l == pytest.approx(math.log(sum(math.exp(v) for v in (1, 2, 3))) - 3)
    assert all(r.p is None and r.a is None for r in rows[2:5])
    assert rows[5].a == 1 and rows[5].l is None


def test_fold_average_skips_nulls(spark):
    df = spark.createDataFrame(
        [("r", 0, 3, 1.0, 0.5, 0.8, 0.7), ("r", 1, 3, 1.0, 0.7, None, 0.6), ("r", 1, 1, 9.0, 0.1, 0.1, 0.1)],
        "run_tag string, fold int, epoch int, loss double, balanced_accuracy double, roc_auc double, average_precision double",
    )
    out = E.average_over_folds(df).first()
    assert out.roc_auc == pytest.approx(0.8)
    assert out.balanced_accuracy == pytest.approx(0.6)
    assert out.n_folds == 2


def test_calibration_bins_equal_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        group = i % 3
        logits = [round(rng.gauss(0, 1.5), 2) for _ in range(4)]
        rows.append((i, "r", group, 0, "val", i, rng.randrange(4), 0, logits, TS))
    scored = E.with_scores(E.scored_rows(_preds(spark, rows)))
    got = {(r.fold, r.bin): r for r in E.calibration_bins(scored).collect()}
    cells: dict = {}
    for r in scored.collect():
        conf = max(r.probs)
        b = min(int(math.floor(conf * 10)), 9)
        cells.setdefault((r.fold, b), []).append((conf, float(r.prediction == r.target)))
    assert set(got) == set(cells)
    for fold in range(3):
        keys = [k for k in cells if k[0] == fold]
        total = sum(len(cells[k]) for k in keys)
        ece = 0.0
        for k in keys:
            conf = np.mean([c for c, _ in cells[k]])
            acc = np.mean([h for _, h in cells[k]])
            ece += len(cells[k]) / total * abs(acc - conf)
            assert got[k].n == len(cells[k])
            assert got[k].confidence == pytest.approx(conf, abs=1e-12)
            assert got[k].accuracy == pytest.approx(acc, abs=1e-12)
        assert all(got[k].ece == pytest.approx(ece, abs=1e-12) for k in keys)


def test_score_buckets_never_increase_as_scores_fall(spark):
    rng = random.Random(3)
    shares = [5e-324, 1e-300, 0.5, 0.5000000000000001] + [rng.random() ** rng.choice([1, 8, 40]) for _ in range(3000)]
    scores = [-745.0, 36.7368] + [math.log(p) - math.log1p(-p) for p in shares]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    rows = df.select("score", E.score_bucket(F.col("score")).alias("b")).collect()
    ordered = sorted(rows, key=lambda r: -r.score)
    assert all(a.b >= b.b for a, b in zip(ordered, ordered[1:]))
    near_zero = {r.b for r in rows if r.score < math.log(1e-3)}
    assert len(near_zero) > 100


def test_equal_probabilities_tie_and_confident_scores_spread(spark):
    from foldlab.functions.logits import log_odds

    rows = [([0.5, 0.3],), ([0.7, 0.5],), ([100.0, 0.0],), ([200.0, 0.0],), ([1.0],), (None,)]
    odds = [r[0] for r in spark.createDataFrame(rows, "z array<double>").select(log_odds("z")).collect()]
    assert odds[0] == odds[1] and odds[2][0] == odds[3][0] == odds[4][0] and odds[5] is None
    sure = spark.range(1000).select(F.array(F.lit(7.0) + F.col("id") / 200, F.lit(0.0)).alias("z"))
    buckets = sure.groupBy(E.score_bucket(log_odds("z")[0]).alias("b")).count()
    assert buckets.agg(F.max("count")).first()[0] < 10
