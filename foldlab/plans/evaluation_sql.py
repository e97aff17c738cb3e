"""SQL statements of what the evaluation jobs compute, for checking them in DuckDB."""

_G = "run_tag, fold, epoch, split"

# Scored rows with softmax probabilities, first-largest prediction and row loss.
SCORED_ROWS = f"""
k AS (SELECT {_G}, max(len(logits)) AS kk FROM fold_predictions WHERE logits IS NOT NULL GROUP BY {_G}),
v AS (
  SELECT p.*, k.kk FROM fold_predictions p JOIN k USING ({_G})
  WHERE p.target IS NOT NULL AND p.logits IS NOT NULL AND len(p.logits) = k.kk
    AND NOT list_bool_or(list_transform(p.logits, lambda x: x IS NULL))
    AND p.target >= 0 AND p.target < k.kk
),
d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_G}, sample_id ORDER BY scored_at DESC, pred_id ASC) AS rn FROM v)
  WHERE rn = 1
),
s1 AS (SELECT *, list_max(logits) AS m FROM d),
s2 AS (SELECT *, list_transform(logits, lambda x: exp(x - m)) AS e FROM s1),
s3 AS (SELECT *, list_reduce(e, lambda a, b: a + b) AS den FROM s2),
sc AS (
  SELECT *, list_transform(e, lambda x: x / den) AS probs, m + ln(den) - logits[target + 1] AS loss,
         CAST(list_position(logits, m) - 1 AS INTEGER) AS prediction
  FROM s3
)
"""

# Log-odds of each class against all others, to nine decimals, as the score to rank by.
_ODDS = """
list_transform(logits, lambda x, i: round(greatest(-745.0, least(36.7368, coalesce(x - (
  list_max(list_filter(logits, lambda y, j: j <> i))
  + ln(list_sum(list_transform(list_filter(logits, lambda y, j: j <> i), lambda y: exp(y - list_max(list_filter(logits, lambda u, k: k <> i))))))
), 36.7368))), 9))
"""

_LOSS = f"""
bl AS (SELECT {_G}, batch_no, avg(loss) AS b FROM sc GROUP BY {_G}, batch_no),
loss AS (
  SELECT {_G}, avg(b) AS batch_loss, CAST(count(*) AS BIGINT) AS n_batches FROM bl GROUP BY {_G}
),
rowloss AS (SELECT {_G}, avg(loss) AS row_loss, CAST(count(*) AS BIGINT) AS n_rows FROM sc GROUP BY {_G})
"""

_BA = f"""
rc AS (SELECT {_G}, target, avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS r FROM sc GROUP BY {_G}, target),
ba AS (SELECT {_G}, avg(r) AS balanced_accuracy FROM rc GROUP BY {_G})
"""

_RANK = f"""
ex AS (SELECT {_G}, target, unnest({_ODDS}) AS score, unnest(range(len(logits))) AS cls FROM sc),
ties AS (
  SELECT {_G}, cls, score, CAST(sum(CASE WHEN target = cls THEN 1 ELSE 0 END) AS BIGINT) AS pos,
         CAST(sum(CASE WHEN target <> cls THEN 1 ELSE 0 END) AS BIGINT) AS neg
  FROM ex GROUP BY {_G}, cls, score
),
run AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY {_G}, cls) AS pp, sum(neg) OVER (PARTITION BY {_G}, cls) AS nn
  FROM ties WINDOW w AS (PARTITION BY {_G}, cls ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
terms AS (
  SELECT {_G}, cls, max(pp) AS pp, max(nn) AS nn,
         CASE WHEN max(pp) > 0 AND max(nn) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(pp) * max(nn)) END AS auc,
         CASE WHEN max(pp) > 0 THEN sum(CASE WHEN pos > 0 THEN pos * tp / (tp + fp) ELSE 0 END) / max(pp) END AS ap
  FROM run GROUP BY {_G}, cls
),
macro AS (
  SELECT {_G},
         CASE WHEN count(*) > 2 AND count(auc) = count(*) THEN avg(auc) END AS roc_auc,
         CASE WHEN count(ap) = count(*) THEN avg(ap) END AS average_precision
  FROM terms GROUP BY {_G}
)
"""

_EVAL = "WITH " + SCORED_ROWS + "," + _LOSS + "," + _BA + "," + _RANK

SOFTMAX_SQL = """
WITH s1 AS (SELECT pred_id, logits, list_max(logits) AS m FROM fold_predictions),
s2 AS (SELECT *, list_transform(logits, lambda x: exp(x - m)) AS e FROM s1),
s3 AS (SELECT *, list_reduce(e, lambda a, b: a + b) AS den FROM s2)
SELECT pred_id, CASE WHEN logits IS NOT NULL AND len(logits) > 0 AND NOT list_bool_or(list_transform(logits, lambda x: x IS NULL))
                     THEN list_transform(e, lambda x: x / den) END AS probs
FROM s3
"""

ARGMAX_SQL = """
SELECT pred_id, CASE WHEN logits IS NOT NULL AND len(logits) > 0 AND NOT list_bool_or(list_transform(logits, lambda x: x IS NULL))
                     THEN CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END AS prediction
FROM fold_predictions
"""

CROSS_ENTROPY_SQL = """
WITH s1 AS (SELECT pred_id, logits, target, list_max(logits) AS m FROM fold_predictions)
SELECT pred_id, CASE WHEN logits IS NOT NULL AND len(logits) > 0 AND NOT list_bool_or(list_transform(logits, lambda x: x IS NULL))
                          AND target IS NOT NULL AND target >= 0 AND target < len(logits)
                     THEN m + ln(list_reduce(list_transform(logits, lambda x: exp(x - m)), lambda a, b: a + b)) - logits[target + 1] END AS loss
FROM s1
"""

MEAN_LOSS_SQL = "WITH " + SCORED_ROWS + "," + _LOSS + f"""
SELECT {_G}, batch_loss, row_loss, n_batches FROM loss JOIN rowloss USING ({_G})
"""

BALANCED_ACCURACY_SQL = "WITH " + SCORED_ROWS + "," + _BA + f" SELECT {_G}, balanced_accuracy FROM ba"

ROC_AUC_OVR_SQL = "WITH " + SCORED_ROWS + "," + _RANK + f" SELECT {_G}, roc_auc FROM macro"

AVERAGE_PRECISION_SQL = "WITH " + SCORED_ROWS + "," + _RANK + f" SELECT {_G}, average_precision FROM macro"

EVALUATE_SQL = _EVAL + f"""
SELECT {_G}, batch_loss AS loss, balanced_accuracy, roc_auc, average_precision, n_rows
FROM loss JOIN rowloss USING ({_G}) JOIN ba USING ({_G}) JOIN macro USING ({_G})
"""

CONFUSION_MATRIX_SQL = "WITH " + SCORED_ROWS + f"""
SELECT {_G}, target, prediction, count(*) AS n FROM sc GROUP BY {_G}, target, prediction
"""

PER_CLASS_METRICS_SQL = "WITH " + SCORED_ROWS + "," + _RANK + f""",
bt AS (SELECT {_G}, target AS cls, count(*) AS np, sum(CASE WHEN prediction = target THEN 1 ELSE 0 END) AS hits FROM sc GROUP BY {_G}, target),
bp AS (SELECT {_G}, prediction AS cls, count(*) AS npred, sum(CASE WHEN prediction = target THEN 1 ELSE 0 END) AS rights FROM sc GROUP BY {_G}, prediction)
SELECT t.run_tag, t.fold, t.epoch, t.split, CAST(t.cls AS INTEGER) AS target, CAST(t.pp AS BIGINT) AS positives,
       bt.hits / bt.np AS recall, bp.rights / bp.npred AS precision, t.auc, t.ap
FROM terms t
LEFT JOIN bt ON t.run_tag = bt.run_tag AND t.fold = bt.fold AND t.epoch = bt.epoch AND t.split = bt.split AND t.cls = bt.cls
LEFT JOIN bp ON t.run_tag = bp.run_tag AND t.fold = bp.fold AND t.epoch = bp.epoch AND t.split = bp.split AND t.cls = bp.cls
"""

_TEST_EVAL = EVALUATE_SQL.replace("FROM fold_predictions", "FROM (SELECT * FROM fold_predictions WHERE split = 'test')")

_AVERAGED = f"""
WITH ev AS ({_TEST_EVAL}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_tag, fold ORDER BY epoch DESC) AS rn FROM ev) WHERE rn = 1),
avgd AS (
  SELECT run_tag, avg(loss) AS loss, avg(balanced_accuracy) AS balanced_accuracy, avg(roc_auc) AS roc_auc,
         avg(average_precision) AS average_precision, count(*) AS n_folds
  FROM latest GROUP BY run_tag
)
"""

AVERAGE_FOLD_METRICS_SQL = _AVERAGED + "SELECT run_tag, loss, balanced_accuracy, roc_auc, average_precision, n_folds FROM avgd"

METRIC_SUMMARY_SQL = _AVERAGED + """,
long AS (
  SELECT run_tag, 1 AS position, 'balanced_accuracy' AS metric, balanced_accuracy AS value FROM avgd
  UNION ALL SELECT run_tag, 2, 'roc_auc', roc_auc FROM avgd
  UNION ALL SELECT run_tag, 3, 'average_precision', average_precision FROM avgd
)
SELECT run_tag, CAST(position AS INTEGER) AS position, metric, value,
       CASE WHEN value IS NOT NULL THEN printf('%.2f', round(value, 2)) END AS label
FROM long
"""

RUN_LEADERBOARD_SQL = _AVERAGED + """
SELECT a.run_tag, c.model, c.num_classes, c.epochs, a.balanced_accuracy, a.roc_auc, a.average_precision,
       CAST(row_number() OVER (PARTITION BY c.num_classes ORDER BY a.balanced_accuracy DESC NULLS LAST, encode(a.run_tag)) AS INTEGER) AS rank
FROM avgd a JOIN run_configs c ON a.run_tag = c.run_tag
"""

PREDICTION_RESTART_DEDUPE_SQL = f"""
SELECT {_G}, sample_id, pred_id, scored_at, n_copies FROM (
  SELECT *, row_number() OVER (PARTITION BY {_G}, sample_id ORDER BY scored_at DESC, pred_id ASC) AS rn,
         count(*) OVER (PARTITION BY {_G}, sample_id) AS n_copies
  FROM fold_predictions
) WHERE rn = 1
"""

ATTACH_LABELS_SQL = """
WITH s AS (
  SELECT DISTINCT m.sample_id, m.category, c.target AS manifest_target
  FROM manifest_entries m JOIN class_map c ON m.category = c.category WHERE m.path IS NOT NULL
)
SELECT p.pred_id, p.sample_id, s.category, s.manifest_target, p.target, p.target = s.manifest_target AS agrees
FROM fold_predictions p JOIN s ON p.sample_id = s.sample_id
"""

_LATEST_LOG = """
logs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_tag, fold, epoch ORDER BY logged_at DESC, log_id DESC) AS rn,
           count(*) OVER (PARTITION BY run_tag, fold, epoch) AS n_logged
    FROM train_history
  ) WHERE rn = 1
)
"""

HISTORY_RESTART_DEDUPE_SQL = "WITH " + _LATEST_LOG + """
SELECT run_tag, fold, epoch, log_id, train_loss, val_loss, balanced_accuracy, roc_auc, average_precision, n_logged FROM logs
"""

LEARNING_CURVES_SQL = "WITH " + _LATEST_LOG + """,
firsts AS (SELECT run_tag, fold, arg_min(roc_auc, epoch) AS first_auc FROM logs GROUP BY run_tag, fold),
long AS (
  SELECT run_tag, fold, 'train_loss' AS metric, epoch, train_loss AS value FROM logs
  UNION ALL SELECT run_tag, fold, 'val_loss', epoch, val_loss FROM logs
  UNION ALL SELECT run_tag, fold, 'balanced_accuracy', epoch, balanced_accuracy FROM logs
  UNION ALL SELECT run_tag, fold, 'average_precision', epoch, average_precision FROM logs
  UNION ALL SELECT l.run_tag, l.fold, 'roc_auc', l.epoch, l.roc_auc FROM logs l
    JOIN firsts f ON l.run_tag = f.run_tag AND l.fold = f.fold WHERE f.first_auc IS NOT NULL
)
SELECT run_tag, fold, metric, CAST(epoch + 1 AS INTEGER) AS epoch_number, value FROM long
"""

SELECT_BEST_EPOCH_SQL = "WITH " + _LATEST_LOG + """
SELECT run_tag, fold, epoch, balanced_accuracy, val_loss FROM (
  SELECT *, row_number() OVER (PARTITION BY run_tag, fold ORDER BY balanced_accuracy DESC, epoch ASC) AS rk
  FROM logs WHERE balanced_accuracy > 0
) WHERE rk = 1
"""

SELECT_LAST_POSITIVE_EPOCH_SQL = "WITH " + _LATEST_LOG + """
SELECT run_tag, fold, epoch, balanced_accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY run_tag, fold ORDER BY epoch DESC) AS rk
  FROM logs WHERE balanced_accuracy > 0
) WHERE rk = 1
"""

BEST_CHECKPOINT_PER_FOLD_SQL = "WITH " + _LATEST_LOG + """,
best AS (
  SELECT run_tag, fold, epoch FROM (
    SELECT *, row_number() OVER (PARTITION BY run_tag, fold ORDER BY balanced_accuracy DESC, epoch ASC) AS rk
    FROM logs WHERE balanced_accuracy > 0
  ) WHERE rk = 1
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_tag, fold, epoch ORDER BY saved_at DESC, ckpt_id DESC) AS rn
    FROM model_checkpoints
  ) WHERE rn = 1
)
SELECT b.run_tag, b.fold, b.epoch, k.ckpt_id, k.path, k.ckpt_id IS NOT NULL AS has_checkpoint
FROM best b LEFT JOIN kept k ON b.run_tag = k.run_tag AND b.fold = k.fold AND b.epoch = k.epoch
"""

CHECKPOINT_INDEX_SQL = """
SELECT run_tag, fold, epoch, ckpt_id, path, saved_at, num_classes, CAST(len(weights) AS INTEGER) AS n_weights FROM (
  SELECT *, row_number() OVER (PARTITION BY run_tag, fold, epoch ORDER BY saved_at DESC, ckpt_id DESC) AS rn
  FROM model_checkpoints
) WHERE rn = 1
"""

CALIBRATION_BY_BIN_SQL = "WITH " + SCORED_ROWS + f""",
cal AS (
  SELECT {_G}, CAST(least(floor(list_max(probs) * 10), 9) AS INTEGER) AS bin, list_max(probs) AS conf,
         CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END AS hit
  FROM sc
),
cells AS (SELECT {_G}, bin, CAST(count(*) AS BIGINT) AS n, avg(conf) AS confidence, avg(hit) AS accuracy FROM cal GROUP BY {_G}, bin),
tot AS (SELECT {_G}, sum(n) AS total FROM cells GROUP BY {_G}),
ece AS (
  SELECT {_G}, sum(n / total * abs(accuracy - confidence)) AS ece
  FROM cells JOIN tot USING ({_G}) GROUP BY {_G}
)
SELECT {_G}, bin, n, confidence, accuracy, ece FROM cells JOIN ece USING ({_G})
"""

CHECKPOINT_COVERAGE_SQL = "WITH " + _LATEST_LOG + """,
best AS (
  SELECT run_tag, fold, epoch FROM (
    SELECT *, row_number() OVER (PARTITION BY run_tag, fold ORDER BY balanced_accuracy DESC, epoch ASC) AS rk
    FROM logs WHERE balanced_accuracy > 0
  ) WHERE rk = 1
),
lg AS (SELECT run_tag, fold, epoch, count(*) AS n_logged FROM train_history GROUP BY run_tag, fold, epoch),
sv AS (SELECT run_tag, fold, epoch, count(*) AS n_saved FROM model_checkpoints GROUP BY run_tag, fold, epoch),
k AS (
  SELECT coalesce(lg.run_tag, sv.run_tag) AS run_tag, coalesce(lg.fold, sv.fold) AS fold,
         coalesce(lg.epoch, sv.epoch) AS epoch,
         CAST(coalesce(lg.n_logged, 0) AS BIGINT) AS n_logged, CAST(coalesce(sv.n_saved, 0) AS BIGINT) AS n_saved
  FROM lg FULL OUTER JOIN sv ON lg.run_tag = sv.run_tag AND lg.fold = sv.fold AND lg.epoch = sv.epoch
)
SELECT k.run_tag, k.fold, k.epoch, k.n_logged, k.n_saved, b.epoch IS NOT NULL AS is_best,
       CASE WHEN k.n_logged > 0 AND k.n_saved > 0 THEN 'logged_and_saved'
            WHEN k.n_logged > 0 THEN 'logged_only' ELSE 'saved_only' END AS status
FROM k LEFT JOIN best b ON k.run_tag = b.run_tag AND k.fold = b.fold AND k.epoch = b.epoch
"""
