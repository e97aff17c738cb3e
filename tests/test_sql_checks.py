"""Every query with a stated SQL result equals that SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from foldlab.plans import datasets, datasets_sql, evaluation, evaluation_sql, images, images_sql, models
from foldlab.streaming import feeds, feeds_sql
from tests.conftest import rows_of

CHECKS = {
    "build_manifest": (datasets.build_manifest, datasets_sql.BUILD_MANIFEST_SQL),
    "prepare_splits": (datasets.prepare_splits, datasets_sql.PREPARE_SPLITS_SQL),
    "split_class_counts": (datasets.split_class_counts, datasets_sql.SPLIT_CLASS_COUNTS_SQL),
    "manifest_csv_round_trip": (datasets.manifest_csv_round_trip, datasets_sql.MANIFEST_CSV_ROUND_TRIP_SQL),
    "scan_labelled_files": (datasets.scan_labelled_files, datasets_sql.SCAN_LABELLED_FILES_SQL),
    "filter_by_suffix": (datasets.filter_by_suffix, datasets_sql.FILTER_BY_SUFFIX_SQL),
    "extract_file_index": (datasets.extract_file_index, datasets_sql.EXTRACT_FILE_INDEX_SQL),
    "build_path": (datasets.build_path, datasets_sql.BUILD_PATH_SQL),
    "with_row_id": (datasets.with_row_id, datasets_sql.WITH_ROW_ID_SQL),
    "count_rows": (datasets.count_rows, datasets_sql.COUNT_ROWS_SQL),
    "distinct_classes": (datasets.distinct_classes, datasets_sql.DISTINCT_CLASSES_SQL),
    "class_counts": (datasets.class_counts, datasets_sql.CLASS_COUNTS_SQL),
    "preview": (datasets.preview, datasets_sql.PREVIEW_SQL),
    "encode_labels": (datasets.encode_labels, datasets_sql.ENCODE_LABELS_SQL),
    "split_features_label": (datasets.split_features_label, datasets_sql.SPLIT_FEATURES_LABEL_SQL),
    "category_audit": (datasets.category_audit, datasets_sql.CATEGORY_AUDIT_SQL),
    "unlabelled_folder_report": (datasets.unlabelled_folder_report, datasets_sql.UNLABELLED_FOLDER_REPORT_SQL),
    "repeated_listings": (datasets.repeated_listings, datasets_sql.REPEATED_LISTINGS_SQL),
    "stratified_split": (datasets.stratified_split, datasets_sql.STRATIFIED_SPLIT_SQL),
    "stratified_folds": (datasets.stratified_folds, datasets_sql.STRATIFIED_FOLDS_SQL),
    "shuffle_rows": (datasets.shuffle_rows, datasets_sql.SHUFFLE_ROWS_SQL),
    "softmax": (evaluation.softmax, evaluation_sql.SOFTMAX_SQL),
    "argmax": (evaluation.argmax, evaluation_sql.ARGMAX_SQL),
    "cross_entropy": (evaluation.cross_entropy, evaluation_sql.CROSS_ENTROPY_SQL),
    "mean_loss": (evaluation.mean_loss, evaluation_sql.MEAN_LOSS_SQL),
    "balanced_accuracy": (evaluation.balanced_accuracy, evaluation_sql.BALANCED_ACCURACY_SQL),
    "roc_auc_ovr": (evaluation.roc_auc_ovr, evaluation_sql.ROC_AUC_OVR_SQL),
    "average_precision": (evaluation.average_precision, evaluation_sql.AVERAGE_PRECISION_SQL),
    "evaluate": (evaluation.evaluate, evaluation_sql.EVALUATE_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX_SQL),
    "per_class_metrics": (evaluation.per_class_metrics, evaluation_sql.PER_CLASS_METRICS_SQL),
    "average_fold_metrics": (evaluation.average_fold_metrics, evaluation_sql.AVERAGE_FOLD_METRICS_SQL),
    "metric_summary": (evaluation.metric_summary, evaluation_sql.METRIC_SUMMARY_SQL),
    "run_leaderboard": (evaluation.run_leaderboard, evaluation_sql.RUN_LEADERBOARD_SQL),
    "prediction_restart_dedupe": (evaluation.prediction_restart_dedupe, evaluation_sql.PREDICTION_RESTART_DEDUPE_SQL),
    "attach_labels": (evaluation.attach_labels, evaluation_sql.ATTACH_LABELS_SQL),
    "history_restart_dedupe": (evaluation.history_restart_dedupe, evaluation_sql.HISTORY_RESTART_DEDUPE_SQL),
    "learning_curves": (evaluation.learning_curves, evaluation_sql.LEARNING_CURVES_SQL),
    "select_best_epoch": (evaluation.select_best_epoch, evaluation_sql.SELECT_BEST_EPOCH_SQL),
    "select_last_positive_epoch": (evaluation.select_last_positive_epoch, evaluation_sql.SELECT_LAST_POSITIVE_EPOCH_SQL),
    "best_checkpoint_per_fold": (evaluation.best_checkpoint_per_fold, evaluation_sql.BEST_CHECKPOINT_PER_FOLD_SQL),
    "checkpoint_index": (models.checkpoint_index, evaluation_sql.CHECKPOINT_INDEX_SQL),
    "image_shape_profile": (images.image_shape_profile, images_sql.IMAGE_SHAPE_PROFILE_SQL),
    "join_images_to_manifest": (images.join_images_to_manifest, images_sql.JOIN_IMAGES_TO_MANIFEST_SQL),
    "image_channel_stats": (images.image_channel_stats, images_sql.IMAGE_CHANNEL_STATS_SQL),
    "dataset_channel_stats": (images.dataset_channel_stats, images_sql.DATASET_CHANNEL_STATS_SQL),
    "fold_channel_stats": (images.fold_channel_stats, images_sql.FOLD_CHANNEL_STATS_SQL),
    "to_tensor": (images.to_tensor, images_sql.TO_TENSOR_SQL),
    "normalize": (images.normalize, images_sql.NORMALIZE_SQL),
    "build_samples": (images.build_samples, images_sql.BUILD_SAMPLES_SQL),
    "attach_fold_stats": (images.attach_fold_stats, images_sql.ATTACH_FOLD_STATS_SQL),
    "to_rgb": (images.to_rgb, images_sql.TO_RGB_SQL),
    "score_images": (models.score_images, images_sql.SCORE_IMAGES_SQL),
    "random_vertical_flip": (images.random_vertical_flip, images_sql.RANDOM_VERTICAL_FLIP_SQL),
    "random_horizontal_flip": (images.random_horizontal_flip, images_sql.RANDOM_HORIZONTAL_FLIP_SQL),
    "assign_batches": (datasets.assign_batches, datasets_sql.ASSIGN_BATCHES_SQL),
    "split_within_folds": (datasets.split_within_folds, datasets_sql.SPLIT_WITHIN_FOLDS_SQL),
    "late_event_report": (feeds.late_event_report, feeds_sql.LATE_EVENT_REPORT_SQL),
    "file_catalogue_from_events": (feeds.file_catalogue_from_events, feeds_sql.FILE_CATALOGUE_FROM_EVENTS_SQL),
    "file_event_counts_hourly": (feeds.file_event_counts_hourly, feeds_sql.FILE_EVENT_COUNTS_HOURLY_SQL),
    "new_images_per_class_daily": (feeds.new_images_per_class_daily, feeds_sql.NEW_IMAGES_PER_CLASS_DAILY_SQL),
    "manifest_upsert_from_events": (feeds.manifest_upsert_from_events, feeds_sql.MANIFEST_UPSERT_FROM_EVENTS_SQL),
    "live_validation_metrics": (feeds.live_validation_metrics, feeds_sql.LIVE_VALIDATION_METRICS_SQL),
    "fold_class_balance": (datasets.fold_class_balance, datasets_sql.FOLD_CLASS_BALANCE_SQL),
    "split_leakage_check": (datasets.split_leakage_check, datasets_sql.SPLIT_LEAKAGE_CHECK_SQL),
    "calibration_by_bin": (evaluation.calibration_by_bin, evaluation_sql.CALIBRATION_BY_BIN_SQL),
    "checkpoint_coverage": (evaluation.checkpoint_coverage, evaluation_sql.CHECKPOINT_COVERAGE_SQL),
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_query_equals_sql(spark, sf, con, name):
    job, sql = CHECKS[name]
    got = job(spark, sf)
    cols = got.columns
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    assert want_cols == cols
    want = [dict(zip(want_cols, r)) for r in rel.fetchall()]
    assert rows_of(got.collect(), cols) == rows_of(want, cols)
