"""foldlab: Spark jobs for labelled image datasets and classifier evaluation.

The package turns folder listings of labelled scans into manifests, makes exact,
seeded, stratified holdouts and folds, computes channel statistics, preprocesses
and augments pixels, trains and scores linear models per fold, and reports loss,
balanced accuracy, ROC-AUC and average precision across epochs, folds and runs.

Layout:
  sources/    table readers with declared schemas, CSV manifests, model stores
  functions/  Column-level helpers (paths, labels, seeded draws, logits)
  operators/  DataFrame-to-DataFrame operators (splits, metrics, pixel jobs)
  plans/      runnable jobs over a folder of tables: (spark, tables_dir) -> DataFrame
  streaming/  Structured Streaming jobs over the file change feed and predictions
"""

__version__ = "0.1.0"
