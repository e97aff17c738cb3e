"""Structured Streaming jobs over the file change feed and over prediction rows.

Events may arrive weeks late and some are delivered twice. No watermark is set,
because no event may be dropped for lateness: state holds one row per event id
(for exact de-duplication) and one row per output key. Each job checkpoints its
stream under ``workdir``, so a restart with the same ``workdir`` resumes without
losing or repeating input, and each micro-batch writes only the rows it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldlab.functions.paths import file_name_of, has_suffix, last_segment, parent_folder
from foldlab.operators import metrics as E
from foldlab.session import run_folder
from foldlab.sources.tables import read_table, stream_table
from foldlab.streaming.changes import appended, newest

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """Calendar day in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(DAY_MICROS)).cast("int"))


def delay_micros(event: str = "event_ts", arrival: str = "arrival_ts") -> Column:
    return F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(event))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "file_events").dropDuplicates(["event_id"])


def catalogue_stream(events: DataFrame) -> DataFrame:
    """Per path: distinct events and the last event by (event_ts, event_id)."""
    last = F.max_by(
        F.struct("action", "size_bytes", "content_hash", F.col("event_ts").alias("last_event_ts")),
        F.struct("event_ts", "event_id"),
    )
    return events.groupBy("path").agg(F.count(F.lit(1)).alias("n_events"), last.alias("_last")).select(
        "path", "n_events", "_last.*"
    )


def file_catalogue_from_events(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    """Upsert the change feed into a catalogue keyed by path; deleted paths are hidden."""
    workdir = workdir or run_folder(spark, "file_catalogue_from_events")
    table = newest(appended(catalogue_stream(_events(spark, tables_dir)), workdir, "catalogue", "update"), ["path"])
    return table.filter(F.col("action") != "deleted").select("path", "size_bytes", "content_hash", "last_event_ts", "n_events")


def file_event_counts_hourly(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    """Distinct events per one-hour window of event time and action, with late arrivals."""
    workdir = workdir or run_folder(spark, "file_event_counts_hourly")
    late = (delay_micros() > F.lit(HOUR_MICROS)).cast("long")
    counts = (
        _events(spark, tables_dir)
        .groupBy(F.window("event_ts", "1 hour").start.alias("window_start"), "action")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(late).alias("n_late"))
    )
    return newest(appended(counts, workdir, "hourly", "update"), ["window_start", "action"])


def labelled_event_paths(events: DataFrame, class_map: DataFrame, suffix: str = ".jpg") -> DataFrame:
    """Events on paths whose folder ends with '/' + a class name and whose name has the suffix."""
    lookup = class_map.select("category")
    folder = parent_folder("path")
    tagged = events.withColumn("_folder", folder).withColumn("category", last_segment(F.col("_folder")))
    ok = F.col("_folder").contains("/") & has_suffix(file_name_of("path"), suffix)
    return tagged.filter(ok).join(lookup, "category", "inner").drop("_folder")


def new_images_per_class_daily(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    """Distinct labelled image paths created, and deleted, per UTC day and class."""
    workdir = workdir or run_folder(spark, "new_images_per_class_daily")
    events = labelled_event_paths(_events(spark, tables_dir), read_table(spark, tables_dir, "class_map"))
    changes = (
        events.filter(F.col("action").isin("created", "deleted"))
        .withColumn("day", utc_day("event_ts"))
        .dropDuplicates(["day", "category", "action", "path"])
        .groupBy("day", "category")
        .agg(
            F.sum((F.col("action") == "created").cast("long")).alias("n_created"),
            F.sum((F.col("action") == "deleted").cast("long")).alias("n_deleted"),
        )
    )
    return newest(appended(changes, workdir, "daily", "update"), ["day", "category"]).filter(F.col("n_created") >= 1)


# ---- batch reports over the feed ---------------------------------------------------

def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of change time: events, those delivered over a day late, worst delay."""
    events = read_table(spark, tables_dir, "file_events").dropDuplicates(["event_id"])
    d = delay_micros()
    return events.groupBy(utc_day("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum((d > F.lit(DAY_MICROS)).cast("long")).alias("n_late"),
        F.floor(F.max(d) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def manifest_upsert_from_events(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    """The labelled file set after merging the change feed into the listing.

    Per labelled path the latest record decides: a listing row counts as present
    at listed_at, an event at event_ts (deleted is absent); an event wins a tie
    with a listing, and a later event id wins a tie between events. The merged
    table is written keyed by path; a rerun writes the same table.
    """
    workdir = workdir or run_folder(spark, "manifest_upsert_from_events")
    class_map = read_table(spark, tables_dir, "class_map")
    listing = read_table(spark, tables_dir, "scan_files").select(
        F.concat(F.col("folder"), F.lit("/"), F.col("file_name")).alias("path"), "listed_at"
    )
    listed = labelled_event_paths(listing, class_map).select(
        "path", "category", F.col("listed_at").alias("time"), F.lit(0).alias("prio"),
        F.lit(-1).cast("long").alias("event_id"), F.lit(True).alias("present"), F.lit(True).alias("from_listing"),
    )
    events = labelled_event_paths(read_table(spark, tables_dir, "file_events").dropDuplicates(["event_id"]), class_map).select(
        "path", "category", F.col("event_ts").alias("time"), F.lit(1).alias("prio"), "event_id",
        (F.col("action") != "deleted").alias("present"), F.lit(False).alias("from_listing"),
    )
    merged = (
        listed.unionByName(events)
        .groupBy("path")
        .agg(
            F.max_by(F.struct("present", "time", "category"), F.struct("time", "prio", "event_id")).alias("_d"),
            F.max("from_listing").alias("in_listing"),
        )
        .select("path", "_d.category", "in_listing", F.col("_d.time").alias("last_change"), "_d.present")
    )
    out = f"{workdir}/manifest"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).filter("present").select("path", "category", "in_listing", "last_change")


# ---- live validation scores -------------------------------------------------------

PRED_KEY = ["run_tag", "fold", "epoch", "split", "sample_id"]
RUN_GROUP = ["run_tag", "fold", "epoch"]


def live_validation_metrics(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    """Per run, fold and epoch, evaluate's scores over validation rows as they stream in.

    A group's class count K is its longest logit row, which later rows can
    change, and the kept copy of a sample is the latest among rows that are
    valid for that K. So the stream keeps, per prediction key, the latest row of
    each logit count and row validity (a re-scored row replaces the earlier one
    of its kind); that is a handful of rows per key. Each micro-batch appends
    the rows it changed; the newest ones are scored once all input is read,
    with the same rule as the batch evaluation.
    """
    workdir = workdir or run_folder(spark, "live_validation_metrics")
    preds = stream_table(spark, tables_dir, "fold_predictions").filter(F.col("split") == "val")
    row_ok = (
        F.col("target").isNotNull() & E.valid_logits("logits") & (F.col("target") >= 0) & (F.col("target") < F.size("logits"))
    )
    kind = ["_n_logits", "_row_ok"]
    payload = F.struct("pred_id", "target", "batch_no", "logits", "scored_at")
    latest = (
        preds.filter(F.col("logits").isNotNull())
        .withColumn("_n_logits", F.size("logits"))
        .withColumn("_row_ok", row_ok)
        .groupBy(*PRED_KEY, *kind)
        .agg(F.max_by(payload, F.struct(F.col("scored_at"), -F.col("pred_id"))).alias("_p"))
        .select(*PRED_KEY, *kind, "_p.*")
    )
    rows = newest(appended(latest, workdir, "predictions", "update"), PRED_KEY + kind)
    group = [*RUN_GROUP, "split"]
    return E.evaluate(E.scored_rows(rows, group), group).drop("split").select(
        *RUN_GROUP, "loss", "balanced_accuracy", "roc_auc", "average_precision", "n_rows",
    )
