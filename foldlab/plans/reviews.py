"""Reports for people who check the data: doubtful labels and repeated images."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldlab.functions import pixels as PX
from foldlab.functions.logits import softmax
from foldlab.operators import images as I
from foldlab.operators import metrics as E
from foldlab.operators.components import connected_components
from foldlab.operators.group_splits import split_groups
from foldlab.operators.near_copies import near_copies, near_copy_links, pictures
from foldlab.plans.datasets import valid_samples
from foldlab.plans.images import sample_files
from foldlab.plans.models import MAIN_DATASET
from foldlab.plans.updates import extend_splits
from foldlab.session import Steps, run_folder
from foldlab.sources import manifests as IO
from foldlab.sources.tables import read_table

#: Decimal places to which class probabilities are compared, so that rounding decides no tie.
PLACES = 12


def doubtful_labels(samples: DataFrame, predictions: DataFrame, classes: int = 4) -> DataFrame:
    """Samples whose label the models' mean probabilities contradict.

    ``samples`` has ``sample_id`` and ``target``; of ``predictions``, the scored val and test rows
    with ``classes`` logits count that belong to the last epoch of their run and fold.
    ``suggested`` is the class with the highest mean; the label wins a tie, then the smaller class.
    """
    scored = E.scored_rows(predictions.where(F.col("split").isin("val", "test")))
    last = scored.groupBy("run_tag", "fold").agg(F.max("epoch").alias("epoch"))
    rows = scored.join(last, ["run_tag", "fold", "epoch"]).where(F.size("logits") == classes).select("sample_id", softmax("logits").alias("p"))
    means = [F.round(F.avg(F.col("p")[c]), PLACES) for c in range(classes)]
    means = rows.groupBy("sample_id").agg(F.count("*").alias("n_predictions"), F.array(*means).alias("p"))
    suggested = (F.array_position("p", F.array_max("p")) - 1).cast("int")
    found = samples.join(means, "sample_id").withColumn("suggested", suggested)
    found = found.withColumn("p_target", F.get("p", "target")).withColumn("p_suggested", F.array_max("p"))
    return found.where(F.col("p_target").isNull() | (F.col("p_suggested") > F.col("p_target"))).drop("p")


def label_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples to look at again: models that did not train on them agree on another class."""
    samples = valid_samples(spark, tables_dir).select("sample_id", "dataset", "path", "target")
    return doubtful_labels(samples, read_table(spark, tables_dir, "fold_predictions")).select(
        "sample_id", "dataset", "path", "target", "suggested", "n_predictions", "p_target", "p_suggested",
    )


def pixel_digests(images: DataFrame, id_col: str) -> DataFrame:
    """SHA-256 of each readable image's size and RGB pixels, so that grey and colour copies agree."""
    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("digest", T.BinaryType())])

    def digest(r: dict) -> dict:
        rgb = PX.to_rgb(PX.decode(r["pixels"], r["height"], r["width"], r["channels"]))
        return {id_col: r[id_col], "digest": hashlib.sha256(b"%d %d " % rgb.shape[:2] + rgb.tobytes()).digest()}

    return I.map_rows(I.readable(images).select(id_col, "height", "width", "channels", "pixels"), digest, schema)


def duplicate_image_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images with the same pixels under two or more paths, from the listing and the change feed.

    Only digests leave the place where pixels are stored. An image that many files share,
    such as a blank one, is counted before it is shuffled.
    """
    files = read_table(spark, tables_dir, "scan_files").select("file_id", F.concat("folder", F.lit("/"), "file_name").alias("path"))
    events = read_table(spark, tables_dir, "file_events").select("event_id", "path").dropDuplicates(["event_id"])
    listed = pixel_digests(read_table(spark, tables_dir, "scan_images"), "file_id").join(files, "file_id")
    delivered = pixel_digests(read_table(spark, tables_dir, "event_images"), "event_id").join(events, "event_id")
    images = listed.select(F.lit("listing").alias("source"), F.col("file_id").alias("image_id"), "path", "digest").unionByName(
        delivered.select(F.lit("event").alias("source"), F.col("event_id").alias("image_id"), "path", "digest"),
    )
    first = F.min(F.struct(F.col("source") != "listing", "image_id", "source")).alias("first")
    # Paths are counted in two steps, so that no task holds all paths of one image.
    paths = images.groupBy("digest", "path").agg(F.count("*").alias("n"), first)
    groups = paths.groupBy("digest").agg(F.count("*").alias("n_files"), F.sum("n").alias("n_images"), F.min("first").alias("first"))
    return images.join(groups.where("n_files > 1"), "digest").select(
        "source", "image_id", "path", F.col("first.source").alias("first_source"), F.col("first.image_id").alias("first_id"), "n_files", "n_images",
    )


def sample_images(spark: SparkSession, tables_dir: str, samples: DataFrame) -> DataFrame:
    """The image of each sample of :func:`extend_splits`: as listed, or as the file's last event brought it."""
    pixels = ["height", "width", "channels", "pixels"]
    files = sample_files(spark, tables_dir).where(F.col("dataset") == MAIN_DATASET).select("sample_id", "file_id")
    listed = samples.where("not is_new").select("sample_id").join(files, "sample_id").join(read_table(spark, tables_dir, "scan_images"), "file_id")
    last = read_table(spark, tables_dir, "file_events").groupBy("path").agg(F.max_by("event_id", F.struct("event_ts", "event_id")).alias("event_id"))
    new = samples.where("is_new").select("sample_id", "path").join(last, "path").join(read_table(spark, tables_dir, "event_images"), "event_id")
    return listed.select("sample_id", *pixels).unionByName(new.select("sample_id", *pixels))


def sample_pictures(steps: Steps, tables_dir: str, samples: DataFrame) -> DataFrame:
    """The small pictures of the images of :func:`sample_images`, made once and stored."""
    images = steps.keep(sample_images(steps.spark, tables_dir, samples), "images")
    return steps.keep(pictures(I.spread_scan(images), "sample_id"), "pictures")


def near_copies_across_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies of one scan, and whether they leak from training into validation or test."""
    samples = extend_splits(spark, tables_dir)
    pairs = near_copies(sample_pictures(Steps(spark, "near_copies_across_splits"), tables_dir, samples), "sample_id")
    parts = samples.select("sample_id", "split", "fold")
    others = parts.toDF("other_id", "other_split", "other_fold")
    one_tested = (F.col("split") == "test") != (F.col("other_split") == "test")
    same_fold = F.coalesce(F.col("fold") == F.col("other_fold"), F.lit(False)) & (F.col("split") != F.col("other_split"))
    return pairs.join(parts, "sample_id").join(others, "other_id").select(
        "sample_id", "other_id", "similarity", "split", "fold", "other_split", "other_fold", (one_tested | same_fold).alias("leaks"),
    )


def file_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of a path, from the listing and the change feed: when, in what order, present or not, content."""
    listed = read_table(spark, tables_dir, "scan_files").select(
        F.concat("folder", F.lit("/"), "file_name").alias("path"), F.struct(F.col("listed_at").alias("time"), F.lit(0).alias("kind"), F.col("file_id").alias("id")).alias("order"),
        F.lit(True).alias("present"), "content_hash",
    )
    events = read_table(spark, tables_dir, "file_events").dropDuplicates(["event_id"]).select(
        "path", F.struct(F.col("event_ts").alias("time"), F.lit(1).alias("kind"), F.col("event_id").alias("id")).alias("order"),
        (F.col("action") != "deleted").alias("present"), "content_hash",
    )
    return listed.unionByName(events)


def stale_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, how many of its scored scans have changed or vanished since they were last scored.

    A file's last record up to a time tells its state then; an event decides a tie with a
    listing, then the larger id. Each run's changed and deleted samples are written.
    """
    paths = read_table(spark, tables_dir, "manifest_entries").where("path is not null").groupBy("sample_id").agg(F.min("path").alias("path"))
    scored = read_table(spark, tables_dir, "fold_predictions").groupBy("run_tag", "sample_id").agg(F.max("scored_at").alias("scored_at")).join(paths, "sample_id")
    state = F.struct("present", "content_hash")
    known = F.when(F.col("order.time") <= F.col("scored_at"), F.col("order"))
    both = scored.join(file_states(spark, tables_dir), "path", "left").groupBy("run_tag", "sample_id", "path").agg(
        F.max_by(state, known).alias("then"), F.max_by(state, "order").alias("now"),
    )
    equal = F.col("then.content_hash") == F.col("now.content_hash")
    status = (
        F.when(~F.coalesce("then.present", F.lit(False)), "unknown").when(~F.col("now.present"), "deleted")
        .when(equal, "same").when(~equal, "changed").otherwise("unknown")
    )
    out = run_folder(spark, "stale_results")
    IO.write_table(both.select("run_tag", "sample_id", "path", status.alias("status")), f"{out}/samples")
    samples = spark.read.parquet(f"{out}/samples")
    IO.write_table(samples.where(F.col("status").isin("changed", "deleted")), f"{out}/stale")
    return samples.groupBy("run_tag").agg(
        F.count("*").alias("n_samples"), *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("same", "changed", "deleted", "unknown")],
    )


def leak_free_splits(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Splits of the main dataset and its new scans in which copies of one scan stay together.

    Samples of one path and near copies of one picture form a group, directly or through
    others. ``group_id`` is the smallest sample id of a group. The splits are written, one
    folder per split and fold, and the test manifest beside them.
    """
    steps = Steps(spark, "leak_free_splits")
    samples = extend_splits(spark, tables_dir, seed)
    first = samples.groupBy("path").agg(F.min("sample_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    same_path = samples.join(first, "path").select("a", F.col("sample_id").alias("b"))
    links = near_copy_links(steps, sample_pictures(steps, tables_dir, samples), "sample_id").unionByName(same_path)
    groups = connected_components(steps, links).withColumnRenamed("node", "sample_id")
    grouped = samples.join(groups, "sample_id", "left").select("sample_id", "path", "target", F.coalesce("component", "sample_id").alias("group_id"))
    placed = split_groups(steps, steps.keep(grouped, "groups"), seed=seed).select("sample_id", "path", "target", "group_id", "split", "fold")
    IO.write_table(placed, f"{steps.folder}/splits", ("split", "fold"))
    splits = spark.read.schema(placed.schema).parquet(f"{steps.folder}/splits").select(*placed.columns)
    IO.write_table(splits.where("split = 'test'"), f"{steps.folder}/test_manifest")
    return splits
