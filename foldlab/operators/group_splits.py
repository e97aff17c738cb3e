"""Splits in which linked samples stay together.

Groups are laid end to end in random order on a line for each class, and the parts (test,
and validation and training of each fold) are stretches of that line. A group belongs to
the part in which it starts, so a part's rows are off by less than the largest group, and
not at all where every group is one sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldlab.functions.random import key_bucket, random_key
from foldlab.operators import splits as S
from foldlab.session import Steps

#: The line of the groups that hold samples of several classes.
MIXED = -1


def _placed(groups: DataFrame, room: DataFrame, seed: int) -> DataFrame:
    """The ``split`` and ``fold`` of each group (``group_id``, ``line``, ``n`` samples).

    ``room`` tells how many samples each part takes (``line``, ``split``, ``fold``, ``room``);
    parts are stretched alike where that does not add up to the line's length.
    """
    keyed = groups.withColumn("_key", random_key("group", seed, "group_id")).withColumn("_bucket", key_bucket(F.col("_key")))

    def before(n: str, parts: list[str], order: list[str]) -> Column:
        window = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(n).over(window), F.lit(0))

    # A line's buckets are few, and so are the groups of one bucket.
    buckets = keyed.groupBy("line", "_bucket").agg(F.sum("n").alias("_n"))
    buckets = buckets.select(
        "line", "_bucket", before("_n", ["line"], ["_bucket"]).alias("_offset"), F.sum("_n").over(Window.partitionBy("line")).alias("_length"),
    )
    part = F.struct(F.coalesce("fold", F.lit(-1)).alias("order"), (F.col("split") != "val").alias("later"), "split", "fold", "room")
    parts = room.groupBy("line").agg(F.array_sort(F.collect_list(part)).alias("_parts"), F.sum("room").alias("_room"))
    start = F.col("_offset") + before("n", ["line", "_bucket"], ["_key", "group_id"])
    ends = F.transform("_parts", lambda p, i: F.struct(
        p["split"].alias("split"), p["fold"].alias("fold"),
        F.aggregate(F.slice("_parts", 1, i + 1), F.lit(0).cast("long"), lambda sum_, q: sum_ + q["room"]).alias("end"),
    ))
    lines = buckets.join(parts.withColumn("_parts", ends), "line")
    found = keyed.join(lines, ["line", "_bucket"]).withColumn("_start", start)
    reached = F.filter("_parts", lambda p: F.col("_start") * F.col("_room") < p["end"] * F.col("_length"))
    return found.withColumn("_part", reached[0]).select("group_id", "_part.split", "_part.fold")


def split_groups(
    steps: Steps, samples: DataFrame, test_fraction: float = 0.2, k: int = 5, val_fraction: float = 0.2, seed: int = 1,
) -> DataFrame:
    """Test holdout, ``k`` folds of the rest and a validation part in each, with whole groups only.

    ``samples`` has ``target`` and ``group_id``; ``split`` and ``fold`` (null for test) are
    added. Row numbers follow :func:`foldlab.operators.splits.prepare_splits`. Groups with
    samples of several classes are placed first, and the others fill what room they leave.
    """
    cells = steps.keep(samples.groupBy("group_id", "target").agg(F.count("*").alias("n")), "group-classes")
    groups = cells.groupBy("group_id").agg(
        F.when(F.count("*") > 1, MIXED).otherwise(F.min("target")).alias("line"), F.sum("n").alias("n"),
    )
    parts = S.split_counts(cells.groupBy("target").agg(F.sum("n").alias("n")), (), test_fraction, k, val_fraction)
    parts = steps.keep(parts.withColumnRenamed("n", "room"), "parts")

    whole = parts.groupBy(F.lit(MIXED).alias("line"), "split", "fold").agg(F.sum("room").alias("room"))
    mixed = steps.keep(_placed(groups.where(F.col("line") == MIXED), whole, seed), "mixed-groups")
    taken = cells.join(mixed, "group_id").groupBy("target", "split", "fold").agg((-F.sum("n")).alias("room"))
    left = parts.unionByName(taken).groupBy(F.col("target").alias("line"), "split", "fold").agg(F.greatest(F.sum("room"), F.lit(0)).alias("room"))
    others = _placed(groups.where(F.col("line") != MIXED), left, seed)
    return samples.join(mixed.unionByName(others), "group_id")
