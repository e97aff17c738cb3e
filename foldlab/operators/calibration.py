"""Temperature scaling: one number per group that corrects over- or underconfident logits."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldlab.functions.logits import cross_entropy

LOWEST, HIGHEST = 0.05, 20.0
#: Temperatures tried in one pass, and passes; each pass looks closer around the best one.
TRIED = 12
PASSES = 6


def _loss_at(temperature: Column) -> Column:
    return cross_entropy(F.transform("logits", lambda z: z / temperature), "target")


def losses(rows: DataFrame, group: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Mean cross-entropy of each group as it is (``loss``) and at its ``temperature`` (``calibrated``)."""
    return rows.groupBy(*group, *keep).agg(F.avg(cross_entropy("logits", "target")).alias("loss"), F.avg(_loss_at(F.col("temperature"))).alias("calibrated"))


def best_temperatures(rows: DataFrame, group: Sequence[str], folder: str) -> DataFrame:
    """The ``temperature`` from ``LOWEST`` to ``HIGHEST`` with the least mean cross-entropy in each group.

    The loss is convex in 1 / temperature, so the best of a row of temperatures has the
    least one next to it. Every pass averages the losses at ``TRIED`` temperatures for all
    groups at once and narrows the range to the neighbours of the best; only those
    averages are shuffled. Passes are stored in ``folder``.
    """
    spark, group = rows.sparkSession, list(group)
    # A row's loss at t is best / t + log(sum(exp(below / t))), with the largest logit taken out.
    most = F.array_max("logits")
    rows = rows.select(*group, (most - F.get("logits", "target")).alias("best"), F.transform("logits", lambda z: z - most).alias("below"))
    loss = lambda t: F.col("best") / t + F.log(F.aggregate("below", F.lit(0.0), lambda total, z: total + F.exp(z / t)))
    ranges = rows.select(*group).distinct().withColumn("low", F.lit(math.log(LOWEST))).withColumn("high", F.lit(math.log(HIGHEST)))
    for n in range(PASSES):
        ranges.write.parquet(f"{folder}/{n}")
        ranges = spark.read.parquet(f"{folder}/{n}")
        at = [F.exp(F.col("low") + (F.col("high") - F.col("low")) * i / (TRIED - 1)).alias(f"t_{i}") for i in range(TRIED)]
        tried = rows.join(ranges.select(*group, "low", "high", *at), group).groupBy(*group, "low", "high").agg(
            *[F.avg(loss(F.col(f"t_{i}"))).alias(f"loss_{i}") for i in range(TRIED)],
        )
        found = F.array(*[f"loss_{i}" for i in range(TRIED)])
        best = F.array_position(found, F.array_min(found)) - 1
        step = (F.col("high") - F.col("low")) / (TRIED - 1)
        place = F.col("low") + step * best
        ranges = tried.select(
            *group, F.greatest("low", place - step).alias("low"), F.least("high", place + step).alias("high"), place.alias("place"),
        )
    return ranges.select(*group, F.exp("place").alias("temperature"))
