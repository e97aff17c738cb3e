"""Training triplets: for anchors and their positives, the negatives that are hard to tell from them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldlab.session import Steps

#: Vector components in one shard, and of the anchors that visit it in one group.
SHARD_VALUES = 1 << 20
ANCHOR_VALUES = 4 << 20
#: Dimensions whose products are added up between two looks at the bounds.
STRIDE = 8
#: Each round visits so many times the shards visited before, with what those have shown.
GROWTH = 16

_WINDOWS = "array<struct<key:long,low:long,high:long>>"


class Index(NamedTuple):
    """Vectors of a shard, dimensions from the strongest down, without what no score needs.

    ``posted`` is the number of strides of each row that are in the index; ``norms[:, s]``
    is the length of a row from stride s on.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray
    posted: np.ndarray
    norms: np.ndarray


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Length of each row from every stride on, and 0 for the end."""
    squares = np.add.reduceat(vectors.astype(float) ** 2, np.arange(0, vectors.shape[1], STRIDE), axis=1)
    return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1)), axis=1))


def inverted_index(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, floor: float) -> Index:
    """Index the vectors for anchors that ask for a score of ``floor`` times their length or more.

    The last dimensions of a row are left out as long as their length is below ``floor``:
    alone they cannot lift any score to what is asked for.
    """
    order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=0), kind="stable")
    vectors = np.ascontiguousarray(vectors[:, order])
    norms = _norms(vectors)
    return Index(ids, labels, vectors, order, (norms[:, :-1] * (1 + 1e-9) >= floor).sum(axis=1), norms)


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; in doubles where those are exact."""
    most = float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query)
    if most < 2**53:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    return (vectors.astype(object) @ query.astype(object)).astype(np.int64)


def upper_bounds(index: Index, query: np.ndarray, low: float) -> np.ndarray:
    """What each row can score at most; minus infinity for rows that cannot reach ``low``.

    Products are added up stride by stride over the rows that have it in the index. A row
    is dropped once its sum and the lengths of what remains stay below ``low``.
    """
    lengths = _norms(query[None, :])[0]
    slack = 1e-3 + 1e-9 * lengths[0] * index.norms[:, 0].max(initial=0)  # so that rounding never hides a row
    total = np.zeros(len(index.ids))
    bound = index.norms[:, 0] * lengths[0] + slack
    bound[(index.posted == 0) | (bound < low)] = -np.inf
    rows = np.flatnonzero(bound >= low)
    for s, start in enumerate(range(0, len(query), STRIDE)):
        rows = rows[index.posted[rows] > s]
        total[rows] += index.vectors[rows, start:start + STRIDE].astype(float) @ query[start:start + STRIDE].astype(float)
        bound[rows] = total[rows] + index.norms[rows, s + 1] * lengths[s + 1] + slack
        reached = bound[rows] >= low
        bound[rows[~reached]] = -np.inf
        rows = rows[reached]
    return bound


def fill_windows(
    index: Index, query: np.ndarray, own_id: int, allowed: np.ndarray, windows: list[dict], count: int,
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each window of scores its ``count`` best allowed rows: key, ids and scores.

    The rows with the highest bounds are scored first. No other row scores above the next
    bound, so all rows above that threshold are known; it is lowered until every window
    holds ``count`` of them or no row is left.
    """
    query = query[index.order]
    low = min((-np.inf if w["low"] is None else float(w["low"]) for w in windows), default=np.inf)
    bounds = np.where(allowed & (index.ids != own_id), upper_bounds(index, query, low), -np.inf)
    rows = np.flatnonzero(bounds > -np.inf)
    rows = rows[np.argsort(-bounds[rows], kind="stable")]
    scores, tried, more = np.empty(0, np.int64), 0, 8 * count
    while True:
        scores = np.append(scores, products(index.vectors[rows[tried:tried + more]], query))
        tried = len(scores)
        threshold = bounds[rows[tried]] if tried < len(rows) else -np.inf
        found = []
        for w in windows:
            inside = np.ones(tried, bool)
            if w["low"] is not None:
                inside &= scores >= w["low"]
            if w["high"] is not None:
                inside &= scores <= w["high"]
            found.append(np.flatnonzero(inside))
        if threshold == -np.inf or all((scores[f] > threshold).sum() >= count for f in found):
            break
        more = 3 * tried
    results = []
    for w, f in zip(windows, found, strict=True):
        ids = index.ids[rows[f]]
        best = np.lexsort((ids, -scores[f]))[:count]
        results.append((w["key"], ids[best], scores[f][best]))
    return results


def _matrix(table: pa.Table) -> np.ndarray:
    return np.asarray(table["vector"].combine_chunks().flatten()).reshape(len(table), -1)


def _visited(shard: pa.Table, anchors: pa.Table, same: bool, count: int) -> pa.Table:
    """What the anchors of a group find in a shard."""
    found = []
    if len(shard) and len(anchors):
        queries, windows = _matrix(anchors), anchors["windows"].to_pylist()
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        asked = [min(-np.inf if w["low"] is None else w["low"] for w in ws) for ws in windows]
        floor = min(a / n if n and a > 0 else 0.0 for a, n in zip(asked, lengths.tolist(), strict=True))
        index = inverted_index(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard), floor)
        for anchor, label, query, ws in zip(anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(), queries, windows, strict=True):
            allowed = (index.labels == label) == same
            found += [(anchor, *rest) for rest in fill_windows(index, query, anchor, allowed, ws, count)]
    sizes = [len(ids) for *_, ids, _ in found]
    joined = lambda k: np.concatenate([np.empty(0, np.int64), *[f[k] for f in found]])
    return pa.table({
        "anchor_id": np.repeat(np.array([f[0] for f in found], np.int64), sizes), "key": np.repeat(np.array([f[1] for f in found], np.int64), sizes),
        "vec_id": joined(2), "score": joined(3),
    })


def _best(found: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def _filled(steps: Steps, vectors: DataFrame, shards: int, anchors: DataFrame, windows: DataFrame, same: bool, count: int) -> DataFrame:
    """The ``count`` best rows in each window (``anchor_id``, ``key``, ``low``, ``high``) over all shards.

    Every anchor starts at one shard. The scores that its windows hold by then are the
    thresholds for more shards, and so on until it has visited all.
    """
    found, done = None, 0
    size = anchors.agg(F.sum(F.size("vector"))).first()[0] or 0
    while done < shards:
        until = min(shards, max(1, GROWTH * done))
        asked = windows
        if found is not None:
            least = found.groupBy("anchor_id", "key").agg(F.when(F.count("*") >= count, F.min("score")).alias("least"))
            asked = windows.join(least, ["anchor_id", "key"], "left").withColumn("low", F.greatest("low", "least"))
        asked = asked.where("low is null or high is null or low <= high").groupBy("anchor_id").agg(F.collect_list(F.struct("key", "low", "high")).cast(_WINDOWS).alias("windows"))
        parts = max(1, -(-size * (until - done) // shards // ANCHOR_VALUES))
        visits = anchors.join(asked, "anchor_id").withColumn("step", F.explode(F.sequence(F.lit(done), F.lit(until - 1)))).select(
            "size", F.pmod(F.xxhash64("anchor_id") + F.col("step"), F.lit(shards)).cast("int").alias("shard"),
            F.pmod(F.xxhash64("anchor_id", F.lit(1)), F.lit(parts)).cast("int").alias("part"), "anchor_id", "label", "vector", "windows",
        )
        copies = vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        keys = ["size", "shard", "part"]
        new = copies.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(
            lambda shard, anchors: _visited(shard, anchors, same, count), "anchor_id long, key long, vec_id long, score long",
        )
        found = steps.keep(_best(new if found is None else found.drop("rank").unionByName(new), count), "found")
        done = until
    return found


def hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """For each anchor and positive, the best-scoring negatives within a window below the positive.

    ``rows`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers; those for
    which the SQL condition ``is_anchor`` holds are anchors. Scores are inner products with
    the anchor, ties go to the smaller ``vec_id``. An anchor's positives are its first
    ``positives`` other rows of the same label. Its negatives for a positive are the first
    ``negatives`` rows of other labels that score from ``low`` to ``high`` percent of what the
    positive scores; a positive with a negative score has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``
    and ``negative_score``; a window with fewer rows returns those.

    Rows without a ``vec_id`` or ``label``, and null, empty or partly null vectors, take no
    part; of rows with the same ``vec_id``, the smallest one by label and vector does.
    Vectors are compared with those of the same length. Other columns are ignored.
    """
    steps = Steps(rows.sparkSession, "hard-negatives")
    whole = rows.where("vec_id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    least = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))).alias("row")
    whole = whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(least).select("vec_id", "row.label", "row.vector", F.size("row.vector").alias("size"))
    whole = steps.keep(whole, "vectors")
    shards = max(1, -(-(whole.agg(F.sum("size")).first()[0] or 0) // SHARD_VALUES))
    vectors = whole.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    anchors = steps.keep(whole.where(is_anchor).withColumnRenamed("vec_id", "anchor_id"), "anchors")

    nothing = F.lit(None).cast("long")
    anywhere = anchors.select("anchor_id", F.lit(0).cast("long").alias("key"), nothing.alias("low"), nothing.alias("high"))
    near = _filled(steps, vectors, shards, anchors, anywhere, True, positives)
    near = near.select("anchor_id", F.col("vec_id").alias("key"), F.col("score").alias("positive_score"))
    part = lambda percent, more: F.expr(f"({percent} * cast(positive_score as decimal(20, 0)) + {more}) div 100")
    windows = near.where("positive_score >= 0").select("anchor_id", "key", part(low, 99).alias("low"), part(high, 0).alias("high"))
    found = _filled(steps, vectors, shards, anchors, windows.where("low <= high"), False, negatives)
    return found.join(near, ["anchor_id", "key"]).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
