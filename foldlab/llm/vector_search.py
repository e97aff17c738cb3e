"""Exact search for the vectors with the largest inner products, over ball trees."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldlab.session import Steps

#: Vectors in one tree, in one of its leaves, and queries that one task holds at a time.
SHARD = 8192
LEAF = 256
QUERIES = 8192


class Tree(NamedTuple):
    """Vectors in the order of the leaves; node n covers ``spans[n]`` and has children or none (-1)."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    children: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def ball_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """Split the vectors in halves, along the line between two far ones, down to leaves."""
    order, points = np.arange(len(ids)), vectors.astype(float)
    spans, children, centres, radii = [(0, len(ids))], [], [], []
    node = 0
    while node < len(spans):
        start, end = spans[node]
        own = points[order[start:end]]
        centre = own.mean(axis=0)
        far = ((own - centre) ** 2).sum(axis=1)
        centres.append(centre)
        radii.append(np.sqrt(far.max()))
        if end - start > LEAF:
            one = own[far.argmax()]
            other = own[((own - one) ** 2).sum(axis=1).argmax()]
            middle = start + (end - start) // 2
            order[start:end] = order[start:end][np.argsort(own @ (other - one), kind="stable")]
            children.append(len(spans))
            spans += [(start, middle), (middle, end)]
        else:
            children.append(-1)
        node += 1
    return Tree(ids[order], vectors[order], np.array(spans), np.array(children), np.array(centres), np.array(radii))


def _products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Whole-number products of each query with each vector; as floats where those are exact, which is faster."""
    most = float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1]
    return queries.astype(float) @ vectors.astype(float).T if most < 2**53 else queries @ vectors.T


def search_many(tree: Tree, queries: np.ndarray, own_ids: np.ndarray, count: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best vectors in the tree: rows of ``queries``, ids and scores, from the best down.

    No vector of a node scores higher than a query's product with the centre plus its length
    times the radius. A node is opened only for the queries whose bound reaches their
    ``count``-th score so far, or ``least``, that score from other trees (minus infinity if
    there is none). The child with the higher bounds comes first. A query never meets its own id.
    """
    lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    best, least = np.full((len(queries), count), -np.inf), least.astype(float)
    found = [(np.empty(0, np.int64),) * 3]

    def bounds(node: int, asking: np.ndarray) -> np.ndarray:
        bound = queries[asking] @ tree.centres[node] + tree.radii[node] * lengths[asking]
        return bound + 1e-9 * np.abs(bound) + 1e-3  # so that rounding never hides a vector

    stack = [(0, np.arange(len(queries)), bounds(0, np.arange(len(queries))))]
    while stack:
        node, asking, bound = stack.pop()
        asking = asking[bound >= least[asking]]
        if not len(asking):
            continue
        child = int(tree.children[node])
        if child >= 0:
            both = [(n, asking, bounds(n, asking)) for n in (child, child + 1)]
            stack += sorted(both, key=lambda visit: visit[2].sum())
            continue
        start, end = tree.spans[node]
        scores, ids = _products(tree.vectors[start:end], queries[asking]), tree.ids[start:end]
        row, column = np.nonzero(scores >= least[asking, None])
        other = ids[column] != own_ids[asking[row]]
        row, column = row[other], column[other]
        if len(row):
            found.append((asking[row], ids[column], scores[row, column].astype(np.int64)))
            places, near = np.unique(row, return_inverse=True)
            reached = np.full((len(places), end - start), -np.inf)
            reached[near, column] = scores[row, column]
            rows = asking[places]
            best[rows] = np.sort(np.concatenate([best[rows], reached], axis=1), axis=1)[:, -count:]
            least[rows] = np.maximum(least[rows], best[rows, 0])
    rows, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return rows[first], ids[first], scores[first]


def search(tree: Tree, query: np.ndarray, own_id: int, count: int, least: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """:func:`search_many` for one query: its best scores and their ids."""
    _, ids, scores = search_many(tree, query[None], np.array([own_id]), count, np.array([-np.inf if least is None else least]))
    return scores, ids


def _vectors(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = group["vec_id"].to_numpy()
    return ids, np.asarray(group["vector"].combine_chunks().flatten()).reshape(len(ids), -1)


def _planted(group: pa.Table) -> pa.Table:
    """A shard of vectors as one row that holds their tree."""
    parts = ball_tree(*_vectors(group))
    packed = {f"t{i}": pa.array([np.ascontiguousarray(p).tobytes()], pa.binary()) for i, p in enumerate(parts)}
    return pa.table({"size": group["size"][:1], "shard": group["shard"][:1], **packed})


def _searched(asking: pa.Table, planted: pa.Table, count: int) -> pa.Table:
    """Search a shard's tree for each query of a block; either may be missing."""
    if not asking.num_rows or not planted.num_rows:
        return pa.table({name: np.empty(0, np.int64) for name in ("query_id", "vec_id", "score")})
    row = planted.to_pylist()[0]
    read = lambda name, kind, *shape: np.frombuffer(row[name], kind).reshape(*shape)
    size = row["size"]
    tree = Tree(read("t0", np.int64, -1), read("t1", np.int64, -1, size), read("t2", np.int64, -1, 2), read("t3", np.int64, -1),
                read("t4", float, -1, size), read("t5", float, -1))
    query_ids, vectors = _vectors(asking)
    least = np.array([-np.inf if x is None else x for x in asking["least"].to_pylist()])
    rows, ids, scores = search_many(tree, vectors, query_ids, count, least)
    return pa.table({"query_id": query_ids[rows], "vec_id": ids, "score": scores})


def nearest_by_product(vectors: DataFrame, is_query: str, count: int = 5) -> DataFrame:
    """For each query the ``count`` other vectors with the largest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows for which
    the SQL condition ``is_query`` holds are also queries. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query with
    fewer partners has fewer rows. Vectors are compared with those of the same length.
    Null vectors, vectors with null components and rows without a ``vec_id`` take no part;
    of rows with the same ``vec_id``, the smallest vector does.

    Vectors are dealt into shards with a ball tree each. Each query first searches one
    shard; the lowest score that it has to beat then goes with it to all others. Queries
    and trees meet by a shuffle in groups of bounded size, never by a broadcast.
    """
    steps = Steps(vectors.sparkSession, "vector-search")
    whole = vectors.where("vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    whole = whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.col("vector").cast("array<long>")).alias("vector"))
    whole = steps.keep(whole.withColumn("size", F.size("vector")), "vectors")
    shards = max(1, -(-whole.count() // SHARD))
    trees = steps.keep(whole.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).groupBy("size", "shard").applyInArrow(
        _planted, "size int, shard int, t0 binary, t1 binary, t2 binary, t3 binary, t4 binary, t5 binary",
    ), "trees")
    queries = whole.where(is_query)
    blocks = max(1, -(-queries.count() // QUERIES))
    queries = queries.withColumn("block", F.pmod(F.xxhash64(F.col("vec_id") + 1), F.lit(blocks)).cast("int"))

    met = ["size", "shard", "block"]

    def hits(asking: DataFrame, visited: Column) -> DataFrame:
        visits = asking.withColumn("shard", F.explode(visited)).groupBy(*met)
        every = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*met)
        return visits.cogroup(every).applyInArrow(lambda asking, planted: _searched(asking, planted, count), "query_id long, vec_id long, score long")

    home = F.pmod(F.xxhash64(F.col("vec_id") + 2), F.lit(shards)).cast("int")
    first = steps.keep(hits(queries.withColumn("least", F.lit(None).cast("long")), F.array(home)), "first-hits")
    beaten = first.groupBy("query_id").agg(F.when(F.count("*") >= count, F.min("score")).alias("least"))
    asking = queries.join(beaten, F.col("vec_id") == F.col("query_id"), "left").drop("query_id")
    others = F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), home)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = first.unionByName(hits(asking, others)).withColumn("rank", rank).where(F.col("rank") <= count)
    return found.select("query_id", "rank", "vec_id", "score")
