"""Near-duplicate documents by word shingles: sketch, band, verify, connect."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldlab.operators.components import connected_components
from foldlab.llm.prefilter import rows_that_may_match
from foldlab.session import Steps
from foldlab.llm.words import flat, hashed_words, mixed, seeds, shingle_sets, slices

ROWS_PER_BAND = 5
#: Chance that a pair right at the threshold shares no band.
MISS = 1e-6
#: Documents compared with each other in one group; larger buckets are cut into such tiles.
TILE = 256

_EMPTY = np.uint64(2**64 - 1)


def fast_similarity_sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Sketches of ``size`` coordinates; two agree in a coordinate as often as their sets overlap.

    In round r every member of a set is thrown into one coordinate, which keeps its
    smallest value; values of a later round are larger, so they only fill coordinates
    that are still empty. After ``size`` random rounds, round ``size + c`` throws all
    members into coordinate c, so that every coordinate of a non-empty set is filled.
    Only sets with empty coordinates take part in a further round.
    """
    sketch = np.full((len(sets), size), _EMPTY)
    flat_sketch = sketch.reshape(-1)
    lengths = np.array([len(s) for s in sets])
    members = np.concatenate([*sets, np.empty(0, np.uint64)])
    owners = np.repeat(np.arange(len(sets)), lengths)
    for r, seed in enumerate(seeds(2 * size, 20_000)):
        if not len(members):
            break
        thrown = mixed(members ^ seed)
        if r < size:
            coordinate = ((thrown >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        else:
            coordinate = r - size
        value = (np.uint64(r) << np.uint64(40)) | (mixed(thrown) >> np.uint64(24))
        np.minimum.at(flat_sketch, owners * size + coordinate, value)
        more = (sketch == _EMPTY).any(axis=1)[owners]
        members, owners = members[more], owners[more]
    return sketch


def bands_for(similarity: float) -> int:
    """Bands needed so that a pair at ``similarity`` is missed with a chance of at most ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-(similarity**ROWS_PER_BAND)))


def _signatures(batches: Iterator[pa.RecordBatch], words: int, bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(hashed_words(*flat(part["text"])), words)
            sketch = fast_similarity_sketch(sets, bands * ROWS_PER_BAND)
            keys = (sketch.reshape(len(sets), bands, ROWS_PER_BAND) * seeds(ROWS_PER_BAND, 30_000)).sum(axis=2)
            keys = mixed(keys + seeds(bands, 31_000))
            digests = [np.array([mixed(s ^ seed).sum() for s in sets], np.uint64) for seed in seeds(2, 32_000)]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(d.view(np.int64)) for d in digests),
                pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), bands).cast(pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def linked_texts(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label of each set's component under links of at least ``percent`` Jaccard similarity.

    Intersections are counted exactly, as a product of membership matrices over the
    members that at least two sets have.
    """
    n = len(sets)
    lengths = np.array([len(s) for s in sets], np.int64)
    members, owners = np.concatenate(sets), np.repeat(np.arange(n), lengths)
    order = np.argsort(members, kind="stable")
    members, owners = members[order], owners[order]
    new = np.ones(len(members), bool)
    new[1:] = members[1:] != members[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owners, column = owners[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    common = np.zeros((n, n))
    width = 4096
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + width + 1, width))
    for k, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        held = np.zeros((n, min(width, int(column[-1]) + 1 - k * width)), np.float32)
        held[owners[start:end], column[start:end] - k * width] = 1
        common += held @ held.T
    near = 100 * common >= percent * (lengths[:, None] + lengths[None, :] - common)
    labels = np.full(n, -1)
    for start in range(n):
        if labels[start] < 0:
            reached = near[start] & (labels < 0)
            reached[start] = True
            edge = reached
            while edge.any():
                edge = near[edge].any(axis=0) & ~reached & (labels < 0)
                reached = reached | edge
            labels[reached] = start
    return labels


def _compared(group: pa.Table, words: int, percent: int) -> pa.Table:
    group = group.sort_by("doc_id")
    ids = group["doc_id"].to_numpy()
    sets = [s for part in slices(group, "text") for s in shingle_sets(hashed_words(*flat(part["text"])), words)]
    labels = linked_texts(sets, percent)
    linked = labels != np.arange(len(ids))
    return pa.table({"a": pa.array(ids[labels[linked]]), "b": pa.array(ids[linked])})


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` of their union.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set of
    distinct ``words``-word shingles), ``component_id`` (the smallest document it is
    linked with, directly or through others) and ``kept`` (true for that one).

    Documents with equal sets are joined first, at linear cost however many there are.
    Of the rest, those whose sketches agree in a band meet in a bucket, and every
    bucket's sets are compared in full. A bucket above ``TILE`` documents is cut into
    parts and each pair of parts is compared in its own group, so no group grows with
    the data; only links that connect something leave a group.

    A short text has its whole word sequence as one shingle. Null, empty and blank
    texts have no shingles and are linked with nothing. ``doc_id`` must be unique;
    rows without one are left out. Other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signatures = steps.keep(texts.mapInArrow(
        partial(_signatures, words=words, bands=bands_for(percent / 100)),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>",
    ), "signatures")
    filled = signatures.where("n_shingles > 0")
    firsts = steps.keep(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "sets")

    keys = filled.join(firsts, F.col("doc_id") == F.col("first_id"), "left_semi").select("doc_id", F.explode("bands").alias("key"))
    # Most near copies meet in many bands; buckets with the same members are compared once.
    # Two sums of independent hashes tell members apart; one alone is equal by chance in large corpora.
    sums = [F.sum(F.xxhash64("doc_id", *more) % (1 << 40)).alias(name) for name, more in (("members_a", []), ("members_b", [F.lit(1)]))]
    buckets = (
        keys.groupBy("key").agg(F.count("*").alias("n"), *sums)
        .where("n > 1").groupBy("n", "members_a", "members_b").agg(F.min("key").alias("key"))
    )
    buckets = steps.keep(buckets.select("key", F.ceil(F.col("n") / TILE).alias("parts")), "buckets")
    part = F.pmod(F.xxhash64("doc_id", "key"), F.col("parts"))
    tiles = (
        keys.join(buckets, "key").withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("doc_id", "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )
    tiles = steps.keep(tiles, "tiles")
    links = tiles.join(rows_that_may_match(texts, "doc_id", tiles), "doc_id").groupBy("key", "i", "j").applyInArrow(
        lambda group: _compared(group, words, percent), "a long, b long",
    )
    joined = connected_components(steps, links)

    found = (
        signatures.drop("bands").join(firsts, ["set_a", "set_b"], "left")
        .withColumn("first_id", F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")))
        .join(joined, F.col("first_id") == F.col("node"), "left")
    )
    component = F.coalesce("component", "first_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without all but the smallest ``doc_id`` of each near-duplicate group."""
    kept = near_duplicates(docs, words, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
