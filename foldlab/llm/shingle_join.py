"""Links between texts with nearly equal shingle sets, by prefixes that must match several times."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldlab.operators.components import connected_components
from foldlab.llm.exchange import gathered_facts, in_blocks, shortened, with_facts
from foldlab.llm.near_duplicates import linked_texts
from foldlab.llm.prefilter import rows_that_may_match
from foldlab.session import Steps
from foldlab.llm.words import flat, hashed_words, mixed, seeds, shingle_sets, slices

#: Most prefix shingles that two documents may be asked to share.
MOST_MATCHES = 8
#: Shingles that are checked in the time in which one entry of the prefix index is read.
CHECKED_PER_ENTRY = 8
#: Documents, and shingles of documents, that are compared with others in one group.
GROUP_SIZE = 256
GROUP_SHINGLES = 1 << 20

_DOCUMENTS = "doc_id long, n_shingles long, set_a long, set_b long, matches int, prefix array<long>"


def _sets(table: pa.Table, words: int) -> list[np.ndarray]:
    return [s for part in slices(table, "text") for s in shingle_sets(hashed_words(*flat(part["text"])), words)]


def _shared_counts(block: pa.Table, words: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(shortened(np.concatenate(_sets(block, words)), blocks), return_counts=True)


def prefix_of(members: np.ndarray, holders: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """How many prefix shingles a partner has to share, and the prefix for that number.

    ``holders`` says how many documents have each member. Members are ordered from the
    rarest up, alike in all documents. A partner shares at least ``need`` members, so two
    partners' first ``n - need + m`` members have m in common. A longer prefix has more
    entries in the index to read, but at most ``entries / m`` documents can match m times.
    The m with the lowest estimated cost of reading and checking is taken.
    """
    n = len(members)
    need = -(-percent * n // 100)
    order = np.lexsort((members, holders))
    matches = np.arange(1, min(MOST_MATCHES, need) + 1)
    entries = np.cumsum(holders[order] - 1)[n - need + matches - 1]
    best = int(np.argmin(entries * (1 + n / CHECKED_PER_ENTRY / matches)))
    prefix = order[:n - need + best + 1]
    return best + 1, members[prefix[holders[prefix] > 1]]


def _prefixes(block: pa.Table, holders: np.ndarray, words: int, blocks: int, percent: int) -> pa.Table:
    sets = _sets(block, words)
    lengths = np.array([len(s) for s in sets], np.int64)
    holders = holders[np.unique(shortened(np.concatenate(sets), blocks), return_inverse=True)[1]]
    held = np.split(holders, np.cumsum(lengths)[:-1])
    found = [prefix_of(s, h, percent) if len(s) else (0, s) for s, h in zip(sets, held, strict=True)]
    digests = [np.array([mixed(s ^ seed).sum() for s in sets], np.uint64).view(np.int64) for seed in seeds(2, 32_000)]
    offsets = np.append(0, np.cumsum([len(p) for _, p in found])).astype(np.int32)
    prefixes = np.concatenate([p for _, p in found]).view(np.int64)
    return pa.table({
        "doc_id": block["doc_id"], "n_shingles": lengths, "set_a": digests[0], "set_b": digests[1],
        "matches": pa.array([m for m, _ in found], pa.int32()), "prefix": pa.ListArray.from_arrays(pa.array(offsets), pa.array(prefixes)),
    })


def _partners(group: pa.Table, words: int, percent: int) -> pa.Table:
    """The documents of a group whose full set is near enough to that of the group's hub."""
    hub, ids = group["hub"][0].as_py(), group["doc_id"].to_numpy()
    own = _sets(group.filter(pa.array(ids == hub)).slice(0, 1), words)[0]
    near = []
    for part in slices(group, "text"):
        for member in shingle_sets(hashed_words(*flat(part["text"])), words):
            common = len(np.intersect1d(own, member, assume_unique=True))
            near.append(100 * common >= percent * (len(own) + len(member) - common))
    found = ids[np.array(near) & (ids != hub)]
    return pa.table({"a": np.full(len(found), hub), "b": found})


def _checked(steps: Steps, texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``hub``, ``doc_id``) that are links, by their whole texts.

    The partners of a hub are dealt into groups of bounded size, each with a copy of the hub.
    """
    parts = pairs.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts"))
    dealt = pairs.join(parts, "hub").select("hub", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"), "doc_id")
    dealt = steps.keep(dealt.unionByName(dealt.select("hub", "part", F.col("hub").alias("doc_id")).distinct()), "groups")
    return dealt.join(rows_that_may_match(texts, "doc_id", dealt), "doc_id").groupBy("hub", "part").applyInArrow(
        lambda group: _partners(group, words, percent), "a long, b long",
    )


def _enough(found: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs that share enough prefix shingles; each row stands for a shared one.

    Every row has the ``n_shingles`` and ``matches`` of ``doc_id``, and of ``hub`` as ``hub_*``.
    """
    sized = found.where(100 * F.least("n_shingles", "hub_shingles") >= percent * F.greatest("n_shingles", "hub_shingles"))
    counted = sized.groupBy("hub", "doc_id").agg(
        F.count("*").alias("shared"), F.min(F.least("matches", "hub_matches")).alias("asked"),
        F.min("n_shingles").alias("n_shingles"), F.min("hub_shingles").alias("hub_shingles"),
    )
    return counted.where("shared >= asked").drop("asked")


def _families(tried: DataFrame, links: DataFrame) -> DataFrame:
    """Documents around one hub, with ``family`` (that hub) and ``near`` (linked with it).

    The hub is the one that a document shares most entries with, or that hub's own.
    """
    nearest = tried.groupBy("doc_id").agg(F.max_by("hub", F.struct("shared", -F.col("hub"))).alias("hub"), F.max("n_shingles").alias("n_shingles"))
    above = nearest.select(F.col("doc_id").alias("hub"), F.col("hub").alias("above"))
    members = nearest.join(above, "hub", "left").select("doc_id", "n_shingles", F.coalesce("above", "hub").alias("family"))
    heads = tried.select(F.col("hub").alias("doc_id"), F.col("hub_shingles").alias("n_shingles")).distinct().join(nearest, "doc_id", "left_anti")
    linked = links.select(F.col("a").alias("family"), F.col("b").alias("doc_id"), F.lit(True).alias("linked"))
    members = members.unionByName(heads.withColumn("family", F.col("doc_id"))).join(linked, ["family", "doc_id"], "left")
    return members.withColumn("near", F.col("linked").isNotNull() | (F.col("doc_id") == F.col("family"))).drop("linked")


def _tiles(families: DataFrame) -> DataFrame:
    """Groups of documents in which every pair of a family meets, but for pairs that are both near its hub."""
    size = lambda near: F.ceil(F.greatest(
        F.count_if(F.col("near") == near) / GROUP_SIZE, F.sum(F.when(F.col("near") == near, F.col("n_shingles"))) / GROUP_SHINGLES,
    ))
    parts = families.groupBy("family").agg(size(False).alias("far_parts"), F.coalesce(size(True), F.lit(0)).alias("near_parts")).where("far_parts > 0")
    place = F.xxhash64("doc_id")
    part = F.when(F.col("near"), F.col("far_parts") + F.pmod(place, F.col("near_parts"))).otherwise(F.pmod(place, F.col("far_parts")))
    last = F.col("far_parts") - 1 + F.when(F.col("near"), 0).otherwise(F.col("near_parts"))
    met = families.join(parts, "family").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return met.select("family", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "doc_id")


def _met(group: pa.Table, words: int, percent: int) -> pa.Table:
    """Links that join what is linked in a group, from the first document of each part to the others."""
    group = group.sort_by("doc_id")
    ids, labels = group["doc_id"].to_numpy(), linked_texts(_sets(group, words), percent)
    linked = labels != np.arange(len(ids))
    return pa.table({"a": ids[labels[linked]], "b": ids[linked]})


def linked_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose sets of word shingles share ``percent`` of their union or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (its distinct sequences of
    ``words`` words) and ``component_id``, the smallest document that it reaches by links.

    Shingles are ordered by the number of documents that have them. Each document enters
    its rarest ones in an index, more of them the cheaper that makes its search, and two
    documents are compared in full if they share as many entries as the less demanding
    one asks for (:func:`prefix_of`); no link is lost by that.

    Documents with equal sets are joined beforehand. Then every document is compared with
    the smallest one under each of its entries, which joins large groups of near copies
    at linear cost. Documents that this leaves apart are compared with all others around
    the same smallest one, many at a time in groups of bounded size; only pairs that share
    enough entries but no such centre are listed one by one.

    A text with fewer words has its whole word sequence as its one shingle. Null, empty
    and blank texts have none and are linked with nothing. ``doc_id`` must be unique; rows
    without one are left out. Other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "shingle-join")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks, count = in_blocks(texts)
    holders = gathered_facts(blocks, count, lambda block: _shared_counts(block, words, count), np.add)
    documents = steps.keep(with_facts(
        blocks, holders, lambda block, holders, _: _prefixes(block, holders, words, count, percent), _DOCUMENTS,
    ), "documents")
    filled = documents.where("n_shingles > 0")
    firsts = steps.keep(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "sets")

    index = filled.join(firsts, F.col("doc_id") == F.col("first_id"), "left_semi")
    index = steps.keep(index.select("doc_id", "n_shingles", "matches", F.explode("prefix").alias("shingle")), "index")
    smallest = F.min(F.struct("doc_id", "n_shingles", "matches")).alias("least")
    hubs = index.groupBy("shingle").agg(F.count("*").alias("n"), smallest).where("n > 1").select(
        "shingle", F.col("least.doc_id").alias("hub"), F.col("least.n_shingles").alias("hub_shingles"), F.col("least.matches").alias("hub_matches"),
    )
    tried = steps.keep(_enough(index.join(hubs, "shingle").where("doc_id != hub"), percent), "hub-pairs")
    links = steps.keep(_checked(steps, texts, tried, words, percent), "hub-links")
    families = steps.keep(_families(tried, links), "families")
    tiles = steps.keep(_tiles(families), "tiles")
    within = tiles.join(rows_that_may_match(texts, "doc_id", tiles), "doc_id").groupBy("family", "i", "j").applyInArrow(
        lambda group: _met(group, words, percent), "a long, b long",
    )

    index = index.join(families.select("doc_id", "family"), "doc_id", "left").withColumn("family", F.coalesce("family", "doc_id"))
    groups = index.groupBy("shingle", "family").agg(F.count("*").alias("n"))
    # Under each shingle, the members of all families but the largest are paired with those of other families.
    largest = groups.groupBy("shingle").agg(F.count("*").alias("n"), F.max_by("family", F.struct("n", "family")).alias("largest"))
    mixed_index = steps.keep(index.join(largest.where("n > 1").drop("n"), "shingle"), "mixed-index")
    member = F.struct("doc_id", "n_shingles", "matches", "family", "largest")
    pairs = mixed_index.where("family != largest").select("shingle", member.alias("x")).join(mixed_index.select("shingle", member.alias("y")), "shingle")
    pairs = pairs.where("x.family != y.family and (y.family = y.largest or x.doc_id < y.doc_id)")
    smaller = F.col("x.doc_id") < F.col("y.doc_id")
    one, other = F.when(smaller, F.col("x")).otherwise(F.col("y")), F.when(smaller, F.col("y")).otherwise(F.col("x"))
    pairs = pairs.select(one.alias("x"), other.alias("y")).select(
        F.col("x.doc_id").alias("hub"), F.col("x.n_shingles").alias("hub_shingles"), F.col("x.matches").alias("hub_matches"), "y.doc_id", "y.n_shingles", "y.matches",
    )
    across = steps.keep(_enough(pairs, percent).join(tried, ["hub", "doc_id"], "left_anti"), "other-pairs")
    across = _checked(steps, texts, across, words, percent)
    joined = connected_components(steps, links.unionByName(within).unionByName(across))

    found = (
        documents.select("doc_id", "n_shingles", "set_a", "set_b").join(firsts, ["set_a", "set_b"], "left")
        .withColumn("first_id", F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")))
        .join(joined, F.col("first_id") == F.col("node"), "left")
    )
    return found.select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
