"""Facts about single items, such as word sequences, gathered from a whole corpus.

Documents are dealt into blocks by their id. Each block names its distinct items
once and states a number about each; shards of the item hashes combine the numbers
of all blocks; and each block gets the results for its own items back, next to its
texts. Items travel as packed 64-bit hashes, one Arrow row per block and shard, so an
item that occurs in every document is named once per block, and neither a shard nor
a block grows with one item's frequency.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes in one block, and so in the memory of one task.
BLOCK_BYTES = 8 << 20


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a ``_block`` number drawn from ``doc_id``, and how many blocks there are."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(partitions, -(-size // block_bytes))
    return docs.withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int")), count


def shortened(hashes: np.ndarray, blocks: int, least_bits: int = 28) -> np.ndarray:
    """64-bit hashes with only so many leading bits that few items of ``blocks`` blocks fall together.

    Short hashes take much less room on the way. Use them where a total that is now and
    then too high does no harm, such as for a first selection. A block has about 2**20
    items, so one in 2**(``least_bits`` - 20) falls together with another.
    """
    bits = min(64, least_bits + int(blocks).bit_length())
    return hashes & np.uint64(2**64 - 2**(64 - bits))


def _packed(arrays: list[np.ndarray]) -> pa.Array:
    """64-bit numbers as bytes, all lowest bytes first: small numbers then compress well."""
    return pa.array([a.view(np.uint8).reshape(-1, 8).T.tobytes() for a in arrays], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    planes = (np.frombuffer(value.as_buffer(), np.uint8).reshape(8, -1) for value in column)
    return [np.ascontiguousarray(p.T).reshape(-1).view(kind) for p in planes]


def _steps(items: np.ndarray) -> np.ndarray:
    """Sorted hashes as the distance from each to the next, which are smaller numbers."""
    return np.diff(items, prepend=np.uint64(0))


def _statements(block: pa.Table, shards: int, state: Callable) -> pa.Table:
    items, stated = state(block)
    shard = ((items >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
    present, begins = np.unique(shard, return_index=True)
    return pa.table({
        "shard": pa.array(present),
        "block": pa.array(np.full(len(present), block["_block"][0].as_py(), np.int32)),
        "items": _packed([_steps(x) for x in np.split(items, begins[1:])] if len(present) else []),
        "stated": _packed(np.split(stated, begins[1:]) if len(present) else []),
    })


def _settled(shard: pa.Table, combine: np.ufunc, summary: Callable) -> pa.Table:
    named = [np.cumsum(x, dtype=np.uint64) for x in _unpacked(shard["items"], np.uint64)]
    distinct, place = np.unique(np.concatenate(named), return_inverse=True)
    order = np.argsort(place, kind="stable")
    stated = np.concatenate(_unpacked(shard["stated"], np.int64))[order]
    facts = combine.reduceat(stated, np.searchsorted(place[order], np.arange(len(distinct))))
    # The summary of a shard stands on its first row only, so that sums over all rows are right.
    sums = [summary(distinct, facts)] + [[0, 0]] * (len(named) - 1)
    return pa.table({
        "block": shard["block"], "shard": shard["shard"],
        "facts": _packed(np.split(facts[place], np.cumsum([len(n) for n in named[:-1]]))),
        "sum_a": pa.array([s[0] for s in sums], pa.int64()), "sum_b": pa.array([s[1] for s in sums], pa.int64()),
    })


def gathered_facts(
    blocks: DataFrame, count: int, state: Callable, combine: np.ufunc, summary: Callable = lambda items, facts: (0, 0),
) -> DataFrame:
    """What the whole corpus says about the items of each block.

    ``state(block)`` returns a block's distinct items, sorted, and an int64 about each;
    ``combine`` is the ufunc that merges the numbers of one item; ``summary`` may add up
    two numbers per shard over its distinct items, returned as ``sum_a`` and ``sum_b``.
    """
    statements = blocks.groupBy("_block").applyInArrow(
        lambda block: _statements(block, count, state), "shard int, block int, items binary, stated binary",
    )
    return statements.groupBy("shard").applyInArrow(
        lambda shard: _settled(shard, combine, summary), "block int, shard int, facts binary, sum_a long, sum_b long",
    )


def with_facts(blocks: DataFrame, facts: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """``finish(block, facts, row)`` for each block, with the facts in the order of its items.

    ``row`` is one row of ``facts`` as a dict, for columns that are equal in all rows;
    both are empty for a block without items.
    """

    def finished(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        values = np.concatenate([*_unpacked(answers["facts"], np.int64), np.empty(0, np.int64)])
        others = answers.drop_columns(["facts"]).slice(0, 1).to_pylist()
        return finish(block, values, others[0] if others else {})

    return blocks.groupBy("_block").cogroup(facts.groupBy("block")).applyInArrow(finished, schema)
