"""Documents that contain benchmark texts, whole, in parts or in another order."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldlab.session import Steps
from foldlab.llm.words import UNPUNCTUATED, flat, hashed_words, sequences, slices

#: Bits of the filter that tells which word sequences may come from a benchmark.
FILTER_BITS = 1 << 24


def greedy_tiles(text: np.ndarray, places: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: the longest common parts of two texts, none overlapping another.

    ``item`` has the hash of the ``least`` words from each word of one text on, ``text``
    those of the other text that may match, which start at ``places``. Windows with equal
    hashes in a row make a match. The longest match that is still free is marked first;
    a match that runs into marked words is cut down to its free parts. Returns tiles as
    (first word in the text, first word in the item, words).
    """
    order = np.argsort(item, kind="stable")
    low, high = np.searchsorted(item[order], text, "left"), np.searchsorted(item[order], text, "right")
    a = np.repeat(places, high - low)
    b = order[np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(a))]
    by_diagonal = np.lexsort((a, a - b))
    a, b = a[by_diagonal], b[by_diagonal]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1] + 1) | (b[1:] != b[:-1] + 1)
    begins = np.flatnonzero(new)
    lengths = np.diff(np.append(begins, len(a))) + least - 1
    queue = [(-n, i, j) for n, i, j in zip(lengths.tolist(), a[begins].tolist(), b[begins].tolist(), strict=True)]
    heapq.heapify(queue)
    used_text, used_item, tiles = set(), np.zeros(len(item) + least, bool), []
    while queue:
        n, i, j = heapq.heappop(queue)
        free = np.array([not used_item[j + k] and i + k not in used_text for k in range(-n)])
        if free.all():
            tiles.append((i, j, -n))
            used_text.update(range(i, i - n))
            used_item[j:j - n] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start >= least:
                heapq.heappush(queue, (start - end, i + start, j + start))
    return tiles


def _windows(batches: Iterator[pa.RecordBatch], least: int, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Each text's hashed word windows, those in the filter ``wanted`` if there is one."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = hashed_words(*flat(part["text"]), UNPUNCTUATED)
            hashes, whole = sequences(words, least)
            if wanted is not None:
                bit = hashes & np.uint64(FILTER_BITS - 1)
                whole &= (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            at = np.flatnonzero(whole)
            rows = np.searchsorted(words.bounds, at, side="right") - 1
            present, begins = np.unique(rows, return_index=True)
            offsets = pa.array(np.append(begins, len(at)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                part["id"].take(pa.array(present)),
                pa.array(np.diff(words.bounds)[present], pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(at - words.bounds[rows], pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array(hashes[at].view(np.int64))),
            ], ["id", "n_words", "places", "windows"])


def _filter(items: DataFrame) -> np.ndarray:
    """Bitmap of all benchmark windows; its size is fixed, however many there are."""
    bit = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = items.select(F.explode("windows").alias("window")).select(
        F.shiftright(bit, 5).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(31)).cast("int")).alias("bit"),
    ).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return bitmap.view(np.uint8)


def _covered(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {name: [np.asarray(x.values) for x in batch[name]] for name in ("places", "windows", "item_windows")}
        tiles = [greedy_tiles(w.view(np.uint64), p, i.view(np.uint64), least)
                 for p, w, i in zip(columns["places"], columns["windows"], columns["item_windows"], strict=True)]
        matched = np.array([sum(t[2] for t in found) for found in tiles], np.int64)
        yield pa.RecordBatch.from_arrays([
            batch["id"], batch["item"], pa.array([len(found) for found in tiles], pa.int64()), pa.array(matched),
            pa.array(matched / np.asarray(batch["item_words"])),
        ], ["doc_id", "item", "n_tiles", "n_words", "coverage"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, least: int = 5) -> DataFrame:
    """Documents that hold at least the share ``coverage`` of a benchmark text's words.

    Common parts of ``least`` words or more count, wherever they stand, so a text whose
    sentences were moved around or partly changed is found. Case of ASCII letters,
    ASCII punctuation and white space make no difference.

    Documents and benchmark texts that share a sequence of ``least`` words are joined on
    it and compared by greedy string tiling. Before the join, a bitmap of fixed size
    drops nearly all sequences of the documents that no benchmark text has.

    Returns one row per document and benchmark text: ``doc_id``, ``item_id``,
    ``n_tiles`` (common parts), ``n_words`` (words in them) and ``coverage``. Null and
    empty texts, benchmark texts under ``least`` words and documents without a
    ``doc_id`` have no rows; repeated rows give one.
    """
    steps = Steps(docs.sparkSession, "benchmark-leaks")
    schema = "id long, n_words long, places array<long>, windows array<long>"
    key = F.xxhash64("item_id", "text")
    items = steps.keep(
        benchmark.select(key.alias("id"), F.col("text").cast("string").alias("text")).distinct()
        .mapInArrow(lambda batches: _windows(batches, least, None), schema), "items",
    )
    wanted = _filter(items)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    found = steps.keep(texts.mapInArrow(lambda batches: _windows(batches, least, wanted), schema).distinct(), "windows")

    seeds = items.select(F.col("id").alias("item"), F.explode("windows").alias("window")).distinct()
    pairs = found.select("id", F.explode(F.array_distinct("windows")).alias("window")).join(seeds, "window")
    pairs = steps.keep(pairs.select("id", "item").distinct(), "pairs")
    items = items.select(F.col("id").alias("item"), F.col("n_words").alias("item_words"), F.col("windows").alias("item_windows"))
    compared = pairs.join(found, "id").join(items, "item").mapInArrow(
        lambda batches: _covered(batches, least), "doc_id long, item long, n_tiles long, n_words long, coverage double",
    )
    names = benchmark.select(key.alias("item"), "item_id").distinct()
    return compared.where(F.col("coverage") >= coverage).join(names, "item").select(
        "doc_id", "item_id", "n_tiles", "n_words", "coverage",
    ).distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark text; rows without ``doc_id`` stay."""
    leaks = Steps(docs.sparkSession, "without-leaks").keep(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
