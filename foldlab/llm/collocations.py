"""Phrases whose words occur together far more often than apart, for every language."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldlab.llm.exchange import gathered_facts, in_blocks, shortened, with_facts
from foldlab.session import Steps
from foldlab.llm.words import flat, hashed_words, mixed, seeds

#: A text above this many bytes is dealt out piece by piece.
LONG_TEXT = 4 << 20
#: Parts in which the first phrases of a language are searched side by side.
PARTS = 64

#: Characters that end a piece of text, as a pattern and as bytes.
_BREAKS = r"[.,;:!?\x0A-\x0D]"
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_SOLID = ~_BREAK
_SOLID[list(b" \t")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = int(seeds(1, 60_000)[0])


def fingerprints(values: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp fingerprint of the ``size`` values from each place on, modulo 2**64.

    With the prefix polynomials P(i) = sum of values[j] * base**j over j < i, the
    fingerprint at i is (P(i + size) - P(i)) / base**i: one subtraction for any size.
    """
    n = len(values)
    powers = np.cumprod(np.full(n + 1, _BASE, np.uint64)) * np.uint64(pow(_BASE, -1, 2**64))
    inverse = np.cumprod(np.full(n + 1, pow(_BASE, -1, 2**64), np.uint64)) * np.uint64(_BASE)
    prefix = np.append(np.uint64(0), np.cumsum(values * powers[:n]))
    return (prefix[size:] - prefix[:n + 1 - size]) * inverse[:n + 1 - size] if size <= n else np.empty(0, np.uint64)


class _Text(NamedTuple):
    """Words of a block: the distinct ones, the ``codes`` of all in order, the words left in
    each word's piece (itself included), and the row of its text."""

    distinct: pa.Array
    codes: np.ndarray
    left: np.ndarray
    rows: np.ndarray


def _words(block: pa.Table) -> _Text:
    data, offsets = flat(block["text"])
    solid = _SOLID[data]
    # A text starts a new piece, as a character that ends one does.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = solid & (edge[:-1] | ~np.append(False, solid[:-1]))
    starts = np.flatnonzero(first)
    if not len(starts):
        return _Text(pa.array([], pa.large_string()), *[np.empty(0, np.int64)] * 3)
    letters = _LOWER[data[solid]]
    begins = np.append(np.cumsum(solid)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(begins), pa.py_buffer(letters)).dictionary_encode()
    piece = np.cumsum(edge[:-1] | _BREAK[data])[starts]
    ends = np.searchsorted(piece, piece, side="right")
    return _Text(words.dictionary, words.indices.to_numpy().astype(np.int64), ends - np.arange(len(piece)),
                 np.searchsorted(offsets, starts, side="right") - 1)


def _occurrences(block: pa.Table, text: _Text, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint (of language, length and words), first word and length of every phrase in the block."""
    values = hashed_words(*flat(text.distinct), np.ones(256, bool)).hashes[text.codes] if len(text.codes) else np.empty(0, np.uint64)
    names = block["lang"].combine_chunks().dictionary_encode()
    langs = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in names.dictionary.to_pylist()]
    lang = np.array(langs, np.uint64)[names.indices.to_numpy()][text.rows]
    found = []
    for size, seed in enumerate(seeds(longest, 61_000), 1):
        places = np.flatnonzero(text.left >= size)
        found.append((mixed(fingerprints(values, size)[places] * seed + lang[places]), places, np.full(len(places), size)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _counts(block: pa.Table, longest: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    found, _, _ = _occurrences(block, _words(block), longest)
    return np.unique(shortened(found, blocks), return_counts=True)


def _frequent(block: pa.Table, totals: np.ndarray, longest: int, blocks: int, least: int) -> pa.Table:
    """The block's phrases that may be frequent in the corpus, in words, with their counts here.

    Occurrences with one fingerprint are compared word by word with the first of them;
    one that differs is listed on its own. A row without a phrase gives a language's words.
    """
    block = block.sort_by("source_id")
    text = _words(block)
    found, places, sizes = _occurrences(block, text, longest)
    often = totals[np.unique(shortened(found, blocks), return_inverse=True)[1]] >= least
    found, places, sizes = found[often], places[often], sizes[often]
    _, first, group = np.unique(found, return_index=True, return_inverse=True)
    same = sizes == sizes[first][group]
    codes = np.append(text.codes, np.zeros(longest, np.int64))
    for k in range(longest):
        same &= (k >= sizes) | (codes[places + k] == codes[places[first][group] + k])
    counts = np.concatenate([np.bincount(group[same], minlength=len(first)), np.ones((~same).sum(), np.int64)])
    chosen = np.concatenate([first, np.flatnonzero(~same)])
    places, sizes = places[chosen], sizes[chosen]
    phrases = np.empty(len(chosen), object)
    for size in range(1, longest + 1):
        own = np.flatnonzero(sizes == size)
        parts = [text.distinct.take(pa.array(codes[places[own] + k])) for k in range(size)]
        phrases[own] = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).to_numpy(zero_copy_only=False)
    rows, words = np.unique(text.rows, return_counts=True)
    rows = np.concatenate([text.rows[places], rows])
    return pa.table({
        "lang": block["lang"].take(pa.array(rows)),
        "size": pa.array(np.append(sizes, np.zeros(len(words), np.int64)), pa.int32()),
        "phrase": pa.array([*phrases, *[""] * len(words)], pa.string()),
        "n": np.append(counts, words).astype(np.int64),
        "source_id": block["source_id"].take(pa.array(rows)),
    })


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in each language.

    Returns ``lang``, ``size`` (words), ``phrase``, ``n`` and ``first_doc_id`` for every
    phrase with ``n >= least``, and a row of size 0 with the number of all words of the
    language. See :func:`collocations` for what counts as a word and a phrase.
    """
    steps = Steps(docs.sparkSession, "phrase-counts")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("source_id"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    pieces = F.when(F.octet_length("text") > LONG_TEXT, F.split("text", _BREAKS)).otherwise(F.array("text"))
    texts = texts.select("source_id", "lang", F.posexplode(pieces).alias("part", "text"))
    # Rows are dealt into blocks by this id, so that neither long texts nor missing ids pile up.
    texts = texts.withColumn("doc_id", F.when(F.col("source_id").isNull() | (F.col("part") > 0), F.xxhash64("text", "part")).otherwise(F.col("source_id")))
    blocks, count = in_blocks(texts.drop("part"))
    totals = gathered_facts(blocks, count, lambda block: _counts(block, longest, count), np.add)
    found = with_facts(
        blocks, totals, lambda block, totals, _: _frequent(block, totals, longest, count, least),
        "lang string, size int, phrase string, n long, source_id long",
    )
    found = found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"), F.min("source_id").alias("first_doc_id"))
    return steps.keep(found.where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, count: int = 2000) -> DataFrame:
    """The ``count`` phrases of each language that hold together best.

    Texts are cut at ``. , ; : ! ?`` and line breaks into pieces and those at spaces and
    tabs into words; ASCII capitals count as small letters. A phrase is 2 to ``longest``
    words in a row within a piece that occur ``least`` times or more.

    Cut in two parts that occur l and r times, a phrase that occurs a times scores
    ``floor(2000000 * a / (l + r))``: a million if neither part occurs without the other.
    The cut with the lowest score counts, on a tie the first. A phrase is left out if
    four fifths or more of its occurrences lie in one longer phrase.

    Returns ``lang`` (``und`` for null), ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (words of the language), ``score`` and ``first_doc_id``, the smallest document that has
    it; ties go to the larger ``a``, then to the phrase that is first in UTF-8 byte order.

    Every n-gram's fingerprint is counted over the whole corpus, but only frequent ones
    are turned into text. Null and empty texts have no phrases. Repeated rows count as
    often as they occur. Other columns are ignored.
    """
    return ranked_phrases(phrase_counts(docs, longest, least), count)


def ranked_phrases(phrases: DataFrame, count: int) -> DataFrame:
    """The result of :func:`collocations` from the counts of :func:`phrase_counts`."""
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    known = phrases.where("size > 0")
    found = phrases.where("size > 1").withColumnRenamed("n", "a")

    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size")).alias("rest"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # Products can pass 64 bits, so they are taken as decimals.
    score = F.expr("cast(2000000 as decimal(8, 0)) * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = found.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    whole = found.join(inner, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")

    ranked = whole.join(scored, ["lang", "phrase"]).select("lang", "phrase", "a", "best.l", "best.r", "best.score", "first_doc_id")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language can hold most phrases: its first ones are picked in parts, then among those.
    spread = ranked.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    spread = spread.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= count)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    totals = phrases.where("size = 0").select("lang", "n")
    return spread.withColumn("rank", rank).where(F.col("rank") <= count).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "first_doc_id",
    )
