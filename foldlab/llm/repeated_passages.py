"""Passages that occur in more than one document, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldlab.llm.exchange import gathered_facts, in_blocks, with_facts
from foldlab.llm.prefilter import rows_that_may_match, rows_without_match
from foldlab.session import Steps
from foldlab.llm.words import Words, flat, hashed_words, mixed, seeds, sequences, slices

#: Words that decide one value of the rolling hash.
WINDOW = 4
#: A chunk starts where the rolling hash is the largest within this many words either way.
REACH = 3


def rolling_hash(hashes: np.ndarray) -> np.ndarray:
    """Gear hash of the last ``WINDOW`` words at each word.

    Each step shifts the hash left and adds the next word's value; with 64 bits and
    shifts of ``64 / WINDOW``, older words have left it. All steps are taken at once.
    """
    total = hashes.copy()
    for back in range(1, WINDOW):
        total[back:] += hashes[:-back] << np.uint64(back * 64 // WINDOW)
    return total


def chunks(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each chunk, and the chunk's digest.

    Whether a chunk starts at a word depends on the few words around it alone, so an
    insertion changes the chunks next to it and no others. Chunks have ``REACH + 1``
    words or more (a text's first and last can be shorter), about twice that on average.
    """
    n, counts = len(words.hashes), np.diff(words.bounds)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    gap = WINDOW + REACH  # empty places between texts, so that none sees its neighbour
    place = np.arange(n) + gap * (np.repeat(np.arange(len(counts)), counts) + 1)
    spaced = np.zeros(place[-1] + gap + 1, np.uint64)
    spaced[place] = words.hashes
    rolled = rolling_hash(spaced)
    starts = np.ones(n, bool)
    for step in range(1, REACH + 1):
        starts &= (rolled[place] > rolled[place - step]) & (rolled[place] >= rolled[place + step])
    starts[words.bounds[:-1][counts > 0]] = True
    starts = np.flatnonzero(starts)
    lengths = np.diff(np.append(starts, n))
    offsets = np.arange(n) - np.repeat(starts, lengths)
    return starts, mixed(np.add.reduceat(words.hashes * seeds(int(lengths.max()), 50_000)[offsets], starts))


def _block_chunks(block: pa.Table) -> tuple[np.ndarray, ...]:
    """Digest, first word and first byte (within its text), length in words and row of every chunk."""
    found, row = [], 0
    for part in slices(block, "text"):
        data, offsets = flat(part["text"])
        words = hashed_words(data, offsets)
        starts, digests = chunks(words)
        rows = np.searchsorted(words.bounds, starts, side="right") - 1
        lengths = np.diff(np.append(starts, len(words.hashes)))
        found.append((digests, starts - words.bounds[rows], words.starts[starts] - offsets[rows], lengths, rows + row))
        row += len(part)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _document_counts(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct chunks of a block, and how many documents have each."""
    digests, _, _, _, rows = _block_chunks(block)
    ids = block["doc_id"].to_numpy()[rows]
    order = np.lexsort((ids, digests))
    digests, ids = digests[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (ids[1:] != ids[:-1])
    return np.unique(digests[new], return_counts=True)


def _shared_parts(block: pa.Table, documents: np.ndarray, min_words: int) -> pa.Table:
    """The parts of each text in which every passage lies that another document may have.

    Two texts with a common passage have the same chunk starts in it, but for its first
    ``WINDOW + REACH - 1`` and last ``REACH`` words. So it lies in a run of shared chunks,
    the chunk before and after them and the few words that decide where those start. Only
    where the words repeat themselves can a passage have fewer than two such starts; one
    of its chunks is then so long that it is taken as shared unseen.
    """
    digests, words, first_bytes, lengths, rows = _block_chunks(block)
    shared = documents[np.unique(digests, return_inverse=True)[1]] > 1
    shared |= 2 * lengths >= min_words - WINDOW - 2 * REACH + 1
    change = np.ones(len(rows), bool)
    change[1:] = (shared[1:] != shared[:-1]) | (rows[1:] != rows[:-1])
    runs = np.flatnonzero(change)
    ends = np.append(runs[1:], len(rows))
    total = np.append(0, np.cumsum(lengths))
    texts = np.searchsorted(rows, [rows[runs], rows[runs] + 1]) if len(runs) else np.empty((2, 0), int)
    reach = total[np.minimum(ends + 1, texts[1])] - total[np.maximum(runs - 1, texts[0])] + 2 * (WINDOW + REACH)
    long = shared[runs] & (reach >= min_words)
    # Two more chunks on each side hold those few words, as a chunk has over REACH of them.
    margin = 1 + -(-(WINDOW + REACH) // (REACH + 1))
    depth = np.zeros(len(rows) + 1, int)
    np.add.at(depth, np.maximum(runs - margin, texts[0])[long], 1)
    np.add.at(depth, np.minimum(ends + margin, texts[1])[long], -1)
    kept = np.cumsum(depth[:-1]) > 0
    first, last = kept.copy(), kept.copy()
    first[1:] &= ~kept[:-1] | (rows[1:] != rows[:-1])
    last[:-1] &= ~kept[1:] | (rows[1:] != rows[:-1])
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    parts, row, data = [], -1, b""
    for start, end in zip(first.tolist(), last.tolist(), strict=True):
        if rows[start] != row:
            row = int(rows[start])
            data = block["text"][row].as_py().encode()
        stop = first_bytes[end + 1] if end + 1 < len(rows) and rows[end + 1] == row else len(data)
        parts.append(data[first_bytes[start]:stop].decode())
    return pa.table({
        "_block": pa.array(np.full(len(parts), block["_block"][0].as_py(), np.int32)),
        "doc_id": block["doc_id"].to_numpy()[rows[first]], "word": words[first], "text": pa.array(parts, pa.string()),
    })


def _sequences(parts: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word (within the whole text) and row of every sequence of ``size`` words."""
    found, row = [], 0
    for part in slices(parts, "text"):
        words = hashed_words(*flat(part["text"]))
        hashes, whole = sequences(words, size)
        places = np.flatnonzero(whole)
        rows = np.searchsorted(words.bounds, places, side="right") - 1
        found.append((hashes[places], places - words.bounds[rows] + part["word"].to_numpy()[rows], rows + row))
        row += len(part)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _first_owners(parts: pa.Table, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, rows = _sequences(parts, min_words)
    ids = parts["doc_id"].to_numpy()[rows]
    order = np.lexsort((ids, hashes))
    items, first = np.unique(hashes[order], return_index=True)
    return items, ids[order][first]


def _seeds(parts: pa.Table, owners: np.ndarray, min_words: int) -> pa.Table:
    """Runs of ``min_words``-word sequences whose first document is the same earlier one."""
    hashes, words, rows = _sequences(parts, min_words)
    ids = parts["doc_id"].to_numpy()[rows]
    owner = owners[np.unique(hashes, return_inverse=True)[1]]
    change = np.ones(len(rows), bool)
    change[1:] = (owner[1:] != owner[:-1]) | (rows[1:] != rows[:-1])
    runs = np.flatnonzero(change)
    sizes = np.diff(np.append(runs, len(rows)))
    earlier = owner[runs] < ids[runs]
    runs, sizes = runs[earlier], sizes[earlier]
    return pa.table({"doc_id": ids[runs], "first_id": owner[runs], "word": words[runs], "size": sizes})


def _longest_match(text: np.ndarray, other: np.ndarray, word: int, size: int) -> tuple[int, int]:
    """The longest run of equal words around ``text[word:word + size]`` that ``other`` has too."""
    best = (word, word)
    for at in np.flatnonzero(other[:max(len(other) - size + 1, 0)] == text[word]):
        before, after = min(word, at), min(len(text) - word, len(other) - at)
        if before + after > best[1] - best[0] and (other[at:at + size] == text[word:word + size]).all():
            unequal = np.flatnonzero(text[word - before:word] != other[at - before:at])
            start = word - before + (unequal[-1] + 1 if len(unequal) else 0)
            unequal = np.flatnonzero(text[word:word + after] != other[at:at + after])
            end = word + (unequal[0] if len(unequal) else after)
            best = max(best, (start, end), key=lambda span: span[1] - span[0])
    return best


def _matches(text: np.ndarray, other: np.ndarray, seeds: list[dict], min_words: int) -> set[tuple[int, int]]:
    """Matches that together hold every ``min_words``-word sequence of the seeds."""
    spans, word = set(), 0
    for seed in sorted(seeds, key=lambda s: s["word"]):
        word = max(word, seed["word"])
        while word < min(seed["word"] + seed["size"], len(text) - min_words + 1):
            start, end = _longest_match(text, other, word, min_words)
            if end > start:
                spans.add((int(start), int(end)))
            word = max(word + 1, int(end) - min_words + 1)
    return spans


def _passages(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in range(len(batch)):
            pair = batch.slice(row, 1)
            data, offsets = flat(pair["text"])
            words, other = hashed_words(data, offsets), hashed_words(*flat(pair["first_text"])).hashes
            for start, end in sorted(_matches(words.hashes, other, pair["seeds"][0].as_py(), min_words)):
                first, last = int(words.starts[start]), int(words.ends[end - 1])
                found.append((pair["doc_id"][0].as_py(), pair["first_id"][0].as_py(), end - start, first, last,
                              data[first:last].tobytes().decode()))
        columns = zip(*found, strict=True) if found else [[]] * 6
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            ["doc_id", "first_id", "n_words", "start_byte", "end_byte", "passage"],
        )


def repeated_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Passages of at least ``min_words`` words that a document with a smaller ``doc_id`` has too.

    Texts are cut into chunks by a rolling hash of their words, and chunks are compared
    by digest over the whole corpus. Where shared chunks can be part of a long enough
    passage, the first document of every ``min_words``-word sequence is looked up. The two
    texts are then compared and the match is extended word by word, so a passage is
    reported whole and shorter repeats (stock lines, licences) are not. Each sequence that
    an earlier document has lies in a reported passage, also where several documents
    have different parts of a text. White space and ASCII capitals make no difference.

    Returns one row per document and passage: ``doc_id``, ``start_byte`` and ``end_byte``
    in the UTF-8 text, ``first_id`` (the earliest document that has it), ``n_words`` and
    ``passage``. The first
    document of a passage has no row for it. Null and empty texts have no passages, and
    rows without a ``doc_id`` are left out. A repeat within one text does not count.
    """
    steps = Steps(docs.sparkSession, "repeated-passages")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks, count = in_blocks(texts)
    facts = gathered_facts(blocks, count, _document_counts, np.add)
    parts = with_facts(
        blocks, facts, lambda block, documents, _: _shared_parts(block, documents, min_words),
        "_block int, doc_id long, word long, text string",
    )
    parts = steps.keep(parts, "shared-parts")
    owners = gathered_facts(parts, count, lambda block: _first_owners(block, min_words), np.minimum)
    found = with_facts(
        parts, owners, lambda block, owners, _: _seeds(block, owners, min_words),
        "doc_id long, first_id long, word long, size long",
    )
    found = steps.keep(found, "seeds")
    pairs = steps.keep(found.groupBy("doc_id", "first_id").agg(F.collect_set(F.struct("word", "size")).alias("seeds")), "pairs")
    firsts = rows_that_may_match(texts, "doc_id", pairs.select(F.col("first_id").alias("doc_id")))
    firsts = steps.keep(firsts.groupBy("doc_id").agg(F.min("text").alias("first_text")).withColumnRenamed("doc_id", "first_id"), "first-texts")
    both = rows_that_may_match(texts, "doc_id", pairs).join(pairs, "doc_id").join(firsts, "first_id")
    passages = both.mapInArrow(
        lambda batches: _passages(batches, min_words),
        "doc_id long, first_id long, n_words long, start_byte long, end_byte long, passage string",
    )
    return passages.groupBy("doc_id", "start_byte", "end_byte").agg(
        F.min("first_id").alias("first_id"), F.min("n_words").alias("n_words"), F.min("passage").alias("passage"),
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist(), strict=True):
            data, kept, at = (text or "").encode(), [], 0
            for span in sorted(spans, key=lambda s: (s["start_byte"], s["end_byte"])):
                kept.append(data[at:max(at, span["start_byte"])])
                at = max(at, span["end_byte"])
            texts.append(b"".join([*kept, data[at:]]).decode())
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, "text", pa.array(texts, pa.string())).drop_columns(["_spans"])


def without_repeats(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """``docs`` with each repeated passage left in the first document alone.

    Only ``text`` changes, and ``n_chars`` where there is such a column. Every document
    stays, with an empty text if all of it was repeated.
    """
    steps = Steps(docs.sparkSession, "without-repeats")
    spans = repeated_passages(docs, min_words).groupBy("doc_id").agg(F.collect_set(F.struct("start_byte", "end_byte")).alias("_spans"))
    spans = steps.keep(spans, "spans")
    touched = rows_that_may_match(docs, "doc_id", spans).join(spans, "doc_id", "left").select(*docs.columns, "_spans")
    changed = touched.where("_spans is not null").mapInArrow(_cut, docs.schema)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    same = touched.where("_spans is null").drop("_spans")
    return rows_without_match(docs, "doc_id", spans).unionByName(same).unionByName(changed)
