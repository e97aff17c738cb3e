"""Words and word sequences of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes without ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return); ASCII capitals count as small letters. Null texts
count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: Bytes that belong to words.
SOLID = np.ones(256, bool)
SOLID[list(b" \t\n\x0b\x0c\r")] = False
#: The same without ASCII punctuation, so that "end." and "end" are one word.
UNPUNCTUATED = SOLID.copy()
UNPUNCTUATED[[b for b in range(33, 127) if not chr(b).isalnum()]] = False


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(count: int, start: int = 1) -> np.ndarray:
    """``count`` fixed odd 64-bit multipliers."""
    steps = np.arange(start, start + count, dtype=np.uint64)
    return mixed(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BYTE_VALUES = seeds(256, 1000)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_PLACES = seeds(256, 5000)


class Words(NamedTuple):
    """Words of several texts: ``hashes``, byte ``starts`` and ``ends``, and for text
    ``i`` the words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(batch: pa.RecordBatch | pa.Table, column: str, limit: int = SLICE_BYTES) -> Iterator:
    """Cut a batch into runs of rows whose texts take about ``limit`` bytes together.

    Every row is returned; a longer text comes alone. This bounds the memory of the
    arrays made from a run, whatever the batch size.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0))
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each text starts and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hashed_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SOLID) -> Words:
    """Find and hash every word of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    solid = word_bytes[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = solid[cuts]
    cuts = cuts[cuts > 0] - 1
    last[cuts] = solid[cuts]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends, bounds)
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) - np.repeat(begins, lengths)
    longest = int(lengths.max())
    weights = _PLACES if longest <= len(_PLACES) else seeds(longest, 5000)
    hashes = np.add.reduceat(_BYTE_VALUES[data[solid]] * weights[places], begins)
    return Words(mixed(hashes), starts, ends, bounds)


def sequences(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = len(words.hashes)
    room = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(n)
    total = np.zeros(n, np.uint64)
    for k, seed in enumerate(seeds(size, 9000)):
        total[:max(n - k, 0)] += words.hashes[k:] * seed
    return mixed(total), room >= size


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct ``size``-word sequences, sorted.

    A text with fewer words has its whole word sequence as its only member; a text
    without words has none.
    """
    hashes, whole = sequences(words, size)
    sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - start >= size:
            members = np.sort(hashes[start:end - size + 1])
            new = np.ones(len(members), bool)
            new[1:] = members[1:] != members[:-1]
            sets.append(members[new])
        elif end > start:
            short = words.hashes[start:end] * seeds(end - start, 9500)
            sets.append(mixed(short.sum(keepdims=True) + np.uint64(end - start)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
