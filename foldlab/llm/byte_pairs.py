"""Byte-pair encoding of texts of any length, and back."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldlab.session import Steps

#: Characters that one task encodes at a time; longer texts are cut into pieces of up to this size.
PIECE = 1 << 15

#: The split pattern of byte-level tokenizer files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    encode: Callable[[str], list[int]]
    token_bytes: dict[int, bytes]
    special: regex.Pattern | None


@functools.lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """Read a byte-level BPE definition, the JSON content of a tokenizer file."""
    content = json.loads(definition)
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    # The file writes bytes as characters; those without a visible one follow from 256 on.
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return Vocabulary(
        lambda text: encoding.encode(text, allowed_special="all", disallowed_special=()),
        {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()},
        regex.compile("|".join(map(regex.escape, special))) if special else None,
    )


def pieces(text: str, special: regex.Pattern | None, size: int) -> list[tuple[str, bool]]:
    """Cut a long text into pieces of at most ``size`` characters.

    The flag tells whether a piece continues an unsplit run. Wherever the split pattern
    or a special token ends a token, pieces are independent of each other; a white space
    after another character is always such a place. A longer run that the pattern does
    not split is halved until the halves fit.
    """
    found: list[tuple[str, bool]] = []

    def halves(run: str, continued: bool) -> None:
        if len(run) <= size:
            found.append((run, continued))
        else:
            halves(run[:len(run) // 2], continued)
            halves(run[len(run) // 2:], True)

    start, cut = 0, regex.compile(r"(?<=\S)(?=\s)")
    while len(text) - start > size:
        ends = None
        for match in cut.finditer(text, start + 1):
            if match.start() > start + size:
                break
            ends = match.start()
        if ends is not None:
            found.append((text[start:ends], False))
            start = ends
            continue
        after = cut.search(text, start + size)
        stretch = text[start:after.start() if after else len(text)]
        at = 0
        for match in special.finditer(stretch) if special else ():
            for run in regex.findall(PATTERN, stretch[at:match.start()]):
                halves(run, False)
            found.append((match[0], False))
            at = match.end()
        for run in regex.findall(PATTERN, stretch[at:]):
            halves(run, False)
        start += len(stretch)
    return [*found, (text[start:], False)]


def joined(left: list[int], right: list[int], words: Vocabulary) -> list[int]:
    """Tokens of an unsplit run from the tokens of its halves.

    The tokens next to the join are encoded anew, in a window that grows until its first
    and last token are the ones that the halves have there. Every two neighbouring tokens
    are then ones that encoding puts side by side, which makes the sequence the encoding
    of the whole run.
    """
    inside = lambda token: 0x80 <= words.token_bytes[token][0] < 0xC0  # starts within a character
    reach = 8
    while True:
        a, b = max(len(left) - reach, 0), min(reach, len(right))
        while a and inside(left[a]):
            a -= 1
        while b < len(right) and inside(right[b]):
            b += 1
        middle = words.encode(b"".join(words.token_bytes[t] for t in left[a:] + right[:b]).decode())
        if (a == 0 or middle[0] == left[a]) and (b == len(right) or middle[-1] == right[b - 1]):
            return left[:a] + middle + right[b:]
        reach *= 2


def concatenated(parts: list[tuple[list[int], bool]], words: Vocabulary) -> list[int]:
    """Join the encoded pieces of a text pairwise, as the leaves of a tree."""
    runs: list[list[list[int]]] = []
    for ids, continued in parts:
        if continued:
            runs[-1].append(ids)
        else:
            runs.append([ids])
    tokens: list[int] = []
    for run in runs:
        while len(run) > 1:
            run = [joined(*run[i:i + 2], words) if i + 1 < len(run) else run[i] for i in range(0, len(run), 2)]
        tokens += run[0]
    return tokens


def _lists(ids: list[list[int]]) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(i) for i in ids]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*ids, []]).astype(np.int32)))


def _encoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by ``ids``, a thousand rows at a time."""
    words = vocabulary(definition)
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            ids = _lists([words.encode(text or "") for text in part["text"].to_pylist()])
            yield part.drop_columns(["text"]).append_column("ids", ids)


def _cut_up(batches: Iterator[pa.RecordBatch], definition: str, size: int) -> Iterator[pa.RecordBatch]:
    special = vocabulary(definition).special
    for batch in batches:
        for doc_id, copy, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "copy", "text")), strict=True):
            found = pieces(text, special, size)
            yield pa.RecordBatch.from_arrays([
                pa.array([doc_id] * len(found), pa.int64()), pa.array([copy] * len(found), pa.int64()),
                pa.array(range(len(found)), pa.int32()), pa.array([c for _, c in found]), pa.array([t for t, _ in found]),
            ], ["doc_id", "copy", "piece", "continued", "text"])


def _put_together(group: pa.Table, definition: str) -> pa.Table:
    rows = group.sort_by("piece").select(["piece", "continued", "ids"]).to_pylist()
    copies = sum(r["piece"] == 0 for r in rows)
    ids = concatenated([(r["ids"], r["continued"]) for r in rows[::copies]], vocabulary(definition))
    return pa.table({"doc_id": group["doc_id"][:copies], "ids": _lists([ids] * copies)})


def encoded_texts(docs: DataFrame, definition: str, size: int = PIECE) -> DataFrame:
    """Token ids of each whole text: ``doc_id`` and ``ids``, one row per document.

    ``definition`` is the JSON content of a byte-level BPE tokenizer file; special tokens
    that a text spells out get their own ids. A text of more than ``size`` characters is
    cut into pieces that are encoded in parallel, on any executor, and put together
    exactly. Null and empty texts have no tokens; repeated rows are returned as often as
    they occur.
    """
    Steps(docs.sparkSession, "byte-pairs")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    long = F.coalesce(F.length("text") > size, F.lit(False))
    short = docs.where(~long).mapInArrow(lambda batches: _encoded(batches, definition), "doc_id long, ids array<int>")
    cut = docs.where(long).withColumn("copy", F.xxhash64("text")).mapInArrow(
        lambda batches: _cut_up(batches, definition, size), "doc_id long, copy long, piece int, continued boolean, text string",
    )
    parts = cut.repartition("doc_id", "copy", "piece").mapInArrow(
        lambda batches: _encoded(batches, definition), "doc_id long, copy long, piece int, continued boolean, ids array<int>",
    )
    whole = parts.groupBy("doc_id", "copy").applyInArrow(lambda group: _put_together(group, definition), "doc_id long, ids array<int>")
    return short.unionByName(whole)


def _decoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    token_bytes = vocabulary(definition).token_bytes
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            ids, ends = np.asarray(part["ids"].flatten()).tolist(), np.cumsum(part["ids"].value_lengths().fill_null(0))
            texts = [b"".join([token_bytes[t] for t in ids[a:b]]).decode(errors="replace") for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            yield part.append_column("text", pa.array(texts, pa.string()))


def decoded_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for; special tokens are spelt out."""
    Steps(encoded.sparkSession, "byte-pairs")
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(batches, definition), "doc_id long, ids array<int>, text string",
    )
