"""Text quality from labels of good and bad lines, learnt from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from foldlab.llm.chains import Chain, fitted, marginals, with_neighbours
from foldlab.session import Steps
from foldlab.llm.words import flat, hashed_words, slices

#: Labelled documents that the model is fitted on, and lines that each may have. This
#: bounds the driver's memory; all other work covers every document and line.
TRAINING_TEXTS = 3000
TRAINING_LINES = 200

_KINDS = {"capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "small": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
          "stop": b".,;:'\"()?-", "loud": b"!", "bar": b"|", "sign": b"#$%&*+/<=>@[\\]^_`{}~"}


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with a word, the line bounds of each text, and line lengths.

    A text without words counts as one line of length 1 without features.
    """
    words = hashed_words(data, offsets)
    breaks = np.append(0, np.cumsum(data == 10))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    line = breaks[words.starts] + text  # grows at each line break and at each new text
    first = np.flatnonzero(np.diff(line, prepend=-1))
    count = np.diff(np.append(first, len(line)))
    starts, ends = words.starts[first], words.ends[np.append(first[1:], len(line)) - 1] if len(first) else first
    length = np.maximum(ends - starts, 1)
    edges = np.stack([starts, ends], axis=1).reshape(-1)

    def share(found: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(found, dtype=np.int64))[edges]
        return (total[1::2] - total[::2]) / length

    shares = []
    for members in _KINDS.values():
        kind = np.zeros(256, bool)
        kind[list(members)] = True
        shares.append(share(kind[data]))
    again = np.zeros(len(line))
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
    repeated = np.add.reduceat(again, first) / count if len(first) else again
    found = np.stack([
        *shares, *(np.minimum(10 * s, 1) for s in shares), repeated, np.log1p(count) / 5, np.minimum(length / count / 10, 3), count < 4,
    ], axis=1).astype(np.float32)

    lines = np.bincount(text[first], minlength=len(offsets) - 1) if len(first) else np.zeros(len(offsets) - 1, np.int64)
    bounds = np.append(0, np.cumsum(np.maximum(lines, 1)))
    features, lengths = np.zeros((bounds[-1], found.shape[1]), np.float32), np.ones(bounds[-1], np.int64)
    filled = np.repeat(lines > 0, np.maximum(lines, 1))
    features[filled], lengths[filled] = found, length
    return features, bounds, lengths


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            features, bounds, _ = line_features(*flat(part["text"]))
            yield pa.RecordBatch.from_arrays([
                part["good"], pa.array(np.diff(bounds)),
                pa.array([features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
            ], ["good", "n_lines", "features"])


def fit_line_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, lines: int = TRAINING_LINES) -> Chain | None:
    """Learn good and bad lines from ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``good``) marks 0 or 1.

    Every line takes its document's label; of several labels the lowest counts. ``texts``
    documents are drawn by a hash of ``doc_id``, and those of up to ``lines`` lines are
    learnt from. Only the drawn texts are shuffled. Without labelled documents there is
    no model.
    """
    Steps(docs.sparkSession, "line-quality")
    known = labels.where("good in (0, 1)").groupBy("doc_id").agg(F.min("good").cast("long").alias("good"))
    drawn = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
    sample = found.groupBy("doc_id", "good").agg(F.max("text").alias("text")).select("text", "good")  # one text for a repeated doc_id
    rows = sample.mapInArrow(_training_lines, "good long, n_lines long, features binary").where(F.col("n_lines") <= lines).toArrow()
    if not len(rows):
        return None
    counts = rows["n_lines"].to_numpy()
    bounds = np.append(0, np.cumsum(counts))
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(bounds[-1], -1)
    return fitted(with_neighbours(features, bounds), bounds, np.repeat(rows["good"].to_numpy(), counts))


def _scored(batches: Iterator[pa.RecordBatch], chain: Chain | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            features, bounds, lengths = line_features(*flat(part["text"]))
            good = marginals(chain, with_neighbours(features, bounds), bounds)[:, 1] if chain else np.full(len(lengths), 0.5)
            score = np.add.reduceat(good * lengths, bounds[:-1]) / np.add.reduceat(lengths, bounds[:-1])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.clip(score, 0, 1))], [*part.schema.names, "score"])


def scored_quality(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """``docs`` with ``score``: the share of the text, by length, that is in good lines.

    Each line counts with its probability of being good, given its own features, those
    of the lines next to it, and all labels before and after it. Only ``text`` is read.
    Null and empty texts get the score of a line without features; without a model
    every score is 0.5. A ``score`` column that ``docs`` has already is replaced.
    """
    Steps(docs.sparkSession, "quality")
    docs = docs.drop("score")
    schema = StructType([*docs.schema, StructField("score", DoubleType())])
    return docs.mapInArrow(lambda batches: _scored(batches, chain), schema)


def without_bad_texts(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` whose quality is at least ``least``, learnt from ``labels`` (``doc_id``, ``quality``)."""
    chain = fit_line_quality(docs, labels.select("doc_id", F.col("quality").alias("good")))
    scored = scored_quality(docs.withColumnRenamed("score", "_score"), chain)
    return scored.where(F.col("score") >= least).drop("score").withColumnRenamed("_score", "score")
