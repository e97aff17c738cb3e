"""Text quality on made-up good and bad lines, and on odd rows."""

from __future__ import annotations

import random

from foldlab.llm import quality


def _texts() -> dict[int, str]:
    """Made-up prose for even ids, made-up junk for odd ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeiounrstl") for _ in range(rng.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(12)).capitalize() + "."
    bad = lambda: " ".join(word().upper() + rng.choice(["!!!", "$$", "|"]) for _ in range(6))
    return {i: "\n".join((bad if i % 2 else good)() for _ in range(1 + i % 5)) for i in range(120)}


def test_held_out_texts_and_odd_rows(spark):
    texts = _texts()
    odd = [(200, None, 1), (201, "", 1), (202, " \n ", 1), (0, texts[0], 1), (None, texts[2], 1)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + odd, "doc_id long, text string, score int")
    labels = [(i, 1 - i % 2) for i in range(60)] + [(0, 1), (5, None), (6, 7), (None, 0), (999, 0)]
    chain = quality.fit_line_quality(docs, spark.createDataFrame(labels, "doc_id long, good int"))
    rows = quality.scored_quality(docs, chain).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 0) for r in rows if r.doc_id is not None and 60 <= r.doc_id < 120)
    assert len({r.score for r in rows if r.doc_id in (200, 201, 202)}) == 1


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit_line_quality(docs, labels.withColumnRenamed("quality", "good")) is None
    assert quality.without_bad_texts(docs, labels).collect() == docs.collect()
    assert quality.without_bad_texts(docs.limit(0), labels).count() == 0
