"""Fixed phrases against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from foldlab.llm import collocations as C


def plain(docs, longest, least, count):
    """All phrases and scores by counting tuples of words."""
    found, sizes = Counter(), Counter()
    for _, text, lang in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                found.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for (lang, *words), a in found.items():
        if len(words) < 2 or a < least:
            continue
        inside = any(
            lang == other and len(longer) > len(words) and b >= least and 100 * b >= 80 * a
            and any(longer[i:i + len(words)] == words for i in range(len(longer)))
            for (other, *longer), b in found.items()
        )
        if not inside:
            cuts = [(found[lang, *words[:k]], found[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            rows.append((lang, " ".join(words), a, left, right, sizes[lang], score))
    ranked = []
    for lang in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, rank, *r[1:]) for rank, r in enumerate(own[:count], 1)]
    return sorted(ranked)


def found(spark, docs, **settings):
    rows = C.collocations(spark.createDataFrame(docs, "doc_id long, text string, lang string"), **settings).collect()
    return sorted((r.lang, r.rank, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in rows)


def test_equals_plain_counting_with_odd_rows(spark):
    draw = random.Random(5)
    words = ["new", "York", "A", "a", "été", "Été", "x y", "of"]
    between = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", "?"]
    docs = [
        (i, "".join(draw.choice(words) + draw.choice(between) for _ in range(draw.randrange(40))), draw.choice(["en", "en", "fr", None, "und", ""]))
        for i in range(60)
    ]
    docs += [(60, None, "en"), (61, "", None), (62, " .,\n", "fr"), (None, "new york of a", "en"), (None, "new york of a", "en"), docs[3], docs[3]]
    want = plain(docs, 4, 5, 12)
    assert len(want) > 30
    assert found(spark, docs, longest=4, least=5, count=12) == want


def test_long_texts_are_dealt_out_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(C, "LONG_TEXT", 200)
    docs = [(i, "one two three, four five. " * 20 + "six seven", "en") for i in range(3)]
    assert found(spark, docs, least=2) == plain(docs, 4, 2, 2000)


def test_fingerprint_collisions_do_not_merge_phrases(spark, monkeypatch):
    monkeypatch.setattr(C, "fingerprints", lambda values, size: np.zeros(max(len(values) + 1 - size, 0), np.uint64))
    docs = [(i, "red fox red hen blue fox", "en") for i in range(5)]
    assert found(spark, docs, least=5) == plain(docs, 4, 5, 2000)


def test_products_beyond_64_bits_and_no_rows(spark):
    assert found(spark, []) == []
    # A count that is made up for the test: 2,000,000 times it does not fit into 64 bits.
    many = 9_000_000_000_001
    phrases = spark.createDataFrame(
        [("en", 1, "a", many + 1, 0), ("en", 1, "b", many + 5, 0), ("en", 2, "a b", many, 0), ("en", 0, "", 4 * many, 0)],
        "lang string, size int, phrase string, n long, first_doc_id long",
    )
    rows = C.ranked_phrases(phrases, 10).collect()
    assert [(r.phrase, r.score) for r in rows] == [("a b", 2000000 * many // (2 * many + 6))]


def test_clashing_column_names_are_ignored(spark):
    docs = spark.createDataFrame([(1, "a b " * 9, "en", 3, 4)], "doc_id long, text string, lang string, part int, source_id int")
    assert C.collocations(docs, least=8).where("phrase = 'a b a b'").count() == 1
