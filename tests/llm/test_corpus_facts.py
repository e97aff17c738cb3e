"""Operators that gather facts from the whole corpus, against plain loops."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from foldlab.llm import language_model, repeated_passages


@pytest.fixture
def rng():
    return random.Random(11)


def prose(rng: random.Random, n: int, words: int = 400) -> list[str]:
    return [f"{rng.choice('abcdefgh')}{rng.randrange(words)}" for _ in range(n)]


def test_scores_follow_the_formula(spark, rng, monkeypatch):
    texts = [" ".join(prose(rng, rng.randrange(60), rng.choice((9, 400)))).capitalize() for _ in range(80)] + [None, "", " \n", "new words only"]
    rows = [(i, t, i % 7 == 2 or i >= 82) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, held_out boolean, block string")
    monkeypatch.setattr(language_model, "WALKED_TOKENS", 97)
    found = {r.doc_id: r for r in language_model.scored_texts(docs, (20.0, 3.0)).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, _ in rows}
    single, pairs, triples = Counter(), Counter(), Counter()
    for i, _, held in rows:
        if not held:
            single.update(tokens[i])
            pairs.update(zip([None, *tokens[i]], tokens[i]))
            triples.update(zip([None, *tokens[i]], tokens[i], tokens[i][1:]))
    total = sum(single.values())
    assert len(found) == len(rows)
    for i, _, held in rows:
        plain = [(single[t] + 1) / (total + len(single) + 1) for t in tokens[i]]
        pair = [(pairs[b, t] + 20 * p) / (single[b] + 20) for b, t, p in zip([None, *tokens[i]], tokens[i], plain)]
        pair[1:] = [
            (triples[a, b, t] + 3 * p) / (pairs[a, b] + 3) for a, b, t, p in zip([None, *tokens[i]], tokens[i], tokens[i][1:], pair[1:])
        ]
        r = found[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held, len(tokens[i]), total)
        assert r.n_known == sum(single[t] > 0 for t in tokens[i])
        assert r.base_score == pytest.approx(sum(map(math.log10, plain)))
        assert r.score == pytest.approx(sum(map(math.log10, pair)))


def test_finds_whole_passages_and_no_short_ones(spark, rng):
    long, short = " ".join(prose(rng, 51)), " ".join(prose(rng, 50))
    own = lambda: " ".join(prose(rng, rng.randrange(5, 90)))
    texts = {i: f"{own()} {own()}\n{own()}" for i in range(1, 60)}
    for i in range(5, 60, 9):
        texts[i] = f"{own()} {long}\n{own()}"
    for i in range(6, 60, 9):
        texts[i] = f"{own()} {short} {own()}"
    texts |= {70: long.upper(), 71: None, 72: "", 73: "of " * 400, 74: "of " * 400, 75: "é" * 5000}
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id int, text string, n_chars int, word string")
    found = repeated_passages.repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.first_id, r.n_words) for r in found) == [
        *((i, 5, 51) for i in range(14, 60, 9)), (70, 5, 51), (74, 73, 400),
    ]
    assert all(r.passage.lower().split() == long.split() for r in found if r.doc_id < 74)

    left = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    assert len(left) == len(texts)
    for i, text in texts.items():
        if i in range(14, 60, 9):
            assert left[i].text == text.replace(long, "") and left[i].n_chars == len(left[i].text)
        elif i not in (70, 74):
            assert left[i].text == text
    assert left[70].text == "" and left[70].word == "x"


def assert_equals_plain_comparison(spark, texts: dict[int, list[str]], size: int = 51):
    """The words in reported passages are those of all ``size``-word windows that an earlier text has."""
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found, seen = {i: set() for i in texts}, set()
    for r in repeated_passages.repeated_passages(docs, size).collect():
        start = len(" ".join(texts[r.doc_id]).encode()[:r.start_byte].split())
        found[r.doc_id] |= set(range(start, start + r.n_words))
        assert r.first_id < r.doc_id and r.n_words >= size
        assert f" {r.passage} " in f" {' '.join(texts[r.first_id])} "
    for i in sorted(texts):
        windows = [tuple(texts[i][k:k + size]) for k in range(len(texts[i]) - size + 1)]
        assert found[i] == {k + n for k, w in enumerate(windows) if w in seen for n in range(size)}, i
        seen |= set(windows)


def test_edited_copies_are_followed_past_each_edit(spark, rng):
    text = prose(rng, 2000)
    edited = lambda *places: [f"edit{rng.random()}" if k in places else w for k, w in enumerate(text)]
    texts = {1: edited(100), 2: edited(150), 3: text}
    for group in range(1, 9):
        text = prose(rng, 600)
        texts |= {10 * group + i: edited(*rng.sample(range(600), rng.randrange(12))) for i in range(3 + group % 4)}
    assert_equals_plain_comparison(spark, texts)


def test_passage_whose_parts_are_in_earlier_documents(spark, rng):
    own, texts = lambda: prose(rng, 30), {}
    for group in range(0, 200, 10):
        passage = prose(rng, 60)
        for i, part in enumerate([passage[:40], passage[20:], passage, passage]):
            texts[group + i] = own() + part + own()
    assert_equals_plain_comparison(spark, texts)


def test_repetitive_words(spark, rng):
    own, again = lambda: prose(rng, 20), lambda words, n: (words.split() * n)[:n]
    texts = {i: own() + again(words, n) + own() for i, (words, n) in enumerate(
        [("of", 70), ("of", 300), ("a b", 55), ("a b", 90), ("a b c", 51), ("a b c", 52), ("a b c d e", 80), ("a b c d e", 60), ("of", 50)])}
    assert_equals_plain_comparison(spark, texts)


@pytest.mark.parametrize("operator", [repeated_passages.repeated_passages, repeated_passages.without_repeats])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_scores_of_an_empty_table(spark):
    assert language_model.scored_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0
