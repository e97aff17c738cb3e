"""The shingle join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from foldlab.llm import shingle_join as J


def plain(docs, words, percent):
    """Set size and smallest reachable document by comparing all pairs of sets."""
    sets = {}
    for doc_id, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i:i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= percent * len(x | y) and component[a] < component[b]:
                    component[b], changed = component[a], True
    return sorted((i, len(s), component[i]) for i, s in sets.items())


def found(spark, docs, words, percent):
    rows = J.linked_documents(spark.createDataFrame(docs, "doc_id long, text string"), words, percent).collect()
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows)


def edited(draw, text, edits):
    words = text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(900)}"
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent", "group"), [(4, 85, 1 << 20), (2, 60, 100)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, words, percent, group):
    monkeypatch.setattr(J, "GROUP_SHINGLES", group)
    draw = random.Random(words)
    stock = " ".join(f"s{i}" for i in range(12))
    texts = []
    for _ in range(12):
        text = " ".join(f"w{draw.randrange(900)}" for _ in range(draw.randrange(30, 90)))
        # Chains of edits, so that some texts are linked through others alone.
        for _ in range(draw.randrange(1, 9)):
            texts.append(text)
            text = edited(draw, text, draw.randrange(4))
    texts += [f"{stock} {i}" for i in range(20)] + [f"{i} {stock}" for i in range(4)]
    texts += [None, "", " \n\t ", "one", "One", "one two", "one two", "two one", "one one one one one one", "ONE one one one one"]
    draw.shuffle(texts)
    docs = list(enumerate(texts))
    assert found(spark, docs, words, percent) == plain(docs, words, percent)


def test_a_prefix_holds_the_asked_matches_of_any_partner():
    draw = np.random.default_rng(3)
    holders = draw.integers(2, 50, 400)
    for _ in range(300):
        n = int(draw.integers(8, 80))
        one = draw.choice(400, n, replace=False)
        other = np.concatenate([one[int(draw.integers(0, n // 6 + 1)):], draw.choice(np.setdiff1d(np.arange(400), one), int(draw.integers(0, 4)), replace=False)])
        common = len(np.intersect1d(one, other))
        if 100 * common >= 80 * (len(one) + len(other) - common):
            (m, first), (k, second) = (J.prefix_of(np.sort(s).astype(np.uint64), holders[np.sort(s)], 80) for s in (one, other))
            assert len(np.intersect1d(first, second)) >= min(m, k)


def test_no_rows_missing_ids_and_clashing_names(spark):
    assert found(spark, [], 4, 85) == []
    docs = spark.createDataFrame([(1, "a b c d e", 7, 8), (2, "a b c d e", 7, 8), (None, "a b c d e", 7, 8)], "doc_id long, text string, hub int, _block int")
    assert sorted(map(tuple, J.linked_documents(docs).collect())) == [(1, 1, 1), (2, 1, 1)]


def test_pairs_within_a_group_of_near_copies_are_not_listed(spark, monkeypatch):
    draw, compared, checked = random.Random(1), [], J._checked

    def counted(steps, texts, pairs, *settings):
        compared.append(pairs.count())
        return checked(steps, texts, pairs, *settings)

    monkeypatch.setattr(J, "_checked", counted)
    text = " ".join(f"w{i}" for i in range(200))
    docs = [(i, edited(draw, text, 1)) for i in range(300)]
    assert {component for _, _, component in found(spark, docs, 4, 85)} == {0}
    assert 0 < sum(compared) < 3 * len(docs)
