"""Token totals after changes, and fused evidence on a page's language."""

from __future__ import annotations

import random
from collections import Counter

from foldlab.llm import page_language
from foldlab.llm.token_totals import TokenTotals

CHANGE = "doc_id long, tokenizer string, action string, source string, lang string, tokens long"


def test_totals_equal_a_recount(spark, tmp_path):
    rng = random.Random(8)
    totals = TokenTotals.create(spark, str(tmp_path / "store"))
    state, batches = {}, []
    for batch in range(3):
        changes = {}
        for _ in range(40):
            key = (rng.randrange(30), rng.choice("ab"))
            changes[key] = (rng.choice(["insert", "revise", "delete"]), rng.choice(["s", "t", None]), rng.choice(["en", None]), rng.choice([None, 3, 9]))
        rows = [(*k, *v) for k, v in changes.items()]
        batches.append(rows + rows[:5] + [(None, "a", "insert", "s", "en", 1), (1, None, "insert", "s", "en", 1), (1, "c", "other", "s", "en", 1)])
        for key, (action, *group, tokens) in changes.items():
            state.pop(key, None)
            if action != "delete":
                state[key] = (*group, key[1], tokens or 0)
        assert totals.commit(f"batch-{batch}", spark.createDataFrame(batches[-1], CHANGE))
        assert not totals.commit("batch-0", spark.createDataFrame(batches[0], CHANGE))
        expected, documents = Counter(), Counter()
        for *group, tokens in state.values():
            expected[tuple(group)] += tokens
            documents[tuple(group)] += 1
        found = {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in TokenTotals(spark, str(tmp_path / "store")).totals().collect()}
        assert found == {g: (documents[g], expected[g]) for g in documents}


def test_languages(spark):
    rng = random.Random(3)
    letters = {"xx": "abcd", "yy": "abef"}  # made-up languages that share some letters
    text = lambda lang, n: "".join(rng.choice(letters[lang] + " ") for _ in range(n))
    labelled = spark.createDataFrame([(text(k, 300), k) for k in letters for _ in range(20)] + [(None, "xx"), ("z", None)], "text string, lang string")
    model = page_language.fit_letter_pairs(labelled)
    assert model.languages == ["xx", "yy"]
    rows = [(i, f"https://{k}{i % 3}.site-{k}.{k}/p/{i}", text(k, 200), k) for i, k in enumerate(["xx", "yy"] * 30)]
    rows += [(100, "https://xx0.site-xx.xx/", "", "xx"), (101, "http://u:p@yy1.site-yy.yy:80/", "ab", None), (102, "https://xx0.site-xx.xx/q", text("yy", 400), "xx"),
             (103, None, None, None), (0, rows[0][1], rows[0][2], "xx")]
    pages = spark.createDataFrame(rows, "page_id long, url string, text string, declared string")
    found = page_language.page_languages(pages, model).collect()
    languages = {r.page_id: r.lang for r in found}
    assert len(found) == len(rows) and all(0 < r.probability <= 1 for r in found)
    assert all(languages[i] == ("xx", "yy")[i % 2] for i in range(60))
    assert (languages[100], languages[101], languages[102]) == ("xx", "yy", "yy")
    assert page_language.page_languages(pages.limit(0), model).count() == 0
    assert page_language.page_languages(pages, page_language.fit_letter_pairs(labelled.limit(0))).where("lang is null").count() == len(rows)


def test_rare_languages_are_learnt_too(spark):
    # made-up languages, each with a letter of its own; the last one has the fewest texts
    names = [f"l{k:03}" for k in range(205)]
    text = {name: f"{chr(0x4E00 + 7 * k)} " * 40 for k, name in enumerate(names)}
    rows = [(text[name], name) for name in names for _ in range(1 if name == names[-1] else 2)]
    model = page_language.fit_letter_pairs(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == names
    pages = spark.createDataFrame([(1, None, text[names[-1]], None), (2, None, text[names[0]], None)], "page_id long, url string, text string, declared string")
    assert {r.page_id: r.lang for r in page_language.page_languages(pages, model).collect()} == {1: names[-1], 2: names[0]}
