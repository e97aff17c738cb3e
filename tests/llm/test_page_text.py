"""Main text of pages: markup details, held-out layouts, odd input."""

from __future__ import annotations

import re
import time

import pytest

from foldlab.llm import page_text
from foldlab.llm.page_layouts import labelled_pages


@pytest.fixture(scope="module")
def chain():
    return page_text.fit_main_text(labelled_pages())


def test_held_out_pages(chain):
    right = total = 0
    for page in labelled_pages(300, seed=77):
        parsed = page_text.blocks(page)
        wanted = {b.text for b in parsed if b.main}
        found = set(page_text.main_text([page], chain)[0].split("\n"))
        right += len(wanted & found)
        total += len(wanted | found)
    assert right / total > 0.95


def test_blocks_of_untidy_markup():
    page = """<!DOCTYPE html><title>no</title><script>var t="</p>";</script><style>p{}</style><p>One &amp; two&nbsp;
      <b>bold</b>text<br>next<p title="a > b">Three<!-- <p>no</p> --> four<div>5 < 6 &eacute;</div>tail<li>a<li>b<p"""
    assert [b.text for b in page_text.blocks(page)] == ["One & two boldtext next", "Three four", "5 < 6 é", "tail", "a", "b<p"]


def test_table(spark, chain):
    body = "Some words that make a sentence, and more of them. " * 4
    page = f"<nav><a href='/'>Home</a></nav><article><h1>Head line</h1><p>{body}</p></article><footer>&copy; us</footer>"
    rows = [(1, "u", page, 5), (2, None, None, 5), (3, "u", "", 5), (4, "u", "<" * 3000 + "\"" * 3000, 5), (1, "u", page, 5)]
    found = page_text.extracted_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"), chain).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 5 and texts[1] == "Head line\n" + re.sub(r"\s+", " ", body).strip()
    assert texts[2] == texts[3] == "" and all(r.n_chars == len(r.text) for r in found)
    assert page_text.extracted_text(spark.createDataFrame([], "page_id long, html string"), chain).count() == 0


@pytest.mark.parametrize("piece", ["<div>", "<a ", "<!", "<p>a", "</div><div>", "<i class='", "<svg ", "<div>x</p>", '<a title="b>'])
def test_a_page_of_unclosed_markup_is_read_once(piece):
    page = "<p>First words.</p>" + piece * (400_000 // len(piece))
    start = time.process_time()
    found = page_text.blocks(page)
    assert time.process_time() - start < 10
    assert found[0].text == "First words."
