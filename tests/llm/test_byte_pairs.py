"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from foldlab.llm import byte_pairs

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts() -> list[str | None]:
    rng = random.Random(9)
    run = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    return [
        None, "", " ", "one", "It's  here\n\n and there's <|endoftext|> more<|endoftext|>", " " * 700 + "x", "\n \t" * 300,
        run("etaoinsh", 3000), run("éèöß漢字", 900), run("ab1!' ", 3000), run("ab1!'s", 2500), run("0123456789", 999),
        run("ab<|endoftext|>", 400) + "<|endoftext|>" + run("qu", 500), "word " * 400, run("!?'", 800) + "s", "🙂👍🏽" * 200,
        "a" * 4000, " ".join(run("thearn", 5) for _ in range(500)),
    ]


@pytest.mark.parametrize("size", [50, 97, 1 << 15])
def test_same_ids_as_the_tokenizers_library(spark, definition, size):
    library = Tokenizer.from_str(definition)
    texts = odd_texts()
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(8, texts[8], 0), (None, texts[7], 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int")
    found = byte_pairs.decoded_texts(byte_pairs.encoded_texts(docs, definition, size), definition).collect()
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in found) == sorted([-1, 8, *range(len(texts))])
    for r in found:
        text = texts[7 if r.doc_id is None else r.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert r.ids == ids
        assert r.text == text == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encoded_texts(docs, definition).count() == 0
