"""The whole pipeline on a few made-up documents with one of each case."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_each_stage_takes_its_case(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("aeiounrstl") for _ in range(rng.randrange(2, 9))) for _ in range(n)).capitalize() + "."
    junk = lambda n: " ".join(w + rng.choice(["$$$", "&&&", "***"]) for w in prose(n).split())
    texts = {i: "\n".join(prose(50) for _ in range(1 + i % 3)) for i in range(40)} | {i: "\n".join(junk(50) for _ in range(1 + i % 3)) for i in range(40, 60)}
    passage, item = prose(60), prose(30)
    texts |= {60: texts[3], 61: texts[4].replace("a", "A", 1), 62: f"{prose(90)}\n{passage}", 63: f"{prose(90)}\n{passage}\n{prose(9)}", 64: f"{prose(70)} {item}"}
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "xx", None, len(t)) for i, t in texts.items()], columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(0, 60, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        left.append({r.doc_id: r.text for r in docs.collect()})
    good = set(texts) - set(range(40, 60))
    assert set(left[0]) == good
    assert set(left[1]) == set(left[2]) == good - {60, 61}
    assert passage in left[2][62] and passage not in left[2][63]
    assert {i: left[2][i] for i in left[2] if i != 63} == {i: texts[i] for i in left[2] if i != 63}
    assert set(left[3]) == good - {60, 61, 64}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(left[3])
