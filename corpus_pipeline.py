"""From raw documents to training tokens, one stored step after another.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with
the same columns; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldlab.llm import byte_pairs, contamination, near_duplicates, quality, repeated_passages
from foldlab.llm.queries import table, tokenizer_definition
from foldlab.session import Steps


def drop_bad_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out texts that lie mostly in bad lines, as learnt from the labelled documents."""
    return quality.without_bad_texts(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_one_of_each_group(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of over 50 words that an earlier document has."""
    return repeated_passages.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold half of a benchmark text or more."""
    return contamination.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining text."""
    return byte_pairs.encoded_texts(docs, tokenizer_definition()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", drop_bad_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", cut_repeated_passages),
    ("benchmark-leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each reads what the one before wrote."""
    steps = Steps(spark, "corpus-pipeline")
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = steps.keep(stage(spark, docs, tables_dir), name)
    return docs
