"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldlab.llm import byte_pairs, collocations, contamination, hard_negatives, language_model, page_language, page_text, quality, repeated_passages, shingle_join, vector_search
from foldlab.llm import near_duplicates as near


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share at least 85% of their three-word shingles."""
    return near.near_duplicates(table(spark, tables_dir, "documents"), words=3, percent=85)


def _share(column: str, parts: int) -> Column:
    """A fixed pseudo-random part number of each id."""
    return F.crc32(F.col(column).cast("string")) % parts


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability, under counts from six sevenths of the documents."""
    docs = table(spark, tables_dir, "documents")
    return language_model.scored_texts(docs.withColumn("held_out", _share("doc_id", 7) == 2))


def passages_seen_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of over 50 words that a document shares with an earlier one."""
    return repeated_passages.repeated_passages(table(spark, tables_dir, "documents"))


def leaked_benchmark_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds at least half of a benchmark text, in any order."""
    return contamination.benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; a quarter of the documents is kept out of the learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", (_share("doc_id", 4) == 2).alias("held_out"))
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    chain = quality.fit_line_quality(docs.where("!held_out"), labels)
    scored = quality.scored_quality(docs, chain)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text they decode to."""
    definition = tokenizer_definition()
    encoded = byte_pairs.encoded_texts(table(spark, tables_dir, "documents"), definition)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return byte_pairs.decoded_texts(encoded, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's article without menus, notices, adverts, comments and other parts."""
    return page_text.extracted_text(table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def _stepped_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finite embeddings with components as whole numbers of 1/256 steps."""
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))  # also false for NaN, which Spark orders last
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return table(spark, tables_dir, "embeddings").where(finite).select("vec_id", "label", steps.alias("vector"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, by inner product of components in 1/256 steps."""
    return vector_search.nearest_by_product(_stepped_embeddings(spark, tables_dir), "vec_id % 50 = 0")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's language; letter pairs are learnt from the documents with a known one."""
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)
    pages = page_text.extracted_text(table(spark, tables_dir, "pages").withColumn("declared", declared))
    return page_language.page_languages(pages, page_language.fit_letter_pairs(table(spark, tables_dir, "documents")))


def fixed_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of up to four words that hold together best."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share at least 85% of their four-word shingles."""
    return shingle_join.linked_documents(table(spark, tables_dir, "documents"), words=4, percent=85)


def hard_negative_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triplets for every hundredth embedding; every seventh has the next label, as a wrong one to learn from."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_stepped_embeddings(spark, tables_dir).withColumn("label", label), "vec_id % 100 = 0")
