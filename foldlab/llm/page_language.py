"""Language of web pages from their text, markup, address and host together."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldlab.session import Steps
from foldlab.llm.words import flat, slices

#: Labelled documents that the letter pairs of a language are learnt from.
TRAINING_TEXTS = 2000
#: Letter pairs that a text counts as at most; neighbouring pairs are no independent evidence.
TEXT_WEIGHT = 100.0
#: Pages of the wider group that smooth the shares of a narrower one.
SMOOTHING = 5.0


class LetterPairs(NamedTuple):
    languages: list[str]
    log_shares: np.ndarray


def _pairs(data: np.ndarray) -> np.ndarray:
    """Each byte with the one before it; ASCII letters in lower case, digits and signs as spaces."""
    letters = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint16)
    folded = letters[data]
    return np.append(np.uint16(32), folded[:-1]) * np.uint16(256) + folded


def fit_letter_pairs(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LetterPairs:
    """Learn letter pairs from up to ``texts`` documents (``text``) of each language (``lang``).

    Every language is learnt, however rare; the model takes 256 KB for each.
    """
    Steps(labelled.sparkSession, "letter-pairs")
    counted = labelled.where("lang is not null and text is not null").select(F.col("text").cast("string").alias("text"), "lang")
    total = counted.groupBy("lang").count()
    drawn = counted.join(F.broadcast(total), "lang")
    drawn = drawn.where(F.pmod(F.xxhash64("text"), F.col("count")) < texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for part in slices(batch.filter(pa.compute.equal(batch["lang"], lang)), "text"):
                    sums[lang] = sums.get(lang, 0) + np.bincount(_pairs(flat(part["text"])[0]), minlength=1 << 16)
        for lang, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(counts[seen])], ["lang", "pair", "n"])

    rows = drawn.select("text", "lang").mapInArrow(count, "lang string, pair long, n long").groupBy("lang", "pair").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    log_shares = np.empty((len(languages), 1 << 16), np.float32)
    for place, lang in enumerate(languages):
        own = rows.filter(pa.compute.equal(rows["lang"], lang))
        counts = np.full(1 << 16, 0.5)
        counts[own["pair"].to_numpy()] += own["n"].to_numpy()
        log_shares[place] = np.log(counts / counts.sum())
    return LetterPairs(languages, log_shares)


def _likelihoods(batches: Iterator[pa.RecordBatch], model: LetterPairs) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = flat(part["text"])
            pairs, lengths = _pairs(data), np.diff(offsets)
            # one language at a time, so that only one has running sums in memory
            logs = np.stack([np.diff(np.append(0, np.cumsum(row[pairs], dtype=float))[offsets]) for row in model.log_shares])
            logs *= np.minimum(1, TEXT_WEIGHT / np.maximum(lengths, 1))
            likely = np.exp(logs - logs.max(axis=0)).T.reshape(-1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * len(model.languages), pa.int32()), pa.array(likely))
            yield part.drop_columns(["text"]).append_column("likely", lists)


def _total(numbers: str) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def _parts_of_host() -> dict[str, Column]:
    return {"domain": F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0), "suffix": F.regexp_extract("host", r"[^.]*$", 0)}


def page_languages(pages: DataFrame, model: LetterPairs) -> DataFrame:
    """The likeliest language of each page, by Bayes' rule over all that is known of it.

    ``pages`` has ``page_id``, ``url``, ``text`` and ``declared`` (the language that the
    markup names). The text gives the likelihood of each language by its letter pairs.
    How often pages in each language declare a language or have an address suffix is
    counted over all pages, each page counting for the languages that its text suggests.
    The prior is the share of each language on the page's host, smoothed by that of its
    domain, which is smoothed by that of all pages; the page's own text is left out of it.

    Returns ``page_id``, ``url``, ``lang`` and ``probability`` (0 to 1), one row per page.
    Missing evidence counts as a value of its own; a page without any gets the commonest
    language. Ties go to the first language by name. Without a language to choose from,
    ``lang`` and ``probability`` are null.
    """
    steps = Steps(pages.sparkSession, "page-languages")
    if not model.languages:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    facts = pages.select("page_id", "url", F.col("text").cast("string").alias("text"), F.lower(F.coalesce("declared", F.lit(""))).alias("declared"), host.alias("host"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in facts.drop("text").schema) + ", likely array<double>"
    facts = facts.mapInArrow(lambda batches: _likelihoods(batches, model), schema)
    own = F.transform("likely", lambda x: x / _total("likely"))
    facts = steps.keep(facts.withColumn("own", own), "evidence")

    def sums(groups: DataFrame, key: str, pages: str) -> DataFrame:
        return groups.groupBy(key).agg(F.array(*(F.sum(F.col(pages)[k]) for k in range(len(model.languages)))).alias(f"by_{key}"))

    # a host has one domain and one suffix, so only the hosts are counted page by page
    hosts = steps.keep(sums(facts, "host", "own").withColumns(_parts_of_host()), "hosts")
    suffixes = steps.keep(sums(hosts, "suffix", "by_host"), "suffixes")
    hosts = steps.keep(hosts.join(sums(hosts, "domain", "by_host"), "domain").join(suffixes, "suffix").drop("domain", "suffix"), "host-groups")
    declared = steps.keep(sums(facts, "declared", "own"), "declared")
    everywhere = suffixes.agg(*(F.coalesce(F.sum(F.col("by_suffix")[k]), F.lit(0.0)) for k in range(len(model.languages)))).first()
    pages_seen = max(sum(everywhere), 1.0)

    groups = ("host", "domain", "suffix", "declared")
    others = {g: F.zip_with(f"by_{g}", "own", lambda group, page: F.greatest(group - page, F.lit(0.0))) for g in groups}
    counted = facts.join(hosts, "host").join(declared, "declared").select("page_id", "url", "likely", *(others[g].alias(g) for g in groups))
    counted = counted.withColumns({f"{g}_pages": _total(g) for g in groups})

    def share(group: str, wider: Column) -> Column:
        """Share of each language in a group, smoothed by its share in the wider one."""
        return F.zip_with(group, wider, lambda n, w: (n + SMOOTHING * w) / (F.col(f"{group}_pages") + SMOOTHING))

    def likelihood(group: str) -> Column:
        """How often pages in each language are in a group."""
        common = SMOOTHING * F.col(f"{group}_pages") / pages_seen + 1e-9
        return F.zip_with(group, F.array(*map(F.lit, everywhere)), lambda n, pages: (n + common) / (pages + SMOOTHING))

    weights = share("host", share("domain", F.array(*(F.lit((n + 1) / (pages_seen + len(everywhere))) for n in everywhere))))
    for evidence in (F.col("likely"), likelihood("suffix"), likelihood("declared")):
        weights = F.zip_with(weights, evidence, lambda a, b: a * b)
    best = F.array_max("weights")
    place = F.array_position("weights", best).cast("int")
    return counted.select("page_id", "url", weights.alias("weights")).select(
        "page_id", "url", F.element_at(F.array(*map(F.lit, model.languages)), place).alias("lang"),
        (best / _total("weights")).alias("probability"),
    )
