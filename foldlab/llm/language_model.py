"""Texts scored by a backoff automaton of up to three words that is learnt from the corpus.

A state is what the automaton remembers of a text: its last two words, its last word, or
nothing (the root). A state has an arc for each token that followed it in training, and a
failure arc to the next shorter state for all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldlab.llm.exchange import gathered_facts, in_blocks, shortened, with_facts
from foldlab.llm.words import flat, hashed_words, mixed, seeds, slices
from foldlab.session import Steps

#: How many tokens the next shorter state counts for among the followers of one word, and of two.
SMOOTHING = (300.0, 30.0)

#: Tokens for which one automaton is built at a time, which bounds its memory.
WALKED_TOKENS = 50_000

#: Text bytes in one block. A block's sequences take about 60 times that in memory.
BLOCK_BYTES = 4 << 20

#: Leading bits of a sequence's hash that are kept, besides those that number the blocks.
HASH_BITS = 36

_END = seeds(1, 40_000)
_SEQUENCE = seeds(3, 41_000)


def _tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a block as one run of token hashes, each text closed by an end token,
    and where each text starts."""
    tokens, lengths = [], []
    for part in slices(block, "text"):
        words = hashed_words(*flat(part["text"]))
        tokens.append(np.insert(words.hashes, words.bounds[1:], _END[0]))
        lengths.append(np.diff(words.bounds) + 1)
    lengths = np.concatenate(lengths)
    return np.concatenate(tokens), np.cumsum(lengths) - lengths


def _longer(blocks: int) -> np.uint64:
    """The bit that marks sequences of two and three tokens: the lowest one that hashes keep."""
    kept = shortened(~np.zeros(1, np.uint64), blocks, HASH_BITS)[0]
    return kept & (~kept + np.uint64(1))


def _sequences(tokens: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of one, two and three tokens, and those that end at each token (3 rows).

    A text starts after an end token, and no sequence reaches further back: there, the
    third row repeats the second.
    """
    before = np.roll(tokens, 1)
    pairs = mixed(before * _SEQUENCE[0] + tokens * _SEQUENCE[1])
    triples = np.where(before == _END[0], pairs, mixed(np.roll(pairs, 1) * _SEQUENCE[2] + tokens))
    hashes, longer = shortened(np.concatenate([tokens, pairs, triples]), blocks, HASH_BITS), _longer(blocks)
    hashes[:len(tokens)] &= ~longer
    hashes[len(tokens):] |= longer
    found, places = np.unique(hashes, return_inverse=True)
    return found, places.reshape(3, -1)


def _counts(block: pa.Table, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    tokens, starts = _tokens(block)
    found, places = _sequences(tokens, blocks)
    learnt = np.repeat(~np.asarray(block["held_out"]), np.diff(np.append(starts, len(tokens))))
    places[2, places[2] == places[1]] = len(found)
    return found, np.bincount(places.ravel(), np.tile(learnt, 3), len(found) + 1)[:-1].astype(np.int64)


def _sizes(found: np.ndarray, counts: np.ndarray, blocks: int) -> tuple[int, int]:
    """Tokens and distinct tokens in the training texts."""
    single = counts[(found & _longer(blocks)) == 0]
    return int(single.sum()), int((single > 0).sum())


def _automaton(places: np.ndarray, before: np.ndarray, seen: np.ndarray, counts: np.ndarray, root: np.ndarray, end: int, smoothing: tuple) -> tuple[dict, dict]:
    """The arcs and failure arcs that a run of tokens can take.

    A state is the place of its sequence in ``counts``, and -1 is the root. ``before`` has the
    last word and the last two words before each token, ``seen`` whether the token followed
    them in training. Only arcs that the tokens reach are made. Both tables give the next state and
    a log10 weight: ``arcs`` by state * len(counts) + token, ``failures`` by state.
    """
    (token, pair, triple), (one, two), (after_word, after_words) = places, before, seen
    after_one = (counts[pair] + smoothing[0] * root) / (counts[one] + smoothing[0])
    after_two = (counts[triple] + smoothing[1] * after_one) / (counts[two] + smoothing[1])
    # A text is not remembered beyond its end.
    last_two = np.where(token == end, end, pair)
    arcs, failures = {}, {}
    for state, to, weight, known in (
        (np.int64(-1), np.where(counts[token] > 0, token, -1), root, ~after_word),
        (one, last_two, after_one, after_word & ~after_words),
        (two, last_two, after_two, after_words),
    ):
        keys = (state * len(counts) + token)[known].tolist()
        arcs.update(zip(keys, zip(to[known].tolist(), np.log10(weight[known]).tolist(), strict=True), strict=True))
    for state, to, weight, known in ((two, one, smoothing[1], ~after_words), (one, np.full(len(one), -1), smoothing[0], ~after_word)):
        state, to = state[known], to[known]
        failures.update(zip(state.tolist(), zip(to.tolist(), np.log10(weight / (counts[state] + weight)).tolist(), strict=True), strict=True))
    return arcs, failures


def _walk(tokens: list[int], state: int, arcs: dict, failures: dict, size: int) -> tuple[list[float], int]:
    """The log10 probability of each token, in one pass from state to state, and the last state."""
    weights = []
    for token in tokens:
        total = 0.0
        while (arc := arcs.get(state * size + token)) is None:
            state, weight = failures[state]
            total += weight
        state, weight = arc
        weights.append(total + weight)
    return weights, state


def _scores(block: pa.Table, counts: np.ndarray, sizes: dict, blocks: int, smoothing: tuple) -> pa.Table:
    tokens, starts = _tokens(block)
    places = _sequences(tokens, blocks)[1]
    total, distinct = sizes["total"], sizes["distinct"]
    root = (counts[places[0]] + 1) / (total + distinct + 1)
    before = np.roll(places[:2], 1, axis=1)
    before[1, starts] = before[0, starts]
    # A sequence counts as seen only if its parts are, so that equal hashes lead to no missing state.
    after_word = (counts[places[1]] > 0) & (counts[before[0]] > 0)
    after_words = (counts[places[2]] > 0) & after_word & np.roll(after_word, 1) & (before[1] != before[0])
    seen, end = np.stack([after_word, after_words]), places[0, -1]
    weights, state = [], int(end) if counts[end] else -1
    for k in range(0, len(tokens), WALKED_TOKENS):
        run = slice(k, k + WALKED_TOKENS)
        arcs, failures = _automaton(places[:, run], before[:, run], seen[:, run], counts, root[run], end, smoothing)
        found, state = _walk(places[0, run].tolist(), state, arcs, failures, len(counts))
        weights.append(np.array(found))
    return pa.table({
        "doc_id": block["doc_id"], "held_out": block["held_out"],
        "n_tokens": pa.array(np.diff(np.append(starts, len(tokens)))),
        "n_known": pa.array(np.add.reduceat((counts[places[0]] > 0).astype(np.int64), starts)),
        "train_tokens": pa.array(np.full(len(starts), total, np.int64)),
        "base_score": pa.array(np.add.reduceat(np.log10(root), starts)),
        "score": pa.array(np.add.reduceat(np.concatenate(weights), starts)),
    })


def scored_texts(docs: DataFrame, smoothing: tuple[float, float] = SMOOTHING) -> DataFrame:
    """Log10 probability of each text under a smoothed model of up to three words.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; texts with ``held_out`` true are
    scored but not learnt from (null counts as false). Tokens are the words of a text
    and one end token.

    With ``p1`` a token's add-one smoothed share of all training tokens, its probability
    after the word v is ``p2 = (pairs + smoothing[0] * p1) / (n(v) + smoothing[0])``, and
    after the words u v ``(triples + smoothing[1] * p2) / (n(u v) + smoothing[1])``. Each block
    of texts gets the part of the automaton that its tokens can reach, with counts from the
    whole corpus. Sequences are known by hashes that grow with the corpus: about one
    in 50,000 pairs and triples shares its count with another, and hardly ever a single token.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens`` (size of the training text),
    ``base_score`` (by ``p1`` alone) and ``score``. A null or empty text has the end
    token only. Repeated rows are counted and returned as often as they occur.
    """
    Steps(docs.sparkSession, "language-model")
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("held_out"), F.lit(False)).alias("held_out"),
    )
    blocks, count = in_blocks(docs, BLOCK_BYTES)
    facts = gathered_facts(blocks, count, lambda block: _counts(block, count), np.add, lambda found, counts: _sizes(found, counts, count))
    facts = facts.select(
        "block", "shard", "facts",
        facts.agg(F.sum("sum_a")).scalar().alias("total"), facts.agg(F.sum("sum_b")).scalar().alias("distinct"),
    )
    return with_facts(
        blocks, facts, lambda block, counts, sizes: _scores(block, counts, sizes, count, smoothing),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
