"""Linear-chain conditional random fields over many sequences at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Weights of each feature for each label, and of each label after another."""

    features: np.ndarray
    moves: np.ndarray


def with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each step's features, its neighbours' within the sequence, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    before[filled] = 0
    after[bounds[1:][np.diff(bounds) > 0] - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1), features.dtype)])


def _steps(bounds: np.ndarray) -> list[np.ndarray]:
    """Rows of the first steps of all sequences, of their second steps, and so on."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    return [bounds[:-1][order[:n]] + t for t, n in enumerate(active)]


def _added(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _passes(chain: Chain, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label weights, and the log sums of the forward and backward passes."""
    weights = features @ chain.features
    forward, backward, steps = weights.copy(), np.zeros_like(weights), _steps(bounds)
    for rows in steps[1:]:
        forward[rows] += _added(forward[rows - 1][:, :, None] + chain.moves, 1)
    for rows in steps[:0:-1]:
        backward[rows - 1] = _added(chain.moves + (weights[rows] + backward[rows])[:, None, :], 2)
    return weights, forward, backward


def marginals(chain: Chain, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability of each label at each step, by the forward-backward algorithm."""
    _, forward, backward = _passes(chain, features, bounds)
    total = forward + backward
    return np.exp(total - _added(total, 1)[:, None])


def best_labels(chain: Chain, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The likeliest label sequences, by the Viterbi algorithm."""
    best = features @ chain.features
    came, steps = np.zeros(best.shape, np.int64), _steps(bounds)
    for rows in steps[1:]:
        paths = best[rows - 1][:, :, None] + chain.moves
        came[rows] = paths.argmax(axis=1)
        best[rows] += paths.max(axis=1)
    labels = best.argmax(axis=1)
    for rows in steps[:0:-1]:
        labels[rows - 1] = came[rows, labels[rows]]
    return labels


def fitted(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rounds: int = 200, decay: float = 1e-4) -> Chain:
    """Fit a two-label chain to labelled sequences by gradient ascent on their likelihood."""
    inside = np.ones(len(labels), bool)
    inside[bounds[:-1][np.diff(bounds) > 0]] = False
    rows = np.flatnonzero(inside)
    seen = np.eye(2)[labels]
    moves_seen = np.zeros((2, 2))
    np.add.at(moves_seen, (labels[rows - 1], labels[rows]), 1)
    weights = [np.zeros((features.shape[1], 2)), np.zeros((2, 2))]
    mean, spread = [0 * w for w in weights], [0 * w for w in weights]
    for k in range(1, rounds + 1):
        chain = Chain(*weights)
        emitted, forward, backward = _passes(chain, features, bounds)
        total = forward + backward
        norm = _added(total, 1)[:, None]
        pairs = forward[rows - 1][:, :, None] + chain.moves + (emitted[rows] + backward[rows] - norm[rows])[:, None, :]
        slopes = [features.T @ (seen - np.exp(total - norm)), moves_seen - np.exp(pairs).sum(axis=0)]
        for i, slope in enumerate(slopes):
            slope = slope / len(labels) - decay * weights[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope**2
            weights[i] = weights[i] + 0.1 * (mean[i] / (1 - 0.9**k)) / (np.sqrt(spread[i] / (1 - 0.99**k)) + 1e-8)
    return Chain(*weights)
