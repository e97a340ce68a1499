"""Linear-chain conditional random fields in numpy.

A sequence is a matrix with one row of features per place. A batch of
sequences advances together, place by place, sorted by length, so that those
which have ended drop off the end: work is in proportion to the places, and
one long sequence doesn't pad the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Batch:
    """Rows of many sequences reordered: all first places, all second, ..."""

    def __init__(self, lengths: list[int]):
        self.lengths = np.asarray(lengths, dtype=np.int64)
        self.order = np.argsort(-self.lengths, kind="stable")
        longest = int(self.lengths.max(initial=0))
        alive = len(lengths) - np.cumsum(np.bincount(self.lengths, minlength=longest + 1))[:longest]
        self.starts = np.r_[0, np.cumsum(alive)].astype(np.int64)
        sequence = np.repeat(np.arange(len(lengths)), self.lengths)
        place = np.arange(len(sequence)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        rank = np.empty(len(lengths), dtype=np.int64)
        rank[self.order] = np.arange(len(lengths))
        self.at = self.starts[place] + rank[sequence]

    def pairs(self):
        """For each place but the first: where it and the one before it stand."""
        for t in range(1, len(self.starts) - 1):
            a, b, c = self.starts[t - 1 : t + 2]
            yield slice(a, a + c - b), slice(b, c)


def log_sum(x: np.ndarray, axis) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass(frozen=True)
class Chain:
    """Weights of each feature for each label, and of each label after each."""

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, rows: np.ndarray, lengths: list[int], counts_as: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """By forward and backward passes: each label's probability at each
        row, and the expected number of each step, a sequence counting as
        ``counts_as``."""
        batch, local = Batch(lengths), np.empty((len(rows), len(self.steps)))
        local[batch.at] = rows @ self.weights
        ahead, back, expected = local.copy(), np.zeros_like(local), np.zeros_like(self.steps)
        share = np.ones(len(lengths)) if counts_as is None else counts_as[batch.order]
        pairs = list(batch.pairs())
        for before, here in pairs:
            ahead[here] += log_sum(ahead[before][:, :, None] + self.steps, 1)
        for before, here in reversed(pairs):
            onward = (local[here] + back[here])[:, None, :] + self.steps
            back[before] = log_sum(onward, 2)
            odds = ahead[before][:, :, None] + onward
            odds = np.exp(odds - log_sum(odds, (1, 2))[:, None, None])
            expected += np.tensordot(share[: len(odds)], odds, axes=1)
        both = ahead + back
        return np.exp(both - log_sum(both, 1)[:, None])[batch.at], expected

    def best(self, rows: np.ndarray, lengths: list[int]) -> np.ndarray:
        """The likeliest label of each row (Viterbi)."""
        batch, score = Batch(lengths), np.empty((len(rows), len(self.steps)))
        score[batch.at] = rows @ self.weights
        came_from, pairs = np.zeros(score.shape, dtype=np.int64), list(batch.pairs())
        for before, here in pairs:
            options = score[before][:, :, None] + self.steps
            came_from[here] = options.argmax(axis=1)
            score[here] += options.max(axis=1)
        labels = score.argmax(axis=1)
        for before, here in reversed(pairs):
            labels[before] = np.take_along_axis(came_from[here], labels[here][:, None], 1)[:, 0]
        return labels[batch.at]


def fit(
    rows: np.ndarray, lengths: list[int], labels: np.ndarray, counts_as: np.ndarray, kinds: int,
    rounds: int = 150, rate: float = 0.1, ridge: float = 1e-3,
) -> Chain:
    """Maximum likelihood with a ridge, by gradient steps with adaptive rates
    (Adam)."""
    width, share = rows.shape[1] * kinds, np.repeat(counts_as, lengths)
    seen = np.zeros((kinds, kinds))
    follows = np.r_[False, np.ones(max(0, len(rows) - 1), bool)]
    follows[np.cumsum(lengths)[:-1]] = False
    at = np.flatnonzero(follows)
    np.add.at(seen, (labels[at - 1], labels[at]), share[at])
    truth = np.eye(kinds)[labels]
    both = np.zeros(width + kinds * kinds)
    mean, square = both.copy(), both.copy()
    for k in range(1, rounds + 1):
        chain = Chain(both[:width].reshape(-1, kinds), both[width:].reshape(kinds, kinds))
        found, expected = chain.marginals(rows, lengths, counts_as)
        slope = np.r_[(rows.T @ ((found - truth) * share[:, None])).ravel(), (expected - seen).ravel()] + ridge * both
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        both = both - rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-9)
    return Chain(both[:width].reshape(-1, kinds), both[width:].reshape(kinds, kinds))
