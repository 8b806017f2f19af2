"""Linear-chain conditional random fields in NumPy, over many sequences of one length at a time."""

from __future__ import annotations

import numpy as np


def logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def marginals(scores: np.ndarray, moves: np.ndarray, mask: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over `scores` (sequences, length, tags) and `moves` (tag, next tag).

    Returns log-likelihood norms (sequences), tag marginals like `scores`, and expected moves
    summed over all sequences. `mask` (sequences, length) is true where a sequence still goes on.
    """
    many, length, tags = scores.shape
    mask = np.ones((many, length), bool) if mask is None else mask
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, length):
        step = scores[:, t] + logsumexp(ahead[:, t - 1, :, None] + moves, axis=1)
        ahead[:, t] = np.where(mask[:, t, None], step, ahead[:, t - 1])
    norm = logsumexp(ahead[:, -1], axis=1)
    expected = np.zeros_like(moves)
    for t in range(length - 2, -1, -1):
        on = mask[:, t + 1]
        into = scores[:, t + 1] + back[:, t + 1]
        back[:, t] = np.where(on[:, None], logsumexp(moves + into[:, None, :], axis=2), 0)
        pair = ahead[:, t, :, None] + moves + into[:, None, :] - norm[:, None, None]
        expected += np.exp(pair[on]).sum(axis=0)
    return norm, np.exp(ahead + back - norm[:, None, None]) * mask[:, :, None], expected


def best_tags(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The most likely tags of each sequence (Viterbi)."""
    many, length, _ = scores.shape
    best, came = scores[:, 0], np.zeros(scores.shape, np.int64)
    for t in range(1, length):
        ways = best[:, :, None] + moves
        came[:, t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[:, t]
    tags = np.empty((many, length), np.int64)
    tags[:, -1] = best.argmax(axis=1)
    for t in range(length - 1, 0, -1):
        tags[:, t - 1] = came[np.arange(many), t, tags[:, t]]
    return tags


class Adam:
    """Adaptive gradient steps on a dict of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in slopes.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(self.square[k] / (1 - 0.999**self.steps)) + 1e-8)
