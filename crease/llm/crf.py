"""Linear-chain conditional random fields over batches of equal-length chains."""

from __future__ import annotations

import numpy as np


def marginals(scores: np.ndarray, transitions: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum of log partition functions, label marginals, and expected transitions.

    ``scores`` has one row per chain, position and label.
    """
    chains, steps, labels = scores.shape
    top = scores.max(2, keepdims=True)
    local, move = np.exp(scores - top), np.exp(transitions)
    ahead, scale = np.empty_like(local), np.empty((chains, steps, 1))
    state = local[:, 0]
    for t in range(steps):
        if t:
            state = (state @ move) * local[:, t]
        scale[:, t] = state.sum(1, keepdims=True)
        state = ahead[:, t] = state / scale[:, t]
    back = np.ones((chains, labels))
    single, pairs = np.empty_like(local), np.zeros((labels, labels))
    for t in range(steps - 1, -1, -1):
        single[:, t] = ahead[:, t] * back
        if t:
            coming = local[:, t] * back / scale[:, t]
            pairs += move * (ahead[:, t - 1].T @ coming)
            back = coming @ move.T
    return float((np.log(scale) + top).sum()), single, pairs


def gradient(scores: np.ndarray, transitions: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood of the labels of each chain, and its gradient
    for the scores and the transitions."""
    total, single, pairs = marginals(scores, transitions)
    chains, steps = labels.shape
    rows, columns = np.ogrid[:chains, :steps]
    total -= scores[rows, columns, labels].sum() + transitions[labels[:, :-1], labels[:, 1:]].sum()
    single[rows, columns, labels] -= 1
    np.subtract.at(pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    return total / chains, single / chains, pairs / chains


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The most likely labels of every chain."""
    chains, steps, labels = scores.shape
    best = scores[:, 0]
    came = np.zeros((steps, chains, labels), np.int8)
    for t in range(1, steps):
        options = best[:, :, None] + transitions
        came[t] = options.argmax(1)
        best = options.max(1) + scores[:, t]
    path = np.empty((chains, steps), np.int64)
    path[:, -1] = best.argmax(1)
    for t in range(steps - 1, 0, -1):
        path[:, t - 1] = came[t][np.arange(chains), path[:, t]]
    return path


class Adam:
    """Gradient steps for a dictionary of parameters, changed in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9 ** self.steps), self.square[k] / (1 - 0.99 ** self.steps)
            self.parameters[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
