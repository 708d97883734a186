"""Linear-chain conditional random fields in numpy, over many sequences of any lengths at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from feedloom.llm.batches import offsets_of


class Chains:
    """Sequences laid end to end. Step t visits the t-th position of every sequence that has one,
    the longest sequences first."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.int64)
        self.order = np.argsort(-self.lengths, kind="stable")
        self.starts = offsets_of(self.lengths)[:-1][self.order]
        falling = self.lengths[self.order]
        self.steps = int(falling[0]) if len(falling) else 0
        self.active = np.searchsorted(-falling, -np.arange(self.steps + 1), side="left")

    def at(self, t: int) -> np.ndarray:
        return self.starts[: self.active[t]] + t


@dataclass
class ChainCRF:
    """``emission``: features x labels; ``transition``: label x next label; ``start``: what labels
    gain at a sequence's first position. All are log weights."""

    emission: np.ndarray
    transition: np.ndarray
    start: np.ndarray

    def scores(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        out = features @ self.emission
        out[offsets_of(lengths)[:-1][np.asarray(lengths) > 0]] += self.start
        return out

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label at each position, and the expected count of each transition,
        by the forward-backward algorithm."""
        chains, step = Chains(lengths), np.exp(self.transition)
        local = np.exp(scores - scores.max(1, keepdims=True))
        forward, backward = np.empty_like(local), np.ones_like(local)
        state = None
        for t in range(chains.steps):
            at = chains.at(t)
            state = local[at] * (state[: len(at)] @ step if t else 1)
            state /= state.sum(1, keepdims=True)
            forward[at] = state
        for t in range(chains.steps - 1, 0, -1):
            at = chains.at(t)
            state = (local[at] * backward[at]) @ step.T
            backward[at - 1] = state / state.sum(1, keepdims=True)
        both = forward * backward
        both /= both.sum(1, keepdims=True)
        first = np.zeros(len(scores), bool)
        first[offsets_of(lengths)[:-1][np.asarray(lengths) > 0]] = True
        later = np.flatnonzero(~first)
        pairs = forward[later - 1, :, None] * step * (local[later] * backward[later])[:, None, :]
        return both, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most probable label sequence of each chain, by the Viterbi algorithm."""
        chains = Chains(lengths)
        came, labels = np.zeros(scores.shape, np.int64), np.zeros(len(scores), np.int64)
        best = np.zeros((0, scores.shape[1]))
        last = np.empty((len(chains.lengths), scores.shape[1]))
        for t in range(chains.steps):
            at = chains.at(t)
            if t:
                through = best[: len(at), :, None] + self.transition
                came[at] = through.argmax(1)
                best = through.max(1) + scores[at]
            else:
                best = scores[at]
            last[: len(at)] = best
        label = last.argmax(1)
        for t in range(chains.steps - 1, -1, -1):
            at = chains.at(t)
            ended = chains.lengths[chains.order[: len(at)]] == t + 1
            label[: len(at)] = np.where(ended, label[: len(at)], came[np.where(ended, at, at + 1), label[: len(at)]])
            labels[at] = label[: len(at)]
        return labels


def fit(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, n_labels: int = 2, rounds: int = 80, rate: float = 0.2, decay: float = 1e-4) -> ChainCRF:
    """Maximum likelihood with a small L2 penalty, by Adam over the whole sample."""
    truth = np.eye(n_labels)[labels]
    same = np.repeat(np.arange(len(lengths)), lengths)
    joined = same[1:] == same[:-1]
    moves = np.zeros((n_labels, n_labels))
    np.add.at(moves, (labels[:-1][joined], labels[1:][joined]), 1)
    model = ChainCRF(np.zeros((features.shape[1], n_labels)), np.zeros((n_labels, n_labels)), np.zeros(n_labels))
    means, squares = [0.0, 0.0], [0.0, 0.0]
    for k in range(1, rounds + 1):
        each, pairs = model.marginals(model.scores(features, lengths), lengths)
        slopes = [features.T @ (truth - each) / len(features), (moves - pairs) / len(features)]
        for i, weight in enumerate((model.emission, model.transition)):
            slope = slopes[i] - decay * weight
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope**2
            weight += rate * (means[i] / (1 - 0.9**k)) / (np.sqrt(squares[i] / (1 - 0.99**k)) + 1e-8)
    return model
