"""A log-bilinear model of the next word class, trained with noise-contrastive estimation in numpy.

The two classes before a token each have a vector for their position.  Their sum, times the vector of a class, plus the
bias of that class, is its score, and the softmax of all scores is its probability.  Training needs no softmax: it learns to
tell the true next class from classes drawn by their frequency.  Only scoring normalises, by products of whole matrices, and
once for each different context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIMENSIONS = 32
TOKENS_AT_ONCE, NOISE, RATE = 1024, 128, 0.15
CONTEXTS_AT_ONCE = 1024


@dataclass
class Model:
    before: np.ndarray  #: (2, classes, DIMENSIONS): vectors of the last class and the one before it
    after: np.ndarray  #: (classes, DIMENSIONS): vectors of the next class
    bias: np.ndarray  #: (classes)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.before.ravel(), self.after.ravel(), self.bias])

    @staticmethod
    def of(flat: np.ndarray) -> Model:
        classes = len(flat) // (3 * DIMENSIONS + 1)
        before, after, bias = np.split(flat.astype(np.float32), [2 * classes * DIMENSIONS, 3 * classes * DIMENSIONS])
        return Model(before.reshape(2, classes, DIMENSIONS), after.reshape(classes, DIMENSIONS), bias)


def untrained(shares: np.ndarray, seed: int = 0) -> Model:
    """A model that gives each class its share, whatever came before."""
    vectors = np.random.default_rng(seed).normal(0, 0.1, (3, len(shares), DIMENSIONS)).astype(np.float32)
    return Model(vectors[:2], vectors[2], np.log(shares).astype(np.float32))


def contexts(classes: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """The last class before each token and the one before that; texts follow each other and close with class ``end``."""
    found = np.full((2, len(classes)), end, np.int64)
    found[0, 1:], found[1, 2:] = classes[:-1], classes[:-2]
    found[:, starts[starts < len(classes)]] = end
    return found


def add_by_class(total: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> None:
    """``total[c]`` grows by all rows whose class is c."""
    order = np.argsort(classes, kind="stable")
    firsts = np.flatnonzero(np.diff(classes[order], prepend=-1))
    total[classes[order[firsts]]] += np.add.reduceat(rows[order], firsts)


def train(model: Model, classes: np.ndarray, context: np.ndarray, shares: np.ndarray, squares: list[np.ndarray], rng: np.random.Generator) -> None:
    """Learn from each token once, in random order.  ``squares`` holds the summed squared gradients that scale the steps."""
    parameters = [model.before[0], model.before[1], model.after, model.bias]
    expected = np.log(NOISE * shares).astype(np.float32)
    cumulated = np.cumsum(shares)
    order = rng.permutation(len(classes))
    for first in range(0, len(order), TOKENS_AT_ONCE):
        chosen = order[first:first + TOKENS_AT_ONCE]
        true, (last, earlier) = classes[chosen], context[:, chosen]
        noise = np.minimum(np.searchsorted(cumulated, rng.random(NOISE)), len(shares) - 1)
        given = model.before[0][last] + model.before[1][earlier]
        true_score = np.einsum("td,td->t", given, model.after[true]) + model.bias[true] - expected[true]
        noise_score = given @ model.after[noise].T + (model.bias[noise] - expected[noise])
        right = 1 / (1 + np.exp(np.clip(true_score, -30, 30)))
        wrong = 1 / (1 + np.exp(-np.clip(noise_score, -30, 30)))
        slopes = [np.zeros_like(x) for x in parameters]
        pull = right[:, None] * model.after[true] - wrong @ model.after[noise]
        add_by_class(slopes[0], last, pull)
        add_by_class(slopes[1], earlier, pull)
        add_by_class(slopes[2], true, right[:, None] * given)
        add_by_class(slopes[2], noise, -(wrong.T @ given))
        slopes[3] += np.bincount(true, right, len(shares)) - np.bincount(noise, wrong.sum(axis=0), len(shares))
        for parameter, slope, square in zip(parameters, slopes, squares):
            square += slope * slope
            parameter += RATE * slope / np.sqrt(square + 1)


def log_probabilities(model: Model, classes: np.ndarray, context: np.ndarray) -> np.ndarray:
    """The natural logarithm of the probability of each token's class, normalised over all classes."""
    count = len(model.bias)
    different, which = np.unique(context[0] * count + context[1], return_inverse=True)
    given = model.before[0][different // count] + model.before[1][different % count]
    totals = np.empty(len(different), np.float32)
    for first in range(0, len(different), CONTEXTS_AT_ONCE):
        scores = given[first:first + CONTEXTS_AT_ONCE] @ model.after.T + model.bias
        highest = scores.max(axis=1)
        scores -= highest[:, None]
        totals[first:first + CONTEXTS_AT_ONCE] = highest + np.log(np.exp(scores, out=scores).sum(axis=1))
    return np.einsum("td,td->t", given[which], model.after[classes]) + model.bias[classes] - totals[which]
