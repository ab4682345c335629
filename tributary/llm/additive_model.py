"""A generalised additive model with pairwise interactions, for yes-or-no labels.

The log-odds of an example are a sum of table lookups: one table per feature
and one per chosen pair of features, each indexed by the bin that the feature
falls into.  Boosting visits the features in turn, time and again, and adds a
small part of a shallow tree on that feature's bins to its table; then it does
the same for the pairs that explain most of what is left.  Scoring needs no
trees, only bins and additions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 64
#: Pairs are looked up by coarser bins, as fewer examples share a cell.
PAIR_BINS = 12
RATE = 0.1
#: Added to the weight of a leaf, so that one with few examples stays small.
CALM = 2.0


def shallow_tree(push: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a tree that cuts a table of bins ``depth`` times, spread over the bins.

    ``push`` holds the sum of residuals of each bin and ``weight`` that of their
    variances.  The table may have any number of axes.
    """
    flat = np.full(push.shape, push.sum() / (weight.sum() + CALM))
    if not depth:
        return flat
    best, cut = push.sum() ** 2 / (weight.sum() + CALM) + 1e-9, None
    for axis in range(push.ndim):
        others = tuple(a for a in range(push.ndim) if a != axis)
        p, w = push.sum(others).cumsum(), weight.sum(others).cumsum()
        gain = p[:-1] ** 2 / (w[:-1] + CALM) + (p[-1] - p[:-1]) ** 2 / (w[-1] - w[:-1] + CALM)
        if len(gain) and gain.max() > best:
            best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return flat
    axis, at = cut
    halves = zip(np.split(push, [at], axis), np.split(weight, [at], axis))
    return np.concatenate([shallow_tree(p, w, depth - 1) for p, w in halves], axis)


def explained(push: np.ndarray, weight: np.ndarray) -> float:
    """How much of the residuals a shallow tree on these bins takes away."""
    leaf = shallow_tree(push, weight, 2)
    return float((leaf * push - leaf ** 2 * weight / 2).sum())


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))


def loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(labels > 0, -log_odds, log_odds)).mean()) if len(labels) else 0.0


@dataclass
class AdditiveModel:
    """``cuts`` of each feature's bins, and for each table its features and values."""

    cuts: list[np.ndarray]
    coarse: list[np.ndarray]
    start: float
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def cells(self, values: np.ndarray, features: tuple[int, ...]) -> np.ndarray:
        """The place of each example in the (flattened) table of these features."""
        cuts = self.cuts if len(features) == 1 else self.coarse
        return np.ravel_multi_index([np.searchsorted(cuts[f], values[:, f], "right") for f in features], self.shape(features))

    def shape(self, features: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(len((self.cuts if len(features) == 1 else self.coarse)[f]) + 1 for f in features)

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.start)
        for features, table in self.tables.items():
            total += table.ravel()[self.cells(values, features)]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of feature values."""
        return probability(self.log_odds(values))


def boost(model: AdditiveModel, values: np.ndarray, labels: np.ndarray, watched: np.ndarray, tables: list[tuple[int, ...]], rounds: int, patience: int) -> None:
    """Add to the tables in turn until the watched examples, which nothing is learned from, stop gaining."""
    cells = {t: model.cells(values, t) for t in tables}
    total, learn = model.log_odds(values), ~watched
    best, kept, since = loss(total[watched], labels[watched]), {t: model.tables.get(t) for t in tables}, 0
    for t in tables:
        model.tables.setdefault(t, np.zeros(model.shape(t)))
    for _ in range(rounds):
        for t in tables:
            chance, shape = probability(total[learn]), model.shape(t)
            push, weight = (np.bincount(cells[t][learn], x, int(np.prod(shape))).reshape(shape) for x in (labels[learn] - chance, chance * (1 - chance)))
            step = RATE * shallow_tree(push, weight, 2)
            model.tables[t] = model.tables[t] + step
            total += step.ravel()[cells[t]]
        now, since = loss(total[watched], labels[watched]), since + 1
        if now < best - 1e-6 or not watched.any():
            best, kept, since = now, {t: model.tables[t] for t in tables}, 0
        if since >= patience:
            break
    for t, table in kept.items():
        if table is None:
            del model.tables[t]
        else:
            model.tables[t] = table


def fit(values: np.ndarray, labels: np.ndarray, pairs: int = 6, rounds: int = 400, patience: int = 20) -> AdditiveModel:
    """Learn a model from rows of feature values and their labels (0 or 1).

    Every eighth example only decides when to stop.  With labels of one kind, or
    none, every score is the share of label 1 (one half without labels).
    """
    labels = np.asarray(labels, float)

    def cuts(bins: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) if len(v) else np.zeros(0) for v in values.T]

    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(cuts(BINS), cuts(PAIR_BINS), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    watched = np.arange(len(labels)) % 8 == 7
    boost(model, values, labels, watched, [(f,) for f in range(values.shape[1])], rounds, patience)
    chance = model.score(values)

    def worth(pair: tuple[int, int]) -> float:
        cells, shape = model.cells(values, pair)[~watched], model.shape(pair)
        return explained(*(np.bincount(cells, x[~watched], int(np.prod(shape))).reshape(shape) for x in (labels - chance, chance * (1 - chance))))

    best = sorted(combinations(range(values.shape[1]), 2), key=worth, reverse=True)[:pairs]
    if best:
        boost(model, values, labels, watched, best, rounds, patience)
    return model
