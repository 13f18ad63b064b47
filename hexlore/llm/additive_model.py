"""Quality classifier: a generalised additive model with pairwise interactions.

Features are cut into quantile bins. Boosting goes round the features in a
cycle; each step fits a shallow tree on one feature's bins and adds a little of
it to that feature's lookup table. The pairs of features that explain most of
what is left are then boosted in the same way on two-way tables. A score is the
sum of the bins' table values, looked up for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Training:
    """Settings of the fit. ``max_rows`` bounds the labelled sample that is brought together to fit the model."""

    max_rows: int = 40_000
    bins: int = 48
    pair_bins: int = 12
    pairs: int = 6
    rounds: int = 150
    pair_rounds: int = 60
    rate: float = 0.1
    min_leaf: float = 2.0
    ridge: float = 1.0


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``score`` gives the probability of label 1."""

    start: float
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], rows[:, k], side="right")]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[np.searchsorted(self.pair_edges[a], rows[:, a], side="right"),
                           np.searchsorted(self.pair_edges[b], rows[:, b], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(gradient, weight, ridge: float):
    return np.square(gradient) / (weight + ridge)


def _cut(gradient: np.ndarray, weight: np.ndarray, setting: Training) -> tuple[float, int]:
    """Best gain of splitting a row of bins in two, and the first bin of the right side (0: none)."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    right_g, right_w = gradient.sum() - left_g, weight.sum() - left_w
    gains = _gain(left_g, left_w, setting.ridge) + _gain(right_g, right_w, setting.ridge) - _gain(gradient.sum(), weight.sum(), setting.ridge)
    gains[np.minimum(left_w, right_w) < setting.min_leaf / 4] = 0
    return (float(gains.max()), int(gains.argmax()) + 1) if gains.size and gains.max() > 1e-9 else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, setting: Training, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin, for a tree of ``depth`` levels on one feature's bins."""
    _, cut = _cut(gradient, weight, setting) if depth else (0.0, 0)
    if not cut:
        return np.full(gradient.size, gradient.sum() / (weight.sum() + setting.ridge))
    return np.concatenate([_tree(gradient[:cut], weight[:cut], setting, depth - 1), _tree(gradient[cut:], weight[cut:], setting, depth - 1)])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, setting: Training) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts one feature once and then the other on each side."""
    best = (0.0, np.zeros(gradient.shape))
    for flip in (False, True):
        g, w = (gradient.T, weight.T) if flip else (gradient, weight)
        for cut in range(1, len(g)):
            gain, leaves = 0.0, []
            for part in (slice(None, cut), slice(cut, None)):
                side_g, side_w = g[part].sum(axis=0), w[part].sum(axis=0)
                gain += _cut(side_g, side_w, setting)[0] + _gain(side_g.sum(), side_w.sum(), setting.ridge)
                leaves.append(np.repeat(_tree(side_g, side_w, setting, 1)[None], len(g[part]), axis=0))
            if gain > best[0]:
                values = np.vstack(leaves)
                best = (gain, values.T if flip else values)
    return best


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Edges that share out the distinct values, so that rare ones beside a very common one have bins too."""
    return np.unique(np.quantile(np.unique(values), np.arange(1, bins) / bins, method="midpoint"))


def fit(rows: np.ndarray, labels: np.ndarray, setting: Training = Training()) -> AdditiveModel:
    """Fits the model. Without rows of both labels it scores every text with the smoothed share of label 1."""
    rate = (labels.sum() + 1) / (labels.size + 2)
    start = float(np.log(rate / (1 - rate)))
    if not 0 < labels.sum() < labels.size:
        return AdditiveModel(start, [], [], [])
    columns = range(rows.shape[1])
    edges = [_edges(rows[:, k], setting.bins) for k in columns]
    pair_edges = [_edges(rows[:, k], setting.pair_bins) for k in columns]
    model = AdditiveModel(start, edges, pair_edges, [np.zeros(e.size + 1) for e in edges])
    bins = [np.searchsorted(edges[k], rows[:, k], side="right") for k in columns]
    total = np.full(labels.size, start)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(place, labels - chance, size), np.bincount(place, chance * (1 - chance), size)

    for _ in range(setting.rounds):
        for k in columns:
            step = setting.rate * _tree(*sums(bins[k], edges[k].size + 1), setting)
            model.tables[k] += step
            total += step[bins[k]]

    wide = [np.searchsorted(pair_edges[k], rows[:, k], side="right") for k in columns]
    shape = {(a, b): (pair_edges[a].size + 1, pair_edges[b].size + 1) for a, b in combinations(columns, 2)}
    place = {(a, b): wide[a] * shape[a, b][1] + wide[b] for a, b in shape}

    def pair_tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        gradient, weight = sums(place[pair], int(np.prod(shape[pair])))
        return _pair_tree(gradient.reshape(shape[pair]), weight.reshape(shape[pair]), setting)

    model.pairs = sorted(shape, key=lambda pair: -pair_tree(pair)[0])[:setting.pairs]
    model.pair_tables = [np.zeros(shape[pair]) for pair in model.pairs]
    for _ in range(setting.pair_rounds):
        for pair, table in zip(model.pairs, model.pair_tables, strict=True):
            step = setting.rate * pair_tree(pair)[1]
            table += step
            total += step.ravel()[place[pair]]
    return model


def fit_labelled(examples: DataFrame, setting: Training = Training()) -> AdditiveModel:
    """Fits on a table of ``features`` and ``label`` (0 or 1).

    Rows with a NULL are left out. Of more than ``max_rows`` rows, those with
    the lowest hashes are used, so the sample is the same each time.
    """
    sample = (examples.select("features", F.col("label").cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("features", "label")).limit(setting.max_rows).toPandas())
    rows = np.array(sample["features"].tolist(), np.float64).reshape(len(sample), -1)
    return fit(rows, sample["label"].to_numpy(np.float64), setting)


def score(model: AdditiveModel, features: Column) -> Column:
    """Probability of label 1 for each array of features."""

    @F.arrow_udf("double")
    def add(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.score(np.array(batch.flatten(), np.float64).reshape(len(batch), -1)))

    return add(features)


def score_texts(model: AdditiveModel, text: Column, features: Callable[[bytes], list[float]]) -> Column:
    """Probability of label 1 for each text, computing its features on the way; NULL counts as empty."""

    @F.arrow_udf("double")
    def add(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([features(value.as_py() or b"") for value in batch], np.float32)
            yield pa.array(model.score(rows.astype(np.float64)) if len(batch) else [], pa.float64())

    return add.asNondeterministic()(text.cast("binary"))
