"""Many small tree ensembles at once: a forest and boosted trees per group of rows, fitted in parallel.

Each group, such as the recent bars of one week, is one training set.  Spark
deals the groups out to tasks; within a task all trees of a forest grow a level at a time from histograms of binned features.
A fitted ensemble is one row of plain arrays, so models are published, joined and read like any table.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 32
DEPTH = 5
#: Entries of one histogram pass: bounds a task's memory whatever the number of trees and rows.
BLOCK = 1 << 21
LEARNING_RATE = 0.1

MODEL_COLUMNS = ("train_rows long, forest_feature array<int>, forest_threshold array<double>, forest_value array<double>, "
                 "boost_start double, boost_feature array<int>, boost_threshold array<double>, boost_value array<double>")


class Trees(NamedTuple):
    """Complete binary trees: a feature and threshold per inner node (rows go right above it), a value per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Sum of the trees' values for each row."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, threshold, value in zip(*self):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - (2 ** DEPTH - 1)]
        return total


class Binned(NamedTuple):
    """Features in at most BINS bins of about equal size: the bins by row, their upper edges by feature, and a code for every two features."""

    bins: np.ndarray
    edges: np.ndarray
    codes: np.ndarray


def binned(x: np.ndarray) -> Binned:
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)]).astype(np.uint8)
    even = np.concatenate([bins, np.zeros((len(bins) % 2, len(x)), np.uint8)]).astype(np.int64)
    return Binned(np.ascontiguousarray(bins.T), edges, even[::2] * BINS + even[1::2])


def _histograms(codes: np.ndarray, node: np.ndarray, nodes: int, weight: np.ndarray | None, total: np.ndarray, features: int) -> np.ndarray:
    """Sums of the weights and of the weighted targets by feature, node and bin; one pass over the rows serves two features."""
    out = np.empty((2, 2 * len(codes), nodes, BINS))
    place = node * BINS ** 2
    for i, code in enumerate(codes):
        at = place + code
        for kind, w in enumerate((weight, total)):
            cells = np.bincount(at, w, nodes * BINS ** 2).reshape(nodes, BINS, BINS)
            out[kind, 2 * i], out[kind, 2 * i + 1] = cells.sum(axis=2), cells.sum(axis=1)
    return out[:, :features]


def grow(data: Binned, target: np.ndarray, weight: np.ndarray | None, drawn: list[np.ndarray] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree towards ``target``; returns features, thresholds and each row's leaf.

    Every node takes the split that lowers the squared error most, among the features ``drawn`` for it (by level: feature, node).
    Of two children only the one with fewer rows is summed up; the other is what their parent has besides.
    """
    bins, edges, codes = data
    features, total = bins.shape[1], target if weight is None else weight * target
    first = np.arange(0, bins.size, features)
    feature = np.zeros(2 ** DEPTH - 1, dtype=np.int32)
    threshold = np.full(feature.shape, np.inf)
    node = np.zeros(len(target), dtype=np.int64)
    sums = _histograms(codes, node, 1, weight, total, features)
    for level in range(DEPTH):
        nodes = 2 ** level
        below = sums.cumsum(axis=3)
        (left, left_sum), (all_, all_sum) = below[..., :-1], below[..., -1:]
        right = all_ - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left_sum ** 2 / left + (all_sum - left_sum) ** 2 / right - all_sum ** 2 / all_
        gain[~((left > 0) & (right > 0))] = 0
        if drawn is not None:
            gain[~drawn[level]] = 0
        top = gain.argmax(axis=2)
        most = np.take_along_axis(gain, top[..., None], 2)[..., 0]
        chosen = most.argmax(axis=0)
        each = np.arange(nodes)
        cut = np.where(most[chosen, each] > 1e-12, top[chosen, each], BINS)
        inner = slice(nodes - 1, 2 * nodes - 1)
        feature[inner] = np.where(cut < BINS, chosen, 0)
        threshold[inner] = np.where(cut < BINS, edges[chosen, np.minimum(cut, BINS - 2)], np.inf)
        node = 2 * node + (bins.take(first + chosen.take(node)) > cut.astype(np.uint8).take(node))
        if level < DEPTH - 1:
            size = np.bincount(node, minlength=2 * nodes).reshape(nodes, 2)
            fewer = size.argmin(axis=1)
            own = np.flatnonzero((fewer[:, None] == [0, 1]).ravel().take(node))
            part = _histograms(codes.take(own, axis=1), node.take(own) >> 1, nodes, None if weight is None else weight.take(own), total.take(own), features)
            sums = np.stack([np.where((fewer == side)[:, None], part, sums - part) for side in (0, 1)], axis=3).reshape(2, features, 2 * nodes, BINS)
    return feature, threshold, node


def _leaf_sums(leaf: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return np.bincount(leaf, weight, 2 ** DEPTH)


def fit_forest(x: np.ndarray, label: np.ndarray, trees: int, seed: int) -> Trees:
    """Trees on resampled rows; their values add up to the mean share of label 1."""
    rng = np.random.default_rng(seed)
    data = binned(x)
    tried = max(1, round(np.sqrt(x.shape[1])))
    parts = []
    step = max(1, BLOCK // len(x))
    for start in range(0, trees, step):
        many = min(step, trees - start)
        weights = rng.poisson(1.0, (many, len(x))).astype(np.uint8)
        drawn = [rng.random((x.shape[1], many, 2 ** level)).argsort(axis=0) < tried for level in range(DEPTH)]
        for tree, times in enumerate(weights):
            own = np.flatnonzero(times)
            weight, target = times[own].astype(float), label[own]
            feature, threshold, leaf = grow(Binned(data.bins[own], data.edges, data.codes.take(own, axis=1)), target, weight, [d[:, tree] for d in drawn])
            count = _leaf_sums(leaf, weight)
            share = np.divide(_leaf_sums(leaf, weight * target), count, out=np.full(count.shape, label.mean()), where=count > 0)
            parts.append(Trees(feature, threshold, share / trees))
    return Trees(*map(np.stack, zip(*parts)))


def fit_boosted(x: np.ndarray, label: np.ndarray, rounds: int, seed: int) -> tuple[float, Trees]:
    """Starting log-odds and trees that each lower the logistic loss of those before; nothing in it is drawn by ``seed``."""
    data = binned(x)
    mean = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    odds, parts = np.full(len(x), start), []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-odds))
        rest = label - chance
        feature, threshold, leaf = grow(data, rest, None, None)
        value = LEARNING_RATE * _leaf_sums(leaf, rest) / (_leaf_sums(leaf, chance * (1 - chance)) + 1e-6)
        odds += value[leaf]
        parts.append(Trees(feature, threshold, value))
    return start, Trees(*map(np.stack, zip(*parts)))


def fit_direction_trees(train: DataFrame, key: str, features: list[str], trees: int = 100, seed: int = 17) -> DataFrame:
    """A forest and as many boosted trees for each value of ``key``, learned from the 0/1 column ``label``.

    One task fits a group, so a group must fit into its memory: a training set of recent rows, not a whole history.
    Null features count as 0.  Groups don't share rows or random draws, so a model depends on its own group only.
    """
    kind = dict(train.dtypes)[key]

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(list(rows.columns))  # the result doesn't depend on the order of arrival
        x, label = rows[features].fillna(0.0).to_numpy(float), rows["label"].to_numpy(float)
        forest = fit_forest(x, label, trees, seed)
        start, boosted = fit_boosted(x, label, trees, seed)
        return pd.DataFrame([[rows[key].iloc[0], len(rows), *(a.ravel() for a in forest), start, *(a.ravel() for a in boosted)]],
                            columns=[c.split()[0] for c in f"{key} {kind}, {MODEL_COLUMNS}".split(", ")])
    # A given number of partitions isn't merged for being small: fitting is all work and little data.
    dealt = train.select(key, *features, "label").repartition(int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    return dealt.groupBy(key).applyInPandas(fit, f"{key} {kind}, {MODEL_COLUMNS}")


def score_direction_trees(rows: DataFrame, models: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Adds ``prob_up``, the mean up-probability of the forest and the boosted trees of each row's group; null without a model."""
    names, schema = rows.columns, T.StructType([*rows.schema.fields, T.StructField("prob_up", T.DoubleType())])

    def score(own: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or fitted.empty:
            return own.reindex(columns=names).assign(prob_up=np.nan)
        x, m = own[features].fillna(0.0).to_numpy(float), fitted.iloc[0]
        forest, boosted = (Trees(*(np.asarray(m[f"{kind}_{part}"]).reshape(-1, width) for part, width in
                                   [("feature", 2 ** DEPTH - 1), ("threshold", 2 ** DEPTH - 1), ("value", 2 ** DEPTH)])) for kind in ("forest", "boost"))
        chance = 1 / (1 + np.exp(-(m["boost_start"] + boosted.predict(x))))
        return own.assign(prob_up=(forest.predict(x) + chance) / 2)
    scored = rows.groupBy(key).cogroup(models.groupBy(key)).applyInPandas(score, schema)
    return scored.withColumn("prob_up", F.nanvl("prob_up", F.lit(None).cast("double")))
