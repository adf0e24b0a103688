"""Small regression trees, fitted in numpy and applied as Spark column expressions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A leaf's value, or (feature, threshold, tree where feature <= threshold, tree elsewhere).
Tree = float | tuple[int, float, "Tree", "Tree"]


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, depth: int, features: Sequence[int], least: float = 20.0) -> Tree:
    """Least-squares tree of at most ``depth`` splits in a row; leaves weigh ``least`` or more."""
    total = weight.sum()
    value = float((weight * y).sum() / total) if total else 0.0
    best = (1e-9 * total, None, 0.0)
    for f in features if depth else ():
        for cut in np.unique(np.quantile(x[:, f], np.linspace(0.03, 0.97, 24), method="lower")) if len(x) else ():
            low = x[:, f] <= cut
            a = weight[low].sum()
            if a < least or total - a < least:
                continue
            left, right = (weight * y)[low].sum(), (weight * y)[~low].sum()
            gain = left**2 / a + right**2 / (total - a) - (left + right) ** 2 / total
            if gain > best[0]:
                best = (gain, f, float(cut))
    if best[1] is None:
        return value
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], *(fit(x[m], y[m], weight[m], depth - 1, features, least) for m in (low, ~low))


def predict(tree: Tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, cut, low, high = tree
    return np.where(x[:, feature] <= cut, predict(low, x), predict(high, x))


def compiled(tree: Tree, columns: Sequence[Column]) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    feature, cut, low, high = tree
    return F.when(columns[feature] <= cut, compiled(low, columns)).otherwise(compiled(high, columns))


def paths(tree: Tree, so_far: tuple = ()) -> Iterator[tuple[tuple[int, bool, float], ...]]:
    """Every node below the root as the conditions (feature, is above, threshold) that lead to it."""
    if so_far:
        yield so_far
    if isinstance(tree, tuple):
        feature, cut, low, high = tree
        yield from paths(low, (*so_far, (feature, False, cut)))
        yield from paths(high, (*so_far, (feature, True, cut)))
