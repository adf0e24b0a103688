"""Text quality from a sparse ensemble of rules over simple statistics.

Small trees are grown on labelled documents. Every path in them is a rule, a conjunction of
conditions on the statistics. A logistic regression with a lasso penalty weighs the rules and
leaves most out. What remains is compiled into one column expression, so scoring a corpus
needs no Python and no model file.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import trees

Rule = tuple[tuple[int, bool, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; a missing text is empty, and an empty one has zeros."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    words = F.split(text, r"\s+")
    return {
        "log_length": F.log1p(F.length(text)),
        "unusual_share": 1 - without(r"[^\p{L}\p{N}\s.,;:'()-]+") / size - F.when(F.length(text) == 0, 1).otherwise(0),
        "upper_share": 1 - without(r"\p{Lu}+") / size - F.when(F.length(text) == 0, 1).otherwise(0),
        "digit_share": 1 - without(r"[0-9]+") / size - F.when(F.length(text) == 0, 1).otherwise(0),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        # Distinct words grow slower than text does, so their share is also put relative to length.
        "vocabulary": F.log1p(F.size(F.array_distinct(words))) / F.log1p(F.size(words)),
    }


@dataclass
class RuleModel:
    """Weighted rules over the statistics, in their order."""

    rules: list[Rule]
    weights: list[float]
    bias: float

    def score(self, columns: list[Column]) -> Column:
        """Probability of good quality."""
        total = F.lit(float(self.bias))
        for rule, weight in zip(self.rules, self.weights):
            holds = F.lit(True)
            for feature, above, cut in rule:
                holds &= columns[feature] > cut if above else columns[feature] <= cut
            total += F.when(holds, float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.all([(x[:, f] > cut) == above for f, above, cut in rule], axis=0)


def fit_rules(x: np.ndarray, good: np.ndarray, n_trees: int = 30, penalty: float = 0.002, steps: int = 500, seed: int = 3) -> RuleModel:
    """Rules from boosted trees on random halves of the rows, weighed by logistic lasso."""
    if not len(x) or good.min() == good.max():
        rate = (good.sum() + 1) / (len(x) + 2)
        return RuleModel([], [], float(np.log(rate / (1 - rate))))
    rng, margin, rules = np.random.default_rng(seed), np.zeros(len(x)), {}
    for _ in range(n_trees):
        some = rng.random(len(x)) < 0.5
        features = rng.permutation(x.shape[1])[: max(2, x.shape[1] // 2)]
        residual = good - 1 / (1 + np.exp(-margin))
        tree = trees.fit(x[some], residual[some], np.ones(some.sum()), 3, features, min(20, len(x) / 20))
        margin += 2 * trees.predict(tree, x)
        rules.update(dict.fromkeys(trees.paths(tree)))
    rules = list(rules)
    if not rules:
        return fit_rules(x[:0], good[:0])
    matrix = np.column_stack([holds(rule, x) for rule in rules]).astype(float)
    # Accelerated proximal gradient steps; the bias is not penalised.
    matrix = np.column_stack([matrix, np.ones(len(x))])
    step = 4 * len(x) / np.linalg.norm(matrix, 2) ** 2
    weights = ahead = np.zeros(matrix.shape[1])
    for t in range(steps):
        gradient = matrix.T @ (1 / (1 + np.exp(-matrix @ ahead)) - good) / len(x)
        new = ahead - step * gradient
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        ahead = new + t / (t + 3) * (new - weights)
        weights = new
    used = np.flatnonzero(weights[:-1])
    return RuleModel([rules[i] for i in used], weights[used].tolist(), float(weights[-1]))


#: Documents that a model is fitted to, at most.
MAX_DOCUMENTS = 8000


def some_labels(labels: DataFrame, most: int = MAX_DOCUMENTS) -> DataFrame:
    """At most ``most`` rows (doc_id, quality) that have a label, spread by a hash of their doc_id.

    Drawn before the texts are read, they are small enough to be sent to where the texts are.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    return F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))


def learn_quality(labelled: DataFrame, max_documents: int = MAX_DOCUMENTS) -> RuleModel:
    """Fit a model to ``labelled`` (text, quality: 1 good, 0 bad).

    At most ``max_documents`` rows are used, spread by a hash of their text; only their
    statistics leave the place where the text is. Rows without a label are left out. With no
    labels, or one value only, there are no rules.
    """
    numbers = {k: c.cast("double").alias(k) for k, c in statistics(F.col("text")).items()}
    rows = labelled.where("quality IS NOT NULL").select(F.xxhash64("text").alias("order"), F.col("quality").cast("double"), *numbers.values())
    table = rows.orderBy("order", "quality").limit(max_documents).drop("order").toPandas()
    return fit_rules(table.iloc[:, 1:].to_numpy(float), table.iloc[:, 0].to_numpy(float))


def quality_scores(documents: DataFrame, model: RuleModel) -> DataFrame:
    """Rows (doc_id, quality_score) for every document, between 0 and 1."""
    rows = documents.select("doc_id", *[c.cast("double").alias(k) for k, c in statistics(F.col("text")).items()])
    names = [c for c in rows.columns if c != "doc_id"]
    return rows.select("doc_id", model.score([F.col(c) for c in names]).alias("quality_score"))
