"""Gradient-boosted trees: fitted by Spark ML, kept as arrays, scored with numpy.

Spark ML bins every feature into a histogram and grows each tree over the distributed rows. The
fitted trees are flattened into parallel arrays (feature, threshold, children, value) that a
task walks for a whole batch of rows at once: one array step per tree level, no Python per row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FlatTrees(NamedTuple):
    """All trees in one set of arrays; a leaf points at itself on both sides."""

    root: np.ndarray
    weight: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int


def fit_trees(rows: DataFrame, rounds: int = 20, depth: int = 4, bins: int = 64, seed: int = 7) -> FlatTrees:
    """Trees fitted to ``features`` (array of doubles) and ``label`` (0 or 1).

    Without rows, or with a single label among them, the trees are one leaf holding that label's
    side (none: even odds).
    """
    found = [r[0] for r in rows.select(F.col("label").cast("double")).distinct().collect()]
    if len(found) < 2:
        side = {0.0: -2.0, 1.0: 2.0}.get(found[0], 0.0) if found else 0.0
        one = np.zeros(1, np.int64)
        return FlatTrees(one, np.ones(1), one, np.zeros(1), one, one, np.array([side]), 0)
    model = GBTClassifier(
        featuresCol="vector", labelCol="label", maxIter=rounds, maxDepth=depth, maxBins=bins, stepSize=0.3, seed=seed
    ).fit(rows.select(array_to_vector("features").alias("vector"), F.col("label").cast("double")))
    root, feature, threshold, left, right, value = [], [], [], [], [], []

    def add(node) -> int:
        at = len(feature)
        for column, x in ((feature, 0), (threshold, 0.0), (left, at), (right, at), (value, node.prediction())):
            column.append(x)
        if node.subtreeDepth():
            feature[at], threshold[at] = node.split().featureIndex(), node.split().threshold()
            left[at], right[at] = add(node.leftChild()), add(node.rightChild())
        return at

    for tree in model._java_obj.trees():
        root.append(add(tree.rootNode()))
    return FlatTrees(
        np.array(root), np.array(model.treeWeights), np.array(feature), np.array(threshold),
        np.array(left), np.array(right), np.array(value), depth,
    )


def tree_scores(trees: FlatTrees, features: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of ``features``."""
    at = np.broadcast_to(trees.root, (len(features), len(trees.root)))
    rows = np.arange(len(features))[:, None]
    for _ in range(trees.depth):
        at = np.where(features[rows, trees.feature[at]] <= trees.threshold[at], trees.left[at], trees.right[at])
    return 1 / (1 + np.exp(-2 * (trees.value[at] @ trees.weight)))
