"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate.

Each tree is built in its own task from a small random sample, as in the paper. The forest has
a fixed size and scores rows without a shuffle.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.numbers import deterministic_uniform

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Oversample so that every tree gets a full sample.
_OVERSAMPLING_FACTOR = 1.5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored in level order, one tree per row of each array.

    ``depths`` holds each leaf's path length, normalised by the expected path length for the tree's sample.
    """

    inputs: list[str]
    features: np.ndarray
    thresholds: np.ndarray
    depths: np.ndarray


def fit_forest(
    df: DataFrame,
    input_cols: Sequence[str],
    keys: Sequence[str],
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 7,
) -> Forest:
    """Fit a forest to the non-null ``input_cols`` of rows identified by ``keys``. Scans ``df`` twice."""
    trees_per_row = _OVERSAMPLING_FACTOR * n_trees * sample_size / max(df.count(), 1)
    first_tree = F.floor(deterministic_uniform(seed + 1, *keys) * n_trees)
    tree_ids = F.sequence(
        first_tree, first_tree + min(math.ceil(trees_per_row), n_trees) - 1
    )
    sample_window = Window.partitionBy("tree").orderBy(
        deterministic_uniform(seed + 2, "tree", *keys)
    )
    max_depth = math.ceil(math.log2(sample_size))

    def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(sample["tree"].iloc[0])
        arrays = _build_tree(
            sample[list(input_cols)].to_numpy(),
            max_depth,
            np.random.default_rng([seed, tree_id]),
        )
        return pd.DataFrame([(tree_id, *arrays)])

    trees_df = (
        df.where(deterministic_uniform(seed, *keys) < trees_per_row)
        .withColumn("tree", F.explode(tree_ids))
        .withColumn("tree", F.col("tree") % n_trees)
        .withColumn("lot", F.row_number().over(sample_window))
        .where(F.col("lot") <= sample_size)
        .select("tree", *input_cols)
        .groupBy("tree")
        .applyInPandas(
            fit_tree,
            "tree int, features array<int>, thresholds array<double>, depths array<double>",
        )
    )
    sorted_trees = sorted(trees_df.collect())
    arrays = (
        np.array([tree[name] for tree in sorted_trees]) for name in trees_df.columns[1:]
    )
    return Forest(list(input_cols), *arrays)


def with_score(df: DataFrame, forest: Forest) -> DataFrame:
    """Add the anomaly ``score``: near 1 for easily isolated outliers, about 0.5 for normal rows."""

    def score(batch: pd.DataFrame) -> pd.Series:
        points = batch.to_numpy()
        flat = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_depth = np.zeros(len(points))
        for features, thresholds, depths in zip(
            forest.features, forest.thresholds, forest.depths
        ):
            node = np.zeros(len(points), np.intp)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (flat[row_offsets + features[node]] > thresholds[node])
                )
            total_depth += depths[node - len(features)]
        return pd.Series(2 ** -(total_depth / len(forest.depths)))

    return df.withColumn(
        "score", F.pandas_udf(score, "double")(F.struct(*forest.inputs))
    )


def _build_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build one tree. A node that cannot be split sends all rows left without adding to their path length."""
    n_internal = 2**max_depth - 1
    features = np.zeros(n_internal, np.int32)
    thresholds = np.full(n_internal, np.inf)
    depths = np.zeros(n_internal + 1)
    stack = [(0, sample, 0)]
    while stack:
        node, points, n_splits = stack.pop()
        if node >= n_internal:
            depths[node - n_internal] = n_splits + _expected_path_length(len(points))
            continue
        low, high = points.min(axis=0), points.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if not len(splittable):
            stack.append((2 * node + 1, points, n_splits))
            continue
        feature = features[node] = splittable[rng.integers(len(splittable))]
        max_threshold = np.nextafter(high[feature], -np.inf)
        thresholds[node] = min(rng.uniform(low[feature], high[feature]), max_threshold)
        right_mask = points[:, feature] > thresholds[node]
        stack.append((2 * node + 1, points[~right_mask], n_splits + 1))
        stack.append((2 * node + 2, points[right_mask], n_splits + 1))
    return features, thresholds, depths / (_expected_path_length(len(sample)) or 1)


def _expected_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return n_rows - 1.0
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows
