"""Boosted trees for many small tables in one job: Spark deals the tables, each task grows their trees."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers receive this module's functions by value, so tasks do not
# need the package installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def grow_trees(bins: np.ndarray, n: np.ndarray, total: np.ndarray, classify: bool,
               rounds: int = 300, depth: int = 3, rate: float = 0.05) -> np.ndarray:
    """Prediction for each row of ``bins`` (small whole numbers, one column per feature).

    A row stands for ``n`` labelled rows whose labels sum up to ``total``; rows without
    labels are only predicted. With ``classify`` labels are 0 or 1 and the result is the
    probability of 1. Trees grow level by level: gradients are summed up per node,
    feature and bin, and every node takes the cut that explains most of them.
    """
    mean = total.sum() / n.sum()
    score = np.full(len(n), np.log(mean / (1 - mean)) if classify else mean)
    rows, features = bins.shape
    if not features:
        return np.full(rows, mean)
    width = int(bins.max()) + 1
    slot = bins + np.arange(features) * width
    every = np.arange(rows)

    def sums(node: np.ndarray, nodes: int, values: np.ndarray) -> np.ndarray:
        """Per node and feature, the sum of ``values`` up to each bin."""
        at = (node[:, None] * (features * width) + slot).ravel()
        found = np.bincount(at, np.repeat(values, features), nodes * features * width)
        return found.reshape(nodes, features, width).cumsum(axis=2)

    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-score)) if classify else score
        gradient = total - n * chance
        weight = n * chance * (1 - chance) if classify else n.astype(float)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            below, size = sums(node, 1 << level, gradient), sums(node, 1 << level, weight)
            above, rest = below[..., -1:] - below, size[..., -1:] - size
            gain = np.where((size > 1e-6) & (rest > 1e-6), below**2 / (size + 1e-9) + above**2 / (rest + 1e-9), -1.0)
            feature, cut = np.divmod(gain.reshape(1 << level, -1).argmax(axis=1), width)
            node = node * 2 + (bins[every, feature[node]] > cut[node])
        step = np.bincount(node, gradient, 1 << depth) / (np.bincount(node, weight, 1 << depth) + 1e-9)
        # A leaf of almost certain rows would otherwise take very long steps.
        score = score + rate * np.clip(step, -4, 4)[node] if classify else score + rate * step[node]
    return 1 / (1 + np.exp(-score)) if classify else score


def boosted_predictions(rows: DataFrame, rounds: int = 300) -> DataFrame:
    """``dataset, bins, prediction`` for every distinct ``bins`` of each dataset in ``rows``.

    ``rows`` holds ``dataset, method, bins array<int>, label double``; rows with a null
    label are only predicted. ``method`` is 'classify' (labels 0 and 1), 'regress', or
    'mean', which predicts the mean label, 0 without any. Rows with equal bins are summed
    up before they are shuffled. The distinct ones of one dataset meet in one task, so a
    dataset should fit there; all datasets are handled by one job.
    """
    cells = rows.groupBy("dataset", "method", "bins").agg(
        F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("total"))

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        method, n, total = table["method"].iloc[0], table["n"].to_numpy(), table["total"].to_numpy()
        bins = np.stack(table["bins"]).astype(np.int64)
        order = np.lexsort((n, *bins.T))  # the same sums whatever order rows arrive in
        table, bins, n, total = table.iloc[order], bins[order], n[order], total[order]
        if method == "mean":
            prediction = np.full(len(n), total.sum() / n.sum() if n.sum() else 0.0)
        else:
            prediction = grow_trees(bins, n, total, method == "classify", rounds)
        return pd.DataFrame({"dataset": table["dataset"], "bins": table["bins"], "prediction": prediction})

    return cells.groupBy("dataset").applyInPandas(fit, "dataset string, bins array<int>, prediction double")
