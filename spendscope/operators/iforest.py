"""Isolation forest grown and scored as Spark jobs.

Fitting: the resources first in a seeded hash order, trees * psi at most, form
a pool. Each tree draws psi positions of the pool without replacement from its
own random numbers, so every tree sees another sample, and grows in its own
pandas group of at most psi rows.

Scoring: the node table is bounded by the forest parameters (trees *
(2^(depth+1) - 1) rows), not by the data, so it is broadcast once and
every batch of vectors walks all trees at once in NumPy.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.schemas import MODEL_FEATURES

# Tree growing and scoring run in Python workers; ship this module's code
# with the tasks so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_TREES = 200
SAMPLE_SIZE = 256
SEED = 42
EULER_GAMMA = 0.5772156649

NODE_SCHEMA = (
    "tree_id int, node int, depth int, feature int, threshold double, size long, path double, psi long"
)


def average_path(m: float) -> float:
    """c(m): mean path length of an unsuccessful search in a binary search
    tree of m points; c(2) = 1 and c(1) = c(0) = 0."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def _grow(sample: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one tree in heap order (children of node i are 2i+1, 2i+2)."""
    nodes = []
    stack = [(0, 0, np.arange(sample.shape[0]))]
    while stack:
        node, depth, idx = stack.pop()
        x = sample[idx]
        size = len(idx)
        if depth < max_depth and size > 1:
            lo, hi = x.min(axis=0), x.max(axis=0)
            varying = np.flatnonzero(hi > lo)
            if len(varying):
                f = int(varying[rng.integers(len(varying))])
                thr = float(rng.uniform(lo[f], hi[f]))
                left = x[:, f] <= thr
                nodes.append((node, depth, f, thr, size, float("nan")))
                stack.append((2 * node + 2, depth + 1, idx[~left]))
                stack.append((2 * node + 1, depth + 1, idx[left]))
                continue
        nodes.append((node, depth, -1, float("nan"), size, depth + average_path(size)))
    return nodes


def _tree_grower(features: list[str], seed: int, psi: int):
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values("resource_id", kind="mergesort")
        sample = pdf[features].to_numpy(dtype="float64")
        rng = np.random.default_rng([seed, tree_id])
        rows = _grow(sample, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "depth", "feature", "threshold", "size", "path"])
        out.insert(0, "tree_id", tree_id)
        out["psi"] = psi
        return out.astype({"tree_id": "int32", "node": "int32", "depth": "int32", "feature": "int32", "size": "int64", "psi": "int64"})

    return grow


def fit_forest(
    scaled: DataFrame,
    features: list[str] = MODEL_FEATURES,
    n_trees: int = N_TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Grow an isolation forest on scaled vectors; returns the node table."""
    n = scaled.count()
    if n == 0:
        return scaled.sparkSession.createDataFrame([], NODE_SCHEMA)
    psi = min(sample_size, n)
    pool_size = min(n, n_trees * psi)
    keyed = scaled.select("resource_id", *features).withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col("resource_id"))
    )
    # Pool: the pool_size resources first in the seeded hash order. The
    # pool is bounded by trees * psi rows, so ranking it in one window is
    # bounded too.
    pool = keyed.orderBy("_h", "resource_id").limit(pool_size)
    ranked = pool.withColumn("_pos", F.row_number().over(Window.orderBy("_h", "resource_id")) - 1)
    draws = [
        (tree, int(pos))
        for tree in range(n_trees)
        for pos in np.random.default_rng([seed, tree]).choice(pool_size, psi, replace=False)
    ]
    # Trees x sample size rows, whatever the number of resources.
    drawn = F.broadcast(scaled.sparkSession.createDataFrame(pd.DataFrame(draws, columns=["tree_id", "_pos"]), "tree_id int, _pos int"))
    routed = ranked.join(drawn, "_pos").select("resource_id", *features, "tree_id")
    grower = _tree_grower(features, seed, psi)
    return (
        routed.repartition(max(1, min(n_trees, 64)), "tree_id")
        .groupBy("tree_id")
        .applyInPandas(grower, NODE_SCHEMA)
    )


def _forest_arrays(nodes_pdf: pd.DataFrame):
    n_trees = int(nodes_pdf["tree_id"].max()) + 1
    width = int(nodes_pdf["node"].max()) + 1
    feat = np.full((n_trees, width), -1, dtype=np.int64)
    thr = np.zeros((n_trees, width))
    path = np.zeros((n_trees, width))
    t = nodes_pdf["tree_id"].to_numpy()
    k = nodes_pdf["node"].to_numpy()
    feat[t, k] = nodes_pdf["feature"].to_numpy()
    thr[t, k] = np.nan_to_num(nodes_pdf["threshold"].to_numpy())
    path[t, k] = np.nan_to_num(nodes_pdf["path"].to_numpy())
    max_depth = int(nodes_pdf["depth"].max())
    psi = int(nodes_pdf["psi"].iloc[0])
    return feat, thr, path, max_depth, psi


def score_forest(scaled: DataFrame, nodes: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Raw isolation score per resource: -2^(-mean path / c(psi)), lower is
    stranger. Values do not depend on how rows are partitioned."""
    spark = scaled.sparkSession
    nodes_pdf = nodes.toPandas()
    if nodes_pdf.empty:
        return scaled.select("resource_id", F.lit(None).cast("double").alias("raw_score")).limit(0)
    feat, thr, path, max_depth, psi = _forest_arrays(nodes_pdf)
    forest = spark.sparkContext.broadcast((feat, thr, path, max_depth, psi))
    n_trees = feat.shape[0]

    def score(batches):
        feat_b, thr_b, path_b, depth_b, psi_b = forest.value
        norm = average_path(psi_b)
        trees = np.arange(n_trees)[None, :]
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            m = x.shape[0]
            node = np.zeros((m, n_trees), dtype=np.int64)
            rows = np.arange(m)[:, None]
            for _ in range(depth_b):
                f = feat_b[trees, node]
                internal = f >= 0
                value = x[rows, np.where(internal, f, 0)]
                right = value > thr_b[trees, node]
                node = np.where(internal, 2 * node + 1 + right, node)
            h = path_b[trees, node].mean(axis=1) if m else np.zeros(0)
            ratio = h / norm if norm > 0 else np.ones_like(h)
            yield pd.DataFrame({"resource_id": pdf["resource_id"], "raw_score": -np.power(2.0, -ratio)})

    return scaled.select("resource_id", *features).mapInPandas(score, "resource_id string, raw_score double")
