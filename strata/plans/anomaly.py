"""Isolation-forest anomaly labelling (Liu, Ting and Zhou, ICDM 2008).

Fit: for every tree, a seeded hash of each row decides whether the row may join the tree; the
``max_samples`` smallest hashes among those do, so each tree has its own sample of the whole
table, drawn without replacement. ``groupBy(tree).applyInPandas`` grows the trees in parallel.
The fitted forest (at most ``2 * max_samples`` nodes per tree) is the only thing collected; it
is broadcast to an Arrow-batched pandas UDF that scores every row. Rows strictly above the
approximate 90th percentile of scores are anomalies, so rows with equal scores share a label.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize, ship_package

EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left_child int, right_child int, "
               "size long")


def average_path(m: np.ndarray | float) -> np.ndarray:
    """c(m): the mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype="float64")
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def _grow(points: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree; returns node rows (node, feature, threshold, left, right, size)."""
    nodes: list[list] = []
    stack = [(np.arange(len(points)), 0, 0)]
    nodes.append(None)
    while stack:
        idx, depth, node_id = stack.pop()
        sub = points[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes[node_id] = [node_id, -1, 0.0, -1, -1, len(idx)]
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            nodes[node_id] = [node_id, -1, 0.0, -1, -1, len(idx)]
            continue
        feature = int(rng.choice(usable))
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        go_left = sub[:, feature] < threshold
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[node_id] = [node_id, feature, threshold, left_id, right_id, len(idx)]
        stack.append((idx[go_left], depth + 1, left_id))
        stack.append((idx[~go_left], depth + 1, right_id))
    return nodes


def _fit_trees(features: Sequence[str], max_samples: int, seed: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pts = pdf.sort_values("_order")[list(features)].to_numpy(dtype="float64")[:max_samples]
        depth = int(math.ceil(math.log2(max(len(pts), 2))))
        rng = np.random.default_rng([seed, tree])
        rows = _grow(pts, rng, depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left_child", "right_child", "size"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left_child": "int32",
                           "right_child": "int32", "size": "int64"})
    return fit


def tree_samples(df: DataFrame, total: int, n_trees: int = 100, max_samples: int = 256, seed: int = 42,
                 key_cols: Sequence[str] = ("trip_id", "ts")) -> DataFrame:
    """``df``'s rows with the ``tree`` they belong to: ``max_samples`` rows for each tree.

    Only rows whose hash for a tree lies in the lowest part of its range are ranked. That part
    is expected to hold eight standard deviations more rows than a tree takes.
    """
    def draw(tree):
        return F.xxhash64(F.lit(seed), tree.cast("int"), *key_cols)

    share = (max_samples + 8 * math.sqrt(max_samples) + 16) / max(total, 1)
    highest = 2 ** 63 - 1 if share >= 1 else int(share * 2 ** 64) - 2 ** 63
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda tree: draw(tree) <= F.lit(highest))
    joined = df.withColumn("tree", F.explode(trees)).withColumn("_order", draw(F.col("tree")))
    place = F.row_number().over(Window.partitionBy("tree").orderBy("_order", *key_cols))
    return joined.withColumn("_place", place).where(F.col("_place") <= max_samples).drop("_place")


def fit_forest(df: DataFrame, features: Sequence[str], n_trees: int = 100, max_samples: int = 256,
               seed: int = 42, key_cols: Sequence[str] = ("trip_id", "ts")) -> tuple[pd.DataFrame, int]:
    """Fit the forest; returns its node table (bounded in size) and the per-tree sample size."""
    ship_package(df.sparkSession)
    total = df.count()
    psi = int(min(max_samples, total))
    if psi == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    samples = tree_samples(df.select(*key_cols, *features), total, n_trees, psi, seed, key_cols)
    nodes = (samples.select("tree", "_order", *features).groupBy("tree")
             .applyInPandas(_fit_trees(features, psi, seed), NODE_SCHEMA))
    return nodes.toPandas(), psi


def _pack(nodes: pd.DataFrame):
    nodes = nodes.sort_values(["tree", "node"])
    trees = []
    for _, t in nodes.groupby("tree"):
        trees.append((t["feature"].to_numpy(), t["threshold"].to_numpy(), t["left_child"].to_numpy(),
                      t["right_child"].to_numpy(), t["size"].to_numpy()))
    return trees


def path_lengths(points: np.ndarray, packed) -> np.ndarray:
    """Mean isolation depth (depth plus c(leaf size)) of each point over the trees."""
    total = np.zeros(len(points))
    rows = np.arange(len(points))
    for feature, threshold, left, right, size in packed:
        node = np.zeros(len(points), dtype=np.int64)
        depth = np.zeros(len(points))
        active = feature[node] >= 0
        while active.any():
            f = feature[node[active]]
            go_left = points[rows[active], f] < threshold[node[active]]
            node[active] = np.where(go_left, left[node[active]], right[node[active]])
            depth[active] += 1
            active = feature[node] >= 0
        total += depth + average_path(size[node])
    return total / max(len(packed), 1)


def score_rows(df: DataFrame, features: Sequence[str], nodes: pd.DataFrame, psi: int) -> DataFrame:
    """anomaly_score = 2^(-E[h] / c(psi)) for every row, in (0, 1)."""
    ship_package(df.sparkSession)
    packed = df.sparkSession.sparkContext.broadcast(_pack(nodes))
    norm = float(average_path(np.array([psi]))[0]) or 1.0

    @F.pandas_udf(T.DoubleType())
    def score(*cols: pd.Series) -> pd.Series:
        pts = np.column_stack([c.to_numpy(dtype="float64") for c in cols])
        return pd.Series(np.power(2.0, -path_lengths(pts, packed.value) / norm))

    return df.withColumn("anomaly_score", score(*[F.col(c) for c in features]))


def isolation_forest(df: DataFrame, features: Sequence[str] = ("speed_z", "acceleration_z"),
                     contamination: float = 0.10, n_trees: int = 100, max_samples: int = 256,
                     seed: int = 42, key_cols: Sequence[str] = ("trip_id", "ts"),
                     accuracy: int = 100_000) -> DataFrame:
    """Score every row and label those above the (1 - contamination) quantile 'Anomaly'."""
    nodes, psi = fit_forest(df, features, n_trees, max_samples, seed, key_cols)
    scored = score_rows(df, features, nodes, psi)
    scored = materialize(scored, "anomaly_scores")
    cut = scored.agg(F.percentile_approx("anomaly_score", 1.0 - contamination, accuracy)).first()[0]
    above = F.col("anomaly_score") > F.lit(cut)
    return scored.withColumn("anomaly", F.when(above, F.lit("Anomaly")).otherwise(F.lit("Normal")))


def label_counts(labelled: DataFrame, label: str = "anomaly") -> DataFrame:
    """Rows per label, most frequent first."""
    return labelled.groupBy(label).count().orderBy(F.desc("count"), F.col(label))
